"""flightlake: batch and streaming analytics of monthly airline arrival statistics on Spark.

The library never creates a SparkSession; every job takes the caller's session or
DataFrames and returns lazy DataFrames, with Parquet as the system of record.
"""

__version__ = "0.1.0"
