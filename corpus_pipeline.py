"""From raw documents to training shards: filter, de-duplicate, decontaminate, mix and shard.

Each stage reads what the one before has written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.llm import jobs
from flightlake.session import scratch_path

STAGES = [
    ("toxicity", jobs.without_toxic),
    ("near duplicates", jobs.without_near_duplicates),
    ("benchmark decontamination", jobs.without_benchmark),
    ("source mix", jobs.mixed),
    ("shards", jobs.sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns them with their ``shard``."""
    docs = jobs.table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
