"""Database tables over JDBC: layer-qualified names, parallel range reads, overwrite and append.

Only Spark's own JDBC data source is used; the driver jar of the target database must
be on the classpath.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F


def qualified_name(table: str, layer: str | None = None) -> str:
    """``layer.table`` for a bare name, the name itself when it is already qualified."""
    if "." in table or not layer:
        return table
    return f"{layer}.{table}"


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    layer: str | None = None,
    properties: dict | None = None,
    split_column: str | None = None,
    num_partitions: int = 1,
    push_down_predicates: bool = True,
) -> DataFrame:
    """Read a whole table, optionally as ``num_partitions`` parallel ranges of ``split_column``.

    Bounds come from one MIN/MAX query on the database. Spark puts rows whose split
    column is NULL into the first range, so every row is read exactly once.
    """
    name = qualified_name(table, layer)
    options = dict(properties or {})
    options["pushDownPredicate"] = str(push_down_predicates).lower()

    def connection() -> DataFrameReader:
        return spark.read.format("jdbc").option("url", url).options(**options)

    reader = connection()
    if not split_column or num_partitions <= 1:
        return reader.option("dbtable", name).load()
    bounds = (
        connection().option("query", f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {name}")
        .load()
        .first()
    )
    if bounds is None or bounds[0] is None:
        return reader.option("dbtable", name).load()
    return (
        reader.option("dbtable", name)
        .option("partitionColumn", split_column)
        .option("lowerBound", str(bounds[0]))
        .option("upperBound", str(int(bounds[1]) + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def overwrite_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    layer: str | None = None,
    properties: dict | None = None,
    keep_definition: bool = False,
) -> None:
    """Replace a table's contents; with ``keep_definition`` the table is truncated, keeping its column types."""
    options = dict(properties or {})
    if keep_definition:
        options["truncate"] = "true"
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", qualified_name(table, layer))
        .options(**options)
        .mode("overwrite")
        .save()
    )


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    layer: str | None = None,
    properties: dict | None = None,
    table_columns: list[str] | None = None,
) -> None:
    """Append rows, matching columns by name.

    The input's columns are reordered to the table's; a column the table lacks fails
    the append before anything is written.
    """
    name = qualified_name(table, layer)
    spark = df.sparkSession
    if table_columns is None:
        existing = (
            spark.read.format("jdbc").option("url", url).options(**(properties or {}))
            .option("query", f"SELECT * FROM {name} WHERE 1 = 0").load()
        )
        table_columns = existing.columns
    lower = {c.lower(): c for c in table_columns}
    extra = [c for c in df.columns if c.lower() not in lower]
    if extra:
        raise ValueError(f"columns missing from {name}: {', '.join(extra)}")
    ordered = df.select(*[F.col(c).alias(lower[c.lower()]) for c in df.columns])
    ordered = ordered.select(*[c for c in table_columns if c in ordered.columns])
    (
        ordered.write.format("jdbc")
        .option("url", url)
        .option("dbtable", name)
        .options(**(properties or {}))
        .mode("append")
        .save()
    )


def jdbc_table_sink(url: str, table: str, layer: str | None = None, properties: dict | None = None) -> Callable[[DataFrame], None]:
    """A writer replacing a database table, for ``catalog.publish_dual``."""

    def write(df: DataFrame) -> None:
        overwrite_jdbc(df, url, table, layer, properties)

    return write
