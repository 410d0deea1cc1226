"""Profiling of the raw statistics: schema, counts, missing values, ranges and sample codes.

Each profile is a single aggregation over the table (one scan), shaped into one row per
column; the schema profile reads only the table's metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.schemas import REQUIRED_DELAY_COLUMNS

# Columns whose missing values the profile counts, and which of them are text.
NULL_CHECKED_COLUMNS = (
    "arr_delay",
    "arr_flights",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
    "carrier",
    "airport",
)
# Columns whose range and mean the profile reports.
NUMERIC_STAT_COLUMNS = REQUIRED_DELAY_COLUMNS
# Columns whose smallest distinct values the profile lists.
SAMPLED_COLUMNS = ("carrier", "airport")
SAMPLE_SIZE = 10

_NUMERIC_TYPES = (T.IntegralType, T.FractionalType)


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns a job requires."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing required columns: " + ", ".join(missing))


def validate_columns(df: DataFrame, required: tuple[str, ...] = REQUIRED_DELAY_COLUMNS) -> DataFrame:
    """Required columns with their types, or ``MissingColumnsError`` naming every missing one.

    Names are matched ignoring case. Types are reported (is_numeric), never enforced.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    missing = [c for c in required if c.lower() not in by_lower]
    if missing:
        raise MissingColumnsError(missing)
    rows = [
        (c, by_lower[c.lower()].dataType.simpleString(), isinstance(by_lower[c.lower()].dataType, _NUMERIC_TYPES))
        for c in required
    ]
    schema = "column_name string, data_type string, is_numeric boolean"
    return df.sparkSession.createDataFrame(rows, schema)


def profile_schema(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, column_name, data_type, nullable."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def profile_row_count(df: DataFrame) -> DataFrame:
    """One row: row_count, repeats and NULL-bearing rows included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def _missing(df: DataFrame, c: str):
    cond = F.col(c).isNull()
    if isinstance(df.schema[c].dataType, T.StringType):
        cond = cond | (F.col(c) == F.lit(""))
    return F.count_if(cond).cast("long")


def profile_null_counts(df: DataFrame, columns: tuple[str, ...] = NULL_CHECKED_COLUMNS) -> DataFrame:
    """One row per column: rows NULL or, for text columns only, exactly empty. One scan."""
    wide = df.agg(*[_missing(df, c).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "null_count")


def profile_numeric_stats(df: DataFrame, columns: tuple[str, ...] = NUMERIC_STAT_COLUMNS) -> DataFrame:
    """One row per column: min_value, max_value, avg_value over non-NULL values. One scan."""
    stats = df.agg(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.min(F.col(c).cast("double")).alias("min_value"),
                    F.max(F.col(c).cast("double")).alias("max_value"),
                    F.avg(F.col(c).cast("double")).alias("avg_value"),
                )
                for c in columns
            ]
        ).alias("s")
    )
    return stats.select(F.inline("s"))


def smallest_distinct(df: DataFrame, column: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """The ``n`` smallest distinct values of ``column``, NULL first, then byte order: rank, value.

    Distinct values are reduced map-side, and the top-n is taken per partition before the
    final merge, so no task sees the whole column.
    """
    top = df.select(F.col(column).alias("value")).distinct().orderBy(F.col("value").asc_nulls_first()).limit(n)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
        "value",
    )


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.col("value").asc_nulls_first())


def profile_distinct_sample(df: DataFrame, columns: tuple[str, ...] = SAMPLED_COLUMNS, n: int = SAMPLE_SIZE) -> DataFrame:
    """Up to ``n`` distinct values per column: column_name, rank, value."""
    out = None
    for c in columns:
        part = smallest_distinct(df, c, n).select(F.lit(c).alias("column_name"), "rank", "value")
        out = part if out is None else out.unionByName(part)
    return out


def raw_profile(
    df: DataFrame,
    null_columns: tuple[str, ...] = NULL_CHECKED_COLUMNS,
    numeric_columns: tuple[str, ...] = NUMERIC_STAT_COLUMNS,
    sampled_columns: tuple[str, ...] = SAMPLED_COLUMNS,
    n: int = SAMPLE_SIZE,
) -> DataFrame:
    """Everything in one table, one row per column in table order.

    Counts, missing values and ranges come from one aggregation; samples are lists of the
    smallest distinct values, with a NULL element first when NULL occurs.
    """
    spark: SparkSession = df.sparkSession
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [_missing(df, c).alias(f"_null_{c}") for c in null_columns]
    for c in numeric_columns:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"_min_{c}"), F.max(x).alias(f"_max_{c}"), F.avg(x).alias(f"_avg_{c}")]
    wide = df.agg(*aggs)

    def per_column(i: int, name: str) -> F.Column:
        null = F.col(f"_null_{name}") if name in null_columns else F.lit(None).cast("long")
        mn = F.col(f"_min_{name}") if name in numeric_columns else F.lit(None).cast("double")
        mx = F.col(f"_max_{name}") if name in numeric_columns else F.lit(None).cast("double")
        av = F.col(f"_avg_{name}") if name in numeric_columns else F.lit(None).cast("double")
        return F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(name).alias("column_name"),
            F.col("_rows").alias("row_count"),
            null.alias("null_count"),
            mn.alias("min_value"),
            mx.alias("max_value"),
            av.alias("avg_value"),
        )

    rows = wide.select(F.inline(F.array(*[per_column(i, f.name) for i, f in enumerate(fields)])))

    samples = None
    for c in sampled_columns:
        part = smallest_distinct(df, c, n).groupBy().agg(
            F.lit(c).alias("_sample_column"),
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "value"))), lambda s: s["value"]).alias(
                "sample_values"
            ),
        )
        samples = part if samples is None else samples.unionByName(part)

    meta = spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), f.nullable) for f in fields],
        "column_name string, data_type string, nullable boolean",
    )
    out = rows.join(meta, "column_name").join(
        samples, F.col("column_name") == F.col("_sample_column"), "left"
    )
    return out.select(
        F.col("position").cast("int"),
        "column_name",
        "data_type",
        "nullable",
        F.col("row_count").cast("long"),
        "null_count",
        "min_value",
        "max_value",
        "avg_value",
        F.col("sample_values").cast("array<string>"),
    ).orderBy("position")
