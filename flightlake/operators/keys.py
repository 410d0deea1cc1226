"""Deterministic surrogate keys for dimensions and the fact.

Ids are the 1-based position of a row in a total order of its columns, so they depend
only on the data, never on partitioning. A table proven small (a dimension) is numbered
by one ordered window. A larger one is numbered distributed: rows are range partitioned
and sorted, each row gets its in-partition position, and a table of one row per
partition supplies the running offsets, so no step funnels the table through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.session import materialize

# monotonically_increasing_id keeps the partition index above bit 33.
_PARTITION_SHIFT = 33
_POSITION_MASK = (1 << _PARTITION_SHIFT) - 1


def _order(columns, nulls_first: bool) -> list[Column]:
    out = []
    for c in columns:
        if isinstance(c, Column):
            out.append(c)
        else:
            out.append(F.col(c).asc_nulls_first() if nulls_first else F.col(c).asc_nulls_last())
    return out


def dense_ids(
    df: DataFrame,
    order_by: list[str | Column] | tuple[str | Column, ...],
    id_col: str = "id",
    start: int = 1,
    nulls_first: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ascending order of ``order_by`` (UTF-8 byte order).

    Names sort ascending with NULLs last (first with ``nulls_first``); a ``Column`` item
    carries its own sort direction. Without any, rows are numbered in no particular order.

    Rows equal in every ``order_by`` column are interchangeable, so include enough columns
    to make the order total where that matters. The range-partitioned rows are written once to the shared folder, so the per-partition
    counts and the numbered rows come from the same partitioning even if an executor is
    lost and work is redone.
    """
    spark = df.sparkSession
    order = _order(order_by, nulls_first)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(n, *order).sortWithinPartitions(*order) if order else df
    tagged = materialize(placed.withColumn("_pos", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(F.col("_pos"), _PARTITION_SHIFT)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, not by the data.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_part", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(
        id_col, (F.col("_offset") + F.col("_pos").bitwiseAND(F.lit(_POSITION_MASK)) + F.lit(start)).cast("long")
    ).drop("_pos", "_part", "_offset")


def assign_dimension_ids(dim: DataFrame, code: str, name: str, id_col: str) -> DataFrame:
    """Ids 1..n over the members of a dimension ordered by code, then name, NULL last.

    The keyed dimension is stored once in the shared folder: it is joined and checked
    several times, and each use then reads a few rows instead of recomputing its source.
    """
    return materialize(dense_ids(dim, [code, name], id_col).select(id_col, code, name), f"dimension-{code}")


def extend_dimension(
    stored: DataFrame,
    members: DataFrame,
    code: str,
    name: str,
    id_col: str,
    match_on: tuple[str, ...] | None = None,
    order_by: list[str | Column] | None = None,
) -> DataFrame:
    """Stored members unchanged, plus members whose ``match_on`` columns match no stored row.

    New members are numbered from max(stored id) + 1 in ascending order of code, then
    name (or ``order_by``). Matching is null-safe. Stored rows are never renamed, renumbered or removed.
    """
    keys = list(match_on or (code,))
    known = stored.select(*[F.col(k).alias(f"_known_{k}") for k in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_known_{k}"))
        cond = c if cond is None else cond & c
    new = members.join(known, cond, "left_anti")
    top = stored.agg(F.max(id_col)).first()[0] or 0
    added = dense_ids(new.select(code, name), order_by or [code, name], id_col, start=int(top) + 1)
    added = added.select(id_col, code, name)
    return stored.select(id_col, code, name).unionByName(added)
