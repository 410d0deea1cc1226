"""Shards of nearly equal bytes: sampled splitters cut the key range, record by record at the edges."""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.llm.columns import unused
from flightlake.session import stored

LOW, DRAWN = 0xFFFFFFFF, 0xFFFF


def order_key(doc_id: Column, text: Column) -> Column:
    """Equal texts lie side by side (upper half), and a large group of them can still be cut (lower half).

    The last 16 bits are drawn anew for every row, so that copies of one row can be cut too.
    """
    own = F.xxhash64(doc_id, text).bitwiseAND(F.lit(LOW & ~DRAWN))
    drawn = F.floor(F.rand(42) * (DRAWN + 1)).cast("long")
    return F.xxhash64(text).bitwiseAND(F.lit(~LOW)).bitwiseOR(own).bitwiseOR(drawn)


def range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted ``splitters`` are at most ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    held = F.split(F.lit(",".join(map(str, splitters))), ",").cast("array<bigint>")
    steps = [1 << b for b in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda at, step: F.when(
            (at + step <= len(splitters)) & (F.get(held, F.least(at + step, F.lit(len(splitters))) - 1) <= key), at + step
        ).otherwise(at),
    )


def _looked_up(values: list[int], at: Column) -> Column:
    return F.get(F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>"), at)


def assign_shards(
    docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text", ranges: int = 1024, seed: int = 42
) -> tuple[DataFrame, list[int]]:
    """Give every row a shard so that the shards' bytes differ by about one document at most.

    A row's size is the UTF-8 bytes of its text (null: none) plus 1. Keys are sampled with a
    chance in proportion to size, and their quantiles cut the key space into ``ranges`` ranges
    of like size; ranges of over twice the mean are cut again at every sampled key. Each range
    is then small enough to be laid out by one task, and its place among all bytes says which
    shard each of its records belongs to. Only the sample (16 keys a range) and the sizes of
    the ranges come to the driver, whatever the number of rows.

    Returns the rows (id, ``size``, ``text_crc32``, ``key``, ``shard``, and ``slot``, gapless
    from 0 in each shard), and the first key of each shard but shard 0. Equal texts are
    neighbours, so a group of them is cut only where a shard ends. Repeated rows each get a
    slot; an empty table gives no rows; other columns are not used.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            order_key(F.col(id_col), text).alias("key"),
        )
    )
    total = rows.agg(F.sum("size")).first()[0] or 1
    chance = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) / F.lit(float(1 << 53))
    drawn = sorted(r[0] for r in rows.where(chance < F.col("size") * (16.0 * ranges / total)).select("key").collect())
    splitters = sorted(set(drawn[16::16]))

    def measured() -> list[tuple[int, int]]:
        found = rows.groupBy(range_of(F.col("key"), splitters).alias("r")).agg(F.sum("size"), F.count("*")).collect()
        by_range = {r[0]: (r[1], r[2]) for r in found}
        return [by_range.get(i, (0, 0)) for i in range(len(splitters) + 1)]

    sizes = measured()
    overfull = {i for i, (size, _) in enumerate(sizes) if size > 2 * total / len(sizes)}
    if overfull:
        splitters = sorted({*splitters, *(k for k in drawn if bisect_right(splitters, k) in overfull)})
        sizes = measured()
    first_byte, first_row = [0], [0]
    for size, count in sizes:
        first_byte.append(first_byte[-1] + size)
        first_row.append(first_row[-1] + count)

    laid_out = Window.partitionBy("r").orderBy("key", id_col, "size")
    before = laid_out.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = 2 * (F.sum("size").over(before) + _looked_up(first_byte, F.col("r"))) - F.col("size")
    placed = stored(
        rows.withColumn("r", range_of(F.col("key"), splitters))
        .withColumn("shard", F.least(F.expr(f"{shards - 1}L"), F.floor(middle * shards / (2 * total))).cast("int"))
        .withColumn("at", F.row_number().over(laid_out) - 1 + _looked_up(first_row, F.col("r")))
        .drop("r")
    )
    firsts = {r[0]: (r[1], r[2]) for r in placed.groupBy("shard").agg(F.min("at"), F.min("key")).collect()}
    starts = [firsts.get(s, (0, 0))[0] for s in range(shards)]
    slots = placed.withColumn("slot", F.col("at") - _looked_up(starts, F.col("shard"))).drop("at")
    return slots, [firsts[s][1] for s in sorted(firsts) if s]


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and the row's ``shard`` (which replaces a column of that name), without moving a text.

    Null and empty texts count one byte. Copies of one row fall on both sides of a cut in due proportion.
    """
    _, cuts = assign_shards(docs, shards, id_col, text_col)
    key = unused(docs, "_key")
    keyed = docs.withColumn(key, order_key(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))))
    return keyed.withColumn("shard", range_of(F.col(key), cuts)).drop(key)
