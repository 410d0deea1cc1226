"""Mixing sources to target weights: Sainte-Lague apportionment of equal blocks of words."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.session import stored

RESULTS = ("mix_size", "mix_source_size", "mix_target", "mix_taken")
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; a target stops at ``most`` times its size and the excess is shared again."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while free:
        weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight > most * sizes[i]}
        for i in full or free:
            targets[i] = most * sizes[i] if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def apportion(weights: np.ndarray, seats: int, caps: np.ndarray) -> np.ndarray:
    """Seats by the highest quotients weight / (2 k + 1), at most ``caps`` each; ties go to the first.

    The highest quotients are those above one common divisor, so a search for the divisor
    gives all seats but the last few, which are then given out or taken back one by one.
    """
    weights, caps = np.asarray(weights, float), np.where(np.asarray(weights) > 0, caps, 0)
    seats = int(min(seats, caps.sum()))
    if seats <= 0:
        return np.zeros(len(weights), np.int64)

    def given(quotient: float) -> np.ndarray:
        return np.minimum(np.floor(np.minimum((weights / quotient + 1) / 2, caps)), caps).astype(np.int64)

    low, high = 0.0, float(weights.max()) * 2  # too many seats, too few
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if given(middle).sum() >= seats else (low, middle)
    held = given(high)
    while held.sum() < seats:
        quotient = np.where(held < caps, weights / (2 * held + 1), -1.0)
        held[int(np.argmax(quotient))] += 1
    return held


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block: int = 32,
    shards: int = 256,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Take ``share`` times the corpus' words, spread over the sources by weight.

    Sources in order of code point, null last, get ``weights`` in turn. A target is at most
    ``most`` times its source's size; the rest goes to the other sources by weight. Blocks of
    ``block`` words (fewer in a corpus of under a thousand blocks) are given to the sources by highest
    quotient, then within each source to ``shards`` shards of its documents. In a shard the documents lie in an order drawn from
    ``seed``, and its quota of blocks is read off from the start, beginning anew after the last.

    Returns ``docs`` with ``mix_size`` (words in the text; null: 0), ``mix_source_size``,
    ``mix_target`` (its source's) and ``mix_taken`` (words that the mix takes of this row, repeats
    counted, at most ``most`` times its size, rounded up). Texts without words are never taken.
    Columns of these names are replaced. Repeated rows count as so many documents. One row for each
    source comes to the driver; a source that holds a third of all rows is spread over all its shards.
    """
    sized = docs.select(
        F.struct("*").alias("mix_row"), F.col(id_col).alias("mix_id"), word_count(F.col(text_col)).alias("mix_size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("mix_draw"), F.col(source_col).cast("string").alias("mix_source"),
    ).withColumn("mix_shard", F.pmod("mix_draw", F.lit(shards)))
    held = stored(sized.groupBy("mix_source", "mix_shard").agg(F.sum("mix_size").alias("words")))
    sources = sorted(
        ((r[0], r[1]) for r in held.groupBy("mix_source").agg(F.sum("words")).collect()), key=lambda r: (r[0] is None, r[0] or "")
    )
    sizes = [words for _, words in sources]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    block = max(1, min(block, int(sum(targets) / 1000)))
    quotas = apportion(
        np.array(targets), round(sum(targets) / block), np.array([math.ceil(most * s / block) for s in sizes])
    )
    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(name, size, float(target), int(quota)) for (name, size), target, quota in zip(sources, targets, quotas, strict=True)],
        "plan_source string, mix_source_size long, mix_target double, quota long",
    )

    def by_shard(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("plan_shard", ignore_index=True)
        caps = np.ceil(most * part.words.to_numpy() / block)
        full = part.mix_target.iloc[0] >= most * part.mix_source_size.iloc[0]
        part["quota"] = apportion(part.words.to_numpy(), int(caps.sum() if full else part.quota.iloc[0]), caps)
        return part

    shares = (
        held.join(plan, F.col("mix_source").eqNullSafe(F.col("plan_source")))
        .select("plan_source", F.col("mix_shard").alias("plan_shard"), "words", "mix_source_size", "mix_target", "quota")
        .groupBy("plan_source")
        .applyInPandas(
            by_shard, "plan_source string, plan_shard long, words long, mix_source_size long, mix_target double, quota long"
        )
    )
    shares = shares.withColumnsRenamed({"words": "mix_words", "quota": "mix_quota"})
    if len(sources) * shards <= 100_000:  # rows of 60 bytes
        shares = F.broadcast(shares)
    order = Window.partitionBy("mix_source", "mix_shard").orderBy("mix_draw", "mix_id", "mix_size")
    end = F.sum("mix_size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    read = F.least(F.col("mix_quota") * block, F.ceil(F.col("mix_words") * most))
    start = F.col("mix_end") - F.col("mix_size")
    taken = sum(
        F.greatest(F.lit(0), F.least(F.col("mix_size"), read - start - F.col("mix_words") * i)) for i in range(math.ceil(most))
    )
    return (
        sized.join(shares, F.col("mix_source").eqNullSafe(F.col("plan_source")) & (F.col("mix_shard") == F.col("plan_shard")))
        .withColumn("mix_end", end)
        .withColumn("mix_taken", taken.cast("long"))
        .select(*(F.col("mix_row")[name].alias(name) for name in docs.columns if name.lower() not in RESULTS), *RESULTS)
    )


def mixed_documents(
    docs: DataFrame, seed: int = 42, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options
) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken.

    A document taken in part stays whole with a chance equal to that part, so that the words
    of a source still add up to its target. Null and empty texts are never taken.
    """
    names = {name: f"document.`{column}`" for name, column in (("id_col", id_col), ("text_col", text_col), ("source_col", source_col))}
    mixed = mix_sources(docs.select(F.struct("*").alias("document")), seed=seed, **names, **options)
    chance = F.shiftrightunsigned(F.xxhash64(F.col(names["id_col"]), F.lit(seed), F.lit("part")), 11) / F.lit(float(1 << 53))
    copies = F.floor(F.col("mix_taken") / F.greatest("mix_size", F.lit(1)) + chance).cast("int")
    return mixed.select("document", F.explode(F.array_repeat(F.lit(1), copies))).select("document.*")
