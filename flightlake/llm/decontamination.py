"""Benchmark passages in training documents, found by spaced seeds that see past changed words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.llm.columns import unused
from flightlake.llm.urls import bloom_filter, possibly_listed
from flightlake.session import stored

# Which of the next words a seed looks at; the others may have been changed.
MASKS = ("11111", "111011", "110111")
# Lighter masks, and the numbers of words to agree on for which the others miss some placements of changed
# words, or all. Items of fewer than five words must agree as a whole.
SHORT_MASKS = {"1": (1,), "11": (2,), "111": (3,), "1111": (4, 5, 6, 10, 11), "10111": (5,), "11011": (5,), "11101": (5,)}
# Letters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
SPAN = max(map(len, MASKS))
FILTER_BLOCKS = 1 << 16


def _words(text: Column) -> Column:
    """Hashes of the lower-cased words; marks and white space between them don't count."""
    text = F.coalesce(text, F.lit(""))
    text = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, key: str, masks: dict[str, Column]) -> DataFrame:
    """``key``, word position ``at`` and ``seed`` for each mask at each position of ``words``, where its condition on ``key`` holds."""
    shifted = [F.slice("words", k + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{k}") for k in range(SPAN)]
    places = F.sequence(F.lit(0), F.greatest(F.size("words"), F.lit(1)) - 1).alias("at")
    runs = rows.select(key, F.inline(F.arrays_zip(places, *shifted)))
    looks = [([k for k, seen in enumerate(mask) if seen == "1"], holds) for mask, holds in masks.items()]
    seeds = F.array(*(
        F.when(holds & F.col(f"w{seen[-1]}").isNotNull(), F.xxhash64(F.lit(n), *(f"w{k}" for k in seen)))
        for n, (seen, holds) in enumerate(looks)
    ))
    return runs.select(key, "at", F.explode(seeds).alias("seed")).where(F.col("seed").isNotNull())


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    stretch: int = 13,
    similarity: float = 0.8,
) -> DataFrame:
    """Documents that hold a passage of a benchmark item, up to changed words.

    Seeds of five words with gaps, and of four for short items, meet in a join; each hit
    says how an item lies on a document. There, a leak is ``stretch`` words in a row (or the whole item, if it has
    fewer) of which ``similarity`` or more agree. So an item of one common word is found wherever
    that word stands; leave such items out of ``benchmark`` if that isn't meant.

    Returns one row for each document and item: the ids, ``matched_words`` (at the best
    place) and ``item_words``. Null ids are values like any other; null and empty texts never
    match; repeated rows give one result; other columns are not used.
    """
    items = stored(benchmark.select(F.col(item_col).alias("item"), _words(F.col(item_text_col)).alias("item_words")).distinct())
    lengths = {row[0] for row in items.select(F.least(F.size("item_words"), F.lit(stretch))).distinct().collect()}
    short = {mask: needed for mask, needed in SHORT_MASKS.items() if lengths.intersection(needed)}
    length = F.least(F.size("whole.item_words"), F.lit(stretch))
    item_masks = dict.fromkeys(MASKS, F.lit(True)) | {mask: length.isin(*needed) for mask, needed in short.items()}
    item_seeds = stored(
        _seeds(items.select(F.struct("item", "item_words").alias("whole"), F.col("item_words").alias("words")), "whole", item_masks)
        .select(F.col("whole.item").alias("item"), F.xxhash64("whole.item_words").alias("version"), "seed", F.col("at").alias("item_at"))
    )
    bloom = bloom_filter(item_seeds, "seed", FILTER_BLOCKS)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("body"))
    runs = _seeds(texts.select("doc", _words(F.col("body")).alias("words")), "doc", dict.fromkeys(item_masks, F.lit(True)))
    places = stored(
        possibly_listed(runs, "seed", bloom, FILTER_BLOCKS)
        .join(item_seeds, "seed")
        .select("doc", "item", "version", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    laid = places.join(
        items.select(F.col("item").alias("held"), F.xxhash64("item_words").alias("held_version"), "item_words"),
        F.col("item").eqNullSafe(F.col("held")) & (F.col("version") == F.col("held_version")),
    ).select(F.col("doc").alias("hit"), "item", "item_words", "shift")
    both = laid.join(texts, F.col("doc").eqNullSafe(F.col("hit")))

    def agreeing(words: Column) -> Column:
        """1 for each word of the item that stands at its place in the document, else 0."""
        return F.transform(
            "item_words",
            lambda word, i: F.when(
                (i + F.col("shift") >= 0) & F.coalesce(F.get(words, F.greatest(i + F.col("shift"), F.lit(0))) == word, F.lit(False)),
                1,
            ).otherwise(0),
        )

    # Exploding a single value computes the words once a row, not once for each word of the item.
    laid_out = both.select("doc", "item", "item_words", "shift", F.explode(F.array(_words(F.col("body")))).alias("words"))
    compared = laid_out.select("doc", "item", F.explode(F.array(agreeing(F.col("words")))).alias("agree"))
    length = F.least(F.size("agree"), F.lit(stretch))
    inside = F.transform(
        F.sequence(F.lit(1), F.size("agree") - length + 1),
        lambda start: F.aggregate(F.slice("agree", start, length), F.lit(0), lambda total, one: total + one),
    )
    matched = F.aggregate("agree", F.lit(0), lambda total, one: total + one)
    return (
        compared.where(F.array_max(inside) >= similarity * length)
        .groupBy("doc", "item")
        .agg(F.max(matched).alias("matched_words"), F.max(F.size("agree")).alias("item_words"))
        .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "matched_words", "item_words")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark passage.

    Null and empty texts stay, repeated rows stay or go together, and an empty benchmark takes nothing out.
    """
    key = unused(docs, "_leak")
    keyed = docs.withColumn(key, F.xxhash64(id_col, text_col))
    leaks = find_leaks(keyed, benchmark, key, text_col)
    return keyed.join(leaks.select(key).distinct(), key, "left_anti").select(*docs.columns)
