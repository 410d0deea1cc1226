"""Phrases whose words keep together: pairs of frequency-ranked numbers counted in tiles, level by level.

Words get numbers by falling frequency. A pair of numbers is an address in a square that is cut
into tiles. Busy tiles are counted in dense arrays, all others as sorted addresses. Frequent pairs
are numbered anew by frequency and paired with the word that follows, up to the longest phrase.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.operators.keys import dense_ids
from flightlake.session import stored

# A-Z to a-z, and all marks and line ends that part two pieces to one byte that UTF-8 never holds.
BREAK = b"\xff"
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10)
NO_LANGUAGE = "und"

TILE = 512  # numbers along each side of a tile
DENSE = TILE * TILE // 16  # pairs in a chunk that make a tile worth a dense count
MOST_DENSE = 32  # tiles that a task counts densely, of 2 MB each
CHUNK = 1 << 20  # positions looked at at once
HELD = 1 << 18  # distinct words that a task holds before it passes them on
SLICE = 1 << 20  # bytes of a text that are split at once
BAND = 1 << 20  # numbers that go to all tasks at once
UNKNOWN = -1


def tokens(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text, with ``BREAK`` between pieces and after the last, slice by slice."""
    marked, at = (text or b"").translate(LETTERS).replace(BREAK, b" \xff ") + b" \xff", 0
    while at < len(marked):
        end = marked.find(b" ", at + SLICE)
        end = len(marked) if end < 0 else end
        yield marked[at:end].split()
        at = end


def _language(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(NO_LANGUAGE)).alias("lang")


def count_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``word`` and how often it occurs, for ``texts`` with ``lang`` and ``text`` (bytes)."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, Counter] = {}

        def passed_on() -> Iterator[pd.DataFrame]:
            for lang, words in held.items():
                words.pop(BREAK, None)
                yield pd.DataFrame({"lang": lang, "word": list(words), "times": list(words.values())})
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.lang, batch.text, strict=True):
                for words in tokens(text):
                    held.setdefault(lang, Counter()).update(words)
                    if sum(map(len, held.values())) > HELD:
                        yield from passed_on()
        yield from passed_on()

    found = texts.mapInPandas(counted, "lang string, word binary, times long")
    return found.groupBy("lang", "word").agg(F.sum("times").alias("times"))


def _bands(numbered: DataFrame, columns: list[str]) -> Iterator[tuple[bool, list]]:
    """The rows of a table with a dense ``number``, ``BAND`` at a time, and whether more follow."""
    total = numbered.count()
    for start in range(0, total, BAND):
        yield start + BAND < total, numbered.where(F.col("number").between(start, start + BAND - 1)).select("number", *columns).collect()


def number_words(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Each text as ``words``, the numbers of its frequent words; ``UNKNOWN`` for others and between pieces.

    ``words`` has ``lang``, ``word`` and ``number``. Its rows go to the tasks in bands of fixed
    size; a text keeps the words that no band has held so far.
    """
    rows = texts.select("lang", "text", F.lit(None).cast("array<int>").alias("words"))
    for more, band in _bands(words, ["lang", "word"]):
        by_lang: dict[str, dict[bytes, int]] = {}
        for number, lang, word in band:
            by_lang.setdefault(lang, {})[bytes(word)] = number
        sent = texts.sparkSession.sparkContext.broadcast(by_lang)

        def looked_up(batches: Iterator[pd.DataFrame], sent=sent, more=more) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = []
                for lang, text, before in zip(batch.lang, batch.text, batch.words, strict=True):
                    known = sent.value.get(lang, {})
                    parts = [np.fromiter(map(known.get, s, repeat(UNKNOWN)), np.int32, len(s)) for s in tokens(text)]
                    found.append(np.concatenate(parts) if before is None else np.maximum(np.concatenate(parts), before))
                yield pd.DataFrame({"lang": batch.lang, "text": batch.text if more else None, "words": found})

        rows = rows.mapInPandas(looked_up, "lang string, text binary, words array<int>")
        if more:
            rows = stored(rows)
    return rows.select("words")


def count_tiles(left: np.ndarray, right: np.ndarray, dense: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Add pairs of busy tiles to their ``dense`` counts; the others' addresses (left number in the upper half), sorted and counted."""
    tile = left // TILE << 32 | right // TILE
    tiles, sizes = np.unique(tile, return_counts=True)
    for one in tiles[sizes >= DENSE].tolist():
        if one not in dense and len(dense) < MOST_DENSE:
            dense[one] = np.zeros(TILE * TILE, np.int64)
    sparse = np.ones(len(tile), bool)
    for one in dense.keys() & set(tiles.tolist()):
        inside = tile == one
        sparse &= ~inside
        dense[one] += np.bincount(left[inside] % TILE * TILE + right[inside] % TILE, minlength=TILE * TILE)
    return np.unique(left[sparse] << 32 | right[sparse], return_counts=True)


def dense_addresses(tile: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The addresses that occur in a densely counted tile, and how often each does."""
    held = np.flatnonzero(counts)
    left, right = (tile >> 32) * TILE + held // TILE, (tile & 0xFFFFFFFF) * TILE + held % TILE
    return left << 32 | right, counts[held]


def _chunks(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Position by position, in chunks: the phrase that starts there, the one that starts next, and the word ``length`` places on."""
    heads, words = (batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in (0, 1))
    beyond = np.full(length, UNKNOWN, np.int32)
    for at in range(0, len(heads), CHUNK):
        end = min(at + CHUNK, len(heads))
        following = np.concatenate([heads[at + 1 : end + 1], beyond])[: end - at]
        ahead = np.concatenate([words[at + length : end + length], beyond])[: end - at]
        yield heads[at:end].astype(np.int64), following, ahead.astype(np.int64)


def count_pairs(phrases: DataFrame, length: int) -> DataFrame:
    """``address`` and ``times`` of each frequent phrase (``heads``) with the word ``length`` places after its start.

    Only pairs whose second part, without the first word, is frequent too can be so themselves.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense: dict[int, np.ndarray] = {}

        def rows(addresses: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(addresses), pa.array(times)], names=["address", "times"])

        for batch in batches:
            for heads, following, ahead in _chunks(batch, length):
                sound = (heads >= 0) & (following >= 0) & (ahead >= 0)
                yield rows(*count_tiles(heads[sound], ahead[sound], dense))
        for tile, counts in dense.items():
            yield rows(*dense_addresses(tile, counts))

    found = phrases.select("heads", "words").mapInArrow(counted, "address long, times long")
    return found.groupBy("address").agg(F.sum("times").alias("times"))


def renumber(phrases: DataFrame, frequent: DataFrame, length: int) -> DataFrame:
    """``heads`` replaced by the numbers of the phrases one word longer, in bands like the words.

    Only places that such a phrase covers, or that follow it, are kept; those of a batch come as one row.
    """
    rows = phrases.select("heads", "words", F.lit(None).cast("array<int>").alias("longer"))
    for more, band in _bands(frequent, ["address"]):
        table = np.array(sorted((address, number) for number, address in band), np.int64).reshape(-1, 2)
        sent = phrases.sparkSession.sparkContext.broadcast((table[:, 0].copy(), table[:, 1].astype(np.int32)))

        def looked_up(batches: Iterator[pa.RecordBatch], sent=sent, more=more) -> Iterator[pa.RecordBatch]:
            addresses, numbers = sent.value
            for batch in batches:
                found = [np.zeros(0, np.int32)]
                for heads, _, ahead in _chunks(batch, length):
                    asked = np.where((heads >= 0) & (ahead >= 0), heads << 32 | ahead, UNKNOWN)
                    at = np.minimum(np.searchsorted(addresses, asked), len(addresses) - 1)
                    found.append(np.where(addresses[at] == asked, numbers[at], np.int32(UNKNOWN)))
                longer, before = np.concatenate(found), batch.column(2).flatten().to_numpy(zero_copy_only=False)
                if len(before):
                    longer = np.maximum(longer, before)
                columns = [*(batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in (0, 1)), longer]
                ends = [0, *np.cumsum(batch.column(0).value_lengths().to_numpy(zero_copy_only=False))]
                if not more:
                    starts = np.flatnonzero(longer >= 0)
                    kept = np.zeros(len(longer) + length + 2, bool)
                    for place in range(length + 2):
                        kept[starts + place] = True
                    columns = [column[kept[: len(column)]] for column in columns]
                    ends = [0, len(columns[0])]
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(column, pa.int32())) for column in columns]
                yield pa.RecordBatch.from_arrays(lists, names=["heads", "words", "longer"])

        rows = rows.mapInArrow(looked_up, "heads array<int>, words array<int>, longer array<int>")
        if more:
            rows = stored(rows)
    return rows.select(F.col("longer").alias("heads"), "words")


def frequent_phrases(
    docs: DataFrame, at_least: int = 100, longest: int = 5, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``lang``, ``phrase``, ``length``, ``times`` and ``words_in_lang`` for phrases of 1 to ``longest`` words that occur ``at_least`` times."""
    texts = docs.select(_language(lang_col), F.col(text_col).cast("string").cast("binary").alias("text"))
    counted = stored(count_words(texts))
    sizes = counted.groupBy("lang").agg(F.sum("times").alias("words_in_lang"))
    frequent = counted.where(F.col("times") >= at_least)
    words = stored(dense_ids(frequent, [F.desc("times"), "lang", "word"], "number", start=0))
    level = words.select("number", "lang", F.col("word").cast("string").alias("phrase"), "times")
    names, levels = level.select(F.col("number").alias("last"), F.col("phrase").alias("word")), [level]
    phrases = stored(number_words(texts, words)).select(F.col("words").alias("heads"), "words")
    for length in range(1, longest):
        pairs = stored(count_pairs(phrases, length).where(F.col("times") >= at_least))
        if pairs.isEmpty():
            break
        numbered = stored(dense_ids(pairs, [F.desc("times"), "address"], "number", start=0))
        parts = numbered.select(
            F.col("number").alias("new"), F.col("times").alias("now"),
            F.shiftright("address", 32).alias("number"), F.col("address").bitwiseAND(F.lit(0xFFFFFFFF)).alias("last"),
        )
        level = stored(
            parts.join(levels[-1], "number").join(names, "last")
            .select(F.col("new").alias("number"), "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.col("now").alias("times"))
        )
        levels.append(level)
        if length + 1 < longest:
            phrases = stored(renumber(phrases, numbered, length))
    found = levels[0].withColumn("length", F.lit(1))
    for length, level in enumerate(levels[1:], 2):
        found = found.unionByName(level.withColumn("length", F.lit(length)))
    return found.drop("number").join(sizes, "lang")


def mine_collocations(
    docs: DataFrame,
    at_least: int = 100,
    longest: int = 5,
    best: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``best`` phrases of each language by how much more often they occur than their parts would by chance.

    Texts are split at ``.,;:!?`` and line ends into pieces, and these at blanks and tabs into
    words, A-Z lower-cased. Phrases have 2 to ``longest`` words within a piece and occur ``at_least``
    times (``a``). With ``l`` and ``r`` for the occurrences of its two parts and ``n`` for all words of
    the language, a cut scores ``1000 * a * n / (l * r)``, rounded down; a phrase has the score of its
    lowest cut, the first of equals. A phrase that never occurs outside one longer phrase is left out.

    Returns ``lang`` (``und`` for null), ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    Null and empty texts hold no words; repeated rows count as often as they stand; other columns
    are not used. Tasks get the frequent words and phrases in bands of fixed size. More
    than one band costs more passes over the corpus, so ``at_least`` should grow with it.
    """
    phrases = stored(frequent_phrases(docs, at_least, longest, text_col, lang_col))
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("times").alias("part_times"))
    whole = phrases.where("length > 1").withColumnsRenamed({"times": "a", "words_in_lang": "n"})
    cuts = whole.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).withColumns({
        "first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - length)"),
    })
    cuts = (
        cuts.join(parts.withColumnsRenamed({"part": "first", "part_times": "l"}), ["lang", "first"])
        .join(parts.withColumnsRenamed({"part": "rest", "part_times": "r"}), ["lang", "rest"])
    )
    # Whole-number division of decimals is exact.
    score = F.expr("(cast(1000 * a as decimal(19,0)) * cast(n as decimal(18,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(18,0)))")
    cuts = stored(cuts.withColumn("score", score))
    enclosed = (
        cuts.where("length > 2")
        .select("lang", F.explode(F.array(F.when(F.expr("cut = length - 1 and l = a"), F.col("first")), F.when(F.expr("cut = 1 and r = a"), F.col("rest")))).alias("phrase"))
        .where(F.col("phrase").isNotNull()).distinct()
    )
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("low"))
    order = Window.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("low.a"), "phrase")
    return (
        lowest.join(enclosed, ["lang", "phrase"], "left_anti")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= best)
        .select("lang", F.col("rank").cast("long"), "phrase", "low.a", "low.l", "low.r", "low.n", "low.score")
    )
