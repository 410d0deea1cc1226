"""Passages that repeat anywhere in a corpus, found with suffix arrays and removed byte by byte.

Every string of the given length is filed under the smallest hash of the shorter strings in
it, so neighbours mostly share a key and form one passage. Only passages whose key occurs
more than once can repeat, and equal passages are kept once. What is left differs from its
like somewhere: suffix arrays, one for each shard, sort out which strings in it are equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.urls import bloom_filter, possibly_listed
from flightlake.session import stored

SEED = 64  # bytes in the shorter strings
BASE = 0x9E3779B97F4A7C15
PLACE = np.uint64((1 << 24) - 1)
PIECE = 1 << 23  # strings looked at in one go in very long texts
FILTER_BLOCKS = 1 << 17
HELD_POWERS = 1 << 18  # enough for most texts; 4 MB
PASSAGE = "row long, key long, digest long, start int, length int"


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the base, and of its inverse."""
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in (BASE, pow(BASE, -1, 1 << 64)))


_held_powers = cache(_powers)


class RollingHash:
    """64-bit hashes of any stretches of ``data``, from one running sum."""

    def __init__(self, data: np.ndarray) -> None:
        size = len(data)
        powers, back = _held_powers(HELD_POWERS) if size < HELD_POWERS else _powers(size + 1)
        self.back = back[: size + 1]
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_byte_values()[data] * powers[:size], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.back[start]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))

    def windows(self, length: int) -> np.ndarray:
        size = len(self.sums) - length
        return self.of(slice(0, size), slice(length, None))


def passages(data: np.ndarray, length: int, seed: int = SEED) -> tuple[np.ndarray, ...]:
    """Key, hash, start and length of each passage: a run of strings with the same smallest inner string.

    The first of equally small ones counts. ``data`` has fewer than 2^24 bytes.
    """
    hashes = RollingHash(data)
    inner = hashes.windows(seed)
    least, seen, span = inner & ~PLACE | np.arange(len(inner), dtype=np.uint64), 1, length - seed + 1
    while seen < span:
        more = min(seen, span - seen)
        least, seen = np.minimum(least[: len(least) - more], least[more:]), seen + more
    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    end = np.concatenate([first[1:], [len(least)]]) + length - 1
    return inner[(least[first] & PLACE).astype(np.int64)], hashes.of(first, end), first, end - first


def _table(found: list[tuple], with_text: bool) -> pd.DataFrame:
    names = ["row", "key", "digest", "start", "length"]
    table = pd.DataFrame({name: np.concatenate([f[i] for f in found]) for i, name in enumerate(names)})
    return table.assign(passage=[p for f in found for p in f[5]]) if with_text else table


def _passages_of(docs: DataFrame, length: int, with_text: bool) -> DataFrame:
    """All passages of ``docs`` (``row``, ``text``)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple] = []
        for batch in batches:
            for row, text in zip(batch.row, batch.text, strict=True):
                for offset in range(0, len(text) - length + 1, PIECE):
                    piece = np.frombuffer(text, np.uint8)[offset : offset + PIECE + length - 1]
                    keys, digests, first, size = passages(piece, length)
                    first = first + offset
                    held = [text[a : a + n] for a, n in zip(first, size, strict=True)] if with_text else []
                    found.append((np.full(len(keys), row), keys.view(np.int64), digests.view(np.int64), first, size, held))
                if len(found) >= 256 or (found and len(found[-1][1]) > 5000):
                    yield _table(found, with_text)
                    found = []
        if found:
            yield _table(found, with_text)

    return docs.mapInPandas(cut, PASSAGE + ", passage binary" * with_text)


def _eights(data: np.ndarray, more: int) -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(more + 8, np.uint8)])
    return np.ndarray(len(data) + more, ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their suffixes, as far as the first ``depth`` bytes tell (Larsson and Sadakane).

    Groups of equal beginnings are refined by the rank of what follows, which doubles the
    length compared each time; suffixes that stand alone are not touched again.
    """
    size = len(data)
    first = _eights(data, 0)
    order = np.argsort(first, kind="stable")
    new = np.concatenate([[True], first[order[1:]] != first[order[:-1]]])
    start = np.maximum.accumulate(np.where(new, np.arange(size), 0))
    rank = np.empty(size, np.int64)
    rank[order] = start
    known = 8
    open_ = np.arange(size)
    while known < depth:
        alone = (start[open_] == open_) & np.concatenate([start[open_][1:] != start[open_][:-1], [True]])
        open_ = open_[~alone]
        if not len(open_):
            break
        suffixes = order[open_]
        after = np.where(suffixes + known < size, rank[np.minimum(suffixes + known, size - 1)] + 1, 0)
        both = start[open_] * (size + 1) + after
        by = np.argsort(both, kind="stable")
        both, order[open_] = both[by], suffixes[by]
        new = np.concatenate([[True], both[1:] != both[:-1]])
        start[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(open_)), 0))]
        rank[order[open_]] = start[open_]
        known *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each place in ``order``, how many bytes its suffix shares with the one before (Kasai and others).

    If a suffix and the one before it share their first byte, and their next suffixes are
    neighbours too, it shares one byte more than the next. So bytes are compared only at the
    end of each such run, and there up to ``depth``.
    """
    size = len(data)
    before = np.empty(size, np.int64)
    before[order[1:]], before[order[0]] = order[:-1], -2
    linked = np.concatenate([(before[1:] == before[:-1] + 1) & (data[:-1] == data[before[:-1]]), [False]])
    last = np.flatnonzero(~linked)
    words, shared = _eights(data, depth + 8), np.zeros(len(last), np.int64)
    active = np.flatnonzero(before[last] >= 0)
    for at in range(0, depth, 8):
        odd = words[last[active] + at] ^ words[before[last[active]] + at]
        shared[active] += 8 * (odd == 0)
        ended = active[odd != 0]
        shared[ended] += sum((odd[odd != 0] < np.uint64(1 << (8 * k))).astype(np.int64) for k in range(1, 8))
        active = active[odd == 0]
        if not len(active):
            break
    run = np.concatenate([[0], np.cumsum(~linked)[:-1]])
    return (shared[run] + last[run] - np.arange(size))[order]


def _starts(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For passages laid end to end: where their strings start, and the passage of each."""
    of = np.repeat(np.arange(len(sizes)), sizes - length + 1)
    first = np.cumsum(sizes) - sizes
    inner = np.arange(len(of)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
    return first[of] + inner, of


def distinct_strings(texts: list[bytes], often: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the different strings of ``length`` bytes in a shard, and whether each repeats there.

    ``often`` marks passages that occur more than once.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    order = suffix_array(data, length)
    group = np.cumsum(common_prefixes(data, order, length) < length)
    of_place = np.empty(len(data), np.int64)
    of_place[order] = group
    starts, passage = _starts(np.array([len(t) for t in texts]), length)
    count = np.bincount(of_place[starts], 1 + often[passage])
    held, first = np.unique(of_place[starts], return_index=True)
    hashes = RollingHash(data).of(starts[first], starts[first] + length)
    by = np.argsort(hashes)
    return hashes[by], count[held][by] > 1


def _repeated_parts(compared: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """``key``, ``digest``, ``start`` and ``end`` of the parts of each passage that repeat in any passage.

    Each shard sorts its own strings. Their hashes are cut at common borders, and the runs of
    all shards between two borders are merged by binary search; each shard then gets back
    those of its strings that occur twice in all.
    """
    volume = compared.agg(F.sum("length")).first()[0] or 0
    shards = max(1, math.ceil(volume / shard_bytes))
    dealt = stored(compared.withColumn("shard", F.pmod(F.xxhash64("digest", "key"), F.lit(shards))))
    width = (1 << 64) // shards + 1

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, twice = distinct_strings(list(rows.passage), rows.often.to_numpy(np.int64), length)
        borders = np.array([k * width for k in range(1, shards)], np.uint64)
        cuts = [0, *np.searchsorted(hashes, borders), len(hashes)]
        return pd.DataFrame(
            [(rows.shard.iloc[0], k, hashes[a:b].tobytes(), twice[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b],
            columns=["shard", "part", "hashes", "twice"],
        )

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        lists = [np.frombuffer(h, np.uint64) for h in runs.hashes]
        known = np.unique(np.concatenate(lists))
        count = np.zeros(len(known), np.int64)
        places = [np.searchsorted(known, one) for one in lists]
        for at, twice in zip(places, runs.twice, strict=True):
            count[at] += 1 + np.frombuffer(twice, bool)
        return pd.DataFrame(
            {"shard": runs.shard, "repeated": [one[count[at] > 1].tobytes() for one, at in zip(lists, places, strict=True)]}
        )

    def mark(_: tuple, rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        repeated = np.sort(np.frombuffer(b"".join(found.repeated), np.uint64))
        if rows.empty or not len(repeated):
            return pd.DataFrame({"key": [], "digest": [], "from": [], "to": []}, dtype=np.int64)
        data = np.frombuffer(b"".join(rows.passage), np.uint8)
        starts, passage = _starts(rows.length.to_numpy(np.int64), length)
        hashes = RollingHash(data).of(starts, starts + length)
        hit = repeated[np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)] == hashes
        change = np.concatenate([[True], (hit[1:] != hit[:-1]) | (passage[1:] != passage[:-1]), [True]])
        edges = np.flatnonzero(change)
        begin, end = edges[:-1][hit[edges[:-1]]], edges[1:][hit[edges[:-1]]]
        origin = (np.cumsum(rows.length) - rows.length).to_numpy()[passage[begin]]
        return pd.DataFrame({
            "key": rows.key.to_numpy()[passage[begin]], "digest": rows.digest.to_numpy()[passage[begin]],
            "from": starts[begin] - origin, "to": starts[end - 1] + length - origin,
        })

    runs = dealt.groupBy("shard").applyInPandas(sort, "shard long, part long, hashes binary, twice binary")
    merged = runs.groupBy("part").applyInPandas(merge, "shard long, repeated binary")
    back = merged.select(F.col("shard").alias("home"), "repeated")
    return dealt.groupBy("shard").cogroup(back.groupBy("home")).applyInPandas(mark, "key long, digest long, from long, to long")


def repeated_spans(docs: DataFrame, length: int = 200, shard_bytes: int = 2 << 20) -> DataFrame:
    """For ``docs`` (``row``, a number for each different row, and ``text`` as bytes): ``row`` and its repeated ``spans``."""
    keys = stored(
        _passages_of(docs, length, False)
        .groupBy("key")
        .agg(F.count("*").alias("times"), (F.min("digest") != F.max("digest")).alias("mixed"))
        .where("times > 1")
        .select("key", "mixed")
    )
    by_key = bloom_filter(keys, "key", FILTER_BLOCKS)
    shared = stored(possibly_listed(_passages_of(docs, length, False), "key", by_key, FILTER_BLOCKS).join(keys, "key"))
    kinds = stored(
        shared.groupBy("key", "digest", "mixed").agg(F.count("*").alias("times"), F.min(F.struct("row", "start")).alias("holder"))
    )
    whole = kinds.where("times > 1").select("key", "digest", F.lit(0).alias("from"), F.lit(None).cast("int").alias("to"))

    # One copy of each passage that has unlike ones under its key, with its text.
    place = F.xxhash64("row", "start").alias("place")
    holders = kinds.where("mixed").select(
        F.xxhash64("holder.row", "holder.start").alias("place"), F.col("digest").alias("kind"), (F.col("times") > 1).cast("int").alias("often")
    )
    by_place = bloom_filter(holders, "place", FILTER_BLOCKS)
    texts = possibly_listed(_passages_of(docs, length, True).withColumn("place", place), "place", by_place, FILTER_BLOCKS)
    compared = (
        texts.join(holders, "place").where("digest = kind").select("key", "digest", "length", "passage", "often").dropDuplicates(["key", "digest"])
    )
    partly = _repeated_parts(compared, length, shard_bytes)
    parts = whole.union(partly.select("key", "digest", F.col("from").cast("int"), F.col("to").cast("int")))
    return (
        shared.join(parts, ["key", "digest"])
        .groupBy("row")
        .agg(F.collect_set(F.struct((F.col("start") + F.col("from")).alias("a"), (F.col("start") + F.coalesce("to", "length")).alias("b"))).alias("spans"))
    )


def merge_spans(spans: list | None) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted((s["a"], s["b"]) for s in (spans if spans is not None else ())):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts elsewhere.

    Texts are read as UTF-8 bytes; a match never crosses documents and may lie in the same
    one. All copies go, the first too; what repeats is judged on the texts as they come.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``, ``removed`` (start and end
    of each removed run), and ``kept`` (the remaining bytes, which may cut a character).
    Null and empty texts have no bytes; repeated rows remove each other; other columns are not used.
    Equality of long strings rests on 64-bit hashes across shards.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col), F.xxhash64(id_col, text_col).alias("row"), text.alias("text"))
    spans = repeated_spans(rows.select("row", "text"), length).withColumnRenamed("row", "at")

    @F.pandas_udf("removed array<struct<start: int, end: int>>, kept binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for data, some in zip(texts, found, strict=True):
            gone = merge_spans(some)
            edges = [0, *(x for pair in gone for x in pair), len(data)]
            out.append((gone, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
        return pd.DataFrame(out, columns=["removed", "kept"])

    cut_ = rows.join(spans, F.col("row") == F.col("at"), "left").withColumn("cut", cut("text", "spans"))
    size = F.octet_length("text").cast("long")
    return cut_.select(
        id_col, size.alias("n_bytes"), (size - F.octet_length("cut.kept")).alias("n_removed"), F.col("cut.removed").alias("removed"),
        F.col("cut.kept").alias("kept"),
    )
