"""Near-duplicate documents by SimHash, with Golay codewords as join keys that forgive flipped bits."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.columns import unused
from flightlake.session import stored

GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, of the binary Golay code (23, 12, 7)
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width of each piece of a fingerprint
MOST_BITS = 3  # three pieces leave two with one flipped bit at most only up to this distance


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), seed) for run in runs], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(name, of(F.col(text_col).cast("string")))


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and for each syndrome the one error of up to three bits that causes it."""
    upper = np.arange(1 << 12, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        upper = np.where(upper >> bit & 1, upper ^ (GENERATOR << (bit - 11)), upper)
    single = 1 << np.arange(23, dtype=np.int64)
    errors = np.unique(np.concatenate([[0], *((a | b | single) for a in single for b in single)]))
    causes = np.zeros(1 << 11, np.int64)
    causes[upper[errors >> 11] ^ (errors & 0x7FF)] = errors
    return upper, causes


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The number of the codeword within three bits of each 23-bit word; there is exactly one."""
    upper, causes = _golay()
    return (words ^ causes[upper[words >> 11] ^ (words & 0x7FF)]) >> 11


def index_keys(prints: np.ndarray) -> np.ndarray:
    """A key for each two pieces: the numbers of their codewords."""
    own = [codeword_index((prints >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1)) for at, width in SEGMENTS]
    return np.stack([(pair << 24) | (own[a] << 12) | own[b] for pair, (a, b) in enumerate(((0, 1), (0, 2), (1, 2)))], axis=1)


def probe_keys(prints: np.ndarray) -> list[np.ndarray]:
    """All keys that a fingerprint within three bits can have where two pieces differ by one bit at most."""
    near = []
    for at, width in SEGMENTS:
        piece = (prints >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1)
        flips = np.concatenate([[0], 1 << np.arange(width, dtype=np.int64)])
        near.append([np.unique(row) for row in codeword_index(piece[:, None] ^ flips)])
    pairs = ((0, 1), (0, 2), (1, 2))
    return [
        np.concatenate([((n << 24) | (near[a][i][:, None] << 12) | near[b][i]).ravel() for n, (a, b) in enumerate(pairs)])
        for i in range(len(prints))
    ]


def near_pairs(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``most_bits`` (3 or fewer) bits.

    At most three flipped bits in three pieces leave two pieces with one flipped bit at most.
    A piece decodes to the one Golay codeword within three bits; decoding it again with each
    bit flipped gives the one to six codewords that its near neighbour decodes to. So one side
    has 3 keys of two codewords each, the other about 80, and equal keys meet in a join.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be from 0 to {MOST_BITS}")

    @F.pandas_udf("array<long>")
    def indexed(column: pd.Series) -> pd.Series:
        return pd.Series(list(index_keys(column.to_numpy(np.int64).view(np.uint64))))

    @F.pandas_udf("array<long>")
    def probed(column: pd.Series) -> pd.Series:
        return pd.Series(probe_keys(column.to_numpy(np.int64).view(np.uint64)))

    left = prints.select(F.col("fingerprint").alias("a"), F.explode(probed("fingerprint")).alias("key"))
    right = prints.select(F.col("fingerprint").alias("b"), F.explode(indexed("fingerprint")).alias("key"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits
    return left.join(right, "key").where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) for every node of the links ``a``, ``b``.

    Each round takes the smallest root among neighbours, then the root's own root, so long
    chains shorten by halves. A node's links are reduced to one minimum before they move.
    """
    links = stored(pairs.union(pairs.select("b", "a")))
    roots = stored(links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        seen = links.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("seen"))
        hooked = roots.join(seen, F.col("node") == F.col("a")).select("node", "root", F.least("root", "seen").alias("next"))
        above = hooked.select(F.col("node").alias("up"), F.col("next").alias("top"))
        moved = stored(
            hooked.join(above, F.col("next") == F.col("up"), "left").select(
                "node", F.least("next", F.coalesce("top", "next")).alias("root"), F.col("root").alias("was")
            )
        )
        roots = moved.select("node", "root")
        if moved.where("root != was").isEmpty():
            return roots


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """For every row its ``fingerprint`` and ``component_id``, the smallest id in its group of near duplicates.

    Documents are linked if their fingerprints differ in at most ``most_bits`` bits; groups are
    the connected components. Documents with one fingerprint count once in all that follows,
    so a group of copies costs as much as one document. Null and empty texts have fingerprint 0
    and are linked like any other. Repeated rows stay; other columns are not used.
    """
    prints = stored(with_fingerprints(docs.select(id_col, text_col), shingle, text_col).select(id_col, "fingerprint"))
    groups = group_ids(prints, most_bits, id_col)
    return prints.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")


def group_ids(prints: DataFrame, most_bits: int, id_col: str) -> DataFrame:
    """Each distinct fingerprint with its component's smallest fingerprint (``root``) and smallest id."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("least")))
    roots = components(near_pairs(distinct.select("fingerprint"), most_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rooted.join(smallest, "root").select("fingerprint", "root", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Of rows that share this id too, one stays. Rows without an id stay only if no row of their group has one.
    """
    own, first_print, first_id = unused(docs, "_print"), unused(docs, "_first"), unused(docs, "_id")
    marked = with_fingerprints(docs, shingle, text_col, own)
    prints = stored(marked.select(F.col(id_col).alias("_doc"), F.col(own).alias("fingerprint")))
    first = (
        prints.join(group_ids(prints, most_bits, "_doc"), "fingerprint")
        .where(F.col("_doc").eqNullSafe(F.col("component_id")))
        .groupBy("root")
        .agg(F.min("fingerprint").alias(first_print), F.min("component_id").alias(first_id))
        .select(first_print, first_id)
    )
    chosen = marked.join(first, (F.col(own) == F.col(first_print)) & F.col(id_col).eqNullSafe(F.col(first_id)))
    return chosen.dropDuplicates([first_print]).select(*docs.columns)
