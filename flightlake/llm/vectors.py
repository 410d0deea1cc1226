"""Exact top-k inner products with one k-d tree for each shard of the vectors."""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.session import stored

LEAF = 256
EMPTY = np.iinfo(np.int64).min  # the score of a place that no row has taken


@dataclass(frozen=True)
class Tree:
    """The leaves of a k-d tree: their vectors side by side, and the tight box around each."""

    ids: np.ndarray
    vectors: np.ndarray
    ends: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF) -> Tree:
    """Split at the median of the widest side until ``leaf`` vectors or a single point are left."""
    order = np.argsort(ids, kind="stable")
    todo, leaves = [order], []
    while todo:
        rows = todo.pop()
        sides = np.ptp(vectors[rows], axis=0)
        if len(rows) <= leaf or not sides.max():
            leaves.append(np.sort(rows))
            continue
        along = np.argsort(vectors[rows, int(np.argmax(sides))], kind="stable")
        todo += [rows[along[: len(rows) // 2]], rows[along[len(rows) // 2 :]]]
    boxes = [(vectors[rows].min(axis=0), vectors[rows].max(axis=0)) for rows in leaves]
    rows = np.concatenate(leaves)
    low, high = (np.array(side) for side in zip(*boxes, strict=True))
    return Tree(ids[rows], vectors[rows], np.cumsum([len(x) for x in leaves]), low, high)


def search(tree: Tree, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best rows of a tree for each query: ids and scores, best first, ties to the smaller id.

    Each query visits the leaves from the highest bound down, and stops at the first bound below
    its k-th score so far. ``floor`` is the k-th score found elsewhere. Empty places have the score ``EMPTY``.
    """
    reach = np.abs(queries).max(initial=0) * np.abs(tree.vectors).max(initial=0) * queries.shape[1]
    kind = np.float64 if reach < 2**52 else np.int64
    asked, vectors = queries.astype(kind), tree.vectors.astype(kind)
    bounds = np.maximum(asked, 0) @ tree.high.astype(kind).T + np.minimum(asked, 0) @ tree.low.astype(kind).T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(ids), k), EMPTY)
    who = np.full((len(ids), k), -1, np.int64)
    active = np.arange(len(ids))
    for turn in range(order.shape[1]):
        leaf = order[active, turn]
        open_ = bounds[active, leaf] >= np.maximum(best[active, -1], floor[active])
        active, leaf = active[open_], leaf[open_]
        if not len(active):
            break
        for one in np.unique(leaf):
            here = active[leaf == one]
            rows = slice(tree.ends[one - 1] if one else 0, tree.ends[one])
            scores = (asked[here] @ vectors[rows].T).astype(np.int64)
            found = np.broadcast_to(tree.ids[rows], scores.shape)
            scores = np.where(found == ids[here, None], EMPTY, scores)
            scores, found = np.hstack([best[here], scores]), np.hstack([who[here], found])
            top = np.lexsort((found, -scores.astype(np.float64) if kind is np.float64 else ~scores), axis=1)[:, :k]
            best[here], who[here] = np.take_along_axis(scores, top, 1), np.take_along_axis(found, top, 1)
    return who, best


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """``id`` and ``vector`` of floor(scale * component), for rows whose components are all finite numbers."""
    component = F.col(vector_col).cast("array<double>")
    sound = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(sound & (F.size(vector_col) > 0) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.transform(component, lambda x: F.floor(x * scale)).alias("vector")
    )


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, shard: int = 20_000, block: int = 1024) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the highest inner product, itself left out.

    Both have ``id`` and ``vector`` (whole numbers). Vectors lie in shards of about ``shard`` rows,
    each with its own tree; queries go through them in blocks. The first shard's k-th score is
    passed on, so that the others leave out all boxes that can't beat it.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; fewer than ``k`` rows where there
    are fewer candidates; equal scores go to the smaller id. Only vectors of one length meet.
    Rows that share the query's id count as the query itself. Repeated queries give one answer.
    """
    dealt = stored(vectors.withColumn("length", F.size("vector")))
    shards = max(1, math.ceil(dealt.count() / shard))

    def plant(rows: pd.DataFrame) -> pd.DataFrame:
        tree = build_tree(rows.id.to_numpy(np.int64), np.stack(rows.vector.to_numpy()).astype(np.int64))
        return pd.DataFrame({"length": rows.length.iloc[:1], "shard": rows.shard.iloc[:1], "tree": [pickle.dumps(tree)]})

    trees = stored(
        dealt.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
        .groupBy("length", "shard")
        .applyInPandas(plant, "length int, shard long, tree binary")
    )
    asked = queries.dropDuplicates(["id"]).withColumn("length", F.size("vector"))
    blocks = max(1, math.ceil(asked.count() / block))
    asked = stored(asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("floor", F.lit(-(2**62))))

    def ask(_: tuple, tree: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if tree.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        ids = rows.id.to_numpy(np.int64)
        who, best = search(
            pickle.loads(tree.tree.iloc[0]), ids, np.stack(rows.vector.to_numpy()).astype(np.int64), rows.floor.to_numpy(), k
        )
        real = best != EMPTY
        return pd.DataFrame({"query_id": np.repeat(ids, real.sum(axis=1)), "vec_id": who[real], "score": best[real]})

    def through(some: DataFrame, rows: DataFrame) -> DataFrame:
        left = some.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
        present = some.select(F.col("length").alias("tree_length"), F.col("shard").alias("tree"))
        right = rows.join(present, F.col("length") == F.col("tree_length")).drop("tree_length")
        pairs = left.groupBy("length", "shard", "block").cogroup(right.groupBy("length", "tree", "block"))
        return pairs.applyInPandas(ask, "query_id long, vec_id long, score long")

    pilot = through(trees.where("shard = 0"), asked)
    kth = pilot.groupBy("query_id").agg(F.sort_array(F.collect_list("score"), asc=False).alias("s")).where(F.size("s") >= k)
    floors = kth.select(F.col("query_id").alias("id"), F.get("s", F.lit(k - 1)).alias("kth"))
    primed = stored(asked.join(floors, "id", "left").withColumn("floor", F.coalesce("kth", "floor")).drop("kth"))
    found = through(trees, primed)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
