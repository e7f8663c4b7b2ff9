"""Exact top-k search by inner product, with ball trees and branch and bound.

Vectors are spread over shards, each of which builds a ball tree. A query visits the tree's nodes in
the order of the largest inner product that a node's ball allows, and stops when none can reach
its current k-th score. Every query first searches one shard; the k-th score found there is shared
with all other shards, so most of them return little or nothing.
"""

from __future__ import annotations

from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF_VECTORS = 64
SHARD_VECTORS, MIN_SHARDS = 50_000, 32
BLOCK_QUERIES = 5_000


class BallTree(NamedTuple):
    """Node ``i`` holds ``order[first[i]:past[i]]``; its halves are ``left[i]`` and ``left[i] + 1``, 0 for a leaf."""

    order: np.ndarray
    first: list[int]
    past: list[int]
    left: list[int]
    centers: np.ndarray
    radii: np.ndarray


def build_tree(vectors: np.ndarray, leaf: int = LEAF_VECTORS) -> BallTree:
    """Halve each ball along the line between two of its far points until it is small."""
    order = np.arange(len(vectors))
    first, past, left, centers, radii = [0], [len(vectors)], [], [], []
    node = 0
    while node < len(first):
        members = vectors[order[first[node]: past[node]]]
        center = members.mean(axis=0)
        distance = ((members - center) ** 2).sum(axis=1)
        centers.append(center)
        radii.append(distance.max() ** 0.5)
        if len(members) > leaf and distance.max() > 0:
            far = members[distance.argmax()]
            opposite = members[((members - far) ** 2).sum(axis=1).argmax()]
            middle = first[node] + len(members) // 2
            order[first[node]: past[node]] = order[first[node]: past[node]][np.argsort(members @ (far - opposite), kind="stable")]
            left.append(len(first))
            first += first[node], middle
            past += middle, past[node]
        else:
            left.append(0)
        node += 1
    return BallTree(order, first, past, left, np.array(centers), np.array(radii))


def search(tree: BallTree, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int,
           least: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors that score ``least`` or more, without the one named ``own``.

    Vectors hold whole numbers, so scores are exact; a bound is raised a little against rounding.
    """
    bounds = tree.centers @ query + tree.radii * (query @ query) ** 0.5
    bounds += 1e-9 * np.abs(bounds) + 1e-3
    found, scores = np.zeros(0, np.int64), np.zeros(0)
    open_nodes = [(-bounds[0], 0)]
    while open_nodes and -open_nodes[0][0] >= least:
        node = heappop(open_nodes)[1]
        if tree.left[node]:
            for half in (tree.left[node], tree.left[node] + 1):
                if bounds[half] >= least:
                    heappush(open_nodes, (-bounds[half], half))
            continue
        members = tree.order[tree.first[node]: tree.past[node]]
        products = vectors[members] @ query
        good = (products >= least) & (ids[members] != own)
        found, scores = np.append(found, ids[members[good]]), np.append(scores, products[good])
        if len(found) >= k:
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
            least = max(least, scores[-1])
    return found, scores


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query, ties to the smaller id.

    Both tables have ``vec_id, vector``, with whole numbers as components. A query's own id is no
    candidate of it. Rows with a null id or an unusable vector take no part, on either side;
    vectors shorter than others count as ending in zeros; of rows that repeat a query's id, the
    results are merged. Other columns are ignored. A task holds one shard and one block of queries.
    """
    plain = [t.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
             .where(F.col("vec_id").isNotNull() & usable(F.col("vector"))) for t in (vectors, queries)]
    n_shards = max(MIN_SHARDS, -(-plain[0].count() // SHARD_VECTORS))
    n_blocks = max(1, -(-plain[1].count() // BLOCK_QUERIES))
    place = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_blocks)).cast("int")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    sharded = plain[0].withColumn("shard", place).withColumn("block", everywhere)
    asked = plain[1].withColumn("block", block).withColumn("home", place).withColumn("least", F.lit(float("-inf")))

    def search_shard(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(held) and len(wanted):
            width = max(map(len, [*held["vector"], *wanted["vector"]]))
            matrix, lines = (np.array([np.pad(v, (0, width - len(v))) for v in t["vector"]]).reshape(len(t), width) for t in (held, wanted))
            ids, tree = held["vec_id"].to_numpy(), build_tree(matrix)
            for query_id, least, line in zip(wanted["vec_id"], wanted["least"], lines, strict=True):
                rows += ((query_id, vec_id, score) for vec_id, score in zip(*search(tree, matrix, ids, line, query_id, k, least), strict=True))
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "int64"})

    def searched(wanted: DataFrame) -> DataFrame:
        return sharded.groupBy("shard", "block").cogroup(wanted.groupBy("shard", "block")).applyInPandas(
            search_shard, "query_id long, vec_id long, score long")

    near = searched(asked.withColumn("shard", F.col("home"))).checkpoint()
    bounds = near.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("kth")).where(F.col("n") == k)
    informed = (asked.drop("least").join(bounds.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
                .withColumn("least", F.coalesce(F.col("kth").cast("double"), F.lit(float("-inf"))))
                .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))).where("shard != home"))
    found = near.unionByName(searched(informed.select("vec_id", "vector", "least", "shard", "block"))).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
