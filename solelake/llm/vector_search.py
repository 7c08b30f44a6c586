"""Nearest vectors by inner product, with a vantage-point tree for each shard.

Inner products have no triangle inequality. With one more component,
sqrt(R^2 - |x|^2), every vector gets the same length R; the distance to a query
then falls as the inner product rises, and distances can prune. A branch is
left out if all its points are further than ``factor`` times the distance by
which it could still hold a better one: factor 1 is exact, smaller is faster.

Vectors that are null or zero, or hold null or non-finite components, or have
another number of components than most, take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solelake.llm.storage import written

LEAF = 256
SHARD_VECTORS = 25_000
BLOCK_QUERIES = 5_000
SPARE = 10  # more than k that a shard finds, as the order of nearly equal scores is settled afterwards
FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) of the vectors that hold finite numbers, not all zero."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), x.alias("embedding"))
            .where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(finite)
            .where(F.exists("embedding", lambda v: v != 0)))


class VantageTree:
    """Points in a balanced tree: each inner node divides its points by their distance to one of them."""

    def __init__(self, points: np.ndarray):
        self.points, self.order = points, np.arange(len(points))
        self.root = self._build(0, len(points), np.random.default_rng(len(points)))

    def _build(self, low: int, high: int, random: np.random.Generator) -> tuple:
        """A leaf (low, high), or (vantage point, inside's and outside's nearest and furthest distance, both nodes)."""
        if high - low <= LEAF:
            return low, high
        own = self.order[low:high]
        vantage = int(own[random.integers(len(own))])
        distance = np.sqrt(np.maximum(((self.points[own] - self.points[vantage]) ** 2).sum(1), 0))
        half = (high - low) // 2
        rank = np.argpartition(distance, half)
        self.order[low:high], distance = own[rank], distance[rank]
        near, far = distance[:half], distance[half:]
        return (vantage, near.min(), near.max(), far.min(), far.max(),
                self._build(low, low + half, random), self._build(low + half, high, random))

    def search(self, queries: np.ndarray, k: int, factor: float, leaf) -> None:
        """Call ``leaf(query numbers, point numbers)`` for all leaves that aren't pruned; it returns
        the distance of every query's k-th nearest point so far."""
        limit = np.full(len(queries), np.inf)

        def visit(node: tuple, who: np.ndarray) -> None:
            if not len(who):
                return
            if len(node) == 2:
                limit[who] = leaf(who, self.order[node[0]:node[1]])
                return
            vantage, near_min, near_max, far_min, far_max, near, far = node
            d = np.sqrt(np.maximum(((queries[who] - self.points[vantage]) ** 2).sum(1), 0))
            gaps = [np.maximum(np.maximum(d - b, a - d), 0) for a, b in ((near_min, near_max), (far_min, far_max))]
            first = gaps[0] <= gaps[1]
            for nearer in (True, False):  # each query sees its nearer side first, so that the limit falls early
                for child, gap, mine in ((near, gaps[0], first == nearer), (far, gaps[1], first != nearer)):
                    visit(child, who[mine & (gap <= factor * limit[who])])

        visit(self.root, np.arange(len(queries)))


def _matrix(column: pa.Array) -> np.ndarray:
    """The lists, all equally long, as rows."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, vec_id, score) of a shard's ``k`` best and a few more for each query, without the query itself."""
    k += SPARE
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    length2 = (vectors ** 2).sum(1)
    radius2 = length2.max()
    points = np.column_stack([vectors, np.sqrt(np.maximum(radius2 - length2, 0))])
    size = np.sqrt((queries ** 2).sum(1))
    unit = queries / size[:, None] * np.sqrt(radius2)
    # Scores are compared in steps of their possible range, so that equal vectors tie, whatever the summing order.
    step = np.exp2(np.floor(np.log2(size * np.sqrt(radius2))) - 44)
    best_score = np.full((len(queries), k), -np.inf)
    best_at = np.full((len(queries), k), len(ids))

    def leaf(who: np.ndarray, members: np.ndarray) -> np.ndarray:
        scores = np.rint(queries[who] @ vectors[members].T / step[who, None]) * step[who, None]
        scores[query_ids[who][:, None] == ids[members]] = -np.inf
        better = (scores >= best_score[who, k - 1:]).any(1)
        some = who[better]
        scores = np.concatenate([best_score[some], scores[better]], 1)
        at = np.concatenate([best_at[some], np.broadcast_to(members, (len(some), len(members)))], 1)
        top = np.lexsort((at, -scores), axis=1)[:, :k]
        best_score[some], best_at[some] = np.take_along_axis(scores, top, 1), np.take_along_axis(at, top, 1)
        worst = best_score[who, k - 1] / size[who] * np.sqrt(radius2)
        return np.sqrt(np.maximum(2 * radius2 - 2 * worst, 0)) + 1e-6 * np.sqrt(radius2)

    VantageTree(points).search(np.column_stack([unit, np.zeros(len(unit))]), k, factor, leaf)
    row, column = np.nonzero(np.isfinite(best_score))
    at = best_at[row, column]
    exact = np.einsum("ij,ij->i", queries[row], vectors[at])
    return row, ids[at], exact


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest inner product with each query.

    ``vectors`` and ``queries`` have (vec_id, embedding); a query's own vec_id
    isn't among its results. Ties go to the smaller vec_id. Of queries that
    share a vec_id one is answered. Every block of queries meets every shard of
    vectors; both have a bounded size.
    """
    indexed, asked = written(usable(vectors), "vectors"), usable(queries).dropDuplicates(["vec_id"])
    sizes = indexed.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usual = F.size("embedding") == (sizes.n if sizes else 0)
    indexed, asked = indexed.where(usual), written(asked.where(usual), "asked")
    shards = max(1, -(-indexed.count() // SHARD_VECTORS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def both(name: str, many: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(many - 1))).alias(name)

    left = indexed.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
                          both("block", blocks), "vec_id", "embedding")
    right = asked.select(both("shard", shards), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                         "vec_id", "embedding")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        query_ids = block.column("vec_id").to_numpy()
        row, found, score = search_shard(shard.column("vec_id").to_numpy(), _matrix(shard.column("embedding")),
                                         query_ids, _matrix(block.column("embedding")), k, factor)
        return pa.table({"query_id": query_ids[row], "vec_id": found, "score": score})

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
