"""Exact top-k search by inner product: a ball tree per shard with branch and bound.

Vectors are split into shards, and each shard's task builds a ball tree.  The
inner product of a query with anything in a ball is at most its product with
the centre plus the query's length times the radius, so a node is opened only
while that bound can beat the query's current k-th best score.  Nodes are taken
in the order of their bounds.  All queries first search one shard, whose k-th
scores then start every other search, so most nodes there are never opened.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.session import ensure_checkpoint_dir, ship_package

LEAF = 128
QUERY_BLOCK = 8192
SHARD_ROWS = 8192
LOWEST = -(1 << 62)


def first_of_each(pairs: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
    """The k best pairs of score and id, with one pair for each id."""
    kept: dict[int, int] = {}
    for score, name in sorted(pairs, key=lambda x: (-x[0], x[1])):
        kept.setdefault(name, score)
        if len(kept) == k:
            break
    return [(score, name) for name, score in kept.items()]


class BallTree:
    """Balls over vectors of whole numbers; leaves hold up to ``LEAF`` of them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.centre: list[np.ndarray] = []
        self.radius: list[float] = []
        self.children: list[tuple[int, int] | None] = []
        self.members: list[np.ndarray] = []
        self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> int:
        points = self.vectors[rows]
        centre = points.mean(axis=0)
        away = np.sqrt(((points - centre) ** 2).sum(axis=1))
        node = len(self.centre)
        self.centre.append(centre)
        self.radius.append(float(away.max()))
        self.members.append(rows)
        self.children.append(None)
        if len(rows) > LEAF and away.max() > 0:
            # Split at the median along the line between two far points.
            one = points[away.argmax()]
            two = points[((points - one) ** 2).sum(axis=1).argmax()]
            order = np.argsort(points @ (two - one), kind="stable")
            half = len(rows) // 2
            self.children[node] = (self._build(rows[order[:half]]), self._build(rows[order[half:]]))
        return node

    def search(self, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> list[list[tuple[int, int]]]:
        """For each query, up to k pairs of score and id that may be among its best; its own id is left out.

        An id that several vectors share has the best of their scores and takes one place.  ``floor`` has the score that a candidate must reach.
        """
        bounds = queries @ np.array(self.centre).T + np.linalg.norm(queries, axis=1)[:, None] * np.array(self.radius)
        bounds += 1e-9 * np.abs(bounds) + 1e-6
        out = []
        for q, query in enumerate(queries):
            best: list[tuple[int, int]] = []
            limit, front = int(floor[q]), [(-bounds[q, 0], 0)]
            while front:
                bound, node = heapq.heappop(front)
                if -bound < limit:
                    break
                if self.children[node]:
                    for child in self.children[node]:
                        if bounds[q, child] >= limit:
                            heapq.heappush(front, (-bounds[q, child], child))
                    continue
                rows = self.members[node]
                scores = self.vectors[rows] @ query
                good = (scores >= limit) & (self.ids[rows] != own[q])
                best += zip(scores[good].astype(np.int64).tolist(), self.ids[rows][good].tolist(), strict=True)
                if len(best) >= k:
                    best = first_of_each(best, k)
                    if len(best) == k:
                        limit = max(limit, best[-1][0])
            out.append(first_of_each(best, k))
        return out


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id, codes``: each component times 256, rounded down; rows with null or non-finite values are left out."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(~F.exists("embedding", bad))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("codes")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k vectors with the largest inner product for each query.

    Both inputs have ``vec_id`` and ``codes`` (whole numbers below 2**24 in size, as doubles).  Ties go to the smaller
    id; a vector is no candidate for the query of its own id, nor for queries of another length.  Every query meets
    every shard, in blocks.

    Each id is one result at most, and one query: repeated rows count once, and if an id has different vectors, the score
    of a pair of ids is the largest inner product of their vectors.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    # Copies are merged first, so that those of one row never fill a shard.
    vectors, queries = (rows.select("vec_id", "codes").distinct() for rows in (vectors, queries))
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    dealt = vectors.select(F.pmod(F.xxhash64("vec_id", "codes"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"),
                           "vec_id", "codes", F.lit(LOWEST).alias("floor"))
    # A task holds one shard and one block of queries, so neither grows with the input.
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.select(F.lit(True).alias("asks"), "vec_id", "codes", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))

    def search(table: pa.Table) -> pa.Table:
        asks, ids = table["asks"].to_numpy(), table["vec_id"].to_numpy()
        floors, codes = table["floor"].to_numpy(), table["codes"].combine_chunks()
        width = np.diff(codes.offsets.to_numpy())
        values, offsets = codes.values.to_numpy(), codes.offsets.to_numpy()
        found: list[tuple[int, int, int]] = []
        for size in np.unique(width[~asks]):
            take = lambda rows: values[offsets[rows][:, None] + np.arange(size)]
            stored = np.flatnonzero((~asks) & (width == size))
            asking = np.flatnonzero(asks & (width == size))
            if len(asking):
                tree = BallTree(ids[stored], take(stored))
                for q, best in zip(asking, tree.search(take(asking), ids[asking], floors[asking], k), strict=True):
                    found += [(ids[q], v, s) for s, v in best]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    def against(rows: DataFrame, chosen: DataFrame) -> DataFrame:
        return rows.unionByName(chosen).groupBy("shard", "block").applyInArrow(search, "query_id long, vec_id long, score long")

    def merged(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = merged(against(dealt.where("shard = 0"), asked.select(F.lit(0).alias("shard"), "asks", "vec_id", "codes", F.lit(LOWEST).alias("floor"), "block"))).checkpoint()
    reached = first.groupBy("query_id").agg(F.sort_array(F.collect_list("score"), asc=False).alias("s")).select(
        F.col("query_id").alias("vec_id"), F.coalesce(F.get("s", F.lit(k - 1)), F.lit(LOWEST)).alias("floor"))
    others = F.explode(F.sequence(F.lit(1), F.lit(shards - 1))) if shards > 1 else F.explode(F.array().cast("array<int>"))
    sent = asked.join(reached, "vec_id", "left").select(others.alias("shard"), "asks", "vec_id", "codes", F.coalesce("floor", F.lit(LOWEST)).alias("floor"), "block")
    found = merged(first.union(against(dealt.where("shard > 0"), sent)))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector (ids divisible by 50) among all rows of ``embeddings``."""
    vectors = whole_numbers(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
