"""Approximate nearest neighbours by collision counting.

Each random projection keeps its vectors as a sorted array. A query opens a window
around its own place in every array and counts in how many windows a vector lies.
Widening the windows (virtual rehashing) needs no new index. Vectors with enough
collisions are verified with exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 128
DATA_BLOCK, QUERY_BLOCK = 32_768, 1_024
# Queries that go through the arrays together.
TOGETHER = 8
# Half a window's width, relative to the distance that must still be found.
REACH = 1.0
# Standard deviations below the expected collisions at that distance: about 97 % of such vectors pass, and nearly all nearer ones.
SLACK = 1.9


class ProjectionIndex:
    """Sorted projections of a block of vectors, prepared for largest inner products.

    One more coordinate brings all vectors to the same length; then the largest inner
    product belongs to the nearest vector.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.vectors = vectors
        squares = (vectors ** 2).sum(axis=1)
        self.longest = squares.max()
        full = np.column_stack([vectors, np.sqrt(np.maximum(0, self.longest - squares))])
        self.axes = np.random.default_rng(seed).standard_normal((PROJECTIONS, full.shape[1]))
        places = self.axes @ full.T
        order = np.argsort(places, axis=1, kind="stable")
        self.sorted = np.take_along_axis(places, order, axis=1)
        self.rank = np.empty(order.shape, np.uint16)
        np.put_along_axis(self.rank, order, np.arange(order.shape[1], dtype=np.uint16)[None, :], axis=1)
        self.single = vectors.astype(np.float32)

    def collisions(self, centres: np.ndarray, half: np.ndarray) -> np.ndarray:
        """For each query (row of ``centres``) and vector the number of windows that hold the vector.

        ``half`` is half the width of a query's windows.
        """
        count = np.zeros((len(centres), len(self.vectors)), np.uint8)
        shifted, inside = np.empty(count.shape, np.uint16), np.empty(count.shape, bool)
        for places, rank, c in zip(self.sorted, self.rank, centres.T):
            low = np.searchsorted(places, c - half)
            width = np.searchsorted(places, c + half) - low
            np.subtract(rank, low.astype(np.uint16)[:, None], out=shifted)
            np.less(shifted, width.astype(np.uint16)[:, None], out=inside)
            count += inside
        return count

    def nearest(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[np.ndarray]:
        """For each query positions that include the ``k`` nearest found (all, if there are fewer).

        ``own`` marks for each query the vectors that are no candidates.
        """
        scale = np.sqrt(self.longest / (queries ** 2).sum(axis=1))
        centres = (queries * scale[:, None]) @ self.axes[:, :-1].T
        # First the vectors that collide most within narrow windows: they bound the distance to look within.
        narrow = self.collisions(centres, np.full(len(queries), 0.5 * sqrt(self.longest)))
        narrow[own] = 0
        place = max(0, narrow.shape[1] - 4 * k)
        first, least = [], np.zeros(len(queries))
        for i, q in enumerate(queries):
            f = np.flatnonzero((narrow[i] >= np.partition(narrow[i], place)[place]) & ~own[i])
            products = self.single[f] @ q.astype(np.float32)
            if len(f) > k:
                least[i] = np.partition(products, -k)[-k] - self.rounding(q)
                f = f[products >= least[i]]
            elif len(f):
                least[i] = products.min() - self.rounding(q)
            first.append(f)
        distance = np.sqrt(np.maximum(0, 2 * self.longest - 2 * least * scale))
        chance = erf(REACH / sqrt(2))
        enough = PROJECTIONS * chance - SLACK * sqrt(PROJECTIONS * chance * (1 - chance))
        wide = self.collisions(centres, REACH * distance + 1e-9)
        for q, o, f, w, bar in zip(queries, own, first, wide, least):
            found = np.flatnonzero((w >= enough) & ~o)
            rough = self.single[found] @ q.astype(np.float32)
            yield np.union1d(found[rough >= bar - self.rounding(q)], f)

    def rounding(self, query: np.ndarray) -> float:
        """More than single precision can be off in an inner product with the query."""
        return 1e-5 * sqrt(self.longest * (query @ query))


def block_search(data: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of one block of vectors for each query, ties to the smaller id."""
    found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if len(data) and len(queries):
        data = data.sort_values("vec_id")
        ids, query_ids = data["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        index = ProjectionIndex(np.stack(data["vector"].to_numpy()).astype(np.float64))
        wanted = np.stack(queries["vector"].to_numpy()).astype(np.float64)
        for i in range(0, len(wanted), TOGETHER):
            part = slice(i, i + TOGETHER)
            own = ids == query_ids[part, None]
            for query_id, query, near in zip(query_ids[part], wanted[part], index.nearest(wanted[part], own, k)):
                scores = (index.vectors[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                found["query_id"].append(np.full(len(best), query_id))
                found["vec_id"].append(ids[near][best])
                found["score"].append(scores[best])
    return pd.DataFrame({name: np.concatenate(parts) if parts else [] for name, parts in found.items()})


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` largest inner products for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` (an integer) and ``embedding``. Every row but the query's own
    is a candidate. Rows whose id or vector is null, whose vector is zero or holds a null
    or non-finite component take no part; only vectors of equal length are compared. Of
    rows that share an id, the smallest vector counts. Vectors and queries meet block by
    block, so no task holds either whole.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
              .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("vector")))
    total = vectors.count()
    data_blocks, query_blocks = -(-total // DATA_BLOCK) or 1, -(-vectors.filter(is_query).count() // QUERY_BLOCK) or 1
    length = F.size("vector").alias("length")
    data_block = F.pmod(F.xxhash64("vec_id"), F.lit(data_blocks)).alias("data_block")
    query_block = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).alias("query_block")
    keys = ["length", "data_block", "query_block"]
    data = usable.select("vec_id", "vector", length, data_block,
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("query_block"))
    queries = usable.filter(is_query).select("vec_id", "vector", length, query_block, F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(data_blocks - 1).cast("long"))).alias("data_block"))
    found = data.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(
        lambda a, b: block_search(a, b, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
