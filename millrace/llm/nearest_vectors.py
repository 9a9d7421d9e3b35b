"""Nearest neighbours of vectors by an inverted multi-index.

Each half of a vector is quantised on its own, so a few centroids per half make
a fine grid of cells.  A query visits cells in the order of their distance,
which a heap over centroid pairs yields without looking at the whole grid,
until they hold enough vectors.  Those are ranked by the exact distance, in
blocks of queries against blocks of vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.columns import batch_function
from millrace.llm.tables import write_and_read


@dataclass(frozen=True)
class IndexRules:
    """Centroids are fitted on about ``sample`` vectors; every vector is indexed.

    Each half gets ``centroids``, or fewer for small tables.  A query ranks the
    vectors of its nearest cells, ``visited`` of all vectors.  That share is
    high because neighbours in many dimensions without clear clusters are
    spread over many cells; clustered vectors need far less.
    """

    sample: int = 20_000
    centroids: int = 256
    visited: float = 0.35
    rounds: int = 8
    seed: int = 7
    block: int = 4096
    query_block: int = 1024


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves, and the number of vectors in each cell."""

    halves: tuple[np.ndarray, np.ndarray]
    counts: list[list[int]]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        first, second = (d.argmin(axis=1) for d in self.halves_from(vectors))
        return first * len(self.halves[1]) + second

    def halves_from(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distances of each vector's halves from their centroids."""
        return [distances(part, centroids) for part, centroids in zip(
            np.split(vectors, [self.halves[0].shape[1]], axis=1), self.halves)]

    def reach(self, vector: np.ndarray, least: int) -> float:
        """The summed distance up to which the nearest cells hold ``least`` vectors, or all there are."""
        one, other = (d[0] for d in self.halves_from(vector[None]))
        rows, columns = np.argsort(one, kind="stable").tolist(), np.argsort(other, kind="stable").tolist()
        near, far, counts = one[rows].tolist(), other[columns].tolist(), self.counts
        heap, held, distance = [(near[0] + far[0], 0, 0)], 0, 0.0
        while heap and held < least:
            distance, i, j = heappop(heap)
            held += counts[rows[i]][columns[j]]
            if j + 1 < len(far):
                heappush(heap, (near[i] + far[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(near):
                heappush(heap, (near[i + 1] + far[0], i + 1, 0))
        return distance


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of all points from all centroids."""
    return (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)


def fit_centroids(points: np.ndarray, count: int, rounds: int, seed: int) -> np.ndarray:
    """Lloyd's k-means from ``count`` of the distinct points; a centroid without points stays."""
    distinct = np.unique(points, axis=0)
    centroids = np.random.default_rng(seed).permutation(distinct)[:count]
    for _ in range(rounds):
        nearest = distances(points, centroids).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def _matrix(lists: pa.Array) -> np.ndarray:
    """Equally long lists as rows."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def usable_vectors(table: DataFrame, vector: str, size: int) -> DataFrame:
    """Rows whose vector has ``size`` finite components that are not all 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0))


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 10, rules: IndexRules = IndexRules(),
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), the neighbour's key and ``score``, its Euclidean distance.

    Both tables hold ``key`` and ``vector``.  A row is no neighbour of the
    query with its own key; equal distances rank by key.  Null, zero and
    non-finite vectors, and those of another length than most, take no part.
    """
    sizes = table.where(F.size(vector) > 1).groupBy(F.size(vector).alias("size")).count()
    found = sizes.orderBy(F.desc("count"), "size").first()
    size, total = (found[0], found[1]) if found else (2, 0)
    rows = usable_vectors(table.select(key, vector), vector, size)
    picked = rows.where(F.pmod(F.xxhash64(vector), F.lit(1_000_000)) < ceil(1e6 * rules.sample / max(total, 1)))
    sample = np.array([r[0] for r in picked.select(vector).limit(2 * rules.sample).collect()], np.float64)
    if not len(sample):
        return table.sparkSession.createDataFrame(
            [], f"query_id {dict(table.dtypes)[key]}, rank int, {key} {dict(table.dtypes)[key]}, score double")
    count = min(rules.centroids, ceil(sqrt(total)))
    halves = tuple(fit_centroids(part, count, rules.rounds, rules.seed)
                   for part in np.split(sample, [size // 2], axis=1))
    grid = table.sparkSession.sparkContext.broadcast(MultiIndex(halves, []))
    locate = batch_function(lambda: lambda v: pa.array(grid.value.cells(_matrix(v)), pa.int64()), "long")
    indexed = write_and_read(rows.withColumn("cell", locate(F.col(vector))), "vector-cells")
    counts = np.zeros((len(halves[0]), len(halves[1])), np.int64)
    for cell, held in indexed.groupBy("cell").count().collect():  # at most one row per cell of the grid
        counts.flat[cell] = held
    index = table.sparkSession.sparkContext.broadcast(MultiIndex(halves, counts.tolist()))
    least = max(int(rules.visited * counts.sum()), k + 1)
    reach = batch_function(lambda: lambda v: pa.array([index.value.reach(x, least) for x in _matrix(v)], pa.float64()),
                           "double")
    asked = write_and_read(usable_vectors(queries.select(F.col(key).alias("query_id"), F.col(vector).alias("asked")),
                                          "asked", size).repartition(16).withColumn("reach", reach(F.col("asked"))), "queries")

    def blocks(frame: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.monotonically_increasing_id(), F.lit(own_count))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)).cast("array<long>")))

    n_blocks, n_query_blocks = (max(-(-n // b), 1) for n, b in (
        (int(counts.sum()), rules.block), (asked.count(), rules.query_block)))
    left = blocks(indexed, "_block", n_blocks, "_queries", n_query_blocks).groupBy("_block", "_queries")
    right = blocks(asked, "_queries", n_query_blocks, "_block", n_blocks).groupBy("_block", "_queries")
    kind = dict(table.dtypes)[key]

    def compare(vectors: pa.Table, asking: pa.Table) -> pa.Table:
        """The ``k`` nearest of a block's vectors for each query of a block."""
        chosen, askers, scores = [], [], []
        if len(vectors) and len(asking):
            points, centres = (_matrix(t[c].combine_chunks()) for t, c in ((vectors, vector), (asking, "asked")))
            keys, own = vectors[key].to_numpy(), asking["query_id"].to_numpy()
            first, second = np.divmod(vectors["cell"].to_numpy(), len(index.value.halves[1]))
            one, other = index.value.halves_from(centres)
            for q, limit in enumerate(asking["reach"].to_numpy()):
                near = np.flatnonzero((one[q][first] + other[q][second] <= limit * (1 + 1e-9) + 1e-9) & (keys != own[q]))
                score = np.sqrt(((points[near] - centres[q])**2).sum(1))
                best = np.lexsort((keys[near], score))[:k]
                chosen.append(near[best])
                askers.append(np.full(len(best), q))
                scores.append(score[best])
        empty = np.zeros(0, np.int64)
        return pa.table({"query_id": asking["query_id"].take(np.concatenate([empty, *askers])),
                         key: vectors[key].take(np.concatenate([empty, *chosen])),
                         "score": pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())})

    found = left.cogroup(right).applyInArrow(compare, f"query_id {kind}, `{key}` {kind}, score double")
    order = Window.partitionBy("query_id").orderBy("score", key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", key, "score")
