"""Clustering of embedding vectors around a few centroids, exact to the integer.

The search is an equal-average, equal-variance one.  Centroids are kept in the
order of their component mean.  A vector starts at its own mean and looks at the
centroids outwards from there.  A difference of means alone bounds the distance
from below, so a side is closed at the first centroid that is too far by its mean;
a difference of means and deviations together rejects single centroids.  Distances
of the rest are computed in integers.

Components are scaled and rounded down to integers first, so sums, distances and
centroids are exact and don't depend on how rows are spread over tasks.  Only the
sums of each cluster leave the tasks, whatever the number of vectors.

Vectors are left out if they are null, have another number of components, or hold a
component that is null, not finite, or so large that a squared distance would not fit
64 bits (262,144 and more for 64 components).  Repeated rows each count.  With fewer
vectors than clusters there are as many clusters as vectors; an empty table gives an
empty result.  Only ``vec_id`` and ``embedding`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.llm.tables import written


def integer_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, the usable embeddings as integers."""
    limit = float((1 << 30) // size)
    x = F.col("embedding")
    small = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double") * scale) < limit, F.lit(False)))
    return vectors.where((F.size(x) == size) & small).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int")).alias("vector")
    )


class Centroids:
    """Centroids in the order of their means."""

    def __init__(self, centroids: list[list[int]]) -> None:
        rows = np.array(centroids, np.int64)
        totals = rows.sum(axis=1)
        self.number = np.argsort(totals, kind="stable")
        self.rows, self.totals = rows[self.number], totals[self.number]
        self.deviations = _deviation(self.rows, self.totals)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (of equally near ones the smallest) and the squared distance."""
        size = vectors.shape[1]
        totals = vectors.sum(axis=1)
        deviations = _deviation(vectors, totals)
        best = np.full(len(vectors), (1 << 62) // size + 1)
        number = np.full(len(vectors), len(self.rows))
        start = np.searchsorted(self.totals, totals)
        open_rows = {1: np.arange(len(vectors)), -1: np.arange(len(vectors))}
        for step in range(len(self.rows)):
            for side, first in ((1, start), (-1, start - 1)):
                rows = open_rows[side]
                at = first[rows] + side * step
                inside = (at >= 0) & (at < len(self.rows))
                rows, at = rows[inside], at[inside]
                gap = (totals[rows] - self.totals[at]) ** 2
                near = gap <= size * best[rows]
                rows, at, gap = rows[near], at[near], gap[near]
                open_rows[side] = rows
                bound = gap / size + (deviations[rows] - self.deviations[at]) ** 2
                # The bound is a rounded number: leave it some room.
                near = bound * (1 - 1e-9) - 1 <= best[rows]
                rows, at = rows[near], at[near]
                difference = vectors[rows] - self.rows[at]
                distance = np.einsum("ij,ij->i", difference, difference)
                closer = (distance < best[rows]) | ((distance == best[rows]) & (self.number[at] < number[rows]))
                rows, at = rows[closer], at[closer]
                best[rows], number[rows] = distance[closer], self.number[at]
        return number, best


def _deviation(rows: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Distance of each row from its own mean."""
    return np.sqrt(((rows - (totals / rows.shape[1])[:, None]) ** 2).sum(axis=1))


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(-1, size).astype(np.int64)


def _assign(vectors: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Cluster and squared distance of every vector."""
    size = len(centroids[0])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centroids)
        for batch in batches:
            number, distance = search.nearest(_matrix(batch, size))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance, pa.int64())],
                ["vec_id", "cluster", "distance"],
            )

    return vectors.mapInArrow(assign, "vec_id long, cluster int, distance long")


def _means(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The centroids moved to the mean of their vectors, rounded down; empty ones stay."""
    size = len(centroids[0])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centroids)
        sums = np.zeros((len(centroids), size + 1), np.int64)
        for batch in batches:
            rows = _matrix(batch, size)
            number, _ = search.nearest(rows)
            for cluster in np.unique(number):
                mine = rows[number == cluster]
                sums[cluster, :size] += mine.sum(axis=0)
                sums[cluster, size] += len(mine)
        cluster, component = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster, pa.int32()), pa.array(component, pa.int32()), pa.array(sums[cluster, component])],
            ["cluster", "component", "total"],
        )

    partial = vectors.select("vector").mapInArrow(add_up, "cluster int, component int, total long")
    totals = [[0] * (size + 1) for _ in centroids]
    for row in partial.groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect():
        totals[row.cluster][row.component] = row.total
    return [[t // sums[size] for t in sums[:size]] if sums[size] else old for sums, old in zip(totals, centroids)]


def cluster(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1
) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every usable vector, and the centroids.

    ``clusters`` vectors are drawn by a hash of ``seed`` and their id, those without an id
    last.  In each round every vector goes to the nearest centroid, and every centroid to
    the mean of its vectors.
    """
    usable = written(integer_vectors(vectors, size, scale), "vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [list(r.vector) for r in usable.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()]
    if not centroids:
        return usable.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), []
    for _ in range(rounds):
        centroids = _means(usable, centroids)
    return written(_assign(usable, centroids), "clustered_vectors"), centroids
