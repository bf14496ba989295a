"""Clustering of vectors around centroids that the threshold algorithm finds.

Every dimension has a list of the centroids sorted by their value there. From a vector's own value each
list is walked outward, nearest centroid first, and a centroid is compared in full when it first turns up.
No centroid still unseen is nearer than the frontiers of all dimensions together, so the search ends once
that sum exceeds the best distance found. Components are integers, so that distances and means are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import read_corpus_table, staged

VECTORS_AT_ONCE = 2_000
LARGEST = 1 << 26


@dataclass(frozen=True)
class Clustering:
    """``rounds`` of assigning all vectors and moving the centroids. A component x becomes floor(``scale`` * x)."""

    clusters: int = 16
    rounds: int = 3
    dimensions: int = 64
    scale: int = 64


class CentroidLists:
    """The centroids' values in every dimension, sorted, with the centroid that each belongs to."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.owner = np.argsort(centroids, axis=0, kind="stable").T
        values = np.take_along_axis(centroids.T, self.owner, axis=1)
        # Walks that leave a list at one end go on at the other.
        self.values = np.pad(values.astype(float), ((0, 0), (1, 1)), constant_values=(-np.inf, np.inf))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the number of its nearest centroid, ties to the smaller, and the squared distance."""
        n, size = vectors.shape
        dimension = np.arange(size)
        up = np.stack([np.searchsorted(self.values[d], vectors[:, d]) for d in dimension], axis=1)
        down = up - 1
        best = np.full(n, np.iinfo(np.int64).max)
        cluster = np.full(n, len(self.centroids))
        seen = np.zeros((n, len(self.centroids)), dtype=bool)
        walking = np.arange(n)
        for _ in range(len(self.centroids)):
            own = vectors[walking]
            above = self.values[dimension, up[walking]] - own
            below = own - self.values[dimension, down[walking]]
            upward = above < below
            frontier = np.where(upward, above, below).astype(np.int64)
            place = np.where(upward, up[walking], down[walking])
            up[walking] += upward
            down[walking] -= ~upward
            met = np.zeros((len(walking), len(self.centroids)), dtype=bool)
            met[np.arange(len(walking))[:, None], self.owner[dimension, place - 1]] = True
            at, new = np.nonzero(met & ~seen[walking])
            seen[walking] |= met
            distance = ((own[at] - self.centroids[new]) ** 2).sum(axis=1)
            # The last write wins: the nearest one, of equally near ones the smallest number.
            order = np.lexsort((-new, -distance))
            at, new, distance = walking[at[order]], new[order], distance[order]
            nearer = (distance < best[at]) | ((distance == best[at]) & (new < cluster[at]))
            best[at[nearer]], cluster[at[nearer]] = distance[nearer], new[nearer]
            walking = walking[(frontier ** 2).sum(axis=1) <= best[walking]]
            if not len(walking):
                break
        return cluster, best


def whole_vectors(embeddings: DataFrame, settings: Clustering) -> DataFrame:
    """vec_id and integer components of the vectors that have all ``dimensions``, none null or not finite."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    kept = embeddings.where((F.size("embedding") == settings.dimensions) & F.forall("embedding", finite) & F.col("vec_id").isNotNull())
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * settings.scale))
    return kept.select("vec_id", scaled.alias("vector"))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    vectors = column.flatten().to_numpy().reshape(-1, dimensions)
    if len(vectors) and max(-int(vectors.min()), int(vectors.max())) > LARGEST:
        raise ValueError(f"a scaled component exceeds {LARGEST}, beyond which distances are not exact; use a smaller scale")
    return vectors


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and squared distance of every vector."""
    lists = vectors.sparkSession.sparkContext.broadcast(CentroidLists(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
                own = batch.slice(start, VECTORS_AT_ONCE)
                cluster, distance = lists.value.nearest(_matrix(own.column("vector"), centroids.shape[1]))
                yield pa.RecordBatch.from_arrays([own.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                                                 names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assign, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after each has moved to the floor of its vectors' mean; one without vectors stays.

    Tasks send one sum for each centroid and dimension, whatever the number of vectors.
    """
    lists = vectors.sparkSession.sparkContext.broadcast(CentroidLists(centroids))
    clusters, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((clusters, dimensions), dtype=np.int64), np.zeros(clusters, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
                own = _matrix(batch.column("vector").slice(start, VECTORS_AT_ONCE), dimensions)
                cluster, _ = lists.value.nearest(own)
                np.add.at(sums, cluster, own)
                counts += np.bincount(cluster, minlength=clusters)
        cluster, dimension = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(cluster, pa.int32()), "dimension": pa.array(dimension, pa.int32()),
                                          "total": sums.reshape(-1), "n": np.repeat(counts, dimensions)})

    sums = (vectors.select("vector").mapInArrow(add_up, "cluster int, dimension int, total long, n long")
            .groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0"))
    result = centroids.copy()
    for row in sums.collect():
        result[row.cluster, row.dimension] = row.total // row.n
    return result


def cluster_vectors(embeddings: DataFrame, settings: Clustering = Clustering()) -> DataFrame:
    """The cluster of every vector in ``embeddings`` (vec_id, embedding), with its squared distance.

    ``cluster_inertia`` and ``inertia`` are the distances summed over its cluster and over all vectors;
    ``centroid`` is the centroid's components. The first centroids are the vectors whose ids have the
    smallest SHA-256, fewer if there are fewer vectors.

    Vectors of another length, with null, NaN or infinite components or without a vec_id take no part.
    Repeated rows count each time and stay. An empty table gives no rows, other columns are not returned.
    """
    vectors = staged(whole_vectors(embeddings, settings), "whole-vectors")
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    start = vectors.orderBy(order, "vector").limit(settings.clusters).select("vector").collect()
    centroids = np.array([row.vector for row in start], dtype=np.int64).reshape(-1, settings.dimensions)
    for _ in range(settings.rounds if len(start) else 0):
        centroids = moved(vectors, centroids)
    result = staged(assigned(vectors, centroids), "assigned-vectors")
    # One row for each cluster.
    sums = dict(result.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = vectors.sparkSession.createDataFrame(
        [(i, total, sum(sums.values()), centroids[i].tolist()) for i, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return result.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of all embeddings, each with a digest of its centroid."""
    clusters = cluster_vectors(read_corpus_table(spark, tables_dir, "embeddings"))
    return clusters.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")
