"""K-means clustering of coordinates, using Euclidean distance in degrees.

Centres are a NumPy array of (lat, lng) rows, indexed by cluster ID. ``fit`` runs Spark ML's k-means
on all points. Spark ML doesn't accept initial centres, so ``CachedPoints.refine`` handles warm
starts.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, floor, var_pop

from roadpulse.scratch import cached
from roadpulse.session import target_parallelism

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POINTS_PER_CHUNK = 1024
_MAX_INITIALIZATIONS = 3
_MAX_CLUSTER_COST_SHARE = 0.9


@dataclass(frozen=True)
class Clustering:
    """Fitted ``centres`` and their ``cost``, the within-cluster sum of squared distances."""

    centres: np.ndarray
    cost: float
    model: KMeansModel | None = None

    def silhouette(self, vectors: DataFrame) -> float:
        """Return the mean silhouette (squared Euclidean), or 0 for fewer than two clusters."""
        if len(self.centres) < 2:
            return 0.0
        return ClusteringEvaluator().evaluate(self.model.transform(vectors))


def to_feature_vectors(frame: DataFrame) -> DataFrame:
    return frame.select(array_to_vector(array("lat", "lng")).alias("features"))


def fit(vectors: DataFrame, k: int, max_iterations: int, seed: int) -> Clustering:
    """Fit ``k`` clusters to all ``vectors``, or fewer if there are too few distinct points.

    Poor initialization can leave two towns in one cluster, a local minimum that further iterations
    can't escape. If one cluster accounts for nearly all the cost, the fit is retried with another
    seed and the lowest-cost result is returned.
    """
    if vectors.isEmpty():
        return Clustering(np.empty((0, 2)), 0.0)
    if k == 1:
        moments = Summarizer.metrics("mean", "variance", "count").summary(
            col("features")
        )
        mean, variance, count = vectors.select(moments).first()[0]
        return Clustering(np.array([mean]), float(sum(variance)) * (count - 1))
    results = []
    for attempt in range(_MAX_INITIALIZATIONS):
        model = KMeans(k=k, maxIter=max_iterations, seed=seed + attempt).fit(vectors)
        results.append(
            Clustering(
                np.array(model.clusterCenters()), model.summary.trainingCost, model
            )
        )
        if (
            _largest_cluster_cost(model, vectors)
            <= _MAX_CLUSTER_COST_SHARE * results[-1].cost
        ):
            break
    return min(results, key=lambda result: result.cost)


def _largest_cluster_cost(model: KMeansModel, vectors: DataFrame) -> float:
    coords = vector_to_array("features")
    cost = F.count("*") * (var_pop(coords[0]) + var_pop(coords[1]))
    cluster_costs = (
        model.transform(vectors).groupBy("prediction").agg(cost.alias("cost"))
    )
    return cluster_costs.agg(F.max("cost")).first()[0]


class CachedPoints:
    """Points cached on the executors for repeated passes; see ``packed``."""

    def __init__(self, blocks: DataFrame):
        self._blocks = blocks

    def refine(
        self, centres: np.ndarray, max_iterations: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run Lloyd's algorithm from ``centres`` and return the final centres and cluster sizes.

        Sizes come from the last assignment step. The centre of an empty cluster is left unchanged.
        """
        counts = np.zeros((len(centres), 1))
        for _ in range(max_iterations):
            counts, sums = self._moments(centres)
            new_centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
            if np.array_equal(new_centres, centres):
                break
            centres = new_centres
        return centres, counts.ravel().astype(np.int64)

    def _moments(self, centres: np.ndarray) -> list[np.ndarray]:
        """Return the point count and coordinate sums for each cluster."""

        def compute_moments(chunk: np.ndarray) -> np.ndarray:
            labels = _find_nearest_centres(chunk, centres)
            return np.array(
                [
                    np.bincount(labels, weights, len(centres))
                    for weights in (None, *chunk)
                ]
            )

        return np.hsplit(self._sum(compute_moments, (3, len(centres))).T, [1])

    def _sum(
        self, chunk_fn: Callable[[np.ndarray], np.ndarray], shape: tuple
    ) -> np.ndarray:
        """Sum ``chunk_fn`` over all chunks. A fixed number of tasks each return one partial sum."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for block in (block for batch in batches for block in batch["block"]):
                for chunk in _split_into_chunks(
                    np.frombuffer(block.as_buffer()).reshape(2, -1)
                ):
                    total += chunk_fn(chunk)
            yield pa.record_batch({"total": [total.tobytes()]})

        partial_sums = self._blocks.mapInArrow(sum_partition, "total binary").collect()
        return sum(
            (np.frombuffer(row["total"]).reshape(shape) for row in partial_sums),
            np.zeros(shape),
        )


@contextmanager
def packed(frame: DataFrame) -> Iterator[CachedPoints]:
    """Cache coordinates as binary blocks of nearby points to avoid decoding rows on every pass."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"block": [np.stack(batch.columns).tobytes()]})

    sorted_points = frame.select("lat", "lng").sortWithinPartitions(
        floor("lat") * 360 + col("lng")
    )
    blocks = sorted_points.mapInArrow(pack_batches, "block binary").coalesce(
        target_parallelism(frame.sparkSession)
    )
    with cached(blocks):
        yield CachedPoints(blocks)


def with_cluster(frame: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centre, breaking ties by the lowest ID."""

    @arrow_udf("int")
    def nearest_centre(lat: pa.Array, lng: pa.Array) -> pa.Array:
        coords = np.stack([lat, lng])
        labels = np.empty(len(lat), np.int32)
        lng_order = np.argsort(coords[1])
        chunks = _split_into_chunks(coords.take(lng_order, axis=1))
        labels[lng_order] = np.concatenate(
            [_find_nearest_centres(chunk, centres) for chunk in chunks]
        )
        return pa.array(labels)

    return frame.withColumn("cluster_id", nearest_centre("lat", "lng"))


def _split_into_chunks(coords: np.ndarray) -> list[np.ndarray]:
    """Split a (2, n) array of latitudes and longitudes into chunks that fit in the CPU cache."""
    return np.hsplit(
        coords, range(_POINTS_PER_CHUNK, coords.shape[1], _POINTS_PER_CHUNK)
    )


def _find_nearest_centres(chunk: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each point's nearest centre index, pruning candidates by the chunk's bounding box."""
    bbox_min = chunk.min(axis=1)
    bbox_max = chunk.max(axis=1)
    min_sq_dist = ((np.clip(centres, bbox_min, bbox_max) - centres) ** 2).sum(axis=1)
    max_sq_dist = (np.maximum(centres - bbox_min, bbox_max - centres) ** 2).sum(axis=1)
    candidates = np.flatnonzero(min_sq_dist <= max_sq_dist.min())
    return candidates[_squared_distances(chunk, centres[candidates]).argmin(axis=1)]


def _squared_distances(chunk: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (chunk[0, :, None] - centres[:, 0]) ** 2 + (
        chunk[1, :, None] - centres[:, 1]
    ) ** 2
