"""Lloyd's k-means on embeddings, using integer arithmetic so results do not depend on partitioning or task retries.

Each iteration builds a vantage-point tree over the centroids and broadcasts it. Tasks look up each vector's nearest
centroid and emit one partial sum per cluster, so vectors are never shuffled and skewed cluster sizes are safe.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.frames import create_local_df
from terrapanel.llm.vantage_tree import VantagePointTree
from terrapanel.sources.folders import materialize

# Limit on clusters * dimensions, which bounds the size of everything that is collected or broadcast.
MAX_CENTROID_VALUES = 1 << 22
# The squared distance between two vectors with at most this norm fits in a 64-bit integer.
MAX_VECTOR_NORM = 1.5e9


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster assignments and per-cluster statistics from a k-means run.

    ``members`` has columns ``(vec_id, cluster, distance)`` and ``clusters`` has ``(cluster, centroid, size, inertia)``.
    Distances are squared, and a cluster's inertia is their sum. There may be fewer clusters than requested.
    """

    members: DataFrame
    clusters: DataFrame
    inertia: int


def cluster_embeddings(
    embeddings_df: DataFrame,
    clusters: int,
    dimensions: int,
    rounds: int = 10,
    scale: int = 64,
    seed: int = 1,
) -> ClusteringResult:
    """Cluster ``(vec_id, embedding)`` rows after quantizing each component ``x`` to ``floor(scale * x)``.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each iteration assigns
    every vector to its nearest centroid, breaking ties by lowest index, and updates each centroid to the floor of its
    vectors' mean. Empty clusters keep their centroid. A final assignment follows the last iteration.

    Embeddings that are null, do not match ``dimensions``, or have a null or non-finite component are dropped. Rows
    are not deduplicated, and null ids sort last during initialization. With fewer vectors than ``clusters``, the
    cluster count equals the vector count, so empty input yields no clusters. Other columns are ignored. A scaled
    vector whose norm exceeds ``MAX_VECTOR_NORM`` raises an error because its distances could overflow; use a smaller
    ``scale``.
    """
    if min(clusters, dimensions) < 1 or clusters * dimensions > MAX_CENTROID_VALUES:
        raise ValueError(
            f"Clusters times dimensions must be between 1 and {MAX_CENTROID_VALUES}"
        )
    points_df = materialize(_quantize_embeddings(embeddings_df, dimensions, scale))
    centroids = _init_centroids(points_df, clusters, dimensions, seed)
    for _ in range(rounds if len(centroids) else 0):
        previous_centroids, centroids = centroids, _update_centroids(
            points_df, centroids
        )
        if np.array_equal(previous_centroids, centroids):
            break

    members_df = materialize(assign(points_df, centroids))
    cluster_stats = {
        row[0]: row[1:]
        for row in members_df.groupBy("cluster")
        .agg(F.count("*"), F.sum("distance"))
        .collect()
    }
    rows = [
        dict(
            zip(("size", "inertia"), cluster_stats.get(cluster_id, (0, 0))),
            cluster=cluster_id,
            centroid=centroid,
        )
        for cluster_id, centroid in enumerate(centroids.tolist())
    ]
    summary_df = create_local_df(
        points_df.sparkSession,
        rows,
        "cluster INT, centroid ARRAY<BIGINT>, size BIGINT, inertia BIGINT",
    )
    return ClusteringResult(members_df, summary_df, sum(row["inertia"] for row in rows))


def assign(points_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign each row to its nearest centroid and return ``(vec_id, cluster, distance)``.

    The ``vector`` column must hold integer arrays with the same dimensions as the centroids.
    """
    schema = "vec_id BIGINT, cluster INT, distance BIGINT"
    if not len(centroids):
        return create_local_df(points_df.sparkSession, [], schema)
    tree = points_df.sparkSession.sparkContext.broadcast(VantagePointTree(centroids))
    dimensions = centroids.shape[1]

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster_ids, distances = tree.value.nearest(
                _to_matrix(batch["vector"], dimensions)
            )
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "cluster": cluster_ids.astype("i4"),
                    "distance": distances,
                }
            )

    return points_df.select("vec_id", "vector").mapInArrow(assign_batches, schema)


def _quantize_embeddings(
    embeddings_df: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    is_valid = f"array_size(embedding) = {dimensions} AND forall(embedding, x -> abs(x) < double('Infinity'))"
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return embeddings_df.filter(is_valid).selectExpr(
        "bigint(vec_id) AS vec_id", vector_expr
    )


def _init_centroids(
    points_df: DataFrame, clusters: int, dimensions: int, seed: int
) -> np.ndarray:
    hashed_df = points_df.select(
        F.sha2(F.concat(F.lit(f"{seed}:"), "vec_id"), 256).alias("lot"), "vector"
    )
    sampled_rows = (
        hashed_df.orderBy(F.asc_nulls_last("lot"), "vector").limit(clusters).collect()
    )
    return _to_matrix(
        pa.array([row.vector for row in sampled_rows], pa.list_(pa.int64())), dimensions
    )


def _update_centroids(points_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    tree = points_df.sparkSession.sparkContext.broadcast(VantagePointTree(centroids))
    shape = centroids.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        sizes = np.zeros(shape[0], np.int64)
        for batch in batches:
            vectors = _to_matrix(batch["vector"], shape[1])
            cluster_ids, _ = tree.value.nearest(vectors)
            np.add.at(sums, cluster_ids, vectors)
            sizes += np.bincount(cluster_ids, minlength=len(sizes))
        if len(non_empty_ids := np.flatnonzero(sizes)):
            yield pa.record_batch(
                {
                    "cluster": non_empty_ids,
                    "size": sizes[non_empty_ids],
                    "sums": list(sums[non_empty_ids]),
                }
            )

    totals = (
        points_df.select("vector")
        .mapInArrow(
            compute_partial_sums, "cluster BIGINT, size BIGINT, sums ARRAY<BIGINT>"
        )
        .selectExpr("cluster", "size", "posexplode(sums) AS (dimension, amount)")
        .groupBy("cluster", "dimension")
        .sum("amount", "size")
        .toArrow()
    )
    tree.destroy()
    cluster, dimension, component_sum, size = (
        column.to_numpy() for column in totals.columns
    )
    updated_centroids = centroids.copy()
    updated_centroids[cluster, dimension] = component_sum // size
    return updated_centroids


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().reshape(-1, dimensions)
    if (np.linalg.norm(matrix, axis=1) > MAX_VECTOR_NORM).any():
        raise ValueError(
            f"A scaled vector is longer than {MAX_VECTOR_NORM:g}, so its distances would overflow"
        )
    return matrix
