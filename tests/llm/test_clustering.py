"""Test the vantage-point tree against brute-force search, and k-means against Lloyd's algorithm in pure Python."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terrapanel.llm.clustering import cluster_embeddings
from terrapanel.llm.queries import cluster_vectors, load_reference_sql
from terrapanel.llm.vantage_tree import VantagePointTree
from tests.llm.corpora import make_df, with_conflicting_columns
from tests.support import assert_same_rows, run_sql

EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def nearest(vector: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    distance, cluster_id = min(
        (sum((x - y) ** 2 for x, y in zip(vector, centroid)), n)
        for n, centroid in enumerate(centroids)
    )
    return cluster_id, distance


def reference_k_means(
    rows: list[tuple], clusters: int, rounds: int
) -> tuple[Counter, list[list[int]]]:
    points = [
        (vec_id, [math.floor(64 * x) for x in embedding]) for vec_id, embedding in rows
    ]
    points_by_hash = sorted(
        points,
        key=lambda row: (
            row[0] is None,
            hashlib.sha256(f"1:{row[0]}".encode()).digest(),
            row[1],
        ),
    )
    centroids = [vector for _, vector in points_by_hash[:clusters]]
    for _ in range(rounds):
        groups = [
            [v for _, v in points if nearest(v, centroids)[0] == n]
            for n in range(len(centroids))
        ]
        centroids = [
            [sum(coords) // len(coords) for coords in zip(*group)] or previous
            for group, previous in zip(groups, centroids)
        ]
    return (
        Counter((vec_id, *nearest(vector, centroids)) for vec_id, vector in points),
        centroids,
    )


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        cluster_vectors(spark, medium_dir),
        run_sql(load_reference_sql("embedding_clusters"), medium_dir),
    )


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0),
    st.integers(1, 70),
    st.integers(1, 4),
    st.sampled_from([1, 3, 100_000_007]),
    st.integers(1, 5),
)
def test_tree_finds_nearest_centroid_and_breaks_ties_by_index(
    seed, clusters, dimensions, scale, leaf_size
):
    """A small grid makes ties and centroids exactly on the pruning radius common."""
    rng = np.random.default_rng(seed)
    centroids, vectors = (
        scale * rng.integers(-3, 4, (count, dimensions)) for count in (clusters, 40)
    )
    actual = zip(*VantagePointTree(centroids, leaf_size).nearest(vectors))
    assert list(actual) == [
        nearest(vector, centroids.tolist()) for vector in vectors.tolist()
    ]


def test_distances_are_exact_beyond_double_precision():
    centroids = np.array(
        [[10**9, 2], [10**9, 1], [10**9, 0], [-(10**9), 1], [-(10**9), 3], [10**9, -1]]
    )
    cluster_ids, distances = VantagePointTree(centroids, 1).nearest(
        np.zeros((1, 2), np.int64)
    )
    assert (cluster_ids[0], distances[0]) == (2, 10**18)


def test_search_visits_few_nodes_in_large_tree():
    centroids, vectors = (
        np.random.default_rng(count).integers(0, 10_000, (count, 3))
        for count in (4_000, 200)
    )
    *_, visits = VantagePointTree(centroids).search(vectors)
    assert visits.mean() < 40


def test_matches_reference_k_means_with_invalid_and_duplicate_vectors(spark):
    rng = random.Random(0)
    valid_rows = [
        (n, [rng.randint(-300, 300) / 128 for _ in range(3)]) for n in range(-20, 180)
    ]
    valid_rows += [(1_000 + n, [-0.5, 0.25, 0.0]) for n in range(100)] + [
        valid_rows[0],
        (None, [1.0, -1.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 4,
        [1.0, None, 2.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
    ]
    df = with_conflicting_columns(
        make_df(
            spark, valid_rows + list(enumerate(invalid_vectors, 500)), EMBEDDING_SCHEMA
        )
    )
    result = cluster_embeddings(
        df.selectExpr("*", "1 AS vector", "2 AS cluster"),
        clusters=12,
        dimensions=3,
        rounds=2,
    )

    members, centroids = reference_k_means(valid_rows, clusters=12, rounds=2)
    assert Counter(map(tuple, result.members.collect())) == members
    assert [
        row.centroid for row in result.clusters.orderBy("cluster").collect()
    ] == centroids
    assert result.inertia == sum(
        distance * count for (*_, distance), count in members.items()
    )


@pytest.mark.parametrize(
    ("rows", "sizes"), [([], []), ([(1, [0.5]), (2, [0.5])], [2, 0])]
)
def test_caps_clusters_at_vector_count_and_keeps_empty_clusters(spark, rows, sizes):
    result = cluster_embeddings(
        make_df(spark, rows, EMBEDDING_SCHEMA), clusters=5, dimensions=1
    )
    assert [(row.centroid, row.size) for row in result.clusters.collect()] == [
        ([32], size) for size in sizes
    ]
    assert result.members.count() == len(rows) and result.inertia == 0


def test_rejects_overflow_and_oversized_broadcast(spark):
    with pytest.raises(ValueError, match="overflow"):
        cluster_embeddings(
            make_df(spark, [(1, [1e9])], EMBEDDING_SCHEMA), clusters=1, dimensions=1
        )
    with pytest.raises(ValueError, match="Clusters times dimensions"):
        cluster_embeddings(
            make_df(spark, [], EMBEDDING_SCHEMA), clusters=1 << 20, dimensions=1024
        )
