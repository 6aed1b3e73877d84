"""Peer group clustering and principal component analysis of the risk index scores."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.frames import create_local_df
from terrapanel.functions.aggregates import has_variance
from terrapanel.functions.quoting import to_columns, quoted
from terrapanel.models.vectors import in_stable_order, with_vector
from terrapanel.session import run_concurrently
from terrapanel.sources.folders import materialize

_GROUPS_SCHEMA = "iso3 STRING, cluster INT, cluster_size BIGINT, distance DOUBLE"
_LOADINGS_SCHEMA = "component INT, variable STRING, loading DOUBLE, explained_share DOUBLE, row_count BIGINT"


def compute_mean_profiles(
    df: DataFrame, key: Sequence[str], scores: Sequence[str]
) -> DataFrame:
    """Compute the mean of each score per key, ignoring nulls."""
    return df.groupBy(*key).agg(
        *to_columns(*(f"avg({quoted(score)}) AS {quoted(score)}" for score in scores))
    )


def compute_score_stats(
    df: DataFrame, scores: Sequence[str]
) -> tuple[int, list[float | None], list[float]]:
    """Return the row count and each score's mean and population standard deviation (exactly 0 for a constant score)."""
    columns = [quoted(score) for score in scores]
    means = ", ".join(f"double(avg({column}))" for column in columns)
    stddevs = ", ".join(
        f"IF({has_variance(f'min({name})', f'max({name})')}, stddev_pop({name}), 0)"
        for name in columns
    )
    return tuple(
        df.selectExpr("count(*)", f"array({means})", f"array({stddevs})").first()
    )


def cluster_peer_groups(
    df: DataFrame, scores: Sequence[str], max_clusters: int, num_runs: int = 4
) -> DataFrame:
    """Cluster the countries with no missing scores by k-means on their standardized mean scores.

    K-means can converge to a poor local optimum, so the best of several seeded runs is kept.
    """
    profiles = materialize(compute_mean_profiles(df, ["iso3"], scores).dropna())
    count, means, stddevs = compute_score_stats(profiles, scores)
    if count == 0:
        return create_local_df(df.sparkSession, [], _GROUPS_SCHEMA)
    feature_columns = [f"z{position}" for position in range(len(scores))]
    z_scores = (
        (
            f"({quoted(score)} - ({mean!r}D)) / {stddev!r}D AS {name}"
            if stddev
            else f"0D AS {name}"
        )
        for name, score, mean, stddev in zip(
            feature_columns, scores, means, stddevs, strict=True
        )
    )
    points = in_stable_order(profiles, ["iso3"], count).selectExpr("iso3", *z_scores)
    assignments = _assign_clusters(points, feature_columns, max_clusters, num_runs)
    centroids = assignments.groupBy("cluster").agg(
        *to_columns(
            "count(*) AS cluster_size",
            *(f"avg({name}) AS centre_{name}" for name in feature_columns),
        )
    )
    distance = f"sqrt({' + '.join(f'power({name} - centre_{name}, 2)' for name in feature_columns)}) AS distance"
    # The centroids are safe to broadcast: there is only one row per cluster.
    return assignments.join(F.broadcast(centroids), "cluster").selectExpr(
        "iso3", "cluster", "cluster_size", distance
    )


def _assign_clusters(
    points: DataFrame, feature_columns: Sequence[str], max_clusters: int, num_runs: int
) -> DataFrame:
    """Assign each point to a cluster using the lowest-cost k-means run.

    MLlib requires at least two clusters, and its initialization steps must find a distinct point for each.
    """
    num_clusters = (
        points.selectExpr(*feature_columns).distinct().limit(max_clusters).count()
    )
    if num_clusters < 2:
        return points.selectExpr("*", "0 AS cluster")
    vectors = with_vector(points, feature_columns)
    k_means = partial(
        KMeans,
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=100,
        predictionCol="cluster",
    )
    fit_jobs = {
        f"seed {seed}": partial(k_means(seed=seed).fit, vectors)
        for seed in range(num_runs)
    }
    models = run_concurrently(points.sparkSession, fit_jobs)
    # Round the costs so that floating-point summation order does not change which run is selected.
    return min(
        models.values(), key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    ).transform(vectors)


def compute_principal_components(
    df: DataFrame, scores: Sequence[str], num_components: int
) -> DataFrame:
    """Return the leading eigenvectors of the score correlation matrix, computed on rows with no missing scores.

    Each is signed so that its largest-magnitude loading is positive. The result is empty if there are too few rows or
    any score is constant.
    """
    complete_df = df.selectExpr(*map(quoted, scores)).dropna()
    count, _, stddevs = compute_score_stats(complete_df, scores)
    loadings = []
    if count > num_components and all(stddevs):
        (correlations,) = Correlation.corr(
            with_vector(complete_df, map(quoted, scores)), "features"
        ).first()
        variances, eigenvectors = np.linalg.eigh(correlations.toArray())
        for component, index in enumerate(
            np.argsort(-variances)[:num_components], start=1
        ):
            vector = eigenvectors[:, index]
            vector = vector * np.sign(vector[np.abs(vector).argmax()])
            base_row = {
                "component": component,
                "explained_share": variances[index] / len(scores),
                "row_count": count,
            }
            for score, loading in zip(scores, vector, strict=True):
                loadings.append(base_row | {"variable": score, "loading": loading})
    return create_local_df(df.sparkSession, loadings, _LOADINGS_SCHEMA)
