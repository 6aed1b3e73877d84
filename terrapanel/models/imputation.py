"""Impute each score of a country-year from its other observed scores."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.frames import collect_bounded
from terrapanel.functions.aggregates import DECIMALS
from terrapanel.functions.quoting import to_columns, literal, quoted
from terrapanel.models.risk_profiles import compute_score_stats

# Scores derived from each other make the correlation matrix nearly singular. The penalty keeps it invertible.
RIDGE_PENALTY = 1e-4
# Enough for every missingness pattern of sixteen scores.
MAX_PATTERNS = 2**16
MAX_ITERATIONS = 300
TOLERANCE = 1e-8


@dataclass(frozen=True)
class ScoreModel:
    """A multivariate normal distribution of the scores, which implies a regression for every missingness pattern.

    The mean is NaN for a score that was never observed in training.
    """

    scores: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray
    correlations: np.ndarray


def fit_score_model(profiles: DataFrame, scores: Sequence[str]) -> ScoreModel:
    """Fit the maximum-likelihood model to all profiles, including incomplete ones, by expectation-maximization (EM).

    Sums and cross-products are sufficient statistics for profiles with the same missingness pattern, so a single
    aggregation covers all iterations.
    """
    _, means, stddevs = compute_score_stats(profiles, scores)
    means, stddevs, correlations = (
        np.array(means, dtype=float),
        np.array(stddevs),
        np.eye(len(scores)),
    )
    if len(nonconstant := np.flatnonzero(stddevs)):
        z_scores = [
            f"({quoted(scores[i])} - ({means[i]}D)) / {stddevs[i]}D"
            for i in nonconstant
        ]
        z_means, covariance = _maximize_likelihood(
            *_compute_pattern_moments(profiles, z_scores)
        )
        z_stddevs = np.sqrt(np.diag(covariance))
        means[nonconstant] += stddevs[nonconstant] * z_means
        stddevs[nonconstant] *= z_stddevs
        correlations[np.ix_(nonconstant, nonconstant)] = covariance / np.outer(
            z_stddevs, z_stddevs
        )
    return ScoreModel(tuple(scores), means, stddevs, correlations)


def _compute_pattern_moments(
    profiles: DataFrame, values: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each missingness pattern's observed mask and summed outer products of ``(1, *values)``, nulls as 0."""
    terms = ["1D", *(f"coalesce({value}, 0)" for value in values)]
    rows, columns = np.triu_indices(len(terms))
    sums = ", ".join(
        f"sum(term_{row} * term_{column})"
        for row, column in zip(rows, columns, strict=True)
    )
    pattern = f"array({', '.join(f'{value} IS NOT NULL' for value in values)}) AS known"
    with_terms = profiles.selectExpr(
        pattern, *(f"{term} AS term_{i}" for i, term in enumerate(terms))
    )
    per_pattern = (
        with_terms.where("array_contains(known, TRUE)")
        .groupBy("known")
        .agg(*to_columns(f"array({sums})"))
    )
    masks, products = zip(
        *sorted(collect_bounded(per_pattern, MAX_PATTERNS, "patterns of known scores")),
        strict=True,
    )
    moments = np.zeros((len(masks), len(terms), len(terms)))
    moments[:, rows, columns] = moments[:, columns, rows] = np.round(products, DECIMALS)
    return np.array(masks), moments


def _maximize_likelihood(
    observed_masks: np.ndarray, moments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean and covariance by EM. Each iteration imputes all patterns' moments at once by regression."""
    counts = moments[:, 0, 0]
    identity = np.eye(observed_masks.shape[1])
    both_observed = observed_masks[:, :, np.newaxis] & observed_masks[:, np.newaxis]
    mean = np.zeros(len(identity))
    covariance = identity
    for _ in range(MAX_ITERATIONS):
        regularized = covariance + RIDGE_PENALTY * identity
        slopes = regularized @ (
            np.linalg.inv(np.where(both_observed, regularized, identity))
            * both_observed
        )
        coefficients = np.concatenate(
            [(mean - slopes @ mean)[:, :, np.newaxis], slopes], axis=2
        )
        imputed_moments = coefficients @ moments
        residual_scatter = np.tensordot(
            counts, regularized - slopes @ regularized, axes=1
        )
        mean = imputed_moments[:, :, 0].sum(axis=0) / counts.sum()
        second_moments = (
            (imputed_moments @ coefficients.mT).sum(axis=0) + residual_scatter
        ) / counts.sum()
        previous = covariance
        covariance = (second_moments + second_moments.T) / 2 - np.outer(mean, mean)
        if np.abs(covariance - previous).max() < TOLERANCE:
            break
    return mean, covariance


def impute_scores(profiles: DataFrame, model: ScoreModel) -> DataFrame:
    """Return one row per profile and score with ``observed``, leave-one-out ``predicted`` and the final ``value``."""
    means, stddevs = model.means, model.deviations
    correlations = model.correlations + RIDGE_PENALTY * np.eye(len(means))

    @F.pandas_udf("array<double>")
    def predict(observed: pd.Series) -> pd.Series:
        values = np.array(observed.tolist(), dtype=float)
        z_scores = (values - means) / np.where(stddevs > 0, stddevs, np.nan)
        estimates = np.zeros_like(values)
        patterns, pattern_ids = np.unique(
            ~np.isnan(z_scores), axis=0, return_inverse=True
        )
        for pattern_id, is_observed in enumerate(patterns):
            precision = np.linalg.inv(correlations[np.ix_(is_observed, is_observed)])
            weights = precision @ correlations[is_observed]
            # The precision matrix directly gives the regression of each observed score on the other observed scores.
            weights[:, is_observed] = np.eye(is_observed.sum()) - precision / np.diag(
                precision
            )
            row_mask = pattern_ids.ravel() == pattern_id
            estimates[row_mask] = z_scores[np.ix_(row_mask, is_observed)] @ weights
        return pd.Series(list(np.round(means + stddevs * estimates, 6)))

    stack_args = ", ".join(
        f"{literal(score)}, {quoted(score)}, nanvl(estimates[{position}], NULL)"
        for position, score in enumerate(model.scores)
    )
    key_columns = [column for column in profiles.columns if column not in model.scores]
    return (
        profiles.withColumn(
            "estimates",
            predict(F.expr(f"array({', '.join(map(quoted, model.scores))})")),
        )
        .selectExpr(
            *key_columns,
            f"stack({len(model.scores)}, {stack_args}) AS (variable, observed, predicted)",
        )
        .selectExpr(
            "* EXCEPT (predicted)",
            "observed IS NULL AS imputed",
            "predicted",
            "coalesce(observed, predicted) AS value",
        )
    )
