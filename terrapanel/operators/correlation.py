"""Feature correlations and correlation-based feature selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from terrapanel.catalog import ANNUAL_KEY
from terrapanel.frames import collect_bounded, join_null_safe, create_local_df
from terrapanel.functions.aggregates import pearson, has_variance
from terrapanel.functions.months import MONTH_INDEX, month_from_index, year_from_index
from terrapanel.functions.quoting import to_columns, literal, sql_literals
from terrapanel.operators import pair_moments
from terrapanel.operators.reshape import monthly
from terrapanel.sources.sizing import repartition_by_size

LEAD_MONTHS = (1, 3, 6, 12)
HIGH_CORRELATION_THRESHOLD = 0.9
MAX_CORRELATED_PAIRS = 1_000_000


def compute_correlation_matrix(cells: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over its shared keys (upper triangle and diagonal only).

    This avoids a self-join. One shuffle groups the cells by country-year (at most twelve per feature), tasks reduce
    thousands of groups at a time to one row per feature pair, and these partial aggregates are then merged.
    """
    country_years = cells.groupBy(*ANNUAL_KEY).agg(
        *to_columns("collect_list(struct(feature, month, value)) AS cells")
    )
    partial_moments = country_years.select("cells").mapInArrow(
        pair_moments.summarize, pair_moments.SCHEMA
    )
    pair_window = "OVER (PARTITION BY feature_a, feature_b)"
    mean_deltas = (
        f"mean_{side} - sum(pair_count * mean_{side}) {pair_window} / sum(pair_count) {pair_window} AS step_{side}"
        for side in "ab"
    )
    coefficient = pearson(
        "sum(products + pair_count * step_a * step_b)",
        "sum(squares_a + pair_count * step_a * step_a)",
        "sum(squares_b + pair_count * step_b * step_b)",
    )
    both_vary = f"{has_variance('min(low_a)', 'max(high_a)')} AND {has_variance('min(low_b)', 'max(high_b)')}"
    return (
        partial_moments.selectExpr("*", *mean_deltas)
        .groupBy("feature_a", "feature_b")
        .agg(
            *to_columns(
                "sum(pair_count) AS pair_count",
                f"IF({both_vary}, {coefficient}, NULL) AS correlation",
            )
        )
    )


def compute_pairwise_correlations(cells: DataFrame) -> DataFrame:
    """Return :func:`compute_correlation_matrix` without the diagonal.

    The coefficient is null if either feature is constant.
    """
    return compute_correlation_matrix(cells).filter("feature_a <> feature_b")


def compute_lead_correlations(
    cells: DataFrame, target: str, lead_months: Sequence[int] = LEAD_MONTHS
) -> DataFrame:
    """Correlate each feature with the same country's ``target`` feature ``lead_months`` calendar months later.

    Each cell joins to a single row holding all outcomes for its country-year, so the join has no hot key and an annual
    cell is shuffled once rather than once per month.
    """
    lagged_index = f"{MONTH_INDEX} - lag_months"
    outcome = f"struct({month_from_index(lagged_index)} AS paired_month, lag_months, value AS outcome) AS outcome"
    outcomes = (
        monthly(
            repartition_by_size(
                cells.filter(f"feature = {literal(target)}"), "iso3", "country"
            )
        )
        .selectExpr("*", f"explode(array({sql_literals(lead_months)})) AS lag_months")
        .selectExpr(
            "iso3", "country", f"{year_from_index(lagged_index)} AS year", outcome
        )
        .groupBy(*ANNUAL_KEY)
        .agg(*to_columns("collect_list(outcome) AS outcomes"))
    )
    coefficient = pearson(
        "covar_pop(value, outcome)", "var_pop(value)", "var_pop(outcome)"
    )
    both_vary = f"{has_variance('min(value)', 'max(value)')} AND {has_variance('min(outcome)', 'max(outcome)')}"
    return (
        join_null_safe(cells, outcomes, ANNUAL_KEY)
        .selectExpr("feature", "month", "value", "inline(outcomes)")
        .filter("month IS NULL OR month = paired_month")
        .groupBy("feature", "lag_months")
        .agg(
            *to_columns(
                "count(*) AS pair_count",
                f"IF({both_vary}, {coefficient}, NULL) AS correlation",
            )
        )
    )


def prune_redundant_features(
    cells: DataFrame, threshold: float = HIGH_CORRELATION_THRESHOLD
) -> DataFrame:
    """Greedily select features by descending coverage, dropping any that is highly correlated with a selected one.

    The data is first reduced to the correlation matrix, whose diagonal also gives each feature's cell count. Only the
    diagonal and the highly correlated pairs are collected to the driver, as the selection is inherently sequential.
    """
    pairs_df = compute_correlation_matrix(cells).filter(
        f"feature_a = feature_b OR abs(correlation) >= {threshold}D"
    )
    pairs = collect_bounded(
        pairs_df, MAX_CORRELATED_PAIRS, "pairs of closely correlated features"
    )
    cell_counts = {a: count for a, b, count, _ in pairs if a == b}
    correlated_pairs = {
        frozenset((a, b)): correlation for a, b, _, correlation in pairs if a != b
    }

    selected, results = [], []
    for position, feature in enumerate(
        sorted(cell_counts, key=lambda name: (-cell_counts[name], name)), start=1
    ):
        replacement = next(
            (
                other
                for other in selected
                if frozenset((feature, other)) in correlated_pairs
            ),
            None,
        )
        if replacement is None:
            selected.append(feature)
        results.append(
            {
                "feature": feature,
                "position": position,
                "cell_count": cell_counts[feature],
                "kept": replacement is None,
                "replaced_by": replacement,
                "correlation": correlated_pairs.get(frozenset((feature, replacement))),
            }
        )
    schema = "feature STRING, position INT, cell_count BIGINT, kept BOOLEAN, replaced_by STRING, correlation DOUBLE"
    return create_local_df(cells.sparkSession, results, schema)
