"""Feature distributions: scaling across countries, year-over-year drift and overall quantiles.

An annual value is the same for all twelve months, so annual cells are processed once and then weighted or expanded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from terrapanel.catalog import ANNUAL_KEY
from terrapanel.functions.aggregates import DECIMALS
from terrapanel.functions.quoting import to_columns, sql_literals
from terrapanel.operators.ranking import ROWS_PER_TASK, with_running_totals
from terrapanel.operators.reshape import monthly
from terrapanel.sources.folders import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_ROUNDED_VALUE = f"round(value, {DECIMALS}) AS value"
_MONTHS_COVERED = "IF(month IS NULL, 12L, 1L)"


def _summarize_groups(
    df: DataFrame, group_cols: Sequence[str], *aggregates: str
) -> tuple[DataFrame, int]:
    """Return the per-group aggregates and the row count of the largest group.

    The aggregates are materialized so that Spark can plan joins using their actual size.
    """
    summary = materialize(
        df.groupBy(*group_cols).agg(*to_columns(*aggregates, "count(*) AS _rows"))
    )
    return (
        summary.drop("_rows"),
        summary.selectExpr("coalesce(max(_rows), 0)").first()[0],
    )


def scale_among_peers(
    cells: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute each monthly cell's z-score and mid-rank percentile among all cells of the same feature and month."""
    group_cols = ["feature", "year", "period"]
    rounded = materialize(
        cells.selectExpr(
            *ANNUAL_KEY, "coalesce(month, 0) AS period", "feature", _ROUNDED_VALUE
        )
    )
    stddev = "IF(min(value) < max(value), stddev_pop(value), NULL) AS deviation"
    moments, max_group_size = _summarize_groups(
        rounded, group_cols, "count(*) AS peer_count", "avg(value) AS mean", stddev
    )
    ranked = with_running_totals(
        rounded, group_cols, {"peers": "1"}, max_group_size, rows_per_task
    )
    scaled = ranked.join(moments, group_cols).selectExpr(
        *ANNUAL_KEY,
        "nullif(period, 0) AS month",
        "feature",
        "value",
        "peer_count",
        f"round(try_divide(value - mean, deviation), {DECIMALS}) AS z_score",
        "(peers_through - peers_tied / 2) / peer_count AS percentile",
    )
    return monthly(scaled)


def drift_by_year(cells: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Compute each feature's year-over-year drift: both years' means and the exact Kolmogorov-Smirnov distance."""
    group_cols = ["feature", "year"]
    # Each cell is used in two comparisons: as the current sample for its own year and the previous sample for the next.
    stack_expr = f"stack(2, year, {_MONTHS_COVERED}, 0L, year + 1, 0L, {_MONTHS_COVERED}) AS (year, current, previous)"
    histogram = materialize(
        cells.selectExpr("feature", "year", "month", _ROUNDED_VALUE)
        .selectExpr("feature", "value", stack_expr)
        .groupBy(*group_cols, "value")
        .agg(*to_columns("sum(current) AS current", "sum(previous) AS previous"))
    )
    totals, max_group_size = _summarize_groups(
        histogram,
        group_cols,
        "sum(current) AS cell_count",
        "sum(previous) AS previous_count",
        "try_divide(sum(value * current), sum(current)) AS mean_value",
        "try_divide(sum(value * previous), sum(previous)) AS previous_mean",
    )
    weights = {"current": "current", "previous": "previous"}
    ks_distance = "max(abs(current_through / cell_count - previous_through / previous_count)) AS ks_distance"
    return (
        with_running_totals(
            histogram, group_cols, weights, max_group_size, rows_per_task
        )
        .join(totals.filter("cell_count > 0 AND previous_count > 0"), group_cols)
        .groupBy(*totals.columns)
        .agg(*to_columns(ks_distance))
    )


def estimate_quantiles(
    cells: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate each feature's quantiles from a mergeable sketch, with relative rank error at most ``1 / accuracy``."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles = cells.groupBy("feature").agg(
        *to_columns(
            f"sum({_MONTHS_COVERED}) AS cell_count",
            f"percentile_approx(value, array({fractions}), {accuracy}) AS quantiles",
        )
    )
    explode_expr = f"explode(map_from_arrays(array({sql_literals(percentiles)}), quantiles)) AS (percent, quantile)"
    return quantiles.selectExpr("*", explode_expr).selectExpr(
        "feature", "percent", "cell_count", "quantile"
    )
