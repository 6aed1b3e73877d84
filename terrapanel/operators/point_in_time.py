"""Build point-in-time correct training rows, using only feature data that arrived before the target month began."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from terrapanel.catalog import KEY, get_table_sources
from terrapanel.frames import union_all
from terrapanel.functions.months import MONTH_INDEX
from terrapanel.functions.quoting import to_columns, literal
from terrapanel.operators.partials import merge_states_expr, compute_partial_states
from terrapanel.operators.rollups import MEASURES
from terrapanel.sources.sizing import repartition_by_size

# Tables whose rows have an arrival timestamp, in output column order.
POINT_IN_TIME_TABLES = ("conflict_events", "disaster_alerts", "epidemic_daily")
POINT_IN_TIME_FEATURES = tuple(
    source.feature_name(measure.name)
    for table in POINT_IN_TIME_TABLES
    for source in get_table_sources(table)
    for measure in MEASURES[table]
    if measure.name not in source.unreported
)


def compute_states_by_arrival(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the partial states of each table's cells by arrival month index (``arrived``)."""
    arrival_expr = "year(retrieved_at_utc) * 12 + month(retrieved_at_utc) AS arrived"
    return union_all(
        compute_partial_states(table, df.selectExpr("*", arrival_expr), "arrived")
        for table, df in silver_tables.items()
    )


def build_targets(states_df: DataFrame, feature: str) -> DataFrame:
    """Return the key and final value (``target``) of each cell of the given feature."""
    feature_states_df = states_df.filter(f"feature = {literal(feature)}")
    return (
        feature_states_df.groupBy(*KEY, "kind")
        .agg(*to_columns(f"{merge_states_expr()} AS target"))
        .drop("kind")
    )


def point_in_time_join(targets_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Add to each row of :func:`build_targets` every feature's latest monthly value as of the start of its month.

    A cell gets a new version for each month in which its rows arrived, available once both the arrival month and the
    cell's month have ended. Versions and targets are unioned into one timeline per country, and a running maximum
    forward-fills the latest version of the latest month. This needs one shuffle and no join, and the date range bounds
    each country's partition. ``oldest_age`` is the age in months of the oldest cell that a row uses.
    """
    arrival_window = f"OVER (PARTITION BY {', '.join(KEY)}, feature ORDER BY arrived)"
    version_expr = f"struct({MONTH_INDEX} AS month_index, arrived, {merge_states_expr(arrival_window)} AS value) AS version"
    effective_month_expr = f"IF(feature IS NULL, {MONTH_INDEX}, greatest({MONTH_INDEX}, arrived) + 1) AS moment"
    latest_version_exprs = (
        f"max(IF(feature = '{feature}', version, NULL)) OVER (PARTITION BY iso3, country ORDER BY moment) AS {feature}"
        for feature in POINT_IN_TIME_FEATURES
    )
    oldest_month_expr = f"least({', '.join(f'{feature}.month_index' for feature in POINT_IN_TIME_FEATURES)})"
    value_exprs = (
        f"{feature}.value AS {feature}" for feature in POINT_IN_TIME_FEATURES
    )
    return (
        repartition_by_size(
            union_all([states_df.filter("arrived IS NOT NULL"), targets_df]),
            "iso3",
            "country",
            weight=4,
        )
        .selectExpr(*KEY, "feature", "target", version_expr, effective_month_expr)
        .selectExpr("*", *latest_version_exprs)
        .filter("feature IS NULL")
        .selectExpr(
            *KEY,
            "target",
            *value_exprs,
            f"{MONTH_INDEX} - {oldest_month_expr} AS oldest_age",
        )
    )
