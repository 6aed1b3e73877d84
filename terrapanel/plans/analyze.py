"""Analysis jobs for individual sources, at a finer grain than the feature table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from terrapanel.inputs import load_cleaned_table, load_silver_table
from terrapanel.operators import conflict, disasters, indicators
from terrapanel.operators.silver import filter_accepted_rows
from terrapanel.sources.folders import materialize, prepare_output_folder
from terrapanel.sources.tables import read_table

HOTSPOTS_PER_COUNTRY = 5
SELECTED_HEALTH_INDICATORS = (
    "whs_hs_life",
    "whs_hs_beds",
    "whs_hs_vac_1",
    "whs_hs_water",
    "whs_hs_spend",
    "whs_hs_sleep",
)


def conflict_source_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the workbooks, districts and rows behind each conflict country-month in ``side_tables/conflict_sources``."""
    counts_df = conflict.count_provenance(
        load_silver_table(spark, input_dir, "conflict_events", spread=True)
    )
    return (
        prepare_output_folder(spark, output_dir) / "side_tables/conflict_sources"
    ).write_table(counts_df)


def reconcile_conflict_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile conflict row and event counts between the source sheets and the dated features."""
    return conflict.reconcile_counts(
        load_silver_table(spark, input_dir, "conflict_events")
    )


def conflict_geography_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up annual conflict counts to province, country, region and global levels."""
    lookup_df = read_table(spark, input_dir, "post_lookup")
    return conflict.roll_up_by_geography(
        load_silver_table(spark, input_dir, "conflict_events"), lookup_df
    )


def conflict_hotspots(
    spark: SparkSession, input_dir: str, count: int = HOTSPOTS_PER_COUNTRY
) -> DataFrame:
    """Return the top districts by deaths from political violence for each country and year."""
    district_deaths_df = materialize(
        conflict.aggregate_district_deaths(
            load_silver_table(spark, input_dir, "conflict_events")
        )
    )
    return conflict.rank_districts_by_deaths(district_deaths_df, count)


def district_conflict_spikes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag months in which a district's conflict event count spikes above its trailing 12-month baseline."""
    return conflict.detect_spikes(
        load_silver_table(spark, input_dir, "conflict_events", spread=True)
    )


def forecast_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the published conflict forecasts against the deaths that were later recorded."""
    forecasts_df = load_cleaned_table(spark, input_dir, "conflict_forecasts").rows
    return conflict.backtest_forecasts(
        forecasts_df, load_silver_table(spark, input_dir, "conflict_events")
    )


def disaster_counts_by_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count disaster alerts per country and month, with one column per event type."""
    return disasters.count_alerts_by_type(
        load_silver_table(spark, input_dir, "disaster_alerts")
    )


def disaster_active_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the days with an active disaster per country and month, across all months each disaster spans."""
    return disasters.active_days(load_silver_table(spark, input_dir, "disaster_alerts"))


def health_by_disaggregation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build annual health features disaggregated by population group."""
    return indicators.compute_health_means_by_group(
        filter_accepted_rows(load_silver_table(spark, input_dir, "health_statistics"))
    )


def selected_health_indicators_wide(
    spark: SparkSession,
    input_dir: str,
    features: Sequence[str] = SELECTED_HEALTH_INDICATORS,
) -> DataFrame:
    """Pivot the selected health indicators into a monthly table with a fixed set of columns."""
    return indicators.pivot_selected_indicators(
        load_cleaned_table(spark, input_dir, "health_statistics").rows, features
    )
