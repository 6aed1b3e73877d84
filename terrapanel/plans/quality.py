"""Data quality checks on the sources: declared rules, country codes and names, labels and counts."""

from pyspark.sql import DataFrame, SparkSession

from terrapanel.frames import union_all
from terrapanel.inputs import (
    load_cleaned_table,
    load_panel_keys,
    load_silver_columns,
    load_silver_table,
    silver_tables,
)
from terrapanel.operators import countries, coverage, epidemic, indicators
from terrapanel.operators.cleaning import clean
from terrapanel.operators.rollups import MEASURES
from terrapanel.operators.rules import check_rules
from terrapanel.operators.silver import to_silver
from terrapanel.session import run_concurrently
from terrapanel.sources.folders import prepare_output_folder
from terrapanel.sources.tables import read_table, read_tables


def declared_rule_checks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the validation checks declared for each source, and write the verdicts to ``reports/rule_checks``."""
    silver = silver_tables(spark, input_dir)
    cleaned = {table: clean(table, df) for table, df in silver.items()}
    # Each rolled-up table feeds two checks, so materialize it to read the raw rows only once.
    cleaned |= run_concurrently(
        spark, {table: cleaned[table].materialized for table in MEASURES}
    )
    return (prepare_output_folder(spark, output_dir) / "reports/rule_checks").write_csv(
        check_rules(silver, cleaned)
    )


def country_name_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find country-months that are split across feature rows because sources spell the country differently."""
    return coverage.find_name_conflicts(load_panel_keys(spark, input_dir))


def country_code_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find accepted country codes that are malformed or unknown and would never join to other sources."""
    lookup = read_table(spark, input_dir, "post_lookup")
    return countries.find_invalid_codes(
        load_silver_columns(spark, input_dir, "iso3"), lookup
    )


def recover_rejected_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest country codes for rejected rows based on other rows with the same country name."""
    return countries.suggest_codes(
        load_silver_columns(spark, input_dir, "iso3", "country")
    )


def resolve_country_identities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the codes and names that refer to the same territory, linked by shared spellings and former codes."""
    mentions = union_all(
        to_silver(table, raw).selectExpr(f"'{table}' AS source", "iso3", "country")
        for table, raw in read_tables(spark, input_dir).items()
    )
    return countries.resolve_territories(mentions)


def cumulative_decreases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the months in which a country's cumulative epidemic total decreases."""
    return epidemic.find_decreasing_totals(
        load_cleaned_table(spark, input_dir, "epidemic_daily").rows
    )


def confirm_missing_daily_as_zero(spark: SparkSession, input_dir: str) -> DataFrame:
    """Use the cumulative totals to check whether missing daily counts can be treated as zero."""
    return epidemic.check_implied_zeros(
        load_silver_table(spark, input_dir, "epidemic_daily")
    )


def indicator_label_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find distinct indicator labels that map to the same feature column."""
    return indicators.find_label_collisions(
        silver_tables(spark, input_dir, tuple(indicators.LABEL_COLUMNS))
    )


def health_missing_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize which health rows are excluded from the features and why, per indicator and year."""
    return indicators.count_health_row_outcomes(
        load_silver_table(spark, input_dir, "health_statistics")
    )
