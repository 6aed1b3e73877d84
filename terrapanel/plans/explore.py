"""Exploratory analysis of the cleaned sources: missingness, coverage and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapanel.catalog import FATALITIES_FEATURE
from terrapanel.inputs import (
    load_cleaned_tables,
    feature_cells,
    load_panel_keys,
    load_silver_table,
)
from terrapanel.operators import correlation, coverage, distributions, profiling
from terrapanel.operators.ranking import get_top_rows
from terrapanel.operators.silver import filter_accepted_rows
from terrapanel.sources.folders import materialize, prepare_output_folder
from terrapanel.sources.tables import read_table

MISSINGNESS_REPORT = "reports/missingness"
COVERAGE_REPORT = "reports/source_coverage"
CORRELATION_REPORT = "reports/correlations"
TEMPORAL_COVERAGE_TABLE = "exploration/temporal_coverage"

TOP_COUNT = 25


def missingness_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the missing values in every column of every cleaned table."""
    report = profiling.compute_missingness(load_cleaned_tables(spark, input_dir))
    return (prepare_output_folder(spark, output_dir) / MISSINGNESS_REPORT).write_csv(
        report
    )


def top_missing_columns(
    spark: SparkSession, input_dir: str, count: int = TOP_COUNT
) -> DataFrame:
    """Return the cleaned columns with the highest rate of missing values."""
    report = profiling.compute_missingness(load_cleaned_tables(spark, input_dir))
    return get_top_rows(
        report,
        count,
        F.desc("missing_rate"),
        F.desc("missing_rows"),
        "source",
        "column_name",
    )


def source_coverage_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each cleaned source's size, country coverage and date range."""
    summary = coverage.summarize_sources(load_cleaned_tables(spark, input_dir))
    return (prepare_output_folder(spark, output_dir) / COVERAGE_REPORT).write_csv(
        summary
    )


def country_temporal_coverage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the date range and completeness for each source and country."""
    report = coverage.temporal_coverage(load_panel_keys(spark, input_dir))
    return (
        prepare_output_folder(spark, output_dir) / TEMPORAL_COVERAGE_TABLE
    ).write_table(report)


def coverage_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the ranges of missing months between observations for each source and country."""
    return coverage.find_gaps(load_panel_keys(spark, input_dir))


def source_overlap_patterns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count source co-occurrence patterns per year to show how many complete rows a model could use."""
    return coverage.count_overlap_patterns(load_panel_keys(spark, input_dir))


def numeric_correlations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute pairwise feature correlations over the country-months where both features are present."""
    pairs = correlation.compute_pairwise_correlations(feature_cells(spark, input_dir))
    return (prepare_output_folder(spark, output_dir) / CORRELATION_REPORT).write_csv(
        pairs
    )


def top_correlations(
    spark: SparkSession, input_dir: str, count: int = TOP_COUNT
) -> DataFrame:
    """Return the top feature pairs by absolute correlation. Ties at six decimal places are broken by feature name."""
    pairs = correlation.compute_pairwise_correlations(
        feature_cells(spark, input_dir)
    ).filter("correlation IS NOT NULL")
    return get_top_rows(
        pairs,
        count,
        F.expr("round(abs(correlation), 6)").desc(),
        "feature_a",
        "feature_b",
    )


def lagged_correlations(
    spark: SparkSession, input_dir: str, target: str = FATALITIES_FEATURE
) -> DataFrame:
    """Correlate every feature with the target 1, 3, 6 and 12 months later to find leading indicators."""
    return correlation.compute_lead_correlations(
        materialize(feature_cells(spark, input_dir)), target
    )


def feature_drift_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the year-over-year drift in each feature's distribution."""
    return distributions.drift_by_year(feature_cells(spark, input_dir))


def approx_feature_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each feature's quantiles, for instance to set clipping limits."""
    return distributions.estimate_quantiles(feature_cells(spark, input_dir))


def describe_index_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the codebook entry and value range for each risk index score."""
    scores = filter_accepted_rows(load_silver_table(spark, input_dir, "risk_index"))
    return profiling.describe_scores(
        scores, read_table(spark, input_dir, "index_codebook")
    )
