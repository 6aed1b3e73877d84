"""Country and month coverage of the cleaned sources. ``keys`` is the output of ``cleaning.union_source_keys``.

Window partitions hold one country's distinct months, so their size is bounded by the date range, not the data volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.catalog import KEY, SOURCES
from terrapanel.frames import create_local_df
from terrapanel.functions.aggregates import bitmask_to_string, bitmask_agg
from terrapanel.functions.months import MONTH_INDEX, month_start_from_index
from terrapanel.functions.quoting import to_columns
from terrapanel.functions.text import listing
from terrapanel.operators.cleaning import Cleaned, union_source_keys

_SOURCE_NAMES = sorted(SOURCES)


def summarize_sources(cleaned: Sequence[Cleaned]) -> DataFrame:
    """Return the size, country count and date range of each cleaned table, including empty tables."""
    keys = union_source_keys(cleaned).selectExpr(
        "source", "iso3", f"{MONTH_INDEX} AS month_index"
    )
    source_stats = keys.groupBy("source").agg(
        *to_columns(
            "count(*) AS row_count",
            "count(DISTINCT iso3) AS countries",
            "count_if(month_index IS NULL) AS undated_rows",
            "count(DISTINCT month_index) AS months",
            f"{month_start_from_index('min(month_index)')} AS first_month",
            f"{month_start_from_index('max(month_index)')} AS last_month",
        )
    )
    column_counts = (
        {
            "source": source.name,
            "column_count": len(part.without_indicators.columns(source))
            + part.indicator_count,
        }
        for part in cleaned
        for source in part.sources
    )
    columns = (
        "source",
        "row_count",
        "column_count",
        "countries",
        "undated_rows",
        "months",
    )
    # Safe to broadcast: there is at most one row per catalog source.
    return (
        create_local_df(
            keys.sparkSession, column_counts, "source STRING, column_count INT"
        )
        .join(F.broadcast(source_stats), "source", "left")
        .fillna(0)
        .selectExpr(*columns, "first_month", "last_month")
    )


def _get_observed_months(keys: DataFrame) -> DataFrame:
    """Return the distinct months per source and country code. Undated rows produce a null, which callers ignore."""
    return keys.selectExpr("source", "iso3", f"{MONTH_INDEX} AS month_index").distinct()


def temporal_coverage(keys: DataFrame) -> DataFrame:
    """Return the first and last month per source and country code, and the fraction of that range that is observed."""
    date_ranges = (
        _get_observed_months(keys)
        .groupBy("source", "iso3")
        .agg(
            *to_columns(
                f"{month_start_from_index('min(month_index)')} AS first_month",
                f"{month_start_from_index('max(month_index)')} AS last_month",
                "int(count(month_index)) AS observed_months",
                "max(month_index) - min(month_index) + 1 AS expected_months",
            )
        )
    )
    return date_ranges.filter("observed_months > 0").selectExpr(
        "*", "observed_months / expected_months AS coverage_ratio"
    )


def find_gaps(keys: DataFrame) -> DataFrame:
    """Find each range of missing months between two observed months, per source and country code."""
    previous_month = "lag(month_index) OVER (PARTITION BY source, iso3 ORDER BY month_index) AS previous"
    return (
        _get_observed_months(keys)
        .selectExpr("*", previous_month)
        .filter("month_index - previous > 1")
        .selectExpr(
            "source",
            "iso3",
            f"{month_start_from_index('previous + 1')} AS gap_start",
            f"{month_start_from_index('month_index - 1')} AS gap_end",
            "month_index - previous - 1 AS gap_months",
        )
    )


def count_overlap_patterns(keys: DataFrame) -> DataFrame:
    """Count keys by year and exact combination of sources. Each window partition holds one row per combination."""
    return (
        keys.groupBy(*KEY)
        .agg(*to_columns(f"{bitmask_agg('source', _SOURCE_NAMES)} AS pattern"))
        .groupBy("year", "pattern")
        .agg(*to_columns("count(*) AS key_count", "count(DISTINCT iso3) AS countries"))
        .selectExpr(
            "year",
            f"{bitmask_to_string('pattern', _SOURCE_NAMES)} AS sources",
            "bit_count(pattern) AS source_count",
            "key_count",
            "countries",
            "key_count / sum(key_count) OVER (PARTITION BY year) AS key_share",
        )
    )


def find_name_conflicts(keys: DataFrame) -> DataFrame:
    """Find country-months that are split across multiple rows because ``country`` is spelled inconsistently."""
    aggregates = to_columns(
        f"int(count({MONTH_INDEX})) AS spellings",
        f"{listing('collect_list(country)')} AS country_names",
        "bool_or(country IS NULL) AS has_null_name",
        "bit_count(bit_or(pattern)) AS sources",
    )
    return (
        keys.groupBy(*KEY)
        .agg(*to_columns(f"{bitmask_agg('source', _SOURCE_NAMES)} AS pattern"))
        .groupBy("iso3", "year", "month")
        .agg(*aggregates)
        .filter("spellings > 1")
    )
