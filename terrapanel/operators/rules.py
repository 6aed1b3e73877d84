"""The validation checks that each source is expected to pass."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from terrapanel.catalog import SOURCES, get_table_sources
from terrapanel.frames import create_local_df, union_all
from terrapanel.functions.quoting import to_columns, literal
from terrapanel.operators.cleaning import Cleaned, union_source_keys
from terrapanel.operators.epidemic import find_decreasing_totals
from terrapanel.operators.indicators import (
    LABEL_COLUMNS,
    find_label_collisions,
    find_non_numeric_health_rows,
)

# Maps each check to the sources it applies to.
CHECKS = {
    "one_row_per_iso3_month": tuple(SOURCES),
    "nonnegative": tuple(
        source.name for source in get_table_sources("conflict_events")
    ),
    "positive_count": ("disaster_alerts",),
    "cumulative_monotone": ("epidemic_daily",),
    "distinct_labels": tuple(LABEL_COLUMNS),
    "numeric_values": ("health_statistics",),
}


def check_rules(
    silver_tables: Mapping[str, DataFrame], cleaned_tables: Mapping[str, Cleaned]
) -> DataFrame:
    """Count violations for each check and applicable source. Both mappings are keyed by raw table name."""
    key_counts_df = (
        union_source_keys(cleaned_tables.values())
        .groupBy("source", "iso3", "year", "month")
        .count()
    )
    violations_by_check = {
        "nonnegative": cleaned_tables["conflict_events"].rows.filter(
            "events < 0 OR fatalities < 0"
        ),
        "positive_count": cleaned_tables["disaster_alerts"].rows.filter(
            "gdacs_event_count = 0"
        ),
        "cumulative_monotone": find_decreasing_totals(
            cleaned_tables["epidemic_daily"].rows
        ),
        "distinct_labels": find_label_collisions(silver_tables),
        "numeric_values": find_non_numeric_health_rows(
            silver_tables["health_statistics"]
        ),
    }
    count_dfs = [
        key_counts_df.selectExpr(
            "source",
            "'one_row_per_iso3_month' AS check_name",
            "count - 1 AS violations",
        )
    ]
    for check, violations_df in violations_by_check.items():
        source_expr = "source" if len(CHECKS[check]) > 1 else literal(*CHECKS[check])
        count_dfs.append(
            violations_df.selectExpr(
                f"{source_expr} AS source",
                f"'{check}' AS check_name",
                "1L AS violations",
            )
        )
    # Add zero-count rows so that checks without violations still appear in the report.
    zero_counts = (
        {"source": name, "check_name": check, "violations": 0}
        for check in CHECKS
        for name in CHECKS[check]
    )
    count_dfs.append(
        create_local_df(
            key_counts_df.sparkSession,
            zero_counts,
            "source STRING, check_name STRING, violations BIGINT",
        )
    )
    aggregates = to_columns(
        "sum(violations) AS violations", "sum(violations) = 0 AS passed"
    )
    return union_all(count_dfs).groupBy("source", "check_name").agg(*aggregates)
