"""Consistency checks for the daily and cumulative counts in epidemic reports.

Rows are aggregated to one per country and day or month before any window function, so the date range bounds the size
of each window partition.
"""

from pyspark.sql import DataFrame

from terrapanel.functions.months import MONTH_INDEX, month_start_from_index
from terrapanel.functions.quoting import to_columns
from terrapanel.functions.reading import read_date, read_number
from terrapanel.operators.silver import filter_accepted_rows

_MEASURES = ("cases", "deaths")


def find_decreasing_totals(cleaned_df: DataFrame) -> DataFrame:
    """Return the months whose cumulative total is below the country's previous non-null monthly total."""
    stack_args = ", ".join(
        f"'{measure}', covid_cumulative_{measure}" for measure in _MEASURES
    )
    window = "OVER (PARTITION BY iso3, measure ORDER BY month_index)"
    return (
        cleaned_df.selectExpr(
            "iso3",
            "year",
            "month",
            f"stack({len(_MEASURES)}, {stack_args}) AS (measure, value)",
        )
        .filter(f"IF({MONTH_INDEX} IS NULL, NULL, value) IS NOT NULL")
        .groupBy("iso3", "measure", "year", "month")
        .agg(*to_columns("max(value) AS value", f"{MONTH_INDEX} AS month_index"))
        .selectExpr(
            "*",
            f"lag(month_index) {window} AS previous",
            f"lag(value) {window} AS previous_value",
        )
        .filter("value < previous_value")
        .selectExpr(
            "iso3",
            "measure",
            "year",
            "month",
            "value",
            f"{month_start_from_index('previous')} AS previous_month",
            "previous_value",
            "previous_value - value AS decrease",
        )
    )


def check_implied_zeros(silver_df: DataFrame) -> DataFrame:
    """Check per month whether missing daily counts are consistent with zero, i.e. the cumulative count is unchanged."""
    count_columns = [
        f"{kind}_{measure}" for measure in _MEASURES for kind in ("new", "cumulative")
    ]
    daily_df = (
        filter_accepted_rows(silver_df)
        .groupBy(*to_columns("iso3", f"{read_date('date_reported')} AS day"))
        .agg(
            *to_columns(
                *(f"max({read_number(column)}) AS {column}" for column in count_columns)
            )
        )
    )
    window = "OVER (PARTITION BY iso3 ORDER BY day)"
    is_consecutive_day = f"datediff(day, lag(day) {window}) = 1"
    unchanged_exprs = (
        f"IF({is_consecutive_day}, cumulative_{measure} = lag(cumulative_{measure}) {window}, NULL) AS unchanged_{measure}"
        for measure in _MEASURES
    )
    stack_args = ", ".join(
        f"'{measure}', new_{measure}, unchanged_{measure}" for measure in _MEASURES
    )
    aggregates = to_columns(
        "int(count(*)) AS missing_days",
        "int(count_if(unchanged)) AS confirmed_days",
        "int(count_if(NOT unchanged)) AS contradicted_days",
        "int(count_if(unchanged IS NULL)) AS undecided_days",
        "count_if(unchanged) = count(*) AS zero_supported",
    )
    return (
        daily_df.selectExpr("*", *unchanged_exprs)
        .selectExpr(
            "iso3",
            "day",
            f"stack({len(_MEASURES)}, {stack_args}) AS (measure, new_count, unchanged)",
        )
        .filter("day IS NOT NULL AND new_count IS NULL")
        .groupBy(
            *to_columns("iso3", "measure", "year(day) AS year", "month(day) AS month")
        )
        .agg(*aggregates)
    )
