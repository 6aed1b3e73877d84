"""Analyses of the conflict workbooks' Silver rows, which have a finer grain than country-month."""

from pyspark.sql import DataFrame

from terrapanel.catalog import DEADLY_MONTH_MIN_FATALITIES, KEY
from terrapanel.frames import join_null_safe
from terrapanel.functions.aggregates import total
from terrapanel.functions.months import HAS_YEAR_MONTH, MONTH_INDEX
from terrapanel.functions.quoting import to_columns
from terrapanel.functions.text import is_blank, listing
from terrapanel.operators.countries import get_most_frequent_value
from terrapanel.operators.silver import filter_accepted_rows

# Spike thresholds: minimum event count, multiple of the trailing 12-month mean to exceed, and minimum baseline months.
SPIKE_MIN_EVENTS = 10
SPIKE_FACTOR = 3
SPIKE_MIN_BASELINE_MONTHS = 6

_WORKBOOK_COLUMN = "source_dataset AS workbook"
_IS_POLITICAL_VIOLENCE = "source_dataset = 'political_violence'"
_TOTAL_AGGREGATES = (
    f"{total('events')} AS events",
    f"{total('fatalities')} AS fatalities",
)


def count_provenance(silver: DataFrame) -> DataFrame:
    """Count the workbooks, districts and rows that contribute to each country-month."""
    aggregates = to_columns(
        "size(collect_set(source_dataset)) AS source_dataset_count",
        f"{listing('collect_set(source_dataset)')} AS source_datasets",
        "count(DISTINCT admin2_pcode) AS district_count",
        "count(*) AS row_count",
        "count_if(hrp_status = 'hrp') AS hrp_rows",
    )
    return filter_accepted_rows(silver).groupBy(*KEY).agg(*aggregates)


def reconcile_counts(silver: DataFrame) -> DataFrame:
    """Break down input row and event counts into rejected, undated and dated, per workbook and year."""
    statuses = ("rejected", "undated", "dated")
    status_expr = f"CASE WHEN {is_blank('iso3')} THEN 'rejected' WHEN {HAS_YEAR_MONTH} THEN 'dated' ELSE 'undated' END AS fate"
    aggregates = to_columns(
        "sum(row_count) AS input_rows",
        *(
            f"sum(IF(fate = '{status}', row_count, 0)) AS {status}_rows"
            for status in statuses
        ),
        "sum(events) AS input_events",
        *(
            f"sum(IF(fate = '{status}', events, 0)) AS {status}_events"
            for status in statuses
        ),
        "count_if(fate = 'dated') AS dated_keys",
    )
    return (
        silver.groupBy(*to_columns(_WORKBOOK_COLUMN, *KEY))
        .agg(*to_columns("count(*) AS row_count", f"{total('events')} AS events"))
        .selectExpr("*", status_expr)
        .groupBy("workbook", "year")
        .agg(*aggregates)
    )


def roll_up_by_geography(silver: DataFrame, country_lookup: DataFrame) -> DataFrame:
    """Compute yearly totals by province, country, region and world. Regions are joined after aggregating by province."""
    province_totals = (
        filter_accepted_rows(silver)
        .filter("year IS NOT NULL")
        .groupBy(*to_columns(_WORKBOOK_COLUMN, "year", "iso3", "admin1_pcode"))
        .agg(*to_columns(*_TOTAL_AGGREGATES, "count(*) AS row_count"))
    )
    hierarchy = ["workbook", "year", "region", "iso3", "admin1_pcode"]
    level_expr = """CASE
        WHEN grouping(region) = 1 THEN 'world' WHEN grouping(iso3) = 1 THEN 'region'
        WHEN grouping(admin1_pcode) = 1 THEN 'country' ELSE 'province'
    END AS level"""
    return (
        join_null_safe(
            province_totals,
            get_most_frequent_value(country_lookup, "region"),
            ["iso3"],
            "left",
        )
        .fillna({"region": "unknown"})
        .groupingSets(
            [hierarchy[:depth] for depth in range(2, len(hierarchy) + 1)], *hierarchy
        )
        .agg(*to_columns(level_expr, *_TOTAL_AGGREGATES, "sum(row_count) AS row_count"))
        .selectExpr("workbook", "year", "level", "* EXCEPT (workbook, year, level)")
    )


def aggregate_district_deaths(silver: DataFrame) -> DataFrame:
    """Sum political violence events and fatalities by district and year, keeping only those with fatalities."""
    return (
        filter_accepted_rows(silver)
        .filter(
            f"{_IS_POLITICAL_VIOLENCE} AND year IS NOT NULL AND NOT {is_blank('admin2_pcode')}"
        )
        .groupBy("iso3", "year", "admin2_pcode")
        .agg(*to_columns(*_TOTAL_AGGREGATES))
        .filter("fatalities > 0")
    )


def rank_districts_by_deaths(district_totals: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` rows of :func:`aggregate_district_deaths` per country-year, with their fatality share.

    Country totals use a separate aggregate rather than the window. This lets Spark limit each task to ``top_n``
    districts per country-year before the shuffle, so no task receives all districts of a large country.
    """
    rank_expr = "row_number() OVER (PARTITION BY iso3, year ORDER BY fatalities DESC, events DESC, admin2_pcode)"
    top_districts = district_totals.selectExpr("*", f"{rank_expr} AS position").filter(
        f"position <= {top_n}"
    )
    country_totals = district_totals.groupBy("iso3", "year").agg(
        *to_columns("sum(fatalities) AS country_fatalities")
    )
    share_expr = "fatalities / country_fatalities AS fatality_share"
    return top_districts.join(country_totals, ["iso3", "year"]).selectExpr(
        "iso3", "year", "position", "admin2_pcode", "events", "fatalities", share_expr
    )


def detect_spikes(silver: DataFrame) -> DataFrame:
    """Detect months in which an area's event count far exceeds its mean over the trailing year's reported months."""
    baseline_window = """OVER (
        PARTITION BY workbook, iso3, admin2_pcode ORDER BY month_index RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING
    )"""
    is_spike = f"""month_index IS NOT NULL AND events >= {SPIKE_MIN_EVENTS}
        AND baseline_months >= {SPIKE_MIN_BASELINE_MONTHS}
        AND events * baseline_months > {SPIKE_FACTOR} * baseline_sum"""
    return (
        filter_accepted_rows(silver)
        .groupBy(*to_columns(_WORKBOOK_COLUMN, "iso3", "admin2_pcode", "year", "month"))
        .agg(
            *to_columns(f"{total('events')} AS events", f"{MONTH_INDEX} AS month_index")
        )
        .selectExpr(
            "*",
            f"int(count(*) {baseline_window}) AS baseline_months",
            f"sum(events) {baseline_window} AS baseline_sum",
            f"max(events) {baseline_window} AS baseline_max",
        )
        .filter(is_spike)
        .selectExpr(
            "* EXCEPT (month_index, baseline_sum, baseline_max)",
            "baseline_sum / baseline_months AS baseline_mean",
            "baseline_max",
        )
    )


def backtest_forecasts(forecasts: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute monthly error metrics for the cleaned forecasts against recorded political violence fatalities."""
    join_keys = ["iso3", "year", "month"]
    actuals = (
        filter_accepted_rows(silver)
        .filter(_IS_POLITICAL_VIOLENCE)
        .groupBy(*join_keys)
        .agg(*to_columns(f"{total('fatalities')} AS deaths"))
    )
    is_scorable = "deaths IS NOT NULL AND views_main_mean IS NOT NULL AND views_main_dich IS NOT NULL"
    aggregates = to_columns(
        "count(*) AS forecast_rows",
        "count(actual) AS scored_rows",
        "avg(views_main_mean) FILTER (WHERE actual IS NOT NULL) AS mean_forecast",
        "avg(actual) AS mean_actual",
        "avg(abs(views_main_mean - actual)) AS mae",
        "sqrt(avg(power(views_main_mean - actual, 2))) AS rmse",
        f"avg(power(views_main_dich - int(actual >= {DEADLY_MONTH_MIN_FATALITIES}), 2)) AS brier",
    )
    return (
        join_null_safe(forecasts.filter(HAS_YEAR_MONTH), actuals, join_keys, "left")
        .selectExpr("*", f"IF({is_scorable}, deaths, NULL) AS actual")
        .groupBy("year", "month")
        .agg(*aggregates)
    )
