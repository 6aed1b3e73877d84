"""Aggregate Silver disaster alerts by event type, active period and latest issue."""

from pyspark.sql import DataFrame

from terrapanel.catalog import KEY
from terrapanel.frames import with_pushdown_barrier
from terrapanel.functions.quoting import to_columns, sql_literals
from terrapanel.functions.reading import read_date
from terrapanel.functions.text import trim
from terrapanel.operators.silver import filter_accepted_rows

# Earthquake, flood, tropical cyclone, wildfire, drought and volcano.
EVENT_TYPES = ("EQ", "FL", "TC", "WF", "DR", "VO")


def count_alerts_by_type(silver: DataFrame) -> DataFrame:
    """Count alert rows with a non-null ID per country-month, with a column per known event type and one for others."""
    type_counts = [
        f"count(id) FILTER (WHERE kind = '{event_type}') AS gdacs_{event_type.lower()}_count"
        for event_type in EVENT_TYPES
    ]
    other_count = f"count(id) FILTER (WHERE kind NOT IN ({sql_literals(EVENT_TYPES)})) AS gdacs_other_count"
    rows = filter_accepted_rows(silver).selectExpr(
        *KEY, "id", f"coalesce(upper({trim('event_type')}), '') AS kind"
    )
    return rows.groupBy(*KEY).agg(*to_columns(*type_counts, other_count))


def active_days(silver: DataFrame) -> DataFrame:
    """Count the days with a disaster, the active alerts and the peak alerts on a single day, per country-month.

    Each alert is exploded to one row per month rather than per day, with its active days encoded as a bitmask.
    """
    date_ranges = with_pushdown_barrier(
        filter_accepted_rows(silver).selectExpr("iso3", "id", "from_date", "to_date"),
        f"{read_date('from_date')} AS first_day",
        f"{read_date('to_date')} AS stated_end",
    )
    start_bit = "day(greatest(first_day, month_start)) - 1"
    end_bit = "day(least(final_day, last_day(month_start)))"
    max_month_offset = (
        "(year(final_day) - year(first_day)) * 12 + month(final_day) - month(first_day)"
    )
    alerts_per_day = (f"sum(getbit(identified_days, {day}))" for day in range(31))
    aggregates = to_columns(
        "bit_count(bit_or(days)) AS active_days",
        "count(id) AS active_alerts",
        f"greatest({', '.join(alerts_per_day)}) AS peak_alerts",
    )
    return (
        date_ranges.filter("first_day IS NOT NULL")
        .selectExpr(
            "iso3", "id", "first_day", "greatest(first_day, stated_end) AS final_day"
        )
        .selectExpr("*", f"explode(sequence(0, {max_month_offset})) AS months_on")
        .selectExpr(
            "*", "add_months(trunc(first_day, 'MONTH'), months_on) AS month_start"
        )
        .groupBy("iso3", "month_start", "id")
        .agg(
            *to_columns(
                f"bit_or(shiftleft(1L, {end_bit}) - shiftleft(1L, {start_bit})) AS days"
            )
        )
        .selectExpr("*", "IF(id IS NULL, 0L, days) AS identified_days")
        .groupBy(
            *to_columns(
                "iso3", "year(month_start) AS year", "month(month_start) AS month"
            )
        )
        .agg(*aggregates)
    )


def issues(silver: DataFrame) -> DataFrame:
    """Select the rows with a non-null alert ID, in the input and output schema of :func:`one_row_per_issue`."""
    return silver.filter("id IS NOT NULL").selectExpr(
        "id", "retrieved_at_utc", "severity_value", "iso3", "event_type"
    )


def one_row_per_issue(rows: DataFrame) -> DataFrame:
    """Deduplicate by alert ID and retrieval time, keeping the most severe row. This is idempotent."""
    most_severe = "max(struct(severity_value, iso3, event_type)) AS issue"
    return (
        rows.groupBy("id", "retrieved_at_utc")
        .agg(*to_columns(most_severe))
        .selectExpr("id", "retrieved_at_utc", "issue.*")
    )


def current_alerts(distinct_issues: DataFrame) -> DataFrame:
    """Return each alert's latest issue, along with its peak severity, issue count and first and last retrieval time."""
    aggregates = to_columns(
        "max_by(struct(iso3, event_type, severity_value), retrieved_at_utc) AS latest",
        "max(severity_value) AS peak_severity_value",
        "count(*) AS issue_count",
        "min(retrieved_at_utc) AS first_retrieved_at_utc",
        "max(retrieved_at_utc) AS last_retrieved_at_utc",
    )
    return (
        distinct_issues.groupBy("id")
        .agg(*aggregates)
        .selectExpr("id", "latest.*", "* EXCEPT (id, latest)")
    )
