"""Revision handling for conflict data: the latest revision per area and month supersedes earlier ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from terrapanel.frames import add_pushdown_barrier
from terrapanel.functions.aggregates import total
from terrapanel.functions.months import HAS_YEAR_MONTH, MONTH_INDEX
from terrapanel.functions.quoting import to_columns
from terrapanel.operators.silver import IS_MISSING_CODE, filter_accepted_rows
from terrapanel.sources.sizing import repartition_by_size

AREA_KEY = ("workbook", "iso3", "admin2_pcode", "year", "month")
MONTH_KEY = ("workbook", "iso3", "year", "month")
# The area key with time columns first. A batch covers few months, so this sort order enables data skipping by range.
STORAGE_ORDER = ("year", "month", "workbook", "iso3", "admin2_pcode")
HORIZONS = (1, 3, 6, 12)

# The max of this struct selects the latest revision, breaking ties by higher counts. Nulls sort below any count.
_REVISION_STRUCT = "struct(retrieved_at_utc, events, fatalities)"


def select_revisions(silver_df: DataFrame) -> DataFrame:
    """Return Silver rows with a complete key, projected to the input and output schema of :func:`latest_statements`."""
    dated_df = add_pushdown_barrier(filter_accepted_rows(silver_df), "month").filter(
        HAS_YEAR_MONTH
    )
    return dated_df.selectExpr(
        "source_dataset AS workbook",
        *AREA_KEY[1:],
        "events",
        "fatalities",
        "retrieved_at_utc",
        "retrieved_at_utc AS first_retrieved_at_utc",
    )


def get_rows_missing_key(silver_df: DataFrame) -> DataFrame:
    """Return Silver rows with an incomplete key, which :func:`select_revisions` excludes."""
    return add_pushdown_barrier(silver_df, "month").filter(
        f"{IS_MISSING_CODE} OR NOT {HAS_YEAR_MONTH}"
    )


def _group_by_area(rows: DataFrame) -> GroupedData:
    """Group by the area key, prefixed with its hash.

    Spark uses sort-based aggregation for structs. With a leading hash, the sort prefix resolves most comparisons.
    """
    return rows.groupBy(
        *to_columns(f"xxhash64({', '.join(AREA_KEY)}) AS area_hash", *AREA_KEY)
    )


def latest_statements(rows: DataFrame) -> DataFrame:
    """Deduplicate to the latest revision per area and month, keeping the earliest arrival time.

    This is idempotent and order-independent, so it can be reapplied to its own output. Few records are ever revised,
    so the input is repartitioned first to avoid sorting an entire highly compressed file in one task. Grouping in
    ``STORAGE_ORDER`` lets a downstream write reuse the aggregation's sort.
    """
    aggregates = to_columns(
        f"max({_REVISION_STRUCT}) AS winner",
        "min(first_retrieved_at_utc) AS first_retrieved_at_utc",
    )
    columns = (
        "winner.events",
        "winner.fatalities",
        "winner.retrieved_at_utc",
        "first_retrieved_at_utc",
    )
    return (
        repartition_by_size(rows, *AREA_KEY)
        .groupBy(*STORAGE_ORDER)
        .agg(*aggregates)
        .selectExpr(*AREA_KEY, *columns)
    )


def revised_totals(latest: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`latest_statements` to country-month totals."""
    aggregates = to_columns(
        "count(*) AS area_count",
        "count_if(first_retrieved_at_utc < retrieved_at_utc) AS restated_areas",
        f"{total('events')} AS events",
        f"{total('fatalities')} AS fatalities",
    )
    return latest.groupBy(*MONTH_KEY).agg(*aggregates)


def compute_as_of_totals(
    rows: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute point-in-time country-month totals as of each horizon, given in months after the reporting month.

    All horizons are columns of one aggregation, so the rows are shuffled once rather than once per horizon.
    """
    delay_expr = f"year(retrieved_at_utc) * 12 + month(retrieved_at_utc) - {MONTH_INDEX} AS delay"
    as_of_exprs = (
        f"max({_REVISION_STRUCT}) FILTER (WHERE delay <= {months}) AS after_{months}"
        for months in horizons
    )
    total_exprs = (f"""struct(
            {months} AS months_after,
            count(after_{months}) AS areas_known,
            {total(f"after_{months}.events")} AS events,
            {total(f"after_{months}.fatalities")} AS fatalities
        )""" for months in horizons)
    return (
        _group_by_area(rows.selectExpr("*", delay_expr))
        .agg(*to_columns(*as_of_exprs, f"max({_REVISION_STRUCT}) AS final"))
        .groupBy(*MONTH_KEY)
        .agg(
            *to_columns(
                f"array({', '.join(total_exprs)}) AS horizons",
                f"{total('final.events')} AS final_events",
            )
        )
        .selectExpr(*MONTH_KEY, "inline(horizons)", "final_events")
    )
