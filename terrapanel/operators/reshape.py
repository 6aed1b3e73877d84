"""Reshape tables from long to wide format and from annual to monthly grain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.catalog import ANNUAL_KEY
from terrapanel.frames import collect_bounded

CARRIED_FLAG = "annual_carried_monthly"
MAX_WIDE_COLUMNS = 10_000


def collect_feature_names(long_df: DataFrame) -> list[str]:
    """Collect the sorted distinct ``feature`` values, failing if there are too many to pivot into columns."""
    rows = collect_bounded(
        long_df.select("feature").distinct(),
        MAX_WIDE_COLUMNS,
        "features; keep them in long form",
    )
    return sorted(row.feature for row in rows)


def widen(
    long_df: DataFrame, key_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Pivot from one row per key and ``feature`` to one row per key, with a ``value`` column per listed feature."""
    return (
        long_df.groupBy(*key_cols).pivot("feature", list(features)).agg(F.max("value"))
    )


def expand_annual_to_monthly(annual_df: DataFrame) -> DataFrame:
    """Explode each country-year row into months 1 to 12, flagged to distinguish them from monthly observations."""
    non_key_cols = f"* EXCEPT ({', '.join(ANNUAL_KEY)})"
    return annual_df.selectExpr(
        *ANNUAL_KEY,
        "explode(sequence(1, 12)) AS month",
        non_key_cols,
        f"TRUE AS {CARRIED_FLAG}",
    )


def monthly(cells_df: DataFrame) -> DataFrame:
    """Explode annual rows (null ``month``) into months 1 to 12, leaving monthly rows unchanged."""
    month_expr = "explode(IF(month IS NULL, sequence(1, 12), array(month))) AS month"
    return cells_df.selectExpr(
        *(month_expr if column == "month" else column for column in cells_df.columns)
    )
