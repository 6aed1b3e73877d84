"""Filter rows by arrival time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

_ONE_MICROSECOND = timedelta(microseconds=1)


def get_arrival_range(df: DataFrame) -> tuple[datetime, datetime]:
    """Return the half-open interval ``[start, end)`` that covers all arrival timestamps."""
    min_ts, max_ts = df.selectExpr(
        "min(retrieved_at_utc)", "max(retrieved_at_utc)"
    ).first()
    return (
        (min_ts, max_ts + _ONE_MICROSECOND)
        if min_ts
        else (datetime.min, datetime.min + _ONE_MICROSECOND)
    )


def arrived(
    df: DataFrame, start: datetime = datetime.min, end: datetime = datetime.max
) -> DataFrame:
    """Return rows that arrived in ``[start, end)``. Predicate pushdown skips files outside the range."""
    return df.filter(
        f"retrieved_at_utc >= TIMESTAMP_NTZ '{start}' AND retrieved_at_utc < TIMESTAMP_NTZ '{end}'"
    )
