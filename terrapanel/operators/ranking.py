"""Top-N and running total operators that avoid sorting a large group in a single task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrapanel.functions.quoting import to_columns
from terrapanel.sources.folders import materialize

ROWS_PER_TASK = 2_000_000


def get_top_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows of a total ordering, numbered by ``position``. Each task keeps only its local top N."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(n).select(position, "*")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    weights: Mapping[str, str],
    largest: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add running totals of each weight within each group, ordered by ``value``.

    ``<name>_through`` sums the rows with a value up to and including the current row's, and ``<name>_tied`` sums those
    with an equal value. Group columns and ``value`` must not be null. If the ``largest`` group fits in one task, a
    plain window is used. Otherwise the input is scanned three times, so it should be materialized.
    """
    if largest <= rows_per_task:
        return _compute_window_totals(df, group_cols, weights)
    return _compute_range_bucketed_totals(
        df, group_cols, weights, math.ceil(largest / rows_per_task)
    )


def _compute_window_totals(
    df: DataFrame, partition_cols: Sequence[str], weights: Mapping[str, str]
) -> DataFrame:
    """Compute running and tied totals with two windows. The second reuses the first's shuffle."""
    partition_by = f"PARTITION BY {', '.join(partition_cols)}"
    running_exprs = (
        f"sum({weight}) OVER ({partition_by} ORDER BY value) AS {name}_through"
        for name, weight in weights.items()
    )
    tied_exprs = (
        f"sum({weight}) OVER ({partition_by}, value) AS {name}_tied"
        for name, weight in weights.items()
    )
    return df.selectExpr("*", *running_exprs).selectExpr("*", *tied_exprs)


def _compute_range_bucketed_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    weights: Mapping[str, str],
    num_buckets: int,
) -> DataFrame:
    """Bucket each group by value range, compute totals within each bucket, and add the preceding buckets' totals.

    Bucket boundaries are approximate quantiles. They only affect load balancing, so the result is exact. A value too
    frequent for one task is guaranteed to be a boundary. Each boundary value gets its own odd-numbered bucket, which
    needs no ordering and can therefore be salted across many tasks.
    """
    group_cols = list(group_cols)
    percentiles = (
        f"array({', '.join(f'{i / num_buckets}D' for i in range(1, num_buckets))})"
    )
    quantiles_expr = f"array_distinct(percentile_approx(value, {percentiles}, {max(1000, 10 * num_buckets)})) AS _cuts"
    boundaries_df = materialize(
        df.groupBy(*group_cols).agg(*to_columns(quantiles_expr))
    )
    bucket_expr = "size(filter(_cuts, cut -> cut < value)) + size(filter(_cuts, cut -> cut <= value)) AS _band"
    bucketed_df = df.join(boundaries_df, group_cols).selectExpr(
        *df.columns, bucket_expr
    )

    bucket_totals_df = bucketed_df.groupBy(*group_cols, "_band").agg(
        *to_columns(
            *(f"sum({weight}) AS _{name}_in_band" for name, weight in weights.items())
        )
    )
    running_window = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY _band)"
    offset_exprs = (
        f"sum(_{name}_in_band) {running_window} - _{name}_in_band AS _{name}_before"
        for name in weights
    )
    offsets_df = materialize(bucket_totals_df.selectExpr("*", *offset_exprs))

    is_boundary = "_band % 2 = 1"
    salt_expr = f"IF({is_boundary}, pmod(hash({', '.join(df.columns)}), {num_buckets}), 0) AS _salt"
    salted_df = bucketed_df.join(offsets_df, [*group_cols, "_band"]).selectExpr(
        "*", salt_expr
    )
    total_exprs = []
    for name in weights:
        total_exprs.append(
            f"_{name}_before + IF({is_boundary}, _{name}_in_band, {name}_through) AS {name}_through"
        )
        total_exprs.append(
            f"IF({is_boundary}, _{name}_in_band, {name}_tied) AS {name}_tied"
        )
    return _compute_window_totals(
        salted_df, [*group_cols, "_band", "_salt"], weights
    ).selectExpr(*df.columns, *total_exprs)
