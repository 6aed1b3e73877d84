"""Skew-resistant joins and row numbering for data in which one key holds a large share of the rows."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrapanel.functions.quoting import to_columns
from terrapanel.llm.expressions import constant_array
from terrapanel.session import get_shuffle_partitions
from terrapanel.sources.folders import materialize

MAX_BROADCAST_BYTES = 16 << 20
SALT_BUCKETS = 64  # One bit per salt in a BIGINT bitmask.


def is_broadcastable(df: DataFrame) -> bool:
    """Estimate whether a materialized DataFrame of flat columns and id arrays fits in ``MAX_BROADCAST_BYTES``."""
    sizes = [
        F.octet_length(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    sizes += [
        8 * F.array_size(name) for name, dtype in df.dtypes if dtype == "array<bigint>"
    ]
    variable_sizes = (F.coalesce(size, F.lit(0)) for size in sizes)
    size = df.agg(F.sum(sum(variable_sizes, F.lit(32 + 8 * len(df.columns))))).first()[
        0
    ]
    return (size or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it passes :func:`is_broadcastable`."""
    return F.broadcast(df) if is_broadcastable(df) else df


class SaltedGroups:
    """Aggregates by a non-null key and joins back to the rows, like a window but without a whole group in one task.

    Rows are salted by ``spread_by``. Each summary row is replicated only for the salts its group uses, so a small group
    needs one copy while a large one is joined in ``SALT_BUCKETS`` parts, which adaptive execution can split further.
    """

    def __init__(self, rows: DataFrame, key: str, spread_by: str):
        self._rows = rows.withColumn(
            "salt", F.pmod(F.xxhash64(spread_by), F.lit(SALT_BUCKETS)).cast("int")
        )
        self._key = key

    def summarize(self, *aggregates: str) -> DataFrame:
        """Return one row per key with the aggregates and the ``salts`` bitmask required by :meth:`attach`."""
        return self._rows.groupBy(self._key).agg(
            *to_columns(*aggregates, "bit_or(shiftleft(1L, salt)) AS salts")
        )

    def attach(
        self, summary: DataFrame, how: str = "inner", heavy_rows: bool = False
    ) -> DataFrame:
        """Join a summary back to the rows. The summary may have been filtered or extended since :meth:`summarize`.

        With ``heavy_rows``, the summary is materialized first and broadcast if small, to avoid shuffling the rows.
        """
        salt = F.expr(
            f"explode(filter(sequence(0, {SALT_BUCKETS - 1}), bit -> getbit(salts, bit) = 1))"
        )
        salted_summary = summary.withColumn("salt", salt).drop("salts")
        if heavy_rows:
            salted_summary = broadcast_if_small(materialize(salted_summary))
        return self._rows.join(salted_summary, [self._key, "salt"], how).drop("salt")


def count_by_group(df: DataFrame, group: Column) -> dict[int, int]:
    """Collect row counts per ``group`` value of a materialized DataFrame. ``group`` must have bounded cardinality."""
    return dict(df.groupBy(group.alias("value")).count().collect())


def row_number_within_group(
    df: DataFrame, group: Column, counts: Mapping[int, int], *id_cols: Column | str
) -> Column:
    """Number the rows of each group consecutively from 0, in an order that depends only on ``id_cols``.

    ``df`` should be materialized. Groups are small non-negative integers, with ``counts`` from :func:`count_by_group`.
    Each group is hashed into a number of buckets proportional to its size; a row's number is its position within its
    bucket plus the sizes of the group's preceding buckets.
    """
    rows_per_bucket = max(
        1, sum(counts.values()) // (8 * get_shuffle_partitions(df.sparkSession))
    )
    num_buckets = [
        math.ceil(counts.get(value, 0) / rows_per_bucket)
        for value in range(max(counts, default=0) + 1)
    ]
    starts = [0, *accumulate(num_buckets)]
    bucket = constant_array(starts, "INT")[group] + F.pmod(
        F.hash(*id_cols), constant_array(num_buckets, "INT")[group]
    )

    bucket_sizes = count_by_group(df, bucket)
    cum_sizes = [
        0,
        *accumulate(bucket_sizes.get(bucket_id, 0) for bucket_id in range(starts[-1])),
    ]
    offsets = [
        cum_sizes[start + i] - cum_sizes[start]
        for start, count in zip(starts, num_buckets)
        for i in range(count)
    ]
    position = F.row_number().over(Window.partitionBy(bucket).orderBy(*id_cols))
    return constant_array(offsets, "BIGINT")[bucket] + position - 1
