"""Diff two multisets of rows, using a hash tree to avoid shuffling most matching rows.

Rows are hashed into a tree of buckets. A bucket's digest is the sum of its row digests, with those of the older side
negated, so it is zero when both sides match, regardless of row order. The tree is traversed level by level, following
only the buckets that differ. Only the rows in differing leaves are then compared by value.
"""

from pyspark.sql import DataFrame

from terrapanel.frames import join_null_safe
from terrapanel.functions.quoting import to_columns
from terrapanel.sources.folders import materialize, materialize_with_metrics

LEAF_ROWS = 8
BITS_PER_LEVEL = 8
# Rows are numbered in chunks of this many positions, which bounds window partitions even if a side has only one value.
STRETCH_ROWS = 100_000


def find_unmatched_rows(rows: DataFrame) -> DataFrame:
    """Return the ``(comparison, sign, place, value)`` rows that have no match on the other side of their comparison.

    ``sign`` is 1 for the newer side and -1 for the older, ``place`` is the 1-based row position within a side, and
    ``value`` is a string. The nth occurrence of a value on one side matches its nth occurrence on the other. Any other
    columns are passed through.
    """
    return _get_surplus_rows(filter_to_differing_leaves(rows)).select(*rows.columns)


def filter_to_differing_leaves(rows: DataFrame) -> DataFrame:
    """Return all rows with the same value as an unmatched row, plus the few others in the same leaf buckets.

    The rows are materialized once, without a shuffle. Each level's differing buckets are also materialized, so Spark
    can broadcast them when there are few enough.
    """
    hashes = (
        "xxhash64('path', value) AS _path",
        "CAST(xxhash64('digest', value) AS DECIMAL(20)) AS _digest",
    )
    hashed, (max_side_rows,) = materialize_with_metrics(
        rows.selectExpr("*", *hashes), "max(place)"
    )
    depth = ((max_side_rows or 0) // LEAF_ROWS).bit_length() or 1
    candidates = hashed
    for prefix_bits in reversed(range(depth, 0, -BITS_PER_LEVEL)):
        bucket = f"shiftrightunsigned(_path, {64 - prefix_bits}) AS _bucket"
        digests = candidates.groupBy(*to_columns("comparison", bucket)).agg(
            *to_columns("sum(sign * _digest) AS digest")
        )
        diff_buckets = materialize(digests.filter("digest <> 0").drop("digest"))
        candidates = (
            hashed.selectExpr("*", bucket)
            .join(diff_buckets, diff_buckets.columns, "semi")
            .drop("_bucket")
        )
    return candidates.select(*rows.columns)


def _get_surplus_rows(rows: DataFrame) -> DataFrame:
    """For each value, return the last n rows of the side with more occurrences, where n is the difference in counts."""
    side_key = "comparison, value, sign"
    chunked = rows.selectExpr("*", f"place DIV {STRETCH_ROWS} AS _stretch")
    chunk_key = [*side_key.split(", "), "_stretch"]
    surplus = "sign * sum(sign * count) OVER (PARTITION BY comparison, value)"
    following_rows = (
        f"sum(count) OVER (PARTITION BY {side_key} ORDER BY _stretch DESC) - count"
    )
    chunk_surplus = (
        chunked.groupBy(*chunk_key)
        .count()
        .selectExpr(*chunk_key, f"{surplus} - ({following_rows}) AS _share")
        .filter("_share > 0")
    )
    reverse_rank = f"row_number() OVER (PARTITION BY {side_key}, _stretch ORDER BY place DESC) AS _from_end"
    return (
        join_null_safe(chunked, chunk_surplus, chunk_key)
        .selectExpr("*", reverse_rank)
        .filter("_from_end <= _share")
    )
