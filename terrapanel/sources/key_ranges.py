"""Build range predicates that cover a set of keys, so scans of sorted Parquet files can skip row groups."""

import heapq
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 16
MAX_SORTED_KEYS = 10_000


def build_key_range_filter(keys: DataFrame) -> Column:
    """Build a predicate that matches all of the materialized, non-null ``keys``, and possibly values between them.

    Up to ``MAX_SORTED_KEYS`` keys are split into ranges at the largest gaps, so that a few late-arriving keys do not
    force a scan of every row between them and the current keys. Larger key sets use a single min/max range.
    """
    sorted_keys = sorted(keys.take(MAX_SORTED_KEYS + 1))
    if len(sorted_keys) > MAX_SORTED_KEYS:
        key_groups = [
            keys.agg(
                *(F.struct(*map(agg_fn, keys.columns)) for agg_fn in (F.min, F.max))
            ).first()
        ]
    else:
        split_points = heapq.nlargest(
            MAX_RANGES - 1,
            range(1, len(sorted_keys)),
            key=lambda i: _key_distance(sorted_keys[i - 1], sorted_keys[i]),
        )
        key_groups = [
            sorted_keys[start:end]
            for start, end in pairwise([0, *sorted(split_points), len(sorted_keys)])
        ]
    return reduce(
        operator.or_,
        (_build_bounds_filter(group, keys.columns) for group in key_groups if group),
        F.lit(False),
    )


def _key_distance(lower_key: Sequence, upper_key: Sequence) -> tuple:
    """Return a sortable distance, ranked by how early the first differing column is, then by the gap in that column."""
    for index, (low, high) in enumerate(zip(lower_key, upper_key, strict=True)):
        if low != high:
            return -index, (
                -len(commonprefix([low, high])) if isinstance(low, str) else high - low
            )
    return -len(lower_key), 0


def _build_bounds_filter(
    key_group: Sequence[Sequence], columns: Sequence[str]
) -> Column:
    predicates = (
        F.col(name).between(min(values), max(values))
        for name, *values in zip(columns, *key_group, strict=True)
    )
    return reduce(operator.and_, predicates)
