"""Key range filters cover every key and exclude large gaps between keys."""

import random

import pytest

from terrapanel.frames import create_local_df
from terrapanel.sources import key_ranges
from terrapanel.sources.folders import materialize
from tests.support import get_executed_plan


@pytest.mark.parametrize(("count", "bound"), [(0, 100), (1, 100), (60, 100), (60, 10)])
def test_every_key_is_covered(spark, monkeypatch, count, bound):
    monkeypatch.setattr(key_ranges, "MAX_SORTED_KEYS", bound)
    rng = random.Random(0)
    codes = ["", "AAA", "AAB", "aaa", "É", "\uffff", "\U0001f30d"]
    rows = [
        {"iso3": rng.choice(codes), "year": rng.randrange(2019, 2025)}
        for _ in range(count)
    ]
    keys_df = create_local_df(spark, rows, "iso3 STRING, year INT")
    assert keys_df.filter(key_ranges.build_key_range_filter(keys_df)).count() == count


def test_filter_skips_rows_between_late_and_new_keys(spark):
    df = materialize(spark.range(100_000))
    filtered_df = df.filter(
        key_ranges.build_key_range_filter(df.filter("id IN (7, 40000) OR id >= 99000"))
    )
    assert filtered_df.count() == 1002 and "PushedFilters: [Or(" in get_executed_plan(
        filtered_df
    )
