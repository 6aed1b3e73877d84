"""Tests for shard assignment: correctness against recursive splitting of a sorted list, and balance under skew."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from terrapanel.llm import sharding
from terrapanel.llm.queries import plan_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    get_executed_plan,
    read_rows,
    with_conflicting_columns,
)
from tests.support import list_data_files


def bytes_by_shard(assignments: list) -> Counter:
    """Return total bytes per shard, asserting that each shard's slots are contiguous from 0."""
    slots, sizes = defaultdict(list), Counter()
    for row in assignments:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def reference_shard_split(sizes: list[int], num_shards: int) -> list[list[int]]:
    if num_shards == 1:
        return [sizes]
    target_bytes = sum(sizes) * (num_shards // 2) / num_shards
    prefix_sums = [0, *accumulate(sizes)]
    split_index = min(
        reversed(range(len(prefix_sums))),
        key=lambda i: abs(prefix_sums[i] - target_bytes),
    )
    return reference_shard_split(
        sizes[:split_index], num_shards // 2
    ) + reference_shard_split(sizes[split_index:], num_shards - num_shards // 2)


def test_job_balances_shards_and_colocates_duplicate_texts(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(medium_dir, "documents")
    }
    result_df = plan_shards(spark, medium_dir)
    assignments = result_df.collect()
    assert sorted(row[:3] for row in assignments) == sorted(
        (n, len(t) + 8, zlib.crc32(t)) for n, t in texts.items()
    )
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )
    sizes = bytes_by_shard(assignments)
    assert sorted(sizes) == list(range(24)) and "Python" not in get_executed_plan(
        result_df
    )
    assert all(
        abs(size - sizes.total() / 24) <= max(map(len, texts.values()))
        for size in sizes.values()
    )


def test_split_points_are_exact_weighted_medians(spark, monkeypatch):
    monkeypatch.setattr(sharding, "HISTOGRAM_BINS", 8)
    lengths = random.Random(0).sample(range(3_000), 300)
    assignments = sharding.assign_shards(
        documents(spark, enumerate("x" * n for n in lengths)), shards=6
    ).collect()
    leaves = [
        sorted(row.size for row in assignments if row.shard == shard)
        for shard in range(6)
    ]
    assert leaves == reference_shard_split(sorted(length + 8 for length in lengths), 6)


def test_splits_widest_dimension_until_leaves_reach_target_size(spark):
    grid_df = spark.range(256).selectExpr(
        "id AS doc_id", "lpad(id, 4) AS text", "id % 16 AS x", "id DIV 16 * 1e9 AS y"
    )
    cells_by_shard = defaultdict(set)
    for row in sharding.assign_shards(
        grid_df, ["x", "y"], target_bytes=16 * 12
    ).collect():
        cells_by_shard[row.shard].add((row.doc_id % 16 // 4, row.doc_id // 64))
    assert len(cells_by_shard) == 16 and all(
        len(cells) == 1 for cells in cells_by_shard.values()
    )


def test_oversized_duplicate_group_is_split_across_shards(spark):
    df = spark.range(6_000).selectExpr(
        "id AS doc_id", "lpad(IF(id % 3 = 0, 0, id), 9) AS text", "'hot' AS source"
    )
    assert set(
        bytes_by_shard(
            sharding.assign_shards(df, ["source"], shards=6).collect()
        ).values()
    ) == {17_000}


def test_shards_stay_balanced_with_duplicate_groups_of_varying_size(spark):
    rng = random.Random(0)
    texts = [f"{i} " * rng.randint(2, 20) for i in range(9_600)]
    shard_bytes = sum(len(text) + 8 for text in texts) / 20
    fractions = [0.01, 0.03, 0.3, 0.5, 0.96, 1, 1.2]
    for i, fraction in enumerate(fractions):
        texts += ["x" * (12 + 12 * i)] * int(fraction * shard_bytes / (20 + 12 * i))
    assignments = sharding.assign_shards(
        documents(spark, enumerate(texts)), shards=24
    ).collect()
    sizes = bytes_by_shard(assignments)
    assert [sizes[shard] for shard in range(24)] == pytest.approx(
        [sizes.total() / 24] * 24, rel=0.04
    )
    assert len({row.shard for row in assignments if texts[row.doc_id] == "x" * 12}) == 1


def test_edge_case_rows_are_assigned_and_written(spark, out_dir):
    ages = [None, math.nan, math.inf, -1e308, 1e308]
    rows = [
        (n or None, text, ages[n % 5], None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "y" * 3_000_000])
    ]
    input_df = with_conflicting_columns(
        make_df(
            spark,
            rows + rows[:4],
            "doc_id BIGINT, text STRING, age DOUBLE, lang STRING",
        )
    )
    assignments_df = sharding.assign_shards(input_df, ["age", "lang", "size"], shards=4)
    assignments = assignments_df.collect()
    assert len(assignments) == len(rows) + 4 and set(
        bytes_by_shard(assignments)
    ) <= set(range(4))
    assert {
        (row.size, row.text_crc32) for row in assignments if row.doc_id in (None, 1)
    } == {(8, 0)}

    written_df = sharding.write_shards(input_df, assignments_df, out_dir)
    assert Counter(written_df.select("doc_id", "shard").collect()) == Counter(
        (row.doc_id, row.shard) for row in assignments
    )
    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in list_data_files(out_dir)
    ]
    assert len(slots_per_file) == len(bytes_by_shard(assignments)) and all(
        slots == list(range(len(slots))) for slots in slots_per_file
    )


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert sharding.assign_shards(documents(spark, []), shards=3).collect() == []
    with pytest.raises(ValueError, match="number of shards"):
        sharding.assign_shards(documents(spark, []), shards=0)
