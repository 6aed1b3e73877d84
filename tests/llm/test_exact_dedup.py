"""Test the digest index against reference SQL and across incremental batches."""

import hashlib
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from terrapanel.llm import skew
from terrapanel.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from terrapanel.llm.queries import find_exact_duplicates, load_reference_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    with_conflicting_columns,
    write_rows,
)
from tests.support import assert_same_rows, list_data_files, run_sql


def add_and_collect_results(index: DigestIndex, df) -> list[tuple]:
    return sorted(
        map(
            tuple,
            index.add(df).select("doc_id", "keep_id", "group_size", "kept").collect(),
        ),
        key=str,
    )


def test_job_matches_reference_sql(spark, medium_dir, tmp_path):
    edge_case_dir = write_rows(
        tmp_path,
        "documents",
        with_conflicting_columns(documents(spark, enumerate(EDGE_CASE_TEXTS * 2, -3))),
    )
    for input_dir in (medium_dir, edge_case_dir):
        expected = run_sql(load_reference_sql("exact_duplicates"), input_dir)
        assert_same_rows(find_exact_duplicates(spark, input_dir), expected)


def test_deduplication_matches_pairwise_comparison(spark):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *["Hot", "hOT"] * 7, *reversed(EDGE_CASE_TEXTS)], -5
        )
    )
    normalized = {doc_id: (text or "").encode().lower() for doc_id, text in rows}
    matching_ids = {
        doc_id: [other_id for other_id in normalized if normalized[other_id] == text]
        for doc_id, text in normalized.items()
    }
    expected = (
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for doc_id, ids in matching_ids.items()
    )
    assert add_and_collect_results(
        DigestIndex(spark), documents(spark, rows)
    ) == sorted(expected, key=str)


def test_lowercases_only_ascii_and_hashes_full_text(spark):
    long_text = "Ab" * 2_000_000
    texts = [
        "ÉA",
        "Éa",
        "éa",
        None,
        "",
        long_text + "x",
        long_text.lower() + "X",
        long_text + "y",
    ]
    result = (
        DigestIndex(spark)
        .add(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.keep_id for row in result] == [1, 1, 2, 4, 4, 6, 6, 7]
    assert result[0].text_sha256 == hashlib.sha256("Éa".encode()).hexdigest()


def test_reopened_index_retains_previous_batches_and_add_is_idempotent(spark, out_dir):
    tables = spark.catalog.listTables()
    DigestIndex(spark, out_dir, buckets=4).add(
        documents(spark, [(1, "old"), (2, "OLD")])
    )
    assert spark.catalog.listTables() == tables
    second_batch_df = documents(spark, [(3, "Old"), (4, "new"), (5, "new")])
    for _ in range(2):
        index = DigestIndex(spark, out_dir)
        assert add_and_collect_results(index, second_batch_df) == [
            (3, 2, 1, False),
            (4, 5, 2, False),
            (5, 5, 2, True),
        ]
        assert sorted(row.keep_id for row in index.entries().collect()) == [2, 5]


def test_retry_completes_partial_append(spark, out_dir):
    batch_df = documents(
        spark, ((doc_id, f"text {doc_id % 40}") for doc_id in range(80))
    )
    expected = add_and_collect_results(DigestIndex(spark, out_dir, buckets=4), batch_df)
    list_data_files(out_dir)[0].unlink()
    assert add_and_collect_results(DigestIndex(spark, out_dir), batch_df) == expected
    assert DigestIndex(spark, out_dir).entries().count() == 40


def test_index_is_bucketed_sorted_and_not_shuffled_in_join(spark, out_dir):
    index = DigestIndex(spark, out_dir, buckets=4)
    index.add(documents(spark, ((doc_id, str(doc_id)) for doc_id in range(200))))
    digests_per_file = [
        pq.ParquetFile(path).read()["digest"].to_pylist()
        for path in list_data_files(Path(out_dir))
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    plan = get_executed_plan(
        index.unseen(
            spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
        )
    )
    assert re.search("SortMergeJoin .*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and "Python" not in plan


@pytest.mark.parametrize("buckets", [None, 3, 8])
def test_copy_writes_one_sorted_file_per_bucket_and_syncs_new_entries(
    spark, out_dir, buckets
):
    batches = [
        documents(spark, ((n, str(n)) for n in range(start, start + 100)))
        for start in (0, 50, 100)
    ]
    index = DigestIndex(spark, buckets=2)
    for batch_df in batches[:2]:
        index.add(batch_df)
    assert_same_rows(index.copy_to(out_dir, buckets).entries(), index.entries())
    digests_per_file = [
        pq.ParquetFile(path).read()["digest"].to_pylist()
        for path in list_data_files(out_dir)
    ]
    assert len(digests_per_file) == (buckets or 2) and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    index.add(batches[2])
    assert_same_rows(index.copy_to(out_dir).entries(), index.entries())


def test_handles_null_and_duplicate_ids(spark):
    df = documents(spark, [(None, "a"), (1, "a"), (1, "a"), (None, "b")])
    expected = [
        (1, 1, 3, True),
        (1, 1, 3, True),
        (None, 1, 3, False),
        (None, None, 1, True),
    ]
    assert add_and_collect_results(DigestIndex(spark), df) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_deduplication_preserves_columns_and_keeps_one_row_per_group(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (1, "other"),
        (None, "a"),
        (None, "alone"),
        (3, None),
        (0, ""),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    expected = [(2, "A"), (1, "other"), (None, "alone"), (3, None)]
    assert_same_rows(
        drop_exact_duplicates(input_df),
        with_conflicting_columns(documents(spark, expected)),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
