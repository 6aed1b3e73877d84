"""Tests for BM25 search: correctness against a brute-force reference and the effect of block-max pruning."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from terrapanel.errors import IncompleteOutputError
from terrapanel.llm import lexical_search, max_score, postings, skew
from terrapanel.llm.lexical_search import LexicalIndex
from terrapanel.llm.max_score import Bm25, PostingLists, search_top_k
from terrapanel.llm.queries import load_reference_sql, search_benchmark_items
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql

QUERY_SCHEMA = "item_id BIGINT, text STRING"


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(
    rows: list[tuple], queries: list[tuple], top_k: int, k1: int = 12, b: int = 75
) -> Counter:
    doc_term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in rows if terms(text)
    ]
    num_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    terms_by_query = defaultdict(set)
    hits = Counter()
    for item_id, text in queries:
        terms_by_query[item_id].update(terms(text))

    def score_term(counts: Counter, term: bytes) -> int:
        idf = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 100 - b + b * counts.total() * num_docs // total_terms
        return idf * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))

    for item_id, query_terms in terms_by_query.items():
        scores = [
            (
                sum(score_term(counts, term) for term in query_terms & counts.keys()),
                doc_id,
            )
            for doc_id, counts in doc_term_counts
        ]
        top_hits = sorted(
            (hit for hit in scores if hit[0]),
            key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0),
        )[:top_k]
        hits.update(
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(top_hits, 1)
        )
    return hits


def generate_zipf_texts(seed: int, count: int, max_terms: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = [f"t{rank}" for rank in range(400)]
    weights = [1 / (rank + 1) for rank in range(400)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, max_terms)))
        for _ in range(count)
    ]


def build_index_shard(texts: list[str]) -> tuple[pa.Table, pa.Table]:
    return postings.build_inverted_index(
        [postings.count_terms(pa.array(range(len(texts))), pa.array(texts))]
    )


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_sql(load_reference_sql("ranked_documents"), medium_dir)
    assert_same_rows(search_benchmark_items(spark, medium_dir), expected)


@pytest.mark.parametrize(("top", "broadcast_bytes"), [(3, 0), (40, 1 << 20)])
def test_search_matches_brute_force_regardless_of_layout(
    spark, monkeypatch, top, broadcast_bytes
):
    """Cover tiny blocks, windows and batches, edge-case texts and IDs, long texts, and cross-shard ties (a third of the rows are duplicates)."""
    monkeypatch.setattr(postings, "BLOCK_POSTINGS", 4)
    monkeypatch.setattr(max_score, "WINDOW_CELLS", 2_000)
    monkeypatch.setattr(lexical_search, "BATCH_TERMS", 60)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = (
        generate_zipf_texts(0, 900, 60)
        + ["T7, t30;t31_t399"] * 450
        + EDGE_CASE_TEXTS
        + ["t1 t399 " * 150_000 + "ending"]
    )
    rows = [
        *enumerate(texts, -5),
        (None, "t7 t30 t31 t399"),
        (None, "ending"),
        (2, "ending"),
        (2, "ending"),
    ]
    random.Random(1).shuffle(rows)
    queries = [
        *enumerate(
            generate_zipf_texts(2, 25, 12) + EDGE_CASE_TEXTS + ["t30 t31 t31", "absent"]
        ),
        (None, "ending"),
        (0, "t250"),
    ]
    queries.append((99, " ".join(generate_zipf_texts(3, 2_000, 60))))

    index = LexicalIndex.build(
        with_conflicting_columns(documents(spark, rows)), shard_bytes=1
    )
    result_df = index.search(
        with_conflicting_columns(make_df(spark, queries, QUERY_SCHEMA)), top
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_bm25(
        rows, queries, top
    )


def test_saved_index_supports_custom_bm25_params_and_incomplete_index_raises(
    spark, out_dir
):
    with pytest.raises(IncompleteOutputError):
        LexicalIndex.open(spark, out_dir)
    rows = list(enumerate(generate_zipf_texts(3, 200, 30)))
    queries = list(enumerate(generate_zipf_texts(4, 5, 6)))
    LexicalIndex.build(documents(spark, rows), out_dir)
    result_df = LexicalIndex.open(spark, out_dir).search(
        make_df(spark, queries, QUERY_SCHEMA), 5, Bm25(k1=0.9, b=1)
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_bm25(
        rows, queries, 5, k1=9, b=100
    )


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], [(1, "a")]), ([(1, None), (2, "?")], [(1, "a")]), ([(1, "a")], [])],
)
def test_search_returns_no_rows_without_terms(spark, rows, queries):
    assert (
        LexicalIndex.build(documents(spark, rows))
        .search(make_df(spark, queries, QUERY_SCHEMA))
        .collect()
        == []
    )


def test_posting_lists_decompress_to_original_term_frequencies():
    texts = ["a " * 20_000 + "b", *["a"] * 20_000, "b " * 130]
    doc_table, postings_table = build_index_shard(texts)
    doc_ids = doc_table["doc_ids"][0].values.to_numpy()
    for term, doc_freq, headers, data in zip(*postings_table.to_pydict().values()):
        _, offsets = postings.compute_block_offsets(np.array([doc_freq]))
        first_doc_indices = np.frombuffer(headers, postings.BLOCK_HEADER_DTYPE)["first"]
        doc_indices, frequencies = postings.decompress(
            np.frombuffer(data, np.uint8), first_doc_indices, np.diff(offsets)
        )
        assert dict(zip(doc_ids[doc_indices], frequencies)) == {
            n: t.count(term) for n, t in enumerate(texts) if term in t
        }


def test_block_max_pruning_decompresses_fewer_blocks_than_list_max_alone():
    doc_table, postings_table = build_index_shard(generate_zipf_texts(5, 20_000, 200))
    postings_table = postings_table.filter(
        pc.field("term").isin(["t5", "t6", "t7", "t300"])
    )
    lengths = doc_table["lengths"][0].values.to_numpy()
    weights = (
        1000 * np.log(len(lengths) / postings_table["holders"].to_numpy())
    ).astype(np.int64)
    damping = Bm25().damping(lengths, len(lengths), int(lengths.sum()))
    pruned = PostingLists(postings_table, damping)
    baseline = PostingLists(postings_table, damping)
    baseline.block_maxima[:-1] = baseline.list_maxima.max()

    results = [
        search_top_k(posting_lists, weights, np.arange(4), np.arange(len(lengths)), 5)
        for posting_lists in (pruned, baseline)
    ]
    assert np.array_equal(*results)
    assert (
        pruned.is_decompressed.sum() < baseline.is_decompressed.sum()
        and pruned.is_decompressed.mean() < 0.25
    )
