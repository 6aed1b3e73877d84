"""Tests for near-duplicate detection against all-pairs comparison, and MinHash signatures against their definition."""

import random

import numpy as np
import pyarrow as pa
import pytest

from terrapanel.llm import jaccard_join, linking, near_dedup
from terrapanel.llm.minhash import UNIVERSE_BITS, CirculantMinHash, SimilarityConfig
from terrapanel.llm.queries import find_near_duplicates, load_reference_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_templated_texts,
    with_conflicting_columns,
    generate_words,
    write_rows,
)
from tests.llm.plain_sets import brute_force_components
from tests.support import assert_same_rows, run_sql


def spy_on_input_counts(
    monkeypatch, module: object, func_name: str, position: int = 0
) -> list[int]:
    """Patch a function and return a list that records the input row count of each call."""
    counts, original = [], getattr(module, func_name)

    def spy(*args):
        counts.append(args[position].count())
        return original(*args)

    monkeypatch.setattr(module, func_name, spy)
    return counts


@pytest.fixture(scope="module")
def minhash() -> CirculantMinHash:
    return CirculantMinHash(SimilarityConfig(0.85))


def test_job_matches_reference_sql(spark, medium_dir, tmp_path):
    edge_case_dir = write_rows(
        tmp_path,
        "documents",
        with_conflicting_columns(documents(spark, enumerate(EDGE_CASE_TEXTS * 2, -3))),
    )
    for input_dir in (medium_dir, edge_case_dir):
        expected = run_sql(load_reference_sql("near_duplicates"), input_dir)
        assert_same_rows(find_near_duplicates(spark, input_dir), expected)


def test_components_match_brute_force_when_pivots_leave_buckets_unresolved(
    spark, monkeypatch
):
    """Cover transitive chains, variants of a missing original and a shared passage, using tiny tiles and contraction tasks."""
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 16)
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 60)
    chain_words = generate_words("strand", 600)
    template = generate_words("template", 150)
    passage = generate_words("passage", 100)
    texts = [" ".join(chain_words[start : start + 150]) for start in range(0, 450, 9)]
    texts += [replace_random_words(template, seed, 1 + seed % 3) for seed in range(150)]
    texts += [
        " ".join(passage + generate_words(seed, 4 + seed % 30)) for seed in range(120)
    ]
    random.Random(0).shuffle(texts)
    result_df = near_dedup.near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(0.85)
    ).orderBy("doc_id")
    expected = brute_force_components(texts, "0.85")
    assert [row.component_id for row in result_df.collect()] == expected and 50 < len(
        set(expected)
    ) < 250


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    base = generate_words("base", 104)
    other = generate_words("other", 105)
    long = generate_words("long", 300_000)
    texts = [
        base,
        base[:89],
        other,
        other[:89],
        long,
        long[:-100],
        long[:200_000] + generate_words("tail", 100_000),
    ]
    result_df = near_dedup.near_duplicates(
        documents(spark, enumerate(map(" ".join, texts))), SimilarityConfig(0.85)
    )
    expected = [
        (100, 0),
        (85, 0),
        (101, 2),
        (85, 3),
        (299_996, 4),
        (299_896, 4),
        (299_996, 6),
    ]
    assert [
        (row.n_shingles, row.component_id)
        for row in result_df.orderBy("doc_id").collect()
    ] == expected


def test_near_duplicates_and_shared_passages_need_few_comparisons_per_document(
    spark, monkeypatch
):
    comparison_counts = spy_on_input_counts(
        monkeypatch, near_dedup, "_links_with_pivots"
    )
    tile_input_counts = spy_on_input_counts(
        monkeypatch, jaccard_join, "_tiles", position=1
    )
    template = generate_words("hot", 150)
    texts = [
        replace_random_words(template, seed, 1 + seed % 2) for seed in range(2_000)
    ] + [" ".join(template)] * 1_000
    prefixes = (
        generate_words("passage", 100) + generate_words(seed, 50) for seed in range(100)
    )
    texts += [
        " ".join([*prefix, suffix])
        for prefix in prefixes
        for suffix in ("one", "other")
    ]
    assert (
        near_dedup.near_duplicates(documents(spark, enumerate(texts)))
        .filter("kept")
        .count()
        == 1 + 100
    )
    assert sum(comparison_counts) < 6 * 2_200 and sum(tile_input_counts) < 2_200


def test_templated_pages_have_bounded_tile_fanout_despite_overlapping_candidate_groups(
    spark, monkeypatch
):
    texts = generate_templated_texts(2_000)
    tile_input_counts = spy_on_input_counts(
        monkeypatch, jaccard_join, "_tiles", position=1
    )
    result_df = near_dedup.near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(0.85)
    ).orderBy("doc_id")
    assert [row.component_id for row in result_df.collect()] == brute_force_components(
        texts, "0.85"
    )
    assert sum(tile_input_counts) < 5 * len(texts)


def test_drop_near_duplicates_preserves_columns_and_handles_null_and_duplicate_ids(
    spark,
):
    text, other, third = (" ".join(generate_words(seed, 60)) for seed in range(3))
    rows = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (5, other),
        (None, third),
    ]
    blank_rows = [(7, None), (8, ""), (9, " ")]
    deduplicated_df = near_dedup.drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows + blank_rows))
    )
    expected = [(2, text + " more"), (5, other), (None, third), *blank_rows]
    assert_same_rows(
        deduplicated_df, with_conflicting_columns(documents(spark, expected))
    )


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.near_duplicates(documents(spark, [])).collect() == []


def test_signature_matches_circulant_minhash_definition(minhash):
    (hashes,) = SimilarityConfig().shingle_sets(
        pa.array([" ".join(generate_words(0, 3_000))])
    )
    positions = minhash.initial[hashes >> np.uint64(64 - UNIVERSE_BITS)]
    universe_size = 1 << UNIVERSE_BITS
    signature = minhash.signature(hashes).tolist()
    assert signature == [
        minhash.shifted[(positions + shift) % universe_size].min()
        for shift in range(len(signature))
    ]
    assert all(
        (np.sort(permutation) == np.arange(universe_size)).all()
        for permutation in (minhash.initial, minhash.shifted)
    )


def test_signature_agreement_estimates_jaccard_similarity(minhash):
    pairs = (
        SimilarityConfig().shingle_sets(
            pa.array(
                [" ".join(generate_words(n, 104)), " ".join(generate_words(n, 64))]
            )
        )
        for n in range(40)
    )
    agreement = np.mean(
        [minhash.signature(left) == minhash.signature(right) for left, right in pairs]
    )
    assert agreement == pytest.approx(0.6, abs=0.02)


def test_band_length_is_derived_from_threshold_and_infeasible_threshold_raises():
    assert [
        SimilarityConfig(threshold).band_length for threshold in (0.8, 0.85, 1)
    ] == [6, 7, 256]
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(0.01)
