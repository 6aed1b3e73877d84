"""Test the prefix-filtered Jaccard join against all-pairs comparison, and check its cost on large groups."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from terrapanel.llm import jaccard_join, rarity
from terrapanel.llm.jaccard_join import (
    MAX_MATCHES,
    choose_min_matches,
    intersection_sizes,
    group_similar_documents,
)
from terrapanel.llm.minhash import SimilarityConfig
from terrapanel.llm.queries import join_similar_documents, load_reference_sql
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_templated_texts,
    generate_words,
)
from tests.llm.plain_sets import brute_force_components

TRIGRAM_SIMILARITY = SimilarityConfig(0.9, width=3)


def compute_component_ids(
    spark, texts: list[str], similarity: SimilarityConfig = TRIGRAM_SIMILARITY
) -> list[int]:
    components_df = group_similar_documents(
        documents(spark, enumerate(texts)), similarity
    )
    return [row.component_id for row in components_df.orderBy("doc_id").collect()]


@pytest.fixture
def row_counts(monkeypatch) -> dict[str, list[int]]:
    """Record the number of candidates and of shingle sets sent to tiles in each probe pass."""
    counts = defaultdict(list)
    original = jaccard_join._tiles

    def tiles_spy(probes, candidates):
        tiles_df = original(probes, candidates)
        counts["candidates"].append(candidates.count())
        counts["sets"].append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    return counts


@pytest.mark.parametrize(("threshold", "crowd_holders"), [("0.9", 6), ("0.7", 10_000)])
def test_components_match_brute_force_with_and_without_blocking(
    spark, monkeypatch, threshold, crowd_holders
):
    """Cover sliding-window chains, variants of an absent original, a shared passage and short low-vocabulary texts."""
    for name, value in {
        "CROWD_HOLDERS": crowd_holders,
        "BLOCK_NODES": 16,
        "TYPICAL_NODES": 2,
    }.items():
        monkeypatch.setattr(jaccard_join, name, value)
    monkeypatch.setattr(rarity, "SHARD_BYTES", 3_000)
    source_words = generate_words("strand", 900)
    template = generate_words("template", 120)
    passage = generate_words("passage", 90)
    rng = random.Random(0)
    texts = [
        " ".join(source_words[start : start + 150])
        for start in rng.sample(range(750), 60)
    ]
    texts += [replace_random_words(template, seed, 1 + seed % 7) for seed in range(150)]
    texts += [
        " ".join(passage + generate_words(seed, 1 + seed % 50)) for seed in range(100)
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 45))) for _ in range(250)]
    texts += [texts[0]] * 5 + [""] * 60
    rng.shuffle(texts)
    expected = brute_force_components(texts, threshold, width=3)
    assert (
        compute_component_ids(spark, texts, SimilarityConfig(float(threshold), 3))
        == expected
        and 160 < len(set(expected)) < 560
    )


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    base_words = generate_words("base", 102)
    other_words = generate_words("other", 103)
    long_doc_words = generate_words("long", 200_000)
    word_lists = [
        base_words,
        base_words[:92],
        other_words,
        other_words[:92],
        long_doc_words,
        long_doc_words[:-100],
        long_doc_words[:150_000] + generate_words("tail", 50_000),
    ]
    assert compute_component_ids(spark, list(map(" ".join, word_lists))) == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text, other_text = (" ".join(generate_words(seed, 60)) for seed in range(2))
    rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (None, other_text),
        (7, None),
        (8, None),
    ]
    actual = (
        group_similar_documents(documents(spark, rows), TRIGRAM_SIMILARITY)
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(map(tuple, actual), key=str) == [
        (2, 2),
        (2, 2),
        (5, 2),
        (7, 7),
        (8, 8),
        (None, 2),
        (None, None),
    ]
    assert compute_component_ids(spark, []) == []


def test_large_near_duplicate_group_emits_about_one_set_per_member(spark, row_counts):
    template = generate_words("hot", 150)
    texts = [
        replace_random_words(template, seed, 1 + seed % 2) for seed in range(6_000)
    ] + [" ".join(template)] * 3_000
    assert set(compute_component_ids(spark, texts)) == {0}
    assert sum(row_counts["sets"]) < 2 * 6_000


def test_templated_pages_avoid_pair_explosion(spark, row_counts):
    texts = generate_templated_texts(2_000)
    assert compute_component_ids(
        spark, texts, SimilarityConfig(0.85)
    ) == brute_force_components(texts, "0.85")
    assert sum(row_counts["sets"]) < 10 * len(texts)


def test_requiring_more_prefix_matches_reduces_candidates(
    spark, monkeypatch, row_counts
):
    rng = random.Random(1)
    vocabulary = generate_words("vocabulary", 1_500)
    texts = [" ".join(rng.sample(vocabulary, 100)) for _ in range(300)]
    for max_matches in (MAX_MATCHES, 1):
        monkeypatch.setattr(jaccard_join, "MAX_MATCHES", max_matches)
        assert compute_component_ids(
            spark, texts, SimilarityConfig(0.9, width=1)
        ) == list(range(300))
    adaptive_count, single_match_count = row_counts["candidates"]
    assert 10 * adaptive_count < single_match_count


def test_prefix_extends_over_rare_shingles_and_stops_before_frequent_ones():
    rare = [2] * 100
    common_after_three = [2] * 13 + [50_000] * 87
    short = [9, 9]
    doc_frequencies = np.array(rare + common_after_three + short)
    offsets = np.array([0, 100, 200, 202])
    rare_matches, common_matches, short_matches = choose_min_matches(
        doc_frequencies, offsets, overlaps=np.array([90, 90, 2])
    )
    assert rare_matches > common_matches == 3 and short_matches <= 2


def test_intersection_sizes_match_python_sets():
    rng = random.Random(2)
    left_sets, right_sets = (
        [rng.sample(range(9_000), size) for size in sizes]
        for sizes in ([1, 5_000, 40], [6_000, 3])
    )
    expected = [
        [len(set(left) & set(right)) for right in right_sets] for left in left_sets
    ]
    assert (
        intersection_sizes(pa.array(left_sets), pa.array(right_sets)).tolist()
        == expected
    )
