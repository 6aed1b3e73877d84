"""Tests for the quality ranking model: accuracy on held-out labels and threshold selection."""

import math
import random
import re
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from terrapanel.llm import quality, spelling
from terrapanel.llm.queries import score_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_prose,
    read_rows,
    with_conflicting_columns,
    write_rows,
)
from tests.support import assert_same_rows

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def generate_corrupted_text(seed: int) -> str:
    """Generate prose that is deliberately corrupted in one of three ways."""
    text = generate_prose(seed, 80)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        text.split()[0].join(" " * 80),
    ][seed % 3]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and labels. Every fifth document is corrupted, and only the first half is labeled."""
    docs_df = documents(
        spark,
        (
            (n, generate_prose(n, 20 + n) if n % 5 else generate_corrupted_text(n))
            for n in range(200)
        ),
    )
    return docs_df, make_df(
        spark, ((n, int(n % 5 > 0)) for n in range(100)), LABEL_SCHEMA
    )


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_dir, tmp_path
):
    result = score_quality(spark, medium_dir).toArrow()
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")
    }
    rows = result.to_pylist()
    is_correct = [
        row["predicted"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )

    flipped_label = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    write_rows(
        tmp_path,
        "labels",
        spark.read.parquet(f"{medium_dir}/labels.parquet").withColumn(
            "quality", flipped_label
        ),
    )
    docs_df = (
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .orderBy("text")
    )
    assert_same_rows(
        score_quality(spark, write_rows(tmp_path, "documents", docs_df)), result
    )


def test_rejects_gibberish_repeated_characters_and_empty_texts_without_labeled_examples(
    spark, medium_dir
):
    docs_df, labels_df = (
        spark.read.parquet(f"{medium_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    model = quality.train_quality_model(docs_df, labels_df)
    rng = random.Random(0)
    good_texts = [
        row.text
        for row in docs_df.join(labels_df.filter("quality = 1"), "doc_id")
        .filter("n_chars > 600")
        .take(20)
    ]
    # Deliberately corrupted.
    scrambled_texts = [
        re.sub("[a-z]", lambda _: rng.choice(ascii_lowercase), text)
        for text in good_texts
    ]
    input_df = documents(
        spark, enumerate([*good_texts, *scrambled_texts, "a" * 5_000, "", None])
    )
    assert sorted(row.doc_id for row in model.keep(input_df).collect()) == list(
        range(20)
    )


def trigram_bins(data: bytes) -> list[int]:
    trigrams = (
        int.from_bytes(data[start : start + 3]) for start in range(len(data) - 2)
    )
    return [
        trigram * 0x9E3779B1 % 2**32 >> 32 - spelling.BIN_BITS for trigram in trigrams
    ]


def reference_features(text: str, bin_counts: Counter) -> list[float]:
    data, total = text.encode(), bin_counts.total()
    byte_classes = [
        next(
            (
                class_id
                for class_id, chars in enumerate(quality._BYTE_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in data
    ]
    pair_counts = Counter(pairwise(byte_classes))
    smoothed_length = len(data) + 100
    words = data.lower().split()
    surprisals = [
        min(math.log2(total / bin_counts[bin_id]) / 20, 1)
        for bin_id in trigram_bins(data)
    ]
    byte_features = [
        sum(surprisals),
        sum(surprisal**2 for surprisal in surprisals),
        sum(a == b for a, b in pairwise(data)),
        len(data),
    ]
    word_features = [
        sum(a == b for a, b in pairwise(words)),
        len(words) - len(set(words)),
    ]
    word_features += [
        len(words[1:]) - len(set(pairwise(words))),
        max(Counter(words).values(), default=0),
    ]
    pair_features = [
        math.sqrt(pair_counts[first, second] / smoothed_length)
        for first in range(7)
        for second in range(7)
    ]
    return [
        *pair_features,
        *(n / smoothed_length for n in byte_features),
        not data,
        *(n / (len(words) + 10) for n in word_features),
    ]


def test_strengths_and_threshold_match_brute_force(spark):
    texts = [
        generate_prose(n, 20 + n) if n % 3 else generate_corrupted_text(n // 3)
        for n in range(90)
    ] + [text or "" for text in EDGE_CASE_TEXTS]
    texts += texts[:6]
    labels = {
        n: int((n % 3 > 0) == (n < 90))
        for n in [*range(90), *range(len(texts) - 6, len(texts))]
    }
    docs_df = documents(spark, enumerate(texts))
    model = quality.train_quality_model(
        docs_df, make_df(spark, labels.items(), LABEL_SCHEMA)
    )

    bin_counts = Counter(
        bin_id for text in texts for bin_id in trigram_bins(text.encode())
    )
    strengths = [
        np.dot(reference_features(text, bin_counts), model.weights) for text in texts
    ]
    actual = sorted(docs_df.select("doc_id", model.strength()).collect())
    assert [strength for _, strength in actual] == pytest.approx(strengths, abs=1e-4)

    def count_errors(threshold: float) -> int:
        return sum(
            (strengths[doc_id] >= threshold) != label
            for doc_id, label in labels.items()
        )

    assert count_errors(model.threshold) == min(
        count_errors(step / 32) for step in range(-4_000, 4_000)
    )


def test_bradley_terry_fit_minimizes_regularized_loss():
    differences = np.random.default_rng(1).normal(0.3, 1, (60, 4))

    def loss(weights: np.ndarray) -> float:
        pair_losses = (
            math.log1p(math.exp(-difference @ weights)) for difference in differences
        )
        return (
            sum(pair_losses) / len(differences)
            + quality.L2_PENALTY / 2 * weights @ weights
        )

    fitted = quality.fit_bradley_terry(differences)
    assert all(
        loss(fitted) < loss(fitted + step)
        for step in 1e-4 * np.vstack([np.eye(4), -np.eye(4)])
    )


def test_bradley_terry_fit_recovers_weights_from_sampled_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(50_000, 3))
    first_wins = rng.random(50_000) < 1 / (1 + np.exp(-differences @ weights))
    fitted = quality.fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences)
    )
    assert fitted == pytest.approx(weights, abs=0.06)


def test_explicit_preferences_determine_ranking(spark, corpus):
    pairs = [*((n, n + 1) for n in range(0, 100, 5)), (None, 1), (0, 999)]
    model = quality.fit_ranking(
        corpus[0], make_df(spark, pairs, "winner_id BIGINT, loser_id BIGINT")
    )
    top_df = corpus[0].orderBy(model.strength().desc()).limit(40)
    assert all(row.doc_id % 5 == 0 for row in top_df.collect())


def test_model_trained_on_capped_sample_keeps_good_rows_unchanged(corpus):
    docs_df = with_conflicting_columns(corpus[0])
    labels_df = with_conflicting_columns(corpus[1])
    model = quality.train_quality_model(docs_df, labels_df, max_examples=15)
    assert_same_rows(model.keep(docs_df), docs_df.filter("doc_id % 5 > 0"))


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_threshold_matches_requested_quantile(corpus, share):
    model = quality.train_quality_model(*corpus, reject_share=share)
    assert model.keep(corpus[0]).count() == pytest.approx(
        200 * (1 - share), abs=10 * (0 < share < 1)
    )


def test_edge_case_rows_and_labels_produce_valid_scores(spark, corpus):
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 500_000)], 1000),
        (None, "no id"),
        (1003, "word"),
    ]
    docs_df = with_conflicting_columns(
        corpus[0].union(documents(spark, edge_case_rows))
    )
    labels = [(None, 0), (1, None), (2, 1), (1000, 0), (1000, 1), (3, 7), (5000, 0)]
    model = quality.train_quality_model(
        docs_df, corpus[1].union(make_df(spark, labels, LABEL_SCHEMA))
    )
    assert model.weights == pytest.approx(
        quality.train_quality_model(docs_df, corpus[1]).weights
    )
    scored = model.score(docs_df).select("doc_id", "score").collect()
    assert len(scored) == 200 + len(edge_case_rows) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert dict(scored)[1000] == dict(scored)[1001]


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        text or ""
        for text in [
            *EDGE_CASE_TEXTS,
            "",
            generate_corrupted_text(2),
            generate_prose(0, 50),
            "",
        ]
    ]
    surprisals = np.random.default_rng(0).random(1 << spelling.BIN_BITS, np.float32)
    unbatched = np.vstack(
        [quality.extract_text_features(pa.array([text]), surprisals) for text in texts]
    )
    assert (
        quality.extract_text_features(pa.array(texts), surprisals) == unbatched
    ).all() and 0 <= unbatched.min() <= unbatched.max() <= 1


@pytest.mark.parametrize(
    ("labels", "kept"), [([], 200), ([(1, 1)], 200), ([(1, 0)], 0)]
)
def test_all_texts_tie_without_preference_pairs(spark, corpus, labels, kept):
    assert (
        quality.train_quality_model(corpus[0], make_df(spark, labels, LABEL_SCHEMA))
        .keep(corpus[0])
        .count()
        == kept
    )


def test_empty_input_returns_no_rows(spark, corpus):
    assert (
        quality.train_quality_model(documents(spark, []), corpus[1])
        .score(documents(spark, []))
        .collect()
        == []
    )
