"""Test code lengths against a byte-by-byte reference, and language predictions on held-out documents."""

import math
import random
import re
import string
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from terrapanel.llm import language
from terrapanel.llm.queries import identify_languages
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

SCHEMA = "lang STRING, text STRING"
SYLLABLES = {
    "en": ["the", "an", "ing"],
    "de": ["sch", "ein", "ü", "ung"],
    "ru": ["ко", "ни", "ст", "я"],
}
TRAINING_ROWS = [
    (lang, generate_prose((lang, seed), 40, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(5)
]


def extract_context_byte_pairs(text: str, order: int) -> list[tuple[bytes, int]]:
    data = b"\xff" * order + re.sub(
        rb"[^a-z\x80-\xff]+", b" ", text.lower().encode()
    ).lstrip(b" ")
    return [
        (data[index - order : index], data[index]) for index in range(order, len(data))
    ]


def reference_bit_cost(training_texts: list[str], text: str, order: int) -> float:
    next_byte_counts = defaultdict(Counter)
    for context, byte in (
        pair
        for sample in training_texts
        for pair in extract_context_byte_pairs(sample, order)
    ):
        for start in range(order + 1):
            next_byte_counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in extract_context_byte_pairs(text, order):
        excluded = set()
        for counts in filter(
            None, (next_byte_counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def predict_languages(
    spark, model: language.LanguageModel, texts: list[str | None]
) -> list:
    return [
        row[1]
        for row in sorted(
            documents(spark, enumerate(texts))
            .select("doc_id", model.predict())
            .collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    invalid_rows = [(None, "no language"), ("xx", None), ("xx", "123")]
    return language.train_language_model(
        with_conflicting_columns(make_df(spark, TRAINING_ROWS + invalid_rows, SCHEMA))
    )


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    result = identify_languages(spark, medium_dir).toArrow()
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")}
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in result.to_pylist()
        if row["held_out"]
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.98

    masked_lang_col = F.expr("IF(crc32(string(doc_id)) % 4 = 2, 'hidden', lang)")
    masked_df = spark.read.parquet(f"{medium_dir}/documents.parquet").withColumn(
        "lang", masked_lang_col
    )
    assert_same_rows(
        identify_languages(spark, write_rows(tmp_path, "documents", masked_df)), result
    )


def test_random_letters_have_low_confidence_regardless_of_length(spark, model):
    noise = [
        "".join(random.Random(0).choices(string.ascii_lowercase + " ", k=size))
        for size in (50, 50_000)
    ]
    *noise_predictions, prose_prediction = predict_languages(
        spark, model, [*noise, generate_prose("new", 30, SYLLABLES["de"])]
    )
    assert (
        all(prediction.confidence < 0.1 for prediction in noise_predictions)
        and prose_prediction.confidence > 0.99
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_bytewise_reference(spark, order):
    texts = [
        "a",
        "  The THING, 12 an!",
        "schüthe коing qq",
        generate_prose("new", 30, SYLLABLES["de"]),
        "日本語",
    ]
    trained_model = language.train_language_model(
        make_df(spark, TRAINING_ROWS * 2, SCHEMA), order
    )
    for text, prediction in zip(
        texts, predict_languages(spark, trained_model, texts), strict=True
    ):
        bits = {
            lang: reference_bit_cost(
                [sample for label, sample in TRAINING_ROWS * 2 if label == lang],
                text,
                order,
            )
            for lang in SYLLABLES
        }
        min_bits = min(bits.values())
        assert bits[prediction.lang] == pytest.approx(min_bits)
        assert prediction.bits_per_byte == pytest.approx(
            min_bits / len(extract_context_byte_pairs(text, order))
        )
        num_bytes = len(extract_context_byte_pairs(text, order))
        *likelihoods, uniform_likelihood = (
            2 ** (-cost * min(1, language.EVIDENCE_BYTES / num_bytes))
            for cost in (*bits.values(), 8 * num_bytes)
        )
        assert prediction.confidence == pytest.approx(
            max(likelihoods)
            / max(sum(likelihoods), max(likelihoods) + uniform_likelihood)
        )


@pytest.mark.parametrize(("spare", "groups"), [(0, 3), (0.9, 2)])
def test_sharded_model_matches_unsharded_predictions(spark, model, spare, groups):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose("new", 30, syllables) for syllables in SYLLABLES.values()),
    ]
    max_grams = int(spare * len(model.groups[0]()))
    sharded_model = language.train_language_model(
        make_df(spark, TRAINING_ROWS, SCHEMA), max_grams=max_grams
    )
    assert len(sharded_model.groups) == groups and predict_languages(
        spark, sharded_model, texts
    ) == predict_languages(spark, model, texts)


def test_next_byte_probabilities_sum_to_one(model):
    tree = language.ContextTree(model.groups[0]().filter(pc.field("lang") == "en"))
    for context in (b"the", b"g a", b"qan", b"zzz", b"\xff\xff\xff"):
        assert np.exp2(
            -tree.code_lengths((int.from_bytes(context) << 8) + np.arange(256))
        ).sum() == pytest.approx(1)


def test_only_texts_without_letters_are_undetermined(spark, model):
    for text, prediction in zip(
        EDGE_CASE_TEXTS, predict_languages(spark, model, EDGE_CASE_TEXTS), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in SYLLABLES and 0 < prediction.confidence <= 1
        else:
            assert tuple(prediction) == ("und", 0, 8)


def test_prediction_uses_full_text_of_long_document(spark, model):
    text = generate_prose(0, 100_000, SYLLABLES["en"]) + generate_prose(
        0, 400_000, SYLLABLES["de"]
    )
    assert predict_languages(spark, model, [text])[0].lang == "de"


@pytest.mark.parametrize("order", [0, 3, 6])
@pytest.mark.parametrize("at_once", [1, 2, 7, 1000])
def test_ngrams_are_independent_of_chunk_size(monkeypatch, order, at_once):
    monkeypatch.setattr(language, "GRAMS_AT_ONCE", at_once)
    texts = ["", "a", "12", "  The THING, 12 an!", "", "schüthe коing qq", "日本語", ""]
    actual = [[] for _ in texts]
    for ngrams, offsets in language.iter_context_ngrams(pa.array(texts), order):
        assert len(ngrams) <= at_once
        for text_pairs, text_ngrams in zip(
            actual, np.split(ngrams, offsets[1:-1]), strict=True
        ):
            text_pairs += [
                ((ngram >> 8).to_bytes(order), ngram & 0xFF)
                for ngram in text_ngrams.tolist()
            ]
    assert actual == [extract_context_byte_pairs(text, order) for text in texts]


def test_code_lengths_accumulate_across_chunks(model, monkeypatch):
    texts = pa.array(["", *(text for _, text in TRAINING_ROWS), "12"])
    expected = language._LanguageClassifier(model.groups).predict(texts).to_pylist()
    monkeypatch.setattr(language, "GRAMS_AT_ONCE", 37)
    assert language._LanguageClassifier(model.groups).predict(texts).to_pylist() == [
        pytest.approx(prediction) for prediction in expected
    ]


def test_peak_memory_is_small_multiple_of_text_size(model):
    text = pa.array([generate_prose(0, 10_000, SYLLABLES["en"]) * 400])
    tracemalloc.start()
    try:
        language._LanguageClassifier(model.groups).predict(text)
        assert tracemalloc.get_traced_memory()[1] < 8 * text.nbytes
    finally:
        tracemalloc.stop()


def test_breaks_language_ties_alphabetically(spark):
    tied_model = language.train_language_model(
        make_df(spark, [("b", "same text"), ("a", "same text")], SCHEMA)
    )
    assert predict_languages(spark, tied_model, ["same"])[0][:2] == ("a", 0.5)


def test_filter_drops_unknown_and_unselected_languages_and_preserves_columns(
    spark, model
):
    known_language_rows = [
        (None, "Theing an the."),
        (1, "Einsch ung ü."),
        (1, "Einsch ung ü."),
    ]
    df = with_conflicting_columns(
        documents(
            spark,
            [*known_language_rows, (2, None), (3, "12 !"), (4, "日本語のテキスト")],
        )
    )
    assert_same_rows(model.keep(df), df.filter("coalesce(doc_id, 0) < 2"))
    assert_same_rows(model.keep(df, ["de"]), df.filter("doc_id = 1"))


def test_handles_empty_training_set(spark):
    empty_model = language.train_language_model(make_df(spark, [], SCHEMA))
    assert (
        predict_languages(spark, empty_model, []) == []
        and predict_languages(spark, empty_model, ["text"])[0].lang == "und"
    )
    assert empty_model.keep(
        documents(spark, [(1, "text"), (2, "12"), (3, None)])
    ).collect() == [(1, "text")]
