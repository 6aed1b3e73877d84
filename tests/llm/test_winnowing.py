"""Tests for winnowing fingerprints against a naive reference implementation, and for the detection guarantee."""

import random
from functools import reduce
from operator import xor

import pytest
from pyspark.sql import functions as F

from terrapanel.llm.winnowing import (
    CHARACTER_PATTERN,
    Winnowing,
    format_fingerprint,
    fingerprint_documents,
    jaccard_similarity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    get_executed_plan,
    with_conflicting_columns,
    generate_words,
)


def reference_winnow(
    unit_hashes: list[int], gram_size: int, window_size: int
) -> list[tuple[int, int]]:
    """Hash each k-gram from scratch and select the rightmost minimum hash in each window."""

    def rotate_left(value: int, bits: int) -> int:
        return (value % 2**64 << bits | value % 2**64 >> 64 - bits) % 2**64

    unit_hashes = (
        unit_hashes + [0] * (gram_size - len(unit_hashes)) if unit_hashes else []
    )
    grams = (
        unit_hashes[start : start + gram_size][::-1]
        for start in range(len(unit_hashes) - gram_size + 1)
    )
    hashes = [
        (reduce(xor, map(rotate_left, gram, range(gram_size))) + 2**63) % 2**64 - 2**63
        for gram in grams
    ]
    starts = range(max(len(hashes) - window_size + 1, bool(hashes)))
    positions = {
        min(
            range(len(hashes))[start : start + window_size][::-1],
            key=hashes.__getitem__,
        )
        for start in starts
    }
    return [(hashes[position], position) for position in sorted(positions)]


def collect_fingerprints(
    spark, texts: list[str | None], winnowing: Winnowing = Winnowing()
) -> list[list[tuple]]:
    df = fingerprint_documents(documents(spark, enumerate(texts)), winnowing).select(
        "doc_id", "fingerprint"
    )
    return [list(map(tuple, row.fingerprint)) for row in sorted(df.collect())]


@pytest.mark.parametrize(
    "winnowing",
    [
        Winnowing(),
        Winnowing(1, 1),
        Winnowing(5, 4, CHARACTER_PATTERN),
        Winnowing(2, 13, CHARACTER_PATTERN),
    ],
)
def test_fingerprints_match_reference_implementation(spark, winnowing):
    rng = random.Random(0)
    texts_with_ties = [" ".join(rng.choices("ab", k=count)) for count in range(60)]
    df = documents(
        spark,
        enumerate(
            [*EDGE_CASE_TEXTS, *texts_with_ties, " ".join(generate_words(0, 200))]
        ),
    )
    units = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(winnowing.unit), 0
    )
    unit_hashes = F.transform(units, lambda unit: F.xxhash64(unit))
    for hashes, fingerprint in df.select(
        unit_hashes, winnowing.fingerprint("text")
    ).collect():
        assert list(map(tuple, fingerprint)) == reference_winnow(
            hashes, winnowing.gram, winnowing.window
        )


def test_ties_select_rightmost_hash(spark):
    (fingerprint,) = collect_fingerprints(
        spark, ["same " * 10], Winnowing(gram=3, window=6)
    )
    assert [position for _, position in fingerprint] == [5, 6, 7]


def test_detects_shared_sequences_of_guaranteed_length_at_correct_offset(spark):
    sequences = [
        generate_words(("run", seed), Winnowing().guarantee) for seed in range(100)
    ]
    texts = [
        " ".join(generate_words(offset, offset) + seq + generate_words(-offset, 9))
        for seq in sequences
        for offset in (4, 11)
    ]
    fingerprints = collect_fingerprints(spark, texts)
    for first, second in zip(
        map(dict, fingerprints[::2]), map(dict, fingerprints[1::2])
    ):
        assert {
            second[shared_hash] - first[shared_hash]
            for shared_hash in first.keys() & second.keys()
        } == {7}


def test_fingerprint_covers_entire_long_text(spark):
    (fingerprint,) = collect_fingerprints(spark, [" ".join(generate_words(0, 200_000))])
    assert fingerprint[-1][1] >= 200_000 - Winnowing().guarantee
    assert len(fingerprint) / 200_000 == pytest.approx(2 / 7, abs=0.01)


def test_jaccard_similarity_and_fingerprint_formatting(spark):
    words = generate_words(0, 900)
    other_words = generate_words(1, 900)
    pairs = [
        (None, ""),
        ("a b", ""),
        ("One  two", "one\ntwo"),
        (words, other_words),
        (words, words[:600] + other_words[600:]),
    ]
    rows = [
        (n, *(" ".join(doc) if isinstance(doc, list) else doc for doc in pair))
        for n, pair in enumerate(pairs)
    ]
    fingerprint_cols = (Winnowing().fingerprint(name).alias(name) for name in "ab")
    df = make_df(spark, rows, "id INT, a STRING, b STRING").select(
        "id", *fingerprint_cols
    )
    _, similarities, formatted = zip(
        *sorted(
            df.select(
                "id", jaccard_similarity(df.a, df.b), format_fingerprint(df.a)
            ).collect()
        )
    )
    assert similarities == (1, 0, 1, 0, pytest.approx(0.5, abs=0.05))
    assert (
        formatted[0] == ""
        and formatted[1].endswith("@0")
        and formatted[3] == formatted[4]
    )


def test_preserves_rows_and_columns_without_shuffle_or_python_udf(spark):
    input_df = with_conflicting_columns(
        spark.range(2).selectExpr("bigint(NULL) AS doc_id", "'the same text' AS text")
    )
    result_df = fingerprint_documents(input_df)
    assert (
        result_df.drop("fingerprint").collect()
        == input_df.drop("fingerprint").collect()
    )
    assert result_df.select("fingerprint.position").collect() == [([0],), ([0],)]
    assert "Exchange" not in get_executed_plan(
        result_df
    ) and "Python" not in get_executed_plan(result_df)
    assert collect_fingerprints(spark, []) == []
