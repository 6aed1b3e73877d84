"""Tests for sequence packing against a reference best-fit decreasing implementation and the tokenizer library's token IDs."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terrapanel.llm import packing
from terrapanel.llm.queries import plan_packing
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    read_rows,
    with_conflicting_columns,
    write_rows,
)


def reference_fill_levels(lengths: list[int], capacity: int) -> list[int]:
    fill_levels = []
    for length in sorted(lengths, reverse=True):
        candidates = [level for level in fill_levels if level + length <= capacity]
        if candidates:
            fill_levels[fill_levels.index(max(candidates))] += length
        else:
            fill_levels.append(length)
    return sorted(fill_levels)


def compute_contiguous_fill_levels(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return sorted sequence fill levels from (sequence, offset, length) placements, asserting that chunks are contiguous."""
    fill_levels = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == fill_levels[sequence]
        fill_levels[sequence] += length
    return sorted(fill_levels.values())


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_best_fit_decreasing(counts):
    ranks, placements = [], []
    for slots in packing.plan_best_fit(counts, 24):
        for i in range(slots.sequences * slots.each):
            ranks.append((slots.length, slots.first_rank + i))
            sequence, position = divmod(i, slots.each)
            placements.append(
                (
                    slots.first_sequence + sequence,
                    slots.first_offset + position * slots.length,
                    slots.length,
                )
            )
    assert sorted(ranks) == [
        (length, rank) for length in sorted(counts) for rank in range(counts[length])
    ]
    assert compute_contiguous_fill_levels(placements) == reference_fill_levels(
        list(Counter(counts).elements()), 24
    )


def test_plan_stays_small_for_trillions_of_chunks():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**12 // length) for length in range(1, 2049)}
    plan = packing.plan_best_fit(counts, 2048)
    assert len(plan) < 20_000 and sum(
        slots.sequences * slots.each for slots in plan
    ) == sum(counts.values())


def test_job_packs_token_ids_matching_reference_tokenizer(
    spark, medium_dir, tmp_path, tokenizer
):
    boundary_texts = [" a" * count for count in (2046, 2047, 2048, 4095, 4096)]
    edge_case_df = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS + boundary_texts), (None, "no id"), (3, "word")],
    )
    for input_dir in (
        medium_dir,
        write_rows(tmp_path, "documents", with_conflicting_columns(edge_case_df)),
    ):
        expected = []
        for row in read_rows(input_dir, "documents"):
            token_ids = np.array(
                [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0],
                "<u4",
            )
            ends = range(len(token_ids), 0, -2048)[::-1]
            for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
                expected.append(
                    (
                        row["doc_id"],
                        chunk_index,
                        start,
                        end - start,
                        zlib.crc32(token_ids[start:end]),
                    )
                )
        result = plan_packing(spark, input_dir).collect()
        assert Counter(row[:5] for row in result) == Counter(expected)
        fill_levels = compute_contiguous_fill_levels(
            [(row.sequence_id, row.offset, row.length) for row in result]
        )
        assert fill_levels == reference_fill_levels(
            [row.length for row in result], 2048
        )


def test_sequences_decode_to_original_documents(spark, codec):
    texts = ["one two three", "four", "five six", None]
    chunks_df = packing.chunk_documents(
        documents(spark, enumerate(texts)), codec, capacity=5, separator=50256
    )
    sequences_df = packing.assemble_sequences(
        packing.pack(chunks_df, capacity=5)
    ).orderBy("sequence_id")
    assert list(
        map(
            tuple,
            sequences_df.select(codec.decode("ids"), "documents.doc_id").collect(),
        )
    ) == [
        ("one two three<|endoftext|><|endoftext|>", [0, 3]),
        ("five six<|endoftext|>four<|endoftext|>", [2, 1]),
    ]


def test_pack_preserves_extra_columns_and_overwrites_stale_offsets(spark):
    schema = "doc_id INT, piece INT, length INT, offset STRING, each STRING"
    chunks_df = with_conflicting_columns(
        make_df(spark, [(1, 0, 3, "stale", "kept")] * 3, schema)
    )
    packed_df = packing.pack(chunks_df, capacity=7)
    assert (
        packed_df.drop("sequence_id", "offset").collect()
        == chunks_df.drop("offset").collect()
    )
    assert sorted(packed_df.select("sequence_id", "offset").collect()) == [
        (0, 0),
        (0, 3),
        (1, 0),
    ]


@pytest.mark.parametrize("length", [None, 0, 8])
def test_pack_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 7"):
        packing.pack(
            make_df(spark, [(1, 0, length)], "doc_id INT, piece INT, length INT"),
            capacity=7,
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        plan_packing(
            spark, write_rows(tmp_path, "documents", documents(spark, []))
        ).collect()
        == []
    )
