"""Test BPE encoding (split at guaranteed token boundaries) and decoding against the tokenizers library."""

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terrapanel.errors import MissingInputError, SchemaMismatchError
from terrapanel.llm import bpe
from terrapanel.llm.blocks import flatten_bytes
from terrapanel.llm.queries import audit_tokenization
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_prose,
    read_rows,
    with_conflicting_columns,
    write_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"'strevmld S1!é\n\t\xa0\u3000²漢\u0301",
    " ",
    "'",
    "'ll",
    "<|endoftext|>",
    "<|",
    "endoftext|>",
    "the",
]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return bpe._FragmentEncoder(bpe._Rules.of(json.loads(tokenizer.to_str())))


def assert_encoding_matches(tokenizer, encoder, texts: list[str]) -> None:
    expected = [
        packed(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_job_matches_reference_tokenizer(spark, medium_dir, tmp_path, tokenizer):
    edge_case_df = documents(
        spark,
        [
            *enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 400_000)]),
            (None, "no id"),
            (3, "word"),
        ],
    )
    for input_dir in (
        medium_dir,
        write_rows(tmp_path, "documents", with_conflicting_columns(edge_case_df)),
    ):
        expected = []
        for row in read_rows(input_dir, "documents"):
            ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
            outputs = (
                packed(ids),
                tokenizer.decode(ids, skip_special_tokens=False).encode(),
            )
            expected.append(
                (
                    row["doc_id"],
                    len(ids),
                    *(hashlib.sha256(output).hexdigest() for output in outputs),
                )
            )
        assert sorted(
            map(tuple, audit_tokenization(spark, input_dir).collect()), key=str
        ) == sorted(expected, key=str)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_matches_reference_for_arbitrary_batches(tokenizer, encoder, texts):
    assert_encoding_matches(tokenizer, encoder, texts)


def test_encodes_mixed_contractions_whitespace_and_special_tokens(tokenizer, encoder):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(8)))
        for _ in range(20_000)
    ]
    assert_encoding_matches(tokenizer, encoder, texts)


def test_encodes_characters_across_unicode_range(tokenizer, encoder):
    characters = [
        chr(code_point) for code_point in (*range(0x3100), *range(0xE000, 0x110000, 97))
    ]
    assert_encoding_matches(
        tokenizer, encoder, [f"a{char}s 1{char} {char}{char}'s" for char in characters]
    )


def test_splits_word_at_byte_pairs_absent_from_vocabulary(tokenizer, encoder):
    assert not any("qZ" in token or "Zx" in token for token in tokenizer.get_vocab())
    assert encoder._cuts(*flatten_bytes(pa.array(["IraqZxen"]))).tolist() == [
        0,
        4,
        5,
        8,
    ]


def test_decoding_matches_reference_for_arbitrary_ids(spark, codec, tokenizer):
    rng = random.Random(0)
    id_lists = [
        [],
        [50256, 60000, 0],
        *([rng.randrange(limit) for _ in range(9)] for limit in (256, 50257) * 200),
    ]
    df = make_df(
        spark,
        [*enumerate(map(packed, id_lists)), (len(id_lists), None)],
        "id INT, ids BINARY",
    )
    decoded = [row[1] for row in sorted(df.select("id", codec.decode("ids")).collect())]
    assert decoded == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in [*id_lists, []]
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        audit_tokenization(
            spark, write_rows(tmp_path, "documents", documents(spark, []))
        ).collect()
        == []
    )


def test_rejects_unsupported_or_missing_tokenizer(spark, tmp_path):
    with pytest.raises(SchemaMismatchError):
        bpe.BytePairCodec(
            spark, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
    with pytest.raises(MissingInputError):
        bpe.BytePairCodec(spark, str(tmp_path / "absent.json"))
