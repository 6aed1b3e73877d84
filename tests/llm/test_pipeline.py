"""Tests that each corpus pipeline stage removes only the documents it is meant to filter out."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from terrapanel.llm import bpe, quality
from terrapanel.sources.folders import materialize
from tests.llm.corpora import (
    make_df,
    generate_prose,
    with_conflicting_columns,
    write_rows,
)
from tests.support import SimulatedCrash, read_output_table

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # Synthetic documents; IDs 100 to 119 are deliberately corrupted.
    texts = {n: generate_prose(n, 150) for n in range(60)} | {
        n: generate_prose(n, 90).replace(" ", "### ") for n in range(100, 120)
    }
    texts |= {
        200: generate_prose(0, 150, ["qz", "wk", "vu", "pbj", "cf", "dm", "x"]),
        201: None,
        202: "",
    }
    texts |= {
        300: texts[1][0].lower() + texts[1][1:],
        400: texts[2] + " An the.",
        None: generate_prose("no id", 150),
    }
    texts |= {
        500: generate_prose("long", 300_000),
        501: generate_prose("long", 299_000),
    }
    rows = [
        (n, text, None if n == 200 else "en", None, None) for n, text in texts.items()
    ]
    input_df = df = materialize(
        with_conflicting_columns(make_df(spark, [*rows, rows[5]], DOCUMENT_SCHEMA))
    )
    labels = [*((n, int(n < 100)) for n in range(0, 120, 2)), (200, 1), (500, 1)]
    write_rows(tmp_path, "labels", make_df(spark, labels, LABEL_SCHEMA))

    removed_ids_by_stage = [[*range(100, 120), 201, 202], [200], [1, 5], [400, 501], []]
    remaining_ids = Counter([*texts, 5])
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage, strict=True
    ):
        assert df.columns == input_df.columns
        df = materialize(stage(spark, df, str(tmp_path)))
        remaining_ids = remaining_ids - Counter(removed_ids)
        per_document_df = (
            df if df.columns == input_df.columns else df.filter("piece = 0")
        )
        assert (
            Counter(row.doc_id for row in per_document_df.collect()) == remaining_ids
        ), name


def test_run_packs_most_of_realistic_corpus(spark, small_dir):
    chunks = corpus_pipeline.run(spark, small_dir).collect()
    assert 130 < len({row.doc_id for row in chunks}) < 190
    assert all(
        len(row.ids) == 4 * row.length <= 4 * (2048 - row.offset) for row in chunks
    )


def test_run_resumes_after_crash_and_deduplicates_across_batches(
    spark, tmp_path, out_dir, stop_once
):
    def write_input_batch(rows: list[tuple[int, str, str]]) -> str:
        write_rows(tmp_path, "labels", make_df(spark, [], LABEL_SCHEMA))
        return write_rows(
            tmp_path,
            "documents",
            make_df(spark, ((*row, None, None) for row in rows), DOCUMENT_SCHEMA),
        )

    english_rows = [(n, generate_prose(n, 100), "en") for n in range(5)]
    input_dir = write_input_batch(
        [*english_rows, (9, generate_prose(9, 100, ["sch", "ein", "ü", "ung"]), "de")]
    )
    stop_once(corpus_pipeline, "drop_near_duplicates")
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, input_dir, out_dir, languages=["en"])
    checkpoint_files = set(Path(out_dir).rglob("part-*"))
    chunks = corpus_pipeline.run(spark, input_dir, out_dir, languages=["en"]).collect()
    assert sorted(row.doc_id for row in chunks) == list(
        range(5)
    ) and checkpoint_files < set(Path(out_dir).rglob("part-*"))
    (sequences_dir,) = Path(out_dir).glob("deliveries/*/sequences")
    assert set(read_output_table(sequences_dir, "rows")["sequence_id"].to_pylist()) == {
        row.sequence_id for row in chunks
    }

    input_dir = write_input_batch(
        [(20, english_rows[0][1], "en"), (21, generate_prose(21, 100), "en")]
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.run(spark, input_dir, out_dir, ["en"]).collect()
    ] == [21]
    assert len(list(Path(out_dir).glob("deliveries/*/sequences"))) == 2


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_rows(tmp_path, "labels", make_df(spark, [], LABEL_SCHEMA))
    assert (
        corpus_pipeline.run(
            spark,
            write_rows(tmp_path, "documents", make_df(spark, [], DOCUMENT_SCHEMA)),
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("stage", "module"),
    [(corpus_pipeline.filter_quality, quality), (corpus_pipeline.pack_sequences, bpe)],
)
def test_stage_releases_memory_after_building_model(
    spark, tmp_path, monkeypatch, stage, module
):
    release_calls = []
    monkeypatch.setattr(module, "release_memory", lambda: release_calls.append(True))
    input_dir = write_rows(tmp_path, "labels", make_df(spark, [], LABEL_SCHEMA))
    stage(
        spark,
        make_df(spark, [(1, generate_prose(1, 50), "en", None, None)], DOCUMENT_SCHEMA),
        input_dir,
    )
    assert release_calls == [True]
