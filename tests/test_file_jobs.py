"""Tests for file-based jobs: routing, per-dataset tables and folder assembly. All test data is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from terrapanel.errors import (
    QualityGateWarning,
    NameCollisionError,
    NoInputFilesError,
    SchemaMismatchError,
)
from terrapanel.operators import landed
from terrapanel.plans import assemble, ingest
from terrapanel.sources.csv_files import CsvFiles, list_csv_files
from terrapanel.sources.folders import Folder
from terrapanel.sources.tables import read_table
from tests.support import (
    export_landed_files,
    assert_same_rows,
    write_download_runs,
    read_output_report,
    read_output_table,
    write_files,
    write_table,
)

KEY_HEADER = "iso3,country,year,month"


def test_each_landed_file_gets_first_matching_status(spark, tmp_path):
    content = "iso3\nAAA\n \n"
    latest_files_by_status = {
        "ignored": ("notes.CSV", None, "risk_index", content),
        "failed": ("torn.csv", None, None, '"open'),
        "empty_sheet": ("book.xlsx", "Blank", "risk_index", "iso3\n"),
        "raw_only": ("book.xlsx", "Terms", "risk_index", content),
        "unrouted": ("stray.csv", None, " ", content),
        "metadata_skipped": ("codes.csv", None, "index_codebook", content),
        "missing_handler": ("alerts.csv", None, "disaster_alerts", content),
        "routed": ("book.xlsx", "Scores", "risk_index", content),
    }
    input_dir = write_download_runs(
        tmp_path, [latest_files_by_status["routed"]], latest_files_by_status.values()
    )
    roles = {"risk_index": "feature", "index_codebook": "metadata"}
    write_table(
        tmp_path,
        "cleaning_rules",
        ({"source_name": name, "source_role": roles[name]} for name in roles),
    )
    audit_rows = (
        ingest.account_landed_files(spark, input_dir).orderBy("file_id").collect()
    )
    assert [row.fate for row in audit_rows] == ["superseded", *latest_files_by_status]
    assert [row.record_count for row in audit_rows] == [2, 2, None, 0, 2, 2, 2, 2, 2]
    assert [(row.accepted_rows, row.rejected_rows) for row in audit_rows] == [
        (None, None)
    ] * 8 + [(1, 1)]


def test_ingests_csv_files_with_underscore_or_dot_prefix(spark, tmp_path, out_dir):
    downloads_dir = write_files(
        tmp_path / "in",
        {"_a.csv": "x", ".b.csv": "y", "_SUCCESS": "", ".a.csv.crc": "z"},
    )
    assert {
        row.file_name
        for row in ingest.land_downloads(spark, downloads_dir, out_dir).collect()
    } == {"_a.csv", ".b.csv"}
    assert set(
        read_output_table(out_dir, "tables/landed_files.parquet")["content"].to_pylist()
    ) == {"x", "y"}


@pytest.mark.parametrize("split", [5, 40, 1 << 20])
def test_read_status_and_records_are_independent_of_split_size(
    spark, tmp_path, tiny_blocks, split
):
    tiny_blocks(split)
    rng = random.Random(0)
    fields = [
        "a",
        "",
        'x"y',
        '""',
        '"\n"',
        '"\n\n,""\r\n\n"',
        '","',
        '"\n""\n"',
        "\ufeffé",
    ]
    valid_texts = (
        "\n".join(",".join(rng.choices(fields, k=2)) for _ in range(num_rows))
        for num_rows in [*range(1, 30), 900]
    )
    fuzzed_texts = (
        "".join(rng.choices(['"', ",", "\n", "\r\n", "\r", "a"], k=10))
        for _ in range(300)
    )
    eof_cases = ("a\n" * 30 + ending for ending in ('"1"\r', '"1"', "1\r", '"1', "\r"))
    contents = [
        *valid_texts,
        *(rng.choice(["\n\n\n\na,b,c\n", ""]) + text for text in fuzzed_texts),
        *eof_cases,
        "\n" * 9,
    ]
    input_dir = write_download_runs(
        tmp_path, [("any.csv", None, None, content) for content in contents]
    )
    blocks_df = (
        CsvFiles(
            list_csv_files(
                Folder(spark, export_landed_files(input_dir, tmp_path / "files"))
            )
        )
        .open()
        .all
    )
    actual_df = blocks_df.selectExpr(
        "* EXCEPT (file_id)", "bigint(replace(file_id, '.csv')) AS file_id"
    )
    expected_df = landed.open_files(
        read_table(spark, input_dir, "landed_files")
    ).selectExpr("*", "0 AS records_before")
    columns = ("file_id", "read_status", "header", "row_count")
    assert_same_rows(
        actual_df.select(*columns).distinct(), expected_df.select(*columns)
    )
    assert_same_rows(
        landed.explode_records(actual_df, "file_id"),
        landed.explode_records(expected_df, "file_id"),
    )


def test_assembles_arbitrary_tables_with_source_prefixes(spark, tmp_path, out_dir):
    folder = tmp_path / "clean"
    folder.mkdir()
    rain_csv = f"{KEY_HEADER},rain_mm,Is Wet,month_id,source\nAAA,,2020,1,1.5,true,7,gauge\nAAA,,2020,1,2,FALSE,7,\n"
    (folder / "clean_Rain_country_month.csv").write_text(rain_csv)
    (folder / "clean_.csv").write_text(
        f"{KEY_HEADER},feature\nAAA,,2020,1,10\nBBB,B,2020.0,,NA\n"
    )
    prices = {
        "iso3": ["BBB"],
        "country": ["B"],
        "year": [2020],
        "month": [2],
        "bread": [3],
    }
    pq.write_table(pa.table(prices), folder / "prices.parquet")
    (folder / "notes.txt").write_text("Not a table")
    with pytest.warns(
        QualityGateWarning, match="because of clean_Rain_country_month.csv$"
    ):
        result_df = assemble.assemble_clean_folder(spark, str(folder), out_dir)
    assert set(map(tuple, result_df.drop("source_file").collect())) == {
        ("rain_mm", "rain_mm", 2, 1, 3.5, 4, 1),
        ("rain_Is Wet", "Is Wet", 2, 1, 1, 4, 1),
        ("rain_source", "source", 1, 1, None, 4, 1),
        ("source_feature", "feature", 2, 1, 20, 4, 1),
        ("prices_bread", "bread", 1, 1, 3, 4, 1),
    }
    assert read_output_table(out_dir, assemble.WIDE_TABLE)["month"].to_pylist() == [
        1,
        1,
        2,
        None,
    ]
    assert [
        len(read_output_report(out_dir, name))
        for name in (assemble.ASSEMBLY_REPORT, assemble.COLUMN_CATALOG)
    ] == [3, 5]


@pytest.mark.parametrize(
    ("tables", "error"),
    [
        ({}, NoInputFilesError),
        ({"a.csv": "iso3,country,year,x"}, SchemaMismatchError),
        ({"a.csv": f"{KEY_HEADER},x,a_x"}, NameCollisionError),
        (
            {"a.csv": f"{KEY_HEADER},b_x", "a_b.csv": f"{KEY_HEADER},x"},
            NameCollisionError,
        ),
    ],
)
def test_assemble_raises_on_invalid_folder(spark, tmp_path, tables, error):
    for name, content in tables.items():
        (tmp_path / name).write_text(content)
    with pytest.raises(error):
        assemble.assemble_clean_folder(spark, str(tmp_path))
