"""Tests for job outputs and the handling of invalid inputs and interrupted runs."""

import hashlib
import json
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyarrow import csv
from terrapanel.catalog import KEY, SOURCES
from terrapanel.errors import (
    IncompleteOutputError,
    MissingInputError,
    SkippedInputWarning,
)
from terrapanel.operators.conversion import build_dataset_table
from terrapanel.plans import (
    acquire,
    assemble,
    convert,
    engineer,
    lifecycle,
    standardize,
)
from terrapanel.sources.folders import Folder, prepare_output_folder
from terrapanel.sources.tables import read_table
from tests.support import (
    list_data_files,
    read_output_report,
    read_output_table,
    write_table,
)


@pytest.fixture
def input_dir(awkward_dir, tmp_path) -> str:
    """Copy the edge-case tables to a directory that the test can modify."""
    return str(shutil.copytree(awkward_dir, tmp_path / "input"))


def assert_checksums_cover(folder: Path, *tables: str) -> None:
    lines = (
        line
        for path in list_data_files(folder / "checksums")
        for line in path.read_text().splitlines()
    )
    assert {
        entry["path"]: entry["content_sha256"] for entry in map(json.loads, lines)
    } == {
        str(path.relative_to(folder)): hashlib.sha256(path.read_bytes()).hexdigest()
        for table in tables
        for path in list_data_files(folder / table)
    }


def test_every_source_is_in_manifest_or_reported_as_failed(spark, awkward_dir, out_dir):
    landed = {
        row.source_id
        for row in acquire.acquire_source_manifest(
            spark, awkward_dir, out_dir
        ).collect()
    }
    failed = {
        row["source_id"]
        for row in read_output_report(out_dir, "reports/failed_sources")
    }
    assert failed and not landed & failed
    assert landed | failed == {
        row.source_id
        for row in read_table(spark, awkward_dir, "source_registry").collect()
    }


def test_conversion_keeps_raw_copies_and_all_fields(spark, tmp_path, out_dir):
    # Synthetic files; one sheet is intentionally corrupt.
    contents = [
        ("good.csv", None, "\ufeffISO,Décès,Note\r\nAAA,3\r\n"),
        ("book.xlsx", "HRP_1", "iso3\nAAA\n"),
        ("book.xlsx", "HRP_2", 'iso3\n"open\n'),
    ]
    timestamp = datetime(2025, 1, 6, tzinfo=UTC)
    rows = (
        {
            "file_id": file_id,
            "snapshot_date": timestamp.date(),
            "file_name": name,
            "sheet_name": sheet,
            "content": content,
        }
        for file_id, (name, sheet, content) in enumerate(contents)
    )
    manifest_df = convert.convert_landed_files(
        spark, write_table(tmp_path, "landed_files", rows), out_dir, timestamp
    )
    folder = Path(out_dir, "converted")
    assert dict(manifest_df.select("source_file", "error").collect()) == {
        "good.csv": None,
        "book.xlsx": "HRP_2: the content is not readable as CSV",
    }
    assert read_output_table(folder, "raw")["content"].to_pylist() == [contents[0][2]]
    (silver_row,) = build_dataset_table(
        convert.read_published_silver(Folder(spark, str(folder))), "good"
    ).collect()
    assert silver_row.iso3 == "AAA"
    assert list(silver_row.asDict().items())[-3:] == [
        ("iso", "AAA"),
        ("d_c_s", "3"),
        ("note", None),
    ]
    assert read_output_table(folder, "silver").num_rows == 1
    assert {
        row["converted_at_utc"]
        for row in read_output_report(out_dir, "converted/manifest")
    } == {timestamp.isoformat()}
    assert_checksums_cover(folder, "raw", "silver", "manifest")


def test_standardization_skips_corrupt_source(spark, input_dir, out_dir):
    standardize.store_silver(
        prepare_output_folder(spark, out_dir), input_dir, "risk_index"
    )
    Path(input_dir, "risk_index.parquet").write_text("corrupted for the test")
    with pytest.warns(SkippedInputWarning, match="risk_index"):
        result_df = standardize.standardize_flat_sources(spark, input_dir, out_dir)
    assert {row.source for row in result_df.collect()} == set(
        standardize.FLAT_TABLES
    ) - {"risk_index"}
    columns = read_output_table(out_dir, "silver/disaster_alerts").column_names
    assert (
        columns[:6]
        == ["source_dataset", "source_file", "country", "iso3", "year", "month"]
        and "summary" in columns
    )
    with pytest.raises(IncompleteOutputError):
        Folder(spark, f"{out_dir}/silver/risk_index").read_table()


def test_new_export_removes_all_previous_files(spark, input_dir, out_dir):
    export_dir = Path(out_dir, "export")
    engineer.export_feature_files(spark, input_dir, out_dir)
    old_files = set(list_data_files(export_dir))
    write_table(input_dir, "risk_index", [])
    manifest_rows = engineer.export_feature_files(spark, input_dir, out_dir).collect()
    assert not old_files & set(list_data_files(export_dir))
    assert {row.source: (row.file_count, row.byte_count) for row in manifest_rows} == {
        partition_dir.name.removeprefix("source="): (
            len(files),
            sum(path.stat().st_size for path in files),
        )
        for partition_dir in export_dir.glob("features/source=*")
        if (files := list_data_files(partition_dir))
    }
    assert len(manifest_rows) == len(SOURCES) - 1
    assert_checksums_cover(export_dir, "features")


def test_csv_export_matches_wide_table(spark, awkward_dir, out_dir):
    assemble.export_feature_table_csv(spark, awkward_dir, out_dir)
    wide_table = pq.read_table(f"{out_dir}/{assemble.WIDE_TABLE}")
    options = csv.ConvertOptions(
        column_types=wide_table.schema, null_values=[""], strings_can_be_null=True
    )
    files = list_data_files(f"{out_dir}/export_csv/feature_table")
    assert [
        row
        for path in files
        for row in csv.read_csv(path, convert_options=options).to_pylist()
    ] == wide_table.to_pylist()
    assert_checksums_cover(Path(out_dir, "export_csv"), "feature_table")


def test_csv_export_is_sorted_by_key_across_unevenly_sized_files(
    spark, small_dir, out_dir, with_settings, monkeypatch
):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(assemble, "ROWS_PER_FILE", 150)
    manifest_df = assemble.export_feature_table_csv(spark, small_dir, out_dir)
    assert (
        len(
            {
                path.stat().st_size
                for path in list_data_files(f"{out_dir}/export_csv/feature_table")
            }
        )
        > 8
    )
    rows = read_output_report(out_dir, "export_csv/feature_table")
    keys = [
        [(not row[name], row[name].zfill(4 * (name in KEY[2:]))) for name in KEY]
        for row in rows
    ]
    assert keys == sorted(keys)
    assert (
        len(keys)
        == manifest_df.first().row_count
        == read_output_table(out_dir, assemble.WIDE_TABLE).num_rows
    )


@pytest.mark.parametrize(
    ("job", "folder", "tables"),
    [
        (convert.convert_landed_files, "converted", ["raw", "silver", "manifest"]),
        (engineer.export_feature_files, "export", ["features"]),
        (assemble.export_feature_table_csv, "export_csv", ["feature_table"]),
    ],
)
def test_checksums_cover_files_too_large_to_load(
    spark, awkward_dir, out_dir, with_settings, job, folder, tables
):
    with_settings({"spark.sql.sources.binaryFile.maxLength": "100"})
    job(spark, awkward_dir, out_dir)
    assert_checksums_cover(Path(out_dir, folder), *tables)


def test_missing_input_fails_before_writing_output(spark, input_dir, out_dir):
    Path(input_dir, "cleaning_rules.parquet").unlink()
    with pytest.raises(MissingInputError, match="cleaning_rules"):
        lifecycle.run_all_stages(spark, input_dir, out_dir)
    assert not Path(out_dir).exists()
