"""Tests for CSV file discovery, bounded reads and cleaning from CSV input. All test data is synthetic."""

import io

import pytest
from pyspark.errors import PythonException
from pyspark.sql.types import StructType
from terrapanel.errors import SchemaMismatchError
from terrapanel.sources import csv_bytes
from terrapanel.sources.csv_files import CsvFiles
from terrapanel.sources.csv_folder import read_csv_folder
from terrapanel.sources.folders import Folder
from terrapanel.sources.listing import list_files
from terrapanel.sources.tables import read_table
from tests.support import get_executed_plan, write_files, write_table

ID_NOTE_SCHEMA = "id BIGINT, note STRING"


def test_lists_all_files_up_to_requested_depth(spark, tmp_path):
    names = ["_a.csv", ".b", "50% [é]+#?.csv", "_temporary/c:d", "x=1/.hidden/deep/e"]
    names += (f"many/{number}/f" for number in range(40))
    root = Folder(
        spark,
        write_files(
            tmp_path / "in [put]", {name: "x" * size for size, name in enumerate(names)}
        ),
    )
    assert dict(list_files(root).select("file_bytes", "path").collect()) == dict(
        enumerate(names)
    )
    assert {row.path for row in list_files(root, depth=2).collect()} == set(names[:4])
    assert [(row.uri, row.path) for row in list_files(root / ".b").collect()] == [
        ((root / ".b").uri(), ".b")
    ]


@pytest.mark.parametrize(
    ("header", "status"), [(b'a,"b\n""\n"\r\n', "ok"), (b'"a"b\n', "error")]
)
def test_read_header_stops_at_end_of_header(header, status):
    file = io.BytesIO(header + b"1,2\n" * 1000)
    (result,) = csv_bytes.read_header(file, {})
    assert (result["header_status"], file.tell()) == (status, len(header))


def test_read_header_stops_at_record_size_limit_on_unclosed_quote(monkeypatch):
    monkeypatch.setattr(csv_bytes, "LONGEST_RECORD_BYTES", 100)
    file = io.BytesIO(b'"a\n' + b"1,2\n" * 1000)
    assert (
        list(csv_bytes.read_header(file, {})) == [{"header_status": "error"}]
        and file.tell() == 100
    )


def test_header_mismatch_raises_before_reading_records(spark, tmp_path, stop_once):
    stop_once(CsvFiles, "_spans")
    with pytest.raises(SchemaMismatchError, match="b.csv has no note"):
        read_csv_folder(
            spark,
            write_files(tmp_path, {"a.csv": "id,note", "b.csv": "id\n1"}),
            StructType.fromDDL(ID_NOTE_SCHEMA),
        )


def test_large_file_is_read_in_place_by_parallel_tasks(spark, tmp_path, tiny_blocks):
    tiny_blocks(1_000)
    folder = write_files(
        tmp_path,
        {"a.csv": "NOTE,Id\n" + "".join(f'"line\n{n}",{n}\n' for n in range(2_000))},
    )
    df = read_csv_folder(spark, folder, StructType.fromDDL(ID_NOTE_SCHEMA))
    downstream_plan, _, upstream_plan = get_executed_plan(df).partition("MapInArrow")
    assert "Exchange" not in downstream_plan and upstream_plan.count("Exchange") == 1
    assert (
        sorted(df.collect()) == [(n, f"line\n{n}") for n in range(2_000)]
        and df.rdd.getNumPartitions() > 1
    )

    write_files(tmp_path, {"a.csv": "note,id\n"})
    with pytest.raises(PythonException, match="has changed since it was opened"):
        df.select("id").collect()


def test_read_table_merges_schemas_across_files(spark, tmp_path):
    contents = {
        "old.csv": "year,iso3_code,wri_country,w,grade\n2020,AAA,A,1,2",
        "new.csv": "WRI.Country,ISO3 Code,Year,Grade,X-1,Void\nA,AAA,2021,high,4,NA",
    }
    write_files(tmp_path / "risk_index.csv", contents)
    df = read_table(spark, str(tmp_path), "risk_index")
    assert df.columns == ["wri_country", "iso3_code", "year", "w", "x_1"]
    assert sorted(df.collect()) == [
        ("A", "AAA", 2020, 1, None),
        ("A", "AAA", 2021, None, 4),
    ]
