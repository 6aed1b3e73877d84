"""Tests for output folders, CSV and workbook readers, download ingestion and merged tables."""

import hashlib
import io
import zipfile
from dataclasses import asdict
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from terrapanel.catalog import DEFAULT_RULES
from terrapanel.errors import (
    UnmanagedFolderError,
    IncompleteOutputError,
    MissingInputError,
    NoInputFilesError,
    SchemaMismatchError,
    SkippedInputWarning,
    TooManyRowsError,
    UnreadableInputError,
)
from terrapanel.frames import collect_bounded, create_local_df
from terrapanel.functions.quoting import to_columns
from terrapanel.inputs import load_rules
from terrapanel.plans.assemble import feature_table_long
from terrapanel.plans.ingest import extract_source_tables, land_downloads
from terrapanel.session import preferring
from terrapanel.sources import merged_table
from terrapanel.sources.csv_folder import read_csv_folder
from terrapanel.sources.folders import (
    Folder,
    checksums,
    materialize,
    prepare_output_folder,
    scratch_scope,
    get_shared_folder,
)
from terrapanel.sources.merged_table import MergedTable, UpsertedTable
from terrapanel.sources.workbook import sheets_as_csv
from tests.support import SimulatedCrash, assert_same_rows, list_data_files, write_table

EDGE_CASE_TEXTS = [
    " padded ",
    'a "b", c',
    "\\",
    '\\"',
    '"',
    "a\r\nb\rc\n",
    "\r",
    "#",
    "é\U0001f30d",
    "x" * 100_000,
]


def read_id_note_csv(spark, folder):
    return read_csv_folder(
        spark, str(folder), StructType.fromDDL("id BIGINT, note STRING")
    )


def test_report_round_trips_through_csv(spark, out_dir):
    timestamp = datetime(2021, 9, 26, 2, 30, 0, 1)
    rows = [
        {"text": text, "share": 0.1 + 0.2, "at": timestamp, "last": text}
        for text in [*EDGE_CASE_TEXTS, "", "NA"]
    ]
    report_df = create_local_df(
        spark, [*rows, {}], "text STRING, share DOUBLE, at TIMESTAMP_NTZ, last STRING"
    )
    assert_same_rows(Folder(spark, out_dir).write_csv(report_df), report_df)


def test_empty_report_keeps_header(spark, out_dir):
    Folder(spark, out_dir).write_csv(
        create_local_df(spark, [], "file_id INT, message STRING")
    )
    assert [path.read_text() for path in list_data_files(out_dir)] == [
        "file_id,message\n"
    ]


def test_unmanaged_output_folder_is_rejected_and_left_unchanged(spark, tmp_path):
    (tmp_path / "silver").mkdir()
    with pytest.raises(UnmanagedFolderError):
        prepare_output_folder(spark, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["silver"]


def test_interrupted_publish_invalidates_previous_publish(spark, out_dir):
    folder = Folder(spark, out_dir)
    with folder.publishing() as metadata:
        metadata["rows"] = 3
    assert folder.require_published()["rows"] == 3
    with pytest.raises(SimulatedCrash), folder.publishing():
        raise SimulatedCrash
    with pytest.raises(IncompleteOutputError):
        folder.require_published()


def test_table_stays_incomplete_when_overwrite_removes_marker(spark, out_dir):
    folder = prepare_output_folder(spark, out_dir) / "table"
    with pytest.raises(SimulatedCrash), folder.publishing(overwritten=True):
        folder.write_table(spark.range(3))
        raise SimulatedCrash
    with pytest.raises(IncompleteOutputError):
        folder.read_table()


@pytest.mark.parametrize("largest_loaded_file", ["10", "1000000"])
def test_checksums_match_files_on_disk(
    spark, out_dir, with_settings, largest_loaded_file
):
    with_settings({"spark.sql.sources.binaryFile.maxLength": largest_loaded_file})
    folder = Folder(spark, out_dir)
    (folder / "table").write_table(spark.range(10, numPartitions=2))
    assert sorted(map(tuple, checksums(folder, "table").collect())) == [
        (
            f"table/{path.name}",
            path.name,
            path.stat().st_size,
            hashlib.sha256(path.read_bytes()).hexdigest(),
        )
        for path in list_data_files(out_dir)
    ]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_scope_removes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_df = materialize(spark.range(1))
    assert [
        Folder(spark, df.inputFiles()[0]).exists() for df in (outer_df, scoped_df)
    ] == [True, False]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_preferred_settings_are_temporary_and_do_not_override_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(spark, {configured_key: "1", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(4), 3, "ids")


def test_csv_folder_preserves_values(spark, out_dir):
    df = create_local_df(
        spark,
        ({"id": 2**62 + 1, "note": text} for text in EDGE_CASE_TEXTS),
        "id BIGINT, note STRING",
    )
    Folder(spark, out_dir).write_csv(df)
    assert_same_rows(read_id_note_csv(spark, out_dir), df)


def test_csv_folder_handles_format_variations_and_skips_non_data_files(spark, tmp_path):
    # Synthetic files, including a Git LFS pointer.
    (tmp_path / "from windows.csv").write_bytes(
        '\ufeff"ID", Note \r\n1,"a\r\nb"\r\n\r\n2,plain\r\n'.encode()
    )
    (tmp_path / "plain.csv").write_text("id,note\n3\n\nx,NA")
    (tmp_path / "stub.csv").write_text(
        "version https://git-lfs.example/spec/v1\noid sha256:00\nsize 9\n"
    )
    (tmp_path / "notes.txt").write_text("id,note\n9,not a table\n")
    with pytest.warns(SkippedInputWarning, match="stub.csv"):
        df = read_id_note_csv(spark, tmp_path)
    assert dict(df.collect()) == {1: "a\r\nb", 2: "plain", 3: None, None: None}
    assert df.count() == 4


@pytest.mark.parametrize("split_bytes", [5, 1000])
def test_csv_folder_handles_mixed_line_endings_in_one_file(
    spark, tmp_path, tiny_blocks, split_bytes
):
    tiny_blocks(split_bytes)
    (tmp_path / "one.csv").write_bytes(b"id,note\n1,a\r\n2,b\r\n")
    (tmp_path / "other.csv").write_bytes(b'id,note\r\n3,a\n4,b\n5,"c\r"\n')
    assert sorted(read_id_note_csv(spark, tmp_path).collect()) == [
        (1, "a"),
        (2, "b"),
        (3, "a"),
        (4, "b"),
        (5, "c\r"),
    ]


def test_csv_folder_errors_are_distinct(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_id_note_csv(spark, tmp_path / "absent")
    (tmp_path / "notes.txt").write_text("id,note\n")
    with pytest.raises(NoInputFilesError):
        read_id_note_csv(spark, tmp_path)
    (tmp_path / "long.csv").write_text('id,note\n1,"a,b"\n2,c,d\n')
    with pytest.raises(UnreadableInputError, match="longer than its header: long.csv"):
        read_id_note_csv(spark, tmp_path)
    (tmp_path / "long.csv").unlink()
    (tmp_path / "other.csv").write_text("note,Note\na,1\n")
    with pytest.raises(
        SchemaMismatchError, match="other.csv has no id and more than one note"
    ):
        read_id_note_csv(spark, tmp_path)


def test_loads_cleaning_rules_from_csv(spark, tmp_path):
    header = "source_name,source_role,observed_grain,output_name"
    (tmp_path / "cleaning_rules.csv").write_text(
        f'{header}\nrisk_index,feature,"country, year",index.csv\n'
    )
    (rule,) = load_rules(spark, str(tmp_path))
    assert (rule.source_name, rule.output_name) == ("risk_index", "index.csv")


def workbook(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build a minimal XLSX from each sheet's row XML. Style 1 is a date; style 2 is numeric with a 'd' in its label."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    entries = "".join(
        f'<sheet name="{name}" r:id="id{index}"/>' for index, name in enumerate(sheets)
    )
    targets = "".join(
        f'<Relationship Id="id{index}" Target="sheet{index}.xml"/>'
        for index in range(len(sheets))
    )
    styles = """<numFmts><numFmt numFmtId="164" formatCode="0 &quot;days&quot;;[Red]0"/></numFmts>
        <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs>"""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {main_ns} {rels_ns}><sheets>{entries}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{targets}</Relationships>"
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {main_ns}>{shared_strings}</sst>"
        )
        archive.writestr(
            "xl/styles.xml", f"<styleSheet {main_ns}>{styles}</styleSheet>"
        )
        for index, rows in enumerate(sheets.values()):
            archive.writestr(
                f"xl/sheet{index}.xml",
                f"<worksheet {main_ns}><sheetData>{rows}</sheetData></worksheet>",
            )
    return buffer.getvalue()


def sheet(*rows: str) -> str:
    cells = (
        "".join(
            f'<c t="inlineStr"><is><t>{value}</t></is></c>' for value in row.split(",")
        )
        for row in rows
    )
    return "".join(f"<row>{row}</row>" for row in cells)


def test_converts_workbook_cells_to_csv_fields():
    rows = """
        <row><c r="A1" t="s"><v>0</v></c><c r="C1" t="b"><v>1</v></c><c r="D1"/></row><row/>
        <row><c r="A3" s="1"><v>44260</v></c><c s="1"><v>44260.5</v></c><c r="AA3" s="2"><v>1.5</v></c></row>"""
    data = workbook(
        {"Data": rows, "Empty": ""}, "<si><r><t>Price, </t></r><r><t>local</t></r></si>"
    )
    expected = (
        '"Price, local",,True\r\n2021-03-05,2021-03-05 12:00:00' + "," * 25 + "1.5\r\n"
    )
    assert sheets_as_csv(data) == [("Data", expected)]
    assert sheets_as_csv(data[:100]) is None


def test_ingests_downloads_into_feature_table(spark, tmp_path, out_dir):
    # Synthetic downloads; three are intentionally invalid.
    downloads = tmp_path / "downloads"
    downloads.mkdir()
    with pytest.raises(NoInputFilesError):
        land_downloads(spark, str(downloads), out_dir)
    sheets = {
        "Left blank": "",
        "TOU": sheet("Terms", "Cite the publisher"),
        "Non_HRP": sheet("Country,ISO3,Month,Year,Events", "Avalon,AAA,March,2021,2"),
        "HRP_1": sheet(
            "Country,Admin2,ISO3,Month,Year,Events,Fatalities",
            "Avalon,Shire,AAA,mar,2021,3,1",
        ),
    }
    (downloads / "Political-Violence events.xlsx").write_bytes(workbook(sheets))
    (downloads / "index.csv").write_text(
        "WRI.Country,ISO3.Code,Year,W,X_09,Remark\nAvalon,AAA,2021,1.5,4,high\n"
    )
    (downloads / "nothing yet.csv").touch()
    (downloads / "torn.xlsx").write_bytes(b"PK")
    (downloads / "latin.csv").write_bytes("é".encode("latin-1"))

    assert land_downloads(spark, str(downloads), out_dir, date(2025, 1, 6)).count() == 7
    routes = "file_name,source_name\nPolitical-Violence events.xlsx,political_violence\nindex.csv,risk_index\n"
    Path(out_dir, "tables/source_routes.csv").write_text(routes)
    write_table(f"{out_dir}/tables", "cleaning_rules", map(asdict, DEFAULT_RULES))
    with pytest.warns(SkippedInputWarning, match="3 failed"):
        extract_source_tables(spark, f"{out_dir}/tables", out_dir)
    features_df = feature_table_long(spark, f"{out_dir}/tables", out_dir).filter(
        "month = 3"
    )
    assert {row.feature: row.value for row in features_df.collect()} == {
        "political_violence_events": 5,
        "political_violence_fatalities": 1,
        "worldriskindex_wri_w": 1.5,
        "worldriskindex_wri_x_09": 4,
    }


def sum_by_year(rows):
    return rows.groupBy("year").agg(*to_columns("sum(total) AS total"))


class TestMergedTable:
    @pytest.fixture
    def add(self, spark):
        def merge_batch(table: MergedTable, batch_id: str, *years: int) -> None:
            rows = ({"year": year, "total": 1} for year in years)
            table.merge(
                batch_id, create_local_df(spark, rows, "year INT, total BIGINT")
            )

        return merge_batch

    @pytest.fixture
    def reopen(self, spark, out_dir):
        return lambda: MergedTable(Folder(spark, out_dir), ["year"], sum_by_year)

    def test_merge_is_idempotent_per_batch(self, spark, reopen, add):
        table = reopen()
        add(table, "first", 2020, 2021)
        add(table, "second", 2021, 2022)
        add(reopen(), "second", 2021, 2022)
        assert dict(reopen().read().collect()) == {2020: 1, 2021: 2, 2022: 1}
        keys_df = create_local_df(spark, [{"year": 2021}, {"year": 2022}], "year INT")
        assert dict(reopen().read_matching(keys_df).collect()) == {2021: 2, 2022: 1}

    def test_small_batches_avoid_full_rewrite_and_keep_commit_bounded(
        self, reopen, add, out_dir, monkeypatch
    ):
        monkeypatch.setattr(merged_table, "REMEMBERED_BATCHES", 3)
        add(reopen(), "large", *range(100_000))
        for batch_id in range(12):
            add(reopen(), str(batch_id), 7, 99_000 + batch_id)
        assert (
            sum(pq.read_metadata(path).num_rows for path in list_data_files(out_dir))
            < 100_000 + 4 * 24
        )
        assert len({Path(path).parent for path in reopen().read().inputFiles()}) <= 5
        assert (
            reopen().batches == ["9", "10", "11"]
            and reopen().read().filter("year = 7").first().total == 13
        )

    def test_upsert_replaces_whole_rows(self, spark, out_dir):
        table = UpsertedTable(Folder(spark, out_dir), ["year"])
        for batch_id, rows in enumerate(
            [[{"year": 1, "total": 5}, {"total": 6}], [{"year": 1}], [{"total": 2}]]
        ):
            table.upsert(batch_id, create_local_df(spark, rows, "year INT, total INT"))
        assert dict(table.read().collect()) == {1: None, None: 2}

    def test_merge_interrupted_before_commit_can_be_retried(
        self, reopen, add, stop_once
    ):
        add(reopen(), "first", 2020)
        stop_once(Folder, "write_note")
        with pytest.raises(SimulatedCrash):
            add(reopen(), "second", 2020)
        assert dict(reopen().read().collect()) == {2020: 1}
        add(reopen(), "second", 2020)
        assert dict(reopen().read().collect()) == {2020: 2}

    def test_truncated_commit_falls_back_to_previous_commit(self, reopen, add, out_dir):
        table = reopen()
        for batch_id in "abc":
            add(table, batch_id, 2020)
        Folder(table.read().sparkSession, out_dir).write_text(
            "_commit-odd.json", '{"batches": ["a", "b", "c"], "par'
        )
        assert reopen().batches == ["a", "b"]
        assert dict(reopen().read().collect()) == {2020: 2}

    def test_cleanup_removes_only_old_versions_from_current_writer(
        self, reopen, add, out_dir
    ):
        add(reopen(), "earlier run", 2020)
        (prior_version,) = Path(out_dir).glob("version-*")
        table = reopen()
        for batch_id in "abcd":
            add(table, batch_id, 2020)
        assert (
            prior_version.exists() and len(list(Path(out_dir).glob("version-*"))) == 3
        )
        assert table.unreferenced() == [str(prior_version)] and dict(
            table.read().collect()
        ) == {2020: 5}

    def test_empty_batch_creates_empty_table(self, reopen, add):
        add(reopen(), "nothing")
        assert (
            reopen().read().columns == ["year", "total"] and reopen().read().isEmpty()
        )
