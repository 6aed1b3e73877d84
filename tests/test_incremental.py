"""Merges, refreshes and streams give the same result regardless of batching, replays or interruptions."""

import json
import os
import warnings
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from terrapanel.errors import InputChangedError, DataWarning
from terrapanel.inputs import feature_cells
from terrapanel.operators.rollups import MEASURES
from terrapanel.plans.revise import refresh_feature_table, upsert_conflict_revisions
from terrapanel.sources import table_files
from terrapanel.sources.folders import Folder
from terrapanel.streaming import jobs
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    write_files,
    write_table,
)

MISSING_KEY_QUERY = (
    "FROM conflict_rows WHERE NOT has_code OR year IS NULL OR month IS NULL"
)

# Stream name -> (input table, last table committed by each batch, query for the expected rejected rows).
STREAMS = {
    "stream_epidemic_monthly": (
        "epidemic_daily",
        "months",
        "FROM epidemic_rows WHERE NOT has_code",
    ),
    "stream_landed_files": (
        "landed_files",
        "register",
        "FROM landed_status WHERE read_status <> 'ok'",
    ),
    "stream_latest_alerts": (
        "disaster_alerts",
        "alerts",
        "FROM alert_rows WHERE id IS NULL",
    ),
    "stream_conflict_revised_totals": ("conflict_events", "totals", MISSING_KEY_QUERY),
}


def read_rows(input_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()


def corrupt_file(file: Path) -> None:
    """Zero out a file, preserving its size and modification time, so that reading it fails the test."""
    original_stat = file.stat()
    file.write_bytes(bytes(original_stat.st_size))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def match_second_commit(table: str):
    return (
        lambda folder, _, commit: folder.path.endswith(table)
        and len(commit.get("batches", [])) == 2
    )


def test_single_file_is_replayed_once_in_multiple_batches(
    spark, awkward_dir, tmp_path, out_dir
):
    rows = read_rows(awkward_dir, "disaster_alerts")
    jobs.stream_latest_alerts(
        spark, write_table(tmp_path, "disaster_alerts", rows), out_dir
    )
    commit = json.loads(
        Path(out_dir, "streams/latest_alerts/alerts/_commit-odd.json").read_text()
    )
    assert commit["batches"] == ["0", "1", "2"]
    with pytest.raises(InputChangedError):
        jobs.stream_latest_alerts(
            spark, write_table(tmp_path, "disaster_alerts", rows[1:]), out_dir
        )


@pytest.mark.parametrize(
    ("extension", "bound"), [("parquet", 2), ("parquet", 1), ("csv", 1)]
)
def test_read_returns_rows_from_selected_files_only(
    spark, tmp_path, monkeypatch, extension, bound
):
    monkeypatch.setattr(table_files, "MAX_PICKED_FILES", bound)
    table_dir = tmp_path / f"disaster_alerts.{extension}"
    for i in range(4):
        if extension == "csv":
            write_files(
                table_dir,
                {f"{i}.csv": f"id,iso3,country,severity_value,from_date\n{i},AAA,A,1,"},
            )
        else:
            write_table(tmp_path, "disaster_alerts", [{"id": i}], part=str(i))
    if (extension, bound) != ("parquet", 1):
        for i in (1, 3):
            corrupt_file(table_dir / f"{i}.{extension}")
    files = table_files.TableFiles(spark, str(tmp_path), "disaster_alerts")
    selected_files_df = files.listing.filter("left(path, 1) IN ('0', '2')")
    expected = [
        (int(file.path[0]), file.file_key) for file in selected_files_df.collect()
    ]
    assert sorted(
        files.read(selected_files_df).select("id", "file_key").collect()
    ) == sorted(expected)
    assert files.read(files.listing.limit(0)).isEmpty()


class TestLaterDeliveries:
    NEWEST = datetime(2024, 6, 1)
    ALERT = {
        "id": 1,
        "iso3": "AAA",
        "from_date": "2019-05-05",
        "severity_value": 2.0,
        "retrieved_at_utc": NEWEST,
    }
    REPORT = {"country_code": "AAA", "date_reported": "2020-05-05", "new_cases": "5"}
    LAGGING = REPORT | {"retrieved_at_utc": datetime(2020, 5, 31)}

    @pytest.fixture
    def input_dir(self, spark, tmp_path, out_dir) -> str:
        """Input tables after an initial refresh: alerts and reports as directories, conflicts as a single file."""
        write_table(tmp_path, "disaster_alerts", [self.ALERT], part="first")
        write_table(
            tmp_path,
            "epidemic_daily",
            [self.REPORT | {"retrieved_at_utc": self.NEWEST}] * 2,
            part="first",
        )
        refresh_feature_table(
            spark, write_table(tmp_path, "conflict_events", []), out_dir
        )
        return str(tmp_path)

    @staticmethod
    def assert_refresh_equals_rebuild(
        spark, input_dir: str, out_dir: str, **options
    ) -> None:
        full_df = feature_cells(spark, input_dir, tuple(MEASURES)).drop("source")
        assert_same_rows(
            refresh_feature_table(spark, input_dir, out_dir, **options).select(
                *full_df.columns
            ),
            full_df,
        )

    @staticmethod
    def cases_by_month(df) -> dict[int, float]:
        return dict(
            df.filter("feature = 'who_covid_covid_new_cases'")
            .select("month", "value")
            .collect()
        )

    def test_equal_and_earlier_timestamps_count_once_after_crashes(
        self, spark, input_dir, out_dir, stop_once
    ):
        write_table(input_dir, "disaster_alerts", [self.ALERT], part="second")
        write_table(input_dir, "epidemic_daily", [self.LAGGING], part="second")
        for after in (False, True):
            stop_once(
                Folder,
                "write_note",
                when=lambda folder, *_: folder.path.endswith("refreshed"),
                after=after,
            )
            with pytest.raises(SimulatedCrash):
                refresh_feature_table(spark, input_dir, out_dir)
        self.assert_refresh_equals_rebuild(spark, input_dir, out_dir)
        values = dict(
            refresh_feature_table(spark, input_dir, out_dir)
            .select("feature", "value")
            .collect()
        )
        assert (values["gdacs_event_count"], values["who_covid_covid_new_cases"]) == (
            2,
            15,
        )

    def test_rewritten_file_rebuilds_on_added_rows_and_raises_on_removed_rows(
        self, spark, input_dir, out_dir
    ):
        write_table(input_dir, "disaster_alerts", [self.ALERT] * 3, part="first")
        with pytest.warns(DataWarning, match="disaster_alerts was rewritten"):
            self.assert_refresh_equals_rebuild(spark, input_dir, out_dir)
        write_table(input_dir, "epidemic_daily", [self.LAGGING], part="first")
        with pytest.raises(InputChangedError):
            refresh_feature_table(spark, input_dir, out_dir)
        self.assert_refresh_equals_rebuild(
            spark, input_dir, out_dir, vanished_files="withdrawn"
        )

    def test_corrections_with_same_timestamp_replace_old_values_and_months(
        self, spark, input_dir, out_dir
    ):
        original = self.REPORT | {"retrieved_at_utc": self.NEWEST}
        corrected = [
            original | {"new_cases": "500"},
            original | {"date_reported": "2020-02-02"},
        ]
        write_table(input_dir, "epidemic_daily", corrected, part="first")
        write_table(
            input_dir,
            "disaster_alerts",
            [self.ALERT | {"severity_value": 1.0}],
            part="first",
        )
        self.assert_refresh_equals_rebuild(spark, input_dir, out_dir)
        assert self.cases_by_month(
            refresh_feature_table(spark, input_dir, out_dir)
        ) == {5: 500, 2: 5}

    def test_late_rows_with_deleted_file_require_explicit_policy(
        self, spark, input_dir, out_dir
    ):
        Path(input_dir, "epidemic_daily.parquet/first.parquet").unlink()
        late_rows = [self.LAGGING | {"date_reported": "2020-02-02"}] * 2
        write_table(input_dir, "epidemic_daily", late_rows, part="late")
        with pytest.raises(
            InputChangedError, match="first.parquet of epidemic_daily is gone"
        ):
            refresh_feature_table(spark, input_dir, out_dir)
        refreshed_df = refresh_feature_table(
            spark, input_dir, out_dir, vanished_files="archived"
        )
        assert self.cases_by_month(refreshed_df) == {5: 10, 2: 10}

        # Rows rewritten to different files are matched by digest, and archived rows are retained.
        Path(input_dir, "epidemic_daily.parquet/late.parquet").unlink()
        for i, row in enumerate(late_rows):
            write_table(input_dir, "epidemic_daily", [row], part=f"rewritten-{i}")
        with warnings.catch_warnings(action="error", category=DataWarning):
            assert self.cases_by_month(
                refresh_feature_table(spark, input_dir, out_dir)
            ) == {5: 10, 2: 10}

    def test_restored_file_counts_once_and_reused_name_requires_explicit_policy(
        self, spark, input_dir, out_dir
    ):
        path = Path(input_dir, "epidemic_daily.parquet/first.parquet")
        content = path.read_bytes()
        for apply_change in (path.unlink, lambda: path.write_bytes(content)):
            apply_change()
            assert self.cases_by_month(
                refresh_feature_table(spark, input_dir, out_dir)
            ) == {5: 10}

        write_table(
            input_dir,
            "epidemic_daily",
            [self.REPORT | {"retrieved_at_utc": datetime(2025, 1, 1)}],
            "first",
        )
        with pytest.raises(InputChangedError, match="none of its earlier rows"):
            refresh_feature_table(spark, input_dir, out_dir)
        refreshed_df = refresh_feature_table(
            spark, input_dir, out_dir, vanished_files="archived"
        )
        assert self.cases_by_month(refreshed_df) == {5: 15}

    def test_skips_unchanged_files_and_allows_deleting_all_table_files(
        self, spark, input_dir, out_dir
    ):
        corrupt_file(Path(input_dir, "epidemic_daily.parquet/first.parquet"))
        write_table(input_dir, "epidemic_daily", [self.LAGGING], part="second")
        Path(input_dir, "disaster_alerts.parquet/first.parquet").unlink()
        refreshed_df = refresh_feature_table(
            spark, input_dir, out_dir, vanished_files="withdrawn"
        )
        assert (
            self.cases_by_month(refreshed_df) == {5: 15}
            and refreshed_df.filter("feature LIKE 'gdacs%'").isEmpty()
        )

    def test_correction_with_old_mtime_does_not_read_newer_files(
        self, spark, input_dir, out_dir
    ):
        corrupt_file(Path(input_dir, "epidemic_daily.parquet/first.parquet"))
        for mtime, cases in enumerate([7, 500], 1):
            write_table(
                input_dir,
                "epidemic_daily",
                [self.LAGGING | {"new_cases": str(cases)}],
                part="copied",
            )
            os.utime(
                Path(input_dir, "epidemic_daily.parquet/copied.parquet"), (mtime, mtime)
            )
            assert self.cases_by_month(
                refresh_feature_table(spark, input_dir, out_dir)
            ) == {5: 10 + cases}

    def test_csv_table_changes_are_tracked_per_file(self, spark, tmp_path, out_dir):
        header = "id,iso3,country,severity_value,from_date,retrieved_at_utc\n"
        for table in ("conflict_events", "epidemic_daily"):
            input_dir = write_table(tmp_path, table, [])
        for severities in ({"a.csv": 9, "b.csv": 2}, {"a.csv": 1}):
            files = {
                name: f"{header}1,AAA,A,{value},2019-05-05,{self.NEWEST}"
                for name, value in severities.items()
            }
            write_files(tmp_path / "disaster_alerts.csv", files)
            self.assert_refresh_equals_rebuild(spark, input_dir, out_dir, cutoffs=())
