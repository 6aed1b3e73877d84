"""Publishing is atomic: readers see one complete version even if the writer fails. All test files are synthetic."""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from terrapanel.errors import InputChangedError, MissingInputError
from terrapanel.plans import convert, publish
from terrapanel.plans.publish import SilverSnapshots
from terrapanel.sources.folders import Folder
from terrapanel.sources.versions import VersionedFolder
from tests.support import (
    RUN_DATES,
    SimulatedCrash,
    list_data_files,
    write_download_runs,
)


@pytest.fixture
def input_dir(tmp_path) -> str:
    """Three download runs with one distinct dataset each, and a fourth containing only a malformed file."""
    runs = (
        [(f"{name}.csv", None, None, f"iso3\n{name}\n")]
        for name in ("first", "second", "third")
    )
    return write_download_runs(tmp_path, *runs, [("torn.csv", None, None, '"open')])


def collect_source_datasets(silver_df) -> list[str]:
    return [row.source_dataset for row in silver_df.collect()]


def test_failed_publish_is_never_visible_and_next_publish_cleans_it_up(
    spark, input_dir, out_dir, stop_once
):
    reader = SilverSnapshots(Folder(spark, out_dir))
    assert reader.current() is None and collect_source_datasets(reader.read()) == []
    publish.publish_silver_snapshot(spark, input_dir, out_dir, RUN_DATES[0])
    previous_df = reader.read()
    for target, attr_name in ((convert, "checksums"), (Folder, "move_to")):
        stop_once(target, attr_name)
        with pytest.raises(SimulatedCrash):
            publish.publish_silver_snapshot(spark, input_dir, out_dir, RUN_DATES[1])
        assert collect_source_datasets(reader.read()) == ["first"]

    publish.publish_silver_snapshot(spark, input_dir, out_dir, RUN_DATES[2])
    current = reader.current()
    assert (
        collect_source_datasets(previous_df),
        collect_source_datasets(current.silver),
    ) == (["first"], ["third"])
    assert (
        current.snapshot_date == RUN_DATES[2]
        and current.manifest.first().source_file == "third.csv"
    )
    assert not any(b"second" in path.read_bytes() for path in list_data_files(out_dir))
    for row in current.checksums.collect():
        content = Path(current.version.folder.path, row.path).read_bytes()
        assert hashlib.sha256(content).hexdigest() == row.content_sha256


def test_rollback_updates_catalog_without_writing_data(spark, input_dir, out_dir):
    publish.publish_silver_snapshot(
        spark, input_dir, out_dir, RUN_DATES[0], table="silver_now"
    )
    assert collect_source_datasets(spark.table("silver_now")) == ["first"]
    assert (
        publish.publish_silver_snapshot(
            spark, input_dir, out_dir, table="silver_now"
        ).collect()
        == []
    )
    assert collect_source_datasets(spark.table("silver_now")) == []

    files_before = list_data_files(out_dir)
    assert collect_source_datasets(
        publish.roll_back_silver_snapshot(spark, out_dir, table="silver_now")
    ) == ["first"]
    assert collect_source_datasets(spark.table("silver_now")) == ["first"]
    spark.sql("DROP TABLE silver_now")
    assert list_data_files(out_dir) == files_before


def test_rollbacks_follow_publish_history_and_version_numbers_are_not_reused(
    spark, out_dir
):
    versions = VersionedFolder(Folder(spark, out_dir))
    for action in "ppprprr":
        (
            versions.publish(stale_draft := versions.draft({}))
            if action == "p"
            else versions.roll_back()
        )
    assert [entry["version"] for entry in versions.history()] == [1, 2, 3, 2, 4, 2, 1]
    with pytest.raises(MissingInputError):
        versions.roll_back()
    with pytest.raises(InputChangedError):
        versions.publish(stale_draft)


def test_reader_sees_complete_versions_during_concurrent_writes(spark, out_dir):
    def publish_versions() -> None:
        versions = VersionedFolder(Folder(spark, out_dir))
        for number in range(25):
            draft = versions.draft({"number": number})
            draft.folder.write_note("data.json", draft.facts)
            versions.publish(draft)

    seen_versions = []
    with ThreadPoolExecutor() as pool:
        writer = pool.submit(publish_versions)
        while not writer.done():
            if version := VersionedFolder(Folder(spark, out_dir)).current():
                assert version.folder.read_note("data.json") == version.facts
                seen_versions.append(version.number)
    assert (
        writer.exception() is None
        and seen_versions == sorted(seen_versions)
        and len(set(seen_versions)) > 1
    )
