"""Publish versioned Silver snapshots under a single name, with rollback support."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from terrapanel.errors import IncompleteOutputError
from terrapanel.frames import create_local_df, union_all
from terrapanel.functions.aggregates import total
from terrapanel.operators import conversion
from terrapanel.operators.landed import (
    resolve_snapshot_date,
    open_blocks,
    list_snapshot_dates,
)
from terrapanel.plans.convert import write_conversion
from terrapanel.sources.external_tables import register_external_table
from terrapanel.sources.folders import Folder, prepare_output_folder, scratch_scope
from terrapanel.sources.tables import SCHEMAS, read_table
from terrapanel.sources.versions import Version, VersionedFolder

SNAPSHOTS_FOLDER = "silver_snapshots"
STEP_REPORT = "reports/publication_steps"

_MANIFEST_SCHEMA = """
    snapshot_date DATE, source_file STRING, sheet_name STRING, raw_name STRING, silver_name STRING, row_count BIGINT,
    status STRING, error STRING, converted_at_utc STRING"""


@dataclass(frozen=True)
class Snapshot:
    """The tables of one version. They are immutable and remain readable after later versions are published."""

    version: Version

    @property
    def snapshot_date(self) -> date:
        return date.fromisoformat(self.version.facts["snapshot_date"])

    @property
    def silver(self) -> DataFrame:
        return (self.version.folder / "silver").read_table()

    @property
    def manifest(self) -> DataFrame:
        return (self.version.folder / "manifest").read_csv(_MANIFEST_SCHEMA)

    @property
    def checksums(self) -> DataFrame:
        return self.version.folder.spark.read.json(
            (self.version.folder / "checksums").pattern
        )


class SilverSnapshots:
    """Manage the versions in an output folder's ``silver_snapshots``. Readers only need that folder.

    If ``table`` is given, the current Silver table is also registered in the Spark catalog. The catalog is updated in a
    separate atomic step, so if a job fails between the version switch and that update, the catalog keeps serving the
    complete previous snapshot until the next switch.
    """

    def __init__(self, out: Folder, table: str | None = None):
        self.versions = VersionedFolder(out / SNAPSHOTS_FOLDER)
        self._spark, self._table = out.spark, table

    def current(self) -> Snapshot | None:
        """Return the current snapshot, or None before the first publish."""
        version = self.versions.current()
        return version and Snapshot(version)

    def read(self) -> DataFrame:
        """Return the current Silver rows, or an empty DataFrame before the first publish."""
        if current := self.current():
            return current.silver
        empty_df = create_local_df(self._spark, [], SCHEMAS["landed_files"])
        return conversion.build_silver_rows(
            conversion.classify_parts(open_blocks(empty_df))
        )

    def stage(self, landed: DataFrame, snapshot: date) -> Snapshot:
        """Convert a download run into a new, unpublished version and validate its row count against the manifest."""
        staged = Snapshot(self.versions.draft({"snapshot_date": snapshot.isoformat()}))
        with scratch_scope():
            snapshot_files = landed.filter(landed.snapshot_date == snapshot)
            manifest = write_conversion(
                staged.version.folder, snapshot_files, partition_by=()
            )
        (expected_count,) = (
            manifest.filter("status = 'normalized'")
            .selectExpr(total("row_count"))
            .first()
        )
        if (row_count := staged.silver.count()) != expected_count:
            raise IncompleteOutputError(
                f"{staged.version.folder.path} holds {row_count} of {expected_count} records"
            )
        return staged

    def publish(self, staged: Snapshot) -> None:
        """Atomically make a staged version current, including its data, manifest and checksums."""
        self.versions.publish(staged.version)
        self._update_catalog()

    def roll_back(self) -> None:
        """Restore the version that the current one replaced."""
        self.versions.roll_back()
        self._update_catalog()

    def _update_catalog(self) -> None:
        if self._table:
            register_external_table(
                self._table, self.versions.current().folder / "silver"
            )


def publish_silver_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot: date | None = None,
    table: str | None = None,
) -> DataFrame:
    """Publish a download run (the latest by default) as the next version in ``silver_snapshots`` and summarize it.

    Readers see the previous version until the new one is complete, even if the job is interrupted. If ``table`` is
    given, that Spark catalog table is also pointed at the new version.
    """
    landed = read_table(spark, input_dir, "landed_files")
    snapshots = SilverSnapshots(prepare_output_folder(spark, output_dir), table)
    if snapshot := resolve_snapshot_date(landed, wanted=snapshot):
        snapshots.publish(snapshots.stage(landed, snapshot))
    return conversion.summarize_datasets(snapshots.read())


def roll_back_silver_snapshot(
    spark: SparkSession, input_dir: str, table: str | None = None
) -> DataFrame:
    """Roll back to the previous Silver snapshot published under ``input_dir`` and summarize it."""
    snapshots = SilverSnapshots(Folder(spark, str(input_dir)), table)
    snapshots.roll_back()
    return conversion.summarize_datasets(snapshots.read())


def publish_snapshot_versions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Exercise the publish workflow on a storage system and summarize what a new reader sees after each step.

    Each download run is first staged and abandoned to simulate an interrupted job, then published. Finally, the latest
    version is rolled back. ``reports/publication_steps`` records the current version after each step.
    """
    landed = read_table(spark, input_dir, "landed_files")
    out = prepare_output_folder(spark, output_dir)

    def summarize_step(step: int, action: str) -> DataFrame:
        summary = conversion.summarize_datasets(SilverSnapshots(out).read())
        return summary.selectExpr(f"{step} AS step", f"'{action}' AS action", "*")

    summaries = [summarize_step(0, "none").limit(0)]
    steps = []
    for step, action in enumerate(
        _simulate_publication(SilverSnapshots(out), landed), start=1
    ):
        current = SilverSnapshots(out).versions.current()
        steps.append(
            {"step": step, "action": action, "version": current and current.number}
        )
        summaries.append(summarize_step(step, action))
    (out / STEP_REPORT).write_csv(
        create_local_df(spark, steps, "step INT, action STRING, version INT").coalesce(
            1
        )
    )
    return union_all(summaries)


def _simulate_publication(
    snapshots: SilverSnapshots, landed: DataFrame
) -> Iterator[str]:
    snapshot_dates = list_snapshot_dates(landed)
    for snapshot_date in snapshot_dates:
        snapshots.stage(landed, snapshot_date)
        yield "stopped"
        snapshots.publish(snapshots.stage(landed, snapshot_date))
        yield "published"
    if len(snapshot_dates) > 1:
        snapshots.roll_back()
        yield "rolled_back"
