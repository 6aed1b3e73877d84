"""Sync stored features with the download runs and report the changes between runs."""

import warnings
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from terrapanel.errors import SkippedInputWarning
from terrapanel.operators.landed import resolve_snapshot_date, list_snapshot_dates
from terrapanel.operators.record_changes import find_changed_records
from terrapanel.session import run_concurrently
from terrapanel.sources.folders import Folder, prepare_output_folder
from terrapanel.sources.tables import read_table, read_tables
from terrapanel.synced_store import IncrementalFeatureStore

SYNCED_STORE_PATH = "features/synced"
HISTORY_TABLE = "features/synced_history"
FILE_REPORT = "reports/synced_files"

_INPUT_TABLES = ("landed_files", "source_routes", "cleaning_rules")


def apply_download_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot: date | None = None,
) -> DataFrame:
    """Sync the cells in ``features/synced`` to a download run (the latest by default) and return them.

    Only added and corrected files are converted; their previous versions and any withdrawn files are retracted.
    ``reports/synced_files`` records each file's outcome, and a :class:`SkippedInputWarning` reports the failure count.
    """
    landed, routes, rules = read_tables(spark, input_dir, _INPUT_TABLES).values()
    out = prepare_output_folder(spark, output_dir)
    store = IncrementalFeatureStore(out / SYNCED_STORE_PATH)
    if snapshot := resolve_snapshot_date(landed, wanted=snapshot):
        store.apply(snapshot, landed, routes, rules)
        _warn_on_failed_files(snapshot, _write_file_report(out, store))
    return store.cells()


def sync_features_with_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the download runs in order, as in :func:`apply_download_run`, and return every cell before and after each.

    The history is stored in ``features/synced_history``. Later calls resume from the last applied run.
    """
    landed, routes, rules = read_tables(spark, input_dir, _INPUT_TABLES).values()
    out = prepare_output_folder(spark, output_dir)
    store = IncrementalFeatureStore(out / SYNCED_STORE_PATH)
    history = out / HISTORY_TABLE
    for snapshot in list_snapshot_dates(landed):
        if snapshot >= (store.snapshot or date.min):
            store.apply(snapshot, landed, routes, rules)
            writes = {
                "history": partial(
                    (history / f"snapshot_date={snapshot}").write_table,
                    store.last_change(),
                ),
                "files": partial(_write_file_report, out, store),
            }
            _warn_on_failed_files(snapshot, run_concurrently(spark, writes)["files"])
    template_df = store.last_change().selectExpr("date(NULL) AS snapshot_date", "*")
    return (
        history.read_table().select(*template_df.columns)
        if history.exists()
        else template_df.limit(0)
    )


def diff_landed_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the records added to or removed from each file or sheet since its last readable version.

    Records are compared on the columns common to both versions, ignoring quoting, line endings, column and row order,
    and added or dropped columns. A corrected record appears as one removal and one addition.
    """
    return find_changed_records(read_table(spark, input_dir, "landed_files"))


def _write_file_report(out: Folder, store: IncrementalFeatureStore) -> int:
    """Write each file's outcome in the last run and return the number of failed files."""
    report = (out / FILE_REPORT / f"snapshot_date={store.snapshot}").write_csv(
        store.files()
    )
    return report.filter("fate = 'failed'").count()


def _warn_on_failed_files(snapshot: date, num_failed: int) -> None:
    if num_failed:
        warnings.warn(
            SkippedInputWarning(
                f"{num_failed} files of {snapshot} failed; see {FILE_REPORT}"
            ),
            stacklevel=3,
        )
