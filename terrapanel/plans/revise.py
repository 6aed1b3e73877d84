"""Incrementally update stored tables with late-arriving and restated rows."""

import uuid
from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from terrapanel.inputs import get_input_fingerprints, load_silver_table
from terrapanel.operators import refresh, revisions
from terrapanel.refreshed_store import refresh_cells
from terrapanel.session import run_concurrently
from terrapanel.sources.folders import prepare_output_folder
from terrapanel.sources.merged_table import MergedTable

DELIVERIES = 3
# Arrival-time cutoffs for the initial load and the first refresh.
LOAD_CUTOFFS = (datetime(2021, 1, 1), datetime(2023, 1, 1))


def upsert_conflict_revisions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Upsert conflict rows into ``revised/conflict_areas`` so that restated rows replace earlier versions.

    Rows are merged in ``deliveries`` batches covering equal time intervals. The merge is idempotent, so the input can
    be incremental or complete. Rows without a valid key go to ``quarantine/conflict_revisions``, partitioned by input.
    """
    silver = load_silver_table(spark, input_dir, "conflict_events")
    (fingerprint,) = get_input_fingerprints(
        spark, input_dir, ["conflict_events"]
    ).values()
    input_id = uuid.uuid5(uuid.NAMESPACE_URL, fingerprint)
    out = prepare_output_folder(spark, output_dir)
    table = MergedTable(
        out / "revised/conflict_areas",
        revisions.STORAGE_ORDER,
        revisions.latest_statements,
    )

    def merge_batches() -> None:
        range_start, range_end = refresh.get_arrival_range(silver)
        bounds = [
            range_start + (range_end - range_start) * step // deliveries
            for step in range(deliveries + 1)
        ]
        for start, stop in pairwise(bounds):
            batch = revisions.select_revisions(refresh.arrived(silver, start, stop))
            table.merge(f"{start} to {stop} of {input_id}", batch)

    def write_quarantine() -> None:
        (out / f"quarantine/conflict_revisions/input={input_id}").write_table(
            revisions.get_rows_missing_key(silver)
        )

    run_concurrently(spark, {"merge": merge_batches, "quarantine": write_quarantine})
    return table.read()


def conflict_totals_as_known(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute conflict totals as of 1, 3, 6 and 12 months later, so that later revisions do not leak into models."""
    silver = load_silver_table(spark, input_dir, "conflict_events", spread=True)
    return revisions.compute_as_of_totals(revisions.select_revisions(silver))


def refresh_feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
    vanished_files: str | None = None,
) -> DataFrame:
    """Incrementally refresh the monthly cells in ``features/refreshed`` with rows that arrived since the last run.

    Runs one load per cutoff and a final load for the remaining rows. Late rows update the month they belong to, and all
    rows of a new input file are loaded regardless of arrival time. Corrected files are retracted and reapplied, and
    files that were only compacted or copied are not double-counted.

    A missing file is treated as archived, so its rows stay in the cells. This is ambiguous if new files contain rows
    before the watermark, which may have come from it, or if its path now holds later rows, which may restate it. The
    job then fails unless ``vanished_files`` is set to ``archived`` or ``withdrawn``. Withdrawn files are retracted.
    """
    folder = prepare_output_folder(spark, output_dir) / "features/refreshed"
    return refresh_cells(folder, input_dir, cutoffs, vanished_files).drop("source")
