"""Incrementally refresh stored feature cells from the raw tables, tracking progress per table.

Progress consists of a watermark and a file ledger: the cells include every row of the ledger's files that arrived
before the watermark. A load adds rows from the watermark onward, plus the *early* (pre-watermark) rows of files not yet
in the ledger. This prevents row loss when timestamps are tied or a table lags behind.

Partial states are stored per file so that a file can be retracted. :func:`_select_files_to_retract` handles missing
files based on the data and the caller's policy, and raises an error if the case remains ambiguous.
"""

import warnings
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from terrapanel.cell_store import CellStore
from terrapanel.errors import InputChangedError, DataWarning
from terrapanel.frames import union_all
from terrapanel.functions.aggregates import nulls_last_sort_fields, total
from terrapanel.functions.quoting import to_columns, quoted
from terrapanel.operators.partials import compute_partial_states
from terrapanel.operators.refresh import arrived
from terrapanel.operators.rollups import MEASURES
from terrapanel.operators.silver import filter_known_sources, to_silver
from terrapanel.session import map_concurrently
from terrapanel.sources.folders import Folder, materialize, materialize_with_metrics
from terrapanel.sources.table_files import TableFiles

MISSING_FILE_POLICIES = ("archived", "withdrawn")

_LEDGER_SCHEMA = "table_name STRING, file_key BIGINT, path STRING, rows BIGINT, digest DECIMAL(30), is_present BOOLEAN"


def refresh_cells(
    folder: Folder,
    input_dir: str,
    cutoffs: Sequence[datetime],
    missing_policy: str | None,
) -> DataFrame:
    """Run one load per pending cutoff and a final load for the remaining rows, then return the cells.

    Each load commits its rows atomically with the progress of all tables.
    """
    if missing_policy not in (None, *MISSING_FILE_POLICIES):
        raise ValueError(
            f"Vanished files are {' or '.join(MISSING_FILE_POLICIES)}, not {missing_policy}"
        )
    store = CellStore(folder, _LEDGER_SCHEMA)
    feeds = map_concurrently(
        folder.spark,
        lambda table: _Feed(folder.spark, input_dir, table, store, missing_policy),
        MEASURES,
    )
    if not store.facts.get("caught_up"):
        pending_cutoffs = [*sorted(cutoffs)[store.facts.get("load", 0) :], None]
    else:
        pending_cutoffs = (
            [None] if any(feed.has_changes for feed in feeds.values()) else []
        )

    if pending_cutoffs or any(feed.has_lost_files for feed in feeds.values()):
        ledger = materialize(union_all(feed.ledger for feed in feeds.values()))
        for cutoff in pending_cutoffs:
            _apply_load(store, feeds, ledger, cutoff)
        if not pending_cutoffs:
            store.update(store.facts["load"], None, ledger, store.facts)
    for table, feed in feeds.items():
        if feed.corrected:
            warnings.warn(
                DataWarning(
                    f"{table} was rewritten; files applied anew: {feed.corrected}"
                ),
                stacklevel=3,
            )
    return store.cells()


def _apply_load(
    store: CellStore,
    feeds: Mapping[str, "_Feed"],
    ledger: DataFrame,
    cutoff: datetime | None,
) -> None:
    states = map_concurrently(
        ledger.sparkSession, lambda table: feeds[table].take(cutoff, ledger), feeds
    )
    metadata = {"caught_up": cutoff is None} | {
        table: feed.progress for table, feed in feeds.items()
    }
    store.update(
        store.facts.get("load", 0) + 1, union_all(states.values()), ledger, metadata
    )


class _Feed:
    """Incremental reader for one raw table. Tracks its current files, its next ``ledger`` and its unprocessed rows."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        table: str,
        store: CellStore,
        missing_policy: str | None,
    ):
        self._table = table
        self._files = TableFiles(spark, input_dir, table)
        self._until, self._last_arrival = map(
            datetime.fromisoformat, store.facts.get(table, [str(datetime.min)] * 2)
        )
        self._is_caught_up = store.facts.get("caught_up", False)
        self._owes_early_rows = bool(store.facts)
        listing = self._files.listing
        known_files = store.ledger.filter(f"table_name = '{table}'")

        new_files = listing.join(known_files, "file_key", "anti")
        self._new_rows = self._files.read(new_files if store.facts else None)
        stats = self._tallied(new_files, store.facts.get("revision", 0))
        self._new, (new_count, last_arrival) = materialize_with_metrics(
            stats, "count(*)", "string(max(last_arrival))"
        )
        if last_arrival:
            self._last_arrival = max(
                self._last_arrival, datetime.fromisoformat(last_arrival)
            )

        missing_files = _find_missing_files(known_files, listing, self._new)
        self.has_lost_files = bool(store.facts) and not missing_files.isEmpty()
        to_retract, self.corrected = (
            _select_files_to_retract(table, missing_files, self._new, missing_policy)
            if self.has_lost_files
            else (missing_files, 0)
        )
        self.has_changes = bool(new_count) or (
            self.has_lost_files and not to_retract.isEmpty()
        )

        files = union_all(
            [
                known_files.join(to_retract, "file_key", "anti").drop("is_present"),
                self._new,
            ]
        )
        flagged_files = files.join(
            listing.selectExpr("file_key", "TRUE AS is_present"), "file_key", "left"
        )
        self.ledger = flagged_files.fillna({"is_present": False}).select(
            *known_files.columns
        )

    @property
    def progress(self) -> list[str]:
        """The watermark and the latest arrival time across all files."""
        return [str(self._until), str(self._last_arrival)]

    def take(self, cutoff: datetime | None, ledger: DataFrame) -> DataFrame:
        """Return partial states for unprocessed rows before ``cutoff`` (all if None) and advance the watermark."""
        cutoff = max(
            self._until, cutoff or self._last_arrival + timedelta(microseconds=1)
        )
        if self._is_caught_up:
            states = [self._states(arrived(self._new_rows), self._new)]
        else:
            states = [
                self._states(arrived(self._files.read(), self._until, cutoff), ledger)
            ]
            if self._owes_early_rows:
                states.append(
                    self._states(arrived(self._new_rows, end=self._until), self._new)
                )
        self._until, self._owes_early_rows = cutoff, False
        return union_all(states)

    def _states(self, raw: DataFrame, files: DataFrame) -> DataFrame:
        states = compute_partial_states(
            self._table,
            filter_known_sources(self._table, to_silver(self._table, raw)),
            "file_key",
        )
        return states.join(files.select("file_key", "origin"), "file_key")

    def _tallied(self, new_files: DataFrame, revision: int) -> DataFrame:
        """Add a row count and digest to each new file, both for all rows and for ``early`` (pre-watermark) rows."""
        raw = self._new_rows
        is_early = f"retrieved_at_utc < TIMESTAMP_NTZ '{self._until}'"
        digest = f"CAST(xxhash64({nulls_last_sort_fields(*map(quoted, sorted(raw.drop('file_key').columns)))}) AS DECIMAL(20))"
        aggregates = to_columns(
            "count(*) AS rows",
            "sum(digest) AS digest",
            f"count_if({is_early}) AS early_rows",
            f"sum(digest) FILTER (WHERE {is_early}) AS early_digest",
            "max(retrieved_at_utc) AS last_arrival",
        )
        rows_by_file = raw.selectExpr(
            "file_key", "retrieved_at_utc", f"{digest} AS digest"
        ).groupBy("file_key")
        files = new_files.selectExpr(
            "*",
            f"'{self._table}' AS table_name",
            f"xxhash64(file_key, {revision}) AS origin",
        )
        return files.join(rows_by_file.agg(*aggregates), "file_key", "left").fillna(0)


def _find_missing_files(
    known_files: DataFrame, listing: DataFrame, new_files: DataFrame
) -> DataFrame:
    """Return files removed since the last run, plus archived files whose path has reappeared with early rows."""
    present_files = known_files.filter("is_present")
    new_paths = (
        new_files.filter("early_rows > 0")
        .select("path")
        .subtract(present_files.select("path"))
    )
    return present_files.join(listing, "file_key", "anti").unionByName(
        known_files.join(new_paths, "path", "semi")
    )


def _select_files_to_retract(
    table: str,
    missing_files: DataFrame,
    new_files: DataFrame,
    missing_policy: str | None,
) -> tuple[DataFrame, int]:
    """Return the missing files to retract and how many of them were corrected. The others stay in the cells.

    All are retracted if the policy is ``withdrawn``, or if their rows exactly match the new files' early rows, as after
    a compaction. Otherwise only *corrected* files are retracted: those whose path contains early rows again.
    """
    missing_totals = missing_files.selectExpr(total("rows"), total("digest")).first()
    if (
        missing_policy == "withdrawn"
        or missing_totals
        == new_files.selectExpr(total("early_rows"), total("early_digest")).first()
    ):
        return missing_files, 0
    versions = materialize(
        missing_files.filter("rows > 0").join(
            new_files.select("path", "early_rows"), "path", "full"
        )
    )
    is_corrected = "rows > 0 AND early_rows > 0"
    (
        corrected_count,
        truncated_path,
        replaced_path,
        missing_path,
        has_extra_early_rows,
    ) = versions.selectExpr(
        f"count_if({is_corrected})",
        f"min(path) FILTER (WHERE {is_corrected} AND early_rows < rows)",
        "min(path) FILTER (WHERE rows > 0 AND early_rows = 0)",
        "min(path) FILTER (WHERE early_rows IS NULL)",
        "bool_or(early_rows > coalesce(rows, 0))",
    ).first()
    hint = "say with vanished_files whether its rows were archived or withdrawn"
    if truncated_path:
        raise InputChangedError(
            f"{truncated_path} of {table} lost some rows; if they were withdrawn, say so with vanished_files"
        )
    if replaced_path and missing_policy is None:
        raise InputChangedError(
            f"{replaced_path} of {table} has none of its earlier rows left; {hint}"
        )
    if missing_path and has_extra_early_rows and missing_policy is None:
        raise InputChangedError(
            f"{missing_path} of {table} is gone, and early rows in other files may be its own; {hint}"
        )
    return versions.filter(is_corrected), corrected_count
