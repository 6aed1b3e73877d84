"""Stored feature cells that follow the download runs, at a cost that follows the files that changed."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from terrapanel.catalog import SOURCES
from terrapanel.cell_store import CellStore
from terrapanel.frames import union_all, write_with_metrics
from terrapanel.functions.quoting import to_columns, literal
from terrapanel.operators import extraction, partials, routing
from terrapanel.operators.landed import CONTENT_HASH
from terrapanel.operators.reshape import monthly
from terrapanel.operators.silver import to_silver
from terrapanel.session import map_concurrently
from terrapanel.sources.folders import (
    Folder,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from terrapanel.sources.tables import get_declared_types

# A file has an origin while it feeds cells, and a digest while it is present.
_LEDGER_SCHEMA = (
    "file_name STRING, digest STRING, fate STRING, error STRING, change STRING"
)


class IncrementalFeatureStore:
    """The cells that the files of one download run give, kept so that the next run redoes only what differs.

    A file is known by its name and a digest of all its sheets, its route and its source's rule. One whose digest is
    unchanged is not even split into records. Any other is taken back and, unless it is gone or fails, applied anew.
    """

    def __init__(self, folder: Folder):
        self._store = CellStore(folder, _LEDGER_SCHEMA)

    @property
    def snapshot(self) -> date | None:
        """The download run that was applied last."""
        return (
            date.fromisoformat(self._store.facts["snapshot"])
            if self._store.facts
            else None
        )

    def cells(self) -> DataFrame:
        """The monthly cells."""
        return monthly(self._values())

    def last_change(self) -> DataFrame:
        """Every monthly cell that was stored before or after the last run, with ``previous_value`` and ``value``."""
        before = self._values(before_last_update=True).withColumnRenamed(
            "value", "previous_value"
        )
        both = union_all([before, self._values()]).groupBy(*partials.CELL_KEY)
        return monthly(
            both.agg(
                *to_columns(
                    "max(previous_value) AS previous_value", "max(value) AS value"
                )
            )
        )

    def files(self) -> DataFrame:
        """The last run's files and those that it lacked, with their ``fate`` and ``error``.

        Their ``change`` is ``added``, ``replaced``, ``withdrawn`` or ``kept``, or ``unused`` if they fed no cell
        before or after.
        """
        return self._store.ledger.select("file_name", "change", "fate", "error")

    def apply(
        self, snapshot: date, landed: DataFrame, routes: DataFrame, rules: DataFrame
    ) -> None:
        """Make the cells those of one download run. Applying the last run again changes nothing."""
        landed = landed.filter(landed.snapshot_date == snapshot)
        load = self._store.facts.get("load", 0) + 1
        known = self._store.ledger.filter("digest IS NOT NULL").selectExpr(
            "file_name", "struct(*) AS old"
        )
        compared = _compute_file_digests(landed, routes, rules).join(
            known, "file_name", "full"
        )
        with scratch_scope():
            files, (differing,) = materialize_with_metrics(
                compared.selectExpr("*", "digest <=> old.digest AS is_same"),
                "count_if(NOT is_same)",
            )
            if not differing and snapshot == self.snapshot:
                return
            # Stored, the list's size is known, and while it is small no content is shuffled.
            changed = landed.join(
                materialize(files.filter("NOT is_same").select("file_name")),
                "file_name",
                "semi",
            )
            fates = materialize(
                routing.assign_routing_status(changed, routes, rules, snapshot)
            )
            ledger = materialize(_build_next_ledger(files, fates, load))
            states = _aggregate_file_states(
                routing.get_routed_records(changed, fates), load
            )
            self._store.update(load, states, ledger, {"snapshot": snapshot.isoformat()})

    def _values(self, before_last_update: bool = False) -> DataFrame:
        return partials.drop_disqualified_features(
            self._store.cells(before_last_update).select(*partials.CELL_KEY, "value")
        )


def _origin(file_name: str, load: int) -> str:
    return f"xxhash64({file_name}, {load})"


def _compute_file_digests(
    landed: DataFrame, routes: DataFrame, rules: DataFrame
) -> DataFrame:
    """Per file a digest of everything that decides what it contributes. Only a hash of each sheet is shuffled."""
    sheets = landed.selectExpr(
        "file_name", f"struct(sheet_name, {CONTENT_HASH}) AS sheet"
    )
    return (
        sheets.groupBy("file_name")
        .agg(*to_columns("sort_array(collect_list(sheet)) AS sheets"))
        .join(routes.select("file_name", "source_name"), "file_name", "left")
        .join(rules.select("source_name", "source_role"), "source_name", "left")
        .selectExpr(
            "file_name",
            "sha2(to_json(struct(sheets, source_name, source_role)), 256) AS digest",
        )
    )


def _build_next_ledger(files: DataFrame, fates: DataFrame, load: int) -> DataFrame:
    """A workbook is routed if one of its sheets is; otherwise it has the fate that most needs attention."""
    gravest = "min_by(fate, struct(fate <> 'routed', fate IN ('raw_only', 'empty_sheet'), fate)) AS fate"
    verdicts = fates.groupBy("file_name").agg(
        *to_columns(gravest, "min(error) AS error")
    )
    change = """CASE
        WHEN origin IS NULL THEN IF(old.origin IS NULL, 'unused', 'withdrawn')
        WHEN old.origin IS NULL THEN 'added' WHEN is_same THEN 'kept' ELSE 'replaced'
    END"""
    carried = (
        f"IF(is_same, old.{name}, {name}) AS {name}" for name in ("fate", "error")
    )
    return (
        files.join(verdicts, "file_name", "left")
        .selectExpr(
            "*",
            f"IF(is_same, old.origin, IF(fate = 'routed', {_origin('file_name', load)}, NULL)) AS origin",
        )
        .selectExpr("origin", "file_name", "digest", *carried, f"{change} AS change")
    )


def _aggregate_file_states(records: DataFrame, load: int) -> DataFrame | None:
    """The partial states of routed records, by their file's origin. Only the tables that have any are planned."""
    by_source = (f"count_if(source_name = {literal(name)})" for name in SOURCES)
    stored, counts = write_with_metrics(
        partial(materialize, partition_by=["source_name"]), records, *by_source
    )
    tables = {
        source.table
        for source, count in zip(SOURCES.values(), counts, strict=True)
        if count
    }

    def states(table: str) -> DataFrame:
        if table == extraction.DYNAMIC_SCHEMA_TABLE:
            return partials.compute_score_states(
                extraction.extract_score_fields(stored, get_declared_types(table)),
                "landed_file",
            )
        typed = extraction.build_typed_table(
            stored, table, get_declared_types(table), scores=()
        )
        return partials.compute_partial_states(
            table, to_silver(table, typed, ["landed_file"]), "landed_file"
        )

    if not tables:
        return None
    by_file = union_all(
        map_concurrently(records.sparkSession, states, sorted(tables)).values()
    )
    return by_file.selectExpr("*", f"{_origin('landed_file', load)} AS origin")
