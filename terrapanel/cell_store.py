"""Incrementally maintained feature cells whose inputs can be added, replaced and retracted individually."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from terrapanel.frames import join_null_safe, create_local_df, union_all
from terrapanel.functions.quoting import to_columns
from terrapanel.operators.partials import CELL_KEY, merge_states_expr
from terrapanel.sources.folders import Folder, materialize
from terrapanel.sources.merged_table import MergedTable
from terrapanel.sources.sizing import repartition_by_size

_STATE_SCHEMA = """
    origin BIGINT, iso3 STRING, country STRING, year INT, month INT, feature STRING, source STRING, kind STRING,
    amount DOUBLE, weight BIGINT"""
_ROW_SCHEMA = (
    f"{_STATE_SCHEMA}, value DOUBLE, revision INT, initial_value DOUBLE, first_load INT"
)


class CellStore:
    """A merged table holding the cells and the partial aggregation states of each contributing ``origin``.

    A *ledger* lists the active origins; states of other origins are ignored, and dropped at the next compaction. An
    update writes the new origins' states and only the cells affected by a new or retracted origin, recomputed from
    the active states. States, cells and ledger are committed atomically, so an interrupted update has no effect.

    An origin id must never be reused after it is removed from the ledger.
    """

    def __init__(self, folder: Folder, ledger_schema: str):
        self._spark = folder.spark
        self._table = MergedTable(
            folder, ("origin", *CELL_KEY), self._in_force, _ROW_SCHEMA
        )
        self._no_ledger = create_local_df(
            self._spark, [], f"origin BIGINT, {ledger_schema}"
        )
        self._origins = self.ledger.select("origin")

    @property
    def ledger(self) -> DataFrame:
        """The ledger of the last update."""
        return self._table.ledger() if self.facts else self._no_ledger

    @property
    def facts(self) -> dict:
        """The metadata of the last update, including its ``load``; empty before the first update."""
        return self._table.facts

    def cells(self, before_last_update: bool = False) -> DataFrame:
        """Return each cell's ``value``, its ``initial_value`` after load 1 and the ``first_load`` it appeared in."""
        latest_df = _get_latest_cells(self._table.unmerged(previous=before_last_update))
        return latest_df.filter("value IS NOT NULL").drop("revision")

    def update(
        self, load: int, states_df: DataFrame | None, ledger: DataFrame, facts: Mapping
    ) -> None:
        """Add ``states_df`` and retract the states of all origins missing from the new, materialized ``ledger``."""
        empty_df = create_local_df(self._spark, [], _STATE_SCHEMA)
        revision = self.facts.get("revision", 0) + 1
        added_df = (
            empty_df
            if states_df is None
            else materialize(states_df.select(*empty_df.columns))
        )
        active_origins_df = ledger.select("origin")
        # Partition by cell rather than by cell and kind to avoid a second shuffle in the merge.
        partitioned_df = repartition_by_size(
            (
                self._beside_stored_states(added_df, active_origins_df)
                if self.facts
                else added_df
            ),
            *CELL_KEY,
        )
        grouped = partitioned_df.groupBy(*CELL_KEY, "kind")
        history_exprs = (
            f"{revision} AS revision",
            f"IF({load} = 1, value, NULL) AS initial_value",
            f"{load} AS first_load",
        )
        cells_df = grouped.agg(
            *to_columns(f"{merge_states_expr()} AS value")
        ).selectExpr(*CELL_KEY, "value", *history_exprs)

        self._origins = active_origins_df
        try:
            metadata = {**facts, "load": load, "revision": revision}
            self._table.merge(
                str(revision), union_all([added_df, cells_df]), metadata, ledger
            )
        finally:
            self._origins = self.ledger.select("origin")

    def _beside_stored_states(
        self, added_df: DataFrame, active_origins_df: DataFrame
    ) -> DataFrame:
        """Return all active states of the cells affected by added or retracted states.

        The origin and cell lists are materialized, so unaffected states are not shuffled as long as the lists are
        small. A cell with a retracted state also gets a null-amount state, so its value is null if no others remain.
        """
        stored_df = self._table.unmerged().select(*added_df.columns)
        retracted_df = stored_df.join(
            materialize(self._origins.subtract(active_origins_df)), "origin", "semi"
        )
        retracted_keys_df = materialize(
            retracted_df.select(*CELL_KEY, "kind").distinct()
        )
        affected_keys_df = added_df.select(*CELL_KEY).union(
            retracted_keys_df.select(*CELL_KEY)
        )
        retained_df = join_null_safe(
            stored_df, affected_keys_df, CELL_KEY, "semi"
        ).join(active_origins_df, "origin", "semi")
        return union_all([added_df, retained_df, retracted_keys_df])

    def _in_force(self, rows: DataFrame) -> DataFrame:
        return union_all(
            [rows.join(self._origins, "origin", "semi"), _get_latest_cells(rows)]
        )


def _get_latest_cells(rows: DataFrame) -> DataFrame:
    aggregates = to_columns(
        "max_by(value, revision) AS value",
        "max(revision) AS revision",
        "max(initial_value) AS initial_value",
        "min(first_load) AS first_load",
    )
    return rows.filter("origin IS NULL").groupBy(*CELL_KEY).agg(*aggregates)
