"""A merge-on-read Parquet table with exactly-once batch merges whose cost scales with the batch size."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terrapanel.errors import MissingInputError
from terrapanel.frames import create_local_df
from terrapanel.sources.folders import Folder, ScratchFolder
from terrapanel.sources.key_ranges import build_key_range_filter

REMEMBERED_BATCHES = 32
COMPACTED_TOGETHER = 4

# Commits alternate between two files, so a partial write leaves the previous commit in effect.
_COMMIT_FILES = ("_commit-even.json", "_commit-odd.json")
_EMPTY_COMMIT = {
    "number": 0,
    "batches": [],
    "versions": {},
    "ledger": None,
    "facts": {},
}
_VERSION_COLUMN = "version"


class MergedTable:
    """A single-writer, merge-on-read table stored as a small number of versions.

    ``reduce_fn`` aggregates all rows with the same ``key`` into one row of the same schema. Each batch is reduced and
    written to a new folder. Once several of the newest versions together reach the size of the oldest among them, they
    are compacted into one, which keeps write and read amplification logarithmic in the table size.

    A commit file lists the active versions. Until it is written, readers and reruns see the previous state, so an
    interrupted merge neither loses nor duplicates data. If ``schema`` is given, reads before the first commit return an
    empty table instead of raising.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
        schema: str | None = None,
    ):
        self._folder = folder
        self._key = key
        self._reduce = reduce_fn
        self._schema = schema
        self._own_versions: dict[str, ScratchFolder] = {}
        commits = sorted(
            filter(None, map(folder.read_note, _COMMIT_FILES)),
            key=lambda commit: commit["number"],
        )
        self._previous, self._commit = [_EMPTY_COMMIT, _EMPTY_COMMIT, *commits][-2:]

    @property
    def batches(self) -> list[str]:
        """The IDs of the last ``REMEMBERED_BATCHES`` batches, in commit order."""
        return list(self._commit["batches"])

    @property
    def facts(self) -> dict:
        """The progress metadata committed by the last merge."""
        return dict(self._commit["facts"])

    def ledger(self) -> DataFrame | None:
        """Read the progress-tracking table committed by the last merge, if any."""
        return (
            self._commit["ledger"]
            and (self._folder / self._commit["ledger"]).read_table()
        )

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        return self._reduce(self.unmerged())

    def unmerged(self, previous: bool = False) -> DataFrame:
        """Read the raw rows of the latest or the ``previous`` commit, without applying ``reduce_fn``."""
        commit = self._previous if previous else self._commit
        if commit["number"]:
            return self._scan(
                list(commit["versions"]), StructType.fromJson(commit["schema"])
            )
        if self._schema is None:
            raise MissingInputError(
                f"Nothing has been merged into {self._folder.path} yet"
            )
        return create_local_df(self._folder.spark, [], self._schema)

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read the rows that match the materialized ``keys``, whose columns must be a non-null subset of the table key.

        Files are sorted by key, so the scan skips most row groups outside and between the requested keys. Only matching
        rows are merged.
        """
        return self._reduce(
            self.unmerged()
            .filter(build_key_range_filter(keys))
            .join(keys, keys.columns, "semi")
        )

    def merge(
        self,
        batch_id: str,
        rows: DataFrame,
        facts: Mapping | None = None,
        ledger: DataFrame | None = None,
    ) -> None:
        """Merge ``rows`` into the table, unless ``batch_id`` is already in the recent :attr:`batches`.

        ``facts`` (small progress metadata) and ``ledger`` (a progress table of any size) are part of the same commit.
        """
        if batch_id in self._commit["batches"]:
            return
        reduced_df = self._reduce(rows)
        versions = self._commit["versions"] | self._write_version(reduced_df)
        if versions_to_compact := _select_versions_to_compact(versions):
            compacted = self._write_version(
                self._reduce(self._scan(versions_to_compact, reduced_df.schema))
            )
            versions = {
                name: size
                for name, size in versions.items()
                if name not in versions_to_compact
            } | compacted
        commit = {
            "number": self._commit["number"] + 1,
            "batches": [*self.batches, batch_id][-REMEMBERED_BATCHES:],
            "versions": versions,
            "ledger": None if ledger is None else self._write(ledger),
            "facts": dict(facts or {}),
            "schema": reduced_df.schema.jsonValue(),
        }
        self._folder.write_note(_COMMIT_FILES[commit["number"] % 2], commit)
        self._previous, self._commit = self._commit, commit
        for name in self._own_versions.keys() - self._referenced():
            self._own_versions.pop(name).remove()

    def unreferenced(self) -> list[str]:
        """Return orphaned paths from earlier runs, which are safe to delete. A run only cleans up its own versions."""
        orphaned_names = {
            name for name in self._folder.names() if name.startswith(_VERSION_COLUMN)
        } - self._referenced()
        return [(self._folder / name).path for name in sorted(orphaned_names)]

    def _referenced(self) -> set[str]:
        return {
            name
            for commit in (self._previous, self._commit)
            for name in (*commit["versions"], commit["ledger"])
        }

    def _scan(self, versions: Sequence[str], schema: StructType) -> DataFrame:
        return self._folder.spark.read.schema(schema).parquet(
            *((self._folder / name).pattern for name in versions)
        )

    def _write(self, rows: DataFrame) -> str:
        folder = ScratchFolder(self._folder, _VERSION_COLUMN)
        name = folder.path.rpartition("/")[2]
        self._own_versions[name] = folder
        rows.write.parquet(folder.path)
        return name

    def _write_version(self, rows: DataFrame) -> dict[str, int]:
        """Write a new version with each file sorted by key, and return ``{name: size in bytes}``."""
        name = self._write(rows.sortWithinPartitions(*self._key))
        return {name: self._own_versions[name].byte_count()}


def _select_versions_to_compact(versions: Mapping[str, int]) -> list[str]:
    """Return the longest suffix of ``versions`` that is eligible for compaction.

    It must contain at least ``COMPACTED_TOGETHER`` versions, with the oldest no larger than the rest combined.
    """
    names = list(versions)
    sizes = list(versions.values())
    start_indices = range(len(names) - COMPACTED_TOGETHER + 1)
    return next(
        (
            names[start:]
            for start in start_indices
            if sizes[start] <= sum(sizes[start + 1 :])
        ),
        [],
    )


class UpsertedTable:
    """A :class:`MergedTable` with upsert semantics: each key keeps the row with the highest batch ID."""

    def __init__(self, folder: Folder, key: Sequence[str]):
        self.key = key
        self._table = MergedTable(folder, key, partial(_keep_latest_per_key, key))

    def has(self, batch_id: int) -> bool:
        return str(batch_id) in self._table.batches

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        self._table.merge(str(batch_id), rows.selectExpr("*", f"{batch_id}L AS _batch"))

    def read(self) -> DataFrame:
        return self._table.read().drop("_batch")


def _keep_latest_per_key(key: Sequence[str], rows: DataFrame) -> DataFrame:
    latest_exprs = (
        F.max_by(name, "_batch").alias(name) for name in rows.columns if name not in key
    )
    return rows.groupBy(*key).agg(*latest_exprs).select(*rows.columns)
