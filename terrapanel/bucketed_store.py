"""Store cleaned tables with identical bucketing, so they can be joined into the feature table without a shuffle."""

from collections.abc import Mapping
from pathlib import PurePosixPath

from pyspark.sql import DataFrame

from terrapanel.catalog import KEY, KEY_TYPES, SOURCES, Source
from terrapanel.errors import MissingInputError
from terrapanel.frames import union_all
from terrapanel.functions.names import require_unique_names
from terrapanel.functions.quoting import quoted
from terrapanel.operators.cleaning import Cleaned
from terrapanel.session import get_shuffle_partitions
from terrapanel.sources.external_tables import read_bucketed, write_bucketed
from terrapanel.sources.folders import Folder, materialize_with_metrics
from terrapanel.sources.versions import VersionedFolder

LAYOUT_METADATA_FILE = "_layout.json"

# Keys with more rows than this in one source are written to an overflow folder that bucketed reads skip.
MAX_ROWS_PER_KEY = 10_000
_OVERFLOW_PATH = "_overflow/rows"

# A null-safe join would hash on different expressions than the bucketing does. Serialized as one string, the join key
# is never null, and null components match under plain equality.
_PANEL_KEY_EXPR = f"to_json(struct({', '.join(KEY)})) AS panel_key"
_PARSE_PANEL_KEY_EXPR = f"inline(array(from_json(panel_key, '{', '.join(map(' '.join, KEY_TYPES.items()))}')))"


class BucketedPanel:
    """Per-source feature tables bucketed by the full key, so a country with many rows is spread across all buckets.

    The number of ``buckets`` is fixed when the folder is first used (default: the shuffle partition count). Replacing a
    source publishes a new version of its table, so an interrupted write leaves the previous version current.

    A source's hot keys get only a placeholder row in their bucket, so no single task processes all of their rows.
    """

    def __init__(self, folder: Folder, buckets: int | None = None):
        layout = folder.read_note(LAYOUT_METADATA_FILE)
        if layout is None:
            layout = {"buckets": buckets or get_shuffle_partitions(folder.spark)}
            folder.write_note(LAYOUT_METADATA_FILE, layout)
        self._folder = folder
        self._buckets = layout["buckets"]
        self._tables = {name: VersionedFolder(folder / name) for name in SOURCES}

    def facts(self, source: Source) -> dict | None:
        """Return the metadata of the source's current table, or None if it has no table."""
        current = self._tables[source.name].current()
        return current and current.facts

    def replace(self, source: Source, cleaned: Cleaned, metadata: Mapping) -> None:
        """Shuffle a source's cleaned table into buckets and publish it as a new version."""
        features = (
            f"{quoted(column)} AS {quoted(name)}"
            for column, name in cleaned.feature_columns(source).items()
        )
        df = cleaned.table(source).selectExpr(_PANEL_KEY_EXPR, *features)
        draft = self._tables[source.name].draft(metadata)
        df, overflow_df = (
            _split_overflow_rows(df, source.name)
            if cleaned.keys_may_repeat
            else (df, None)
        )
        write_bucketed(draft.folder, df, "panel_key", self._buckets)
        if overflow_df is not None:
            (draft.folder / _OVERFLOW_PATH).write_table(overflow_df)
        self._tables[source.name].publish(draft)

    def assemble(self) -> DataFrame:
        """Return the full outer join of the stored sources, using bucketed joins. Duplicate keys fan out.

        Spark does not preserve output partitioning after a full outer join, so the keys of all sources are read as
        one table and each source is left-joined to them.
        """
        versions = {name: table.current() for name, table in self._tables.items()}
        paths = {
            name: f"{name}/{PurePosixPath(version.folder.path).name}"
            for name, version in versions.items()
            if version
        }
        if not paths:
            raise MissingInputError("No source has been stored in buckets yet")
        tables = {
            name: read_bucketed(self._folder, path) for name, path in paths.items()
        }
        columns = {
            name: table.drop("panel_key", _placeholder_column_name(name)).columns
            for name, table in tables.items()
        }
        features = [
            (f"{name}.{column}", column) for name in tables for column in columns[name]
        ]
        require_unique_names(features)

        joined_df = (
            read_bucketed(self._folder, *paths.values()).select("panel_key").distinct()
        )
        for table in tables.values():
            joined_df = joined_df.join(table.hint("merge"), "panel_key", "left")
        for name in (
            name
            for name in tables
            if _placeholder_column_name(name) in tables[name].columns
        ):
            # Use an inner join so that AQE can split skewed partitions on either side.
            overflow_df = (versions[name].folder / _OVERFLOW_PATH).read_table()
            expanded_df = (
                joined_df.filter(_placeholder_column_name(name))
                .drop(*columns[name])
                .join(overflow_df, "panel_key")
            )
            joined_df = joined_df.filter(
                f"{_placeholder_column_name(name)} IS NULL"
            ).unionByName(expanded_df)
        return joined_df.selectExpr(
            _PARSE_PANEL_KEY_EXPR, *(quoted(column) for _, column in features)
        )


def _placeholder_column_name(source_name: str) -> str:
    return f"_stands_in_for_{source_name}"


def _split_overflow_rows(
    df: DataFrame, source_name: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows to bucket, with one flagged placeholder per hot key, and the hot keys' rows (or None)."""
    hot_key_counts_df = (
        df.groupBy("panel_key").count().filter(f"count > {MAX_ROWS_PER_KEY}")
    )
    hot_keys_df, (num_hot_keys,) = materialize_with_metrics(
        hot_key_counts_df.select("panel_key"), "count(*)"
    )
    if not num_hot_keys:
        return df, None
    placeholders_df = hot_keys_df.selectExpr(
        "panel_key", f"TRUE AS {_placeholder_column_name(source_name)}"
    )
    return union_all(
        [df.join(hot_keys_df, "panel_key", "anti"), placeholders_df]
    ), df.join(hot_keys_df, "panel_key", "semi")
