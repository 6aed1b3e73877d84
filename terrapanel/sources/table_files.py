"""File-level access to an input table, for incremental jobs that track which files they have ingested."""

from pyspark.sql import DataFrame, SparkSession

from terrapanel.frames import collect_bounded, create_local_df
from terrapanel.functions.quoting import literal
from terrapanel.sources.csv_files import CsvFiles
from terrapanel.sources.folders import Folder
from terrapanel.sources.listing import list_files
from terrapanel.sources.tables import SCHEMAS, require_table, read_csv_table

# Spark prunes Parquet files with a literal filter, so the file keys must fit in the query plan.
MAX_PICKED_FILES = 50_000

_FILE_COLUMNS = ("path", "file_bytes", "changed_at")


class TableFiles:
    """A point-in-time ``listing`` of a table's files: ``path``, ``changed_at`` in microseconds, and ``file_key``.

    The key is a hash of the file's name, size and modification time, so a rewritten file counts as a new file.
    """

    def __init__(self, spark: SparkSession, input_dir: str, table: str):
        self._table = table
        self._location = require_table(spark, input_dir, table)
        self._is_csv = self._location.path.endswith(".csv")
        if self._is_csv:
            self._files = list_files(self._location, depth=1).filter(
                "endswith(path, '.csv')"
            )
        else:
            binary_files_df = spark.read.load(
                self._location.pattern, "binaryFile", recursiveFileLookup=True
            )
            self._files = binary_files_df.selectExpr(
                "path AS uri", *self._from_metadata()
            )
        self.listing = self._files.selectExpr("path", "changed_at", self._key())

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Read the ``wanted`` subset of the listing, or the whole table by default, adding ``file_key`` to each row.

        Other files are not opened, regardless of modification time, unless more than ``MAX_PICKED_FILES`` Parquet files
        are requested. Then all files at least as recent as the oldest of them are scanned and extra rows filtered out.
        """
        files_df = self._files.selectExpr("*", self._key())
        if wanted is not None:
            files_df = files_df.join(wanted.select("file_key"), "file_key", "semi")
        count, min_mtime, latest_uri = files_df.selectExpr(
            "count(*)", "min(changed_at)", "max_by(uri, changed_at)"
        ).first()
        if not count:
            return create_local_df(
                self._location.spark, [], f"{SCHEMAS[self._table]}, file_key BIGINT"
            )
        if self._is_csv:
            return self._keyed(
                read_csv_table(
                    CsvFiles(files_df.drop("file_key")),
                    self._table,
                    of_file=_FILE_COLUMNS,
                )
            )

        recent_df = self._parquet(latest_uri).filter(
            f"_metadata.file_modification_time >= timestamp_micros({min_mtime})"
        )
        keyed_df = self._keyed(
            recent_df.drop(*_FILE_COLUMNS).selectExpr("*", *self._from_metadata())
        )
        if wanted is None or not self._location.is_directory():
            return keyed_df
        if count > MAX_PICKED_FILES:
            return keyed_df.join(files_df.select("file_key"), "file_key", "semi")
        file_keys = collect_bounded(
            files_df.select("file_key"), MAX_PICKED_FILES, "changed files"
        )
        return keyed_df.filter(
            f"file_key IN ({', '.join(f'{key}L' for (key,) in file_keys)})"
        )

    def _parquet(self, latest_uri: str) -> DataFrame:
        """Read the table using the schema of ``latest_uri``, the most recently modified of the requested files."""
        spark = self._location.spark
        schema_source = (
            Folder(spark, latest_uri)
            if self._location.is_directory()
            else self._location
        )
        return spark.read.schema(
            spark.read.parquet(schema_source.pattern).schema
        ).parquet(self._location.pattern)

    def _keyed(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr("*", self._key()).drop(*_FILE_COLUMNS)

    def _from_metadata(self) -> list[str]:
        relative_path = f"substring_index(_metadata.file_path, {literal(f'/{self._table}.parquet/')}, -1)"
        return [
            f"{relative_path if self._location.is_directory() else '_metadata.file_name'} AS path",
            "_metadata.file_size AS file_bytes",
            "unix_micros(_metadata.file_modification_time) AS changed_at",
        ]

    def _key(self) -> str:
        return (
            f"xxhash64({literal(self._table)}, {', '.join(_FILE_COLUMNS)}) AS file_key"
        )
