"""Manage folders on shared storage, the tables they contain, and the metadata files that track completion."""

import json
import logging
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terrapanel.errors import UnmanagedFolderError, IncompleteOutputError
from terrapanel.frames import write_with_metrics
from terrapanel.functions.quoting import quoted
from terrapanel.sources.storage import streamed_sha256

log = logging.getLogger(__name__)

# Use RFC 4180 quoting and preserve whitespace and microseconds. Spark's defaults differ on all three.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Larger files are hashed as a stream so that a task does not have to load them fully into memory.
MAX_LOADED_FILE_BYTES = 256 << 20

OWNER_MARKER_FILE = "_terrapanel.json"
SCHEMA_FILE = "_schema.json"
STATUS_FILE = "_status.json"

_scoped_scratch: ContextVar[list["ScratchFolder"]] = ContextVar("scoped_scratch")


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system. ``folder / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark readers do not treat them as wildcards."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_directory(self) -> bool:
        return self._file_system.getFileStatus(self._location).isDirectory()

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._location).getModificationTime()

    def uri(self) -> str:
        """Return the fully qualified URI, in the form Spark uses to report file paths."""
        return self._file_system.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._location) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def byte_count(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def file_count(self) -> int:
        """Return the number of files at or under this path."""
        return self._file_system.getContentSummary(self._location).getFileCount()

    def write_table(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **options: object
    ) -> DataFrame:
        """Overwrite the folder with ``rows`` as Parquet and return a DataFrame backed by the written files."""
        # Force static overwrite: dynamic mode would leave stale partitions that receive no new rows.
        writer = rows.write.options(partitionOverwriteMode="static", **options)
        writer.parquet(
            self.path, mode="overwrite", partitionBy=list(partition_by) or None
        )
        if not partition_by:
            return self.spark.read.schema(rows.schema).parquet(self.pattern)
        # Save the schema: a partitioned write loses the partition columns' positions, and produces no files if empty.
        self.write_note(SCHEMA_FILE, rows.schema.jsonValue())
        return self._read_partitioned(rows.schema)

    def read_table(self) -> DataFrame:
        """Read the table written by :meth:`write_table`. Raise if it is marked incomplete."""
        if self.was_published_to():
            self.require_published()
        schema_json = self.read_note(SCHEMA_FILE)
        if schema_json is None:
            return self.spark.read.parquet(self.pattern)
        return self._read_partitioned(StructType.fromJson(schema_json))

    def _read_partitioned(self, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self.pattern)
            .selectExpr(*map(quoted, schema.names))
        )

    def write_csv(self, rows: DataFrame, **options: object) -> DataFrame:
        """Overwrite the folder with ``rows`` as CSV with headers and return a DataFrame backed by the written files."""
        rows.write.options(**CSV_DIALECT, **options).csv(self.path, mode="overwrite")
        return self.read_csv(rows.schema)

    def read_csv(self, schema: StructType | str) -> DataFrame:
        """Read the CSV files written by :meth:`write_csv`."""
        # A null sentinel that matches no value lets the reader distinguish an empty field (null) from "" (empty string).
        return self.spark.read.options(**CSV_DIALECT, nullValue=uuid.uuid4().hex).csv(
            self.pattern, schema
        )

    def write_json(self, rows: DataFrame) -> DataFrame:
        """Overwrite the folder with ``rows`` as JSON Lines and return a DataFrame backed by the written files."""
        rows.write.json(self.path, mode="overwrite", ignoreNullFields=False)
        return self.spark.read.json(self.pattern, rows.schema)

    def move_to(self, target: "Folder") -> None:
        """Rename a file written by this run to its final path."""
        if not self._file_system.rename(self._location, target._location):
            raise IncompleteOutputError(f"{target.path} could not be put in place")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file in the folder."""
        stream = self._file_system.create((self / name)._location, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_note(self, name: str, metadata: dict) -> None:
        """Write a small JSON metadata file in the folder."""
        self.write_text(name, json.dumps(metadata, indent=2))

    def read_note(self, name: str) -> dict | None:
        """Read a JSON metadata file. Return None if it is missing or only partially written."""
        location = (self / name)._location
        if not self._file_system.exists(location):
            return None
        stream = self._file_system.open(location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    @contextmanager
    def publishing(self, overwritten: bool = False) -> Iterator[dict]:
        """Mark the folder incomplete while its outputs are replaced, and complete only once the block succeeds.

        Entries added to the yielded dict are saved in the status file. Set ``overwritten`` if the folder itself is
        overwritten: that deletes the status file, so a sibling marker file records that one is expected.
        """
        metadata: dict = {}
        if overwritten:
            self._file_system.create(self._outer_note._location, True).close()
        self.write_note(STATUS_FILE, {"finished": False})
        yield metadata
        self.write_note(STATUS_FILE, {"finished": True, **metadata})

    def was_published_to(self) -> bool:
        """Return whether a :meth:`publishing` block was ever started for this folder."""
        return (self / STATUS_FILE).exists() or self._outer_note.exists()

    @property
    def _outer_note(self) -> "Folder":
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return Folder(self.spark, f"{parent}{separator}_{name}.has-status")

    def published(self) -> dict | None:
        """Return the metadata of the last :meth:`publishing` block if it completed, otherwise None."""
        status = self.read_note(STATUS_FILE)
        return status if status and status["finished"] else None

    def require_published(self) -> dict:
        """Return the :meth:`published` metadata, or raise if the folder is incomplete."""
        metadata = self.published()
        if metadata is None:
            raise IncompleteOutputError(
                f"{self.path} was not written to its end; run the job that writes it again"
            )
        return metadata


class ScratchFolder(Folder):
    """A folder with a unique random name. Only this run can have written to it, so it is the only deletable kind."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)

    def hold(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` and read them back. The files are deleted when the application or :func:`scratch_scope` ends."""
        materialized_df = self.write_table(rows, partition_by)
        self.remove_on_exit()
        _scoped_scratch.get([]).append(self)
        return materialized_df


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that the cluster names in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="terrapanel-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def prepare_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Prepare a job's output folder, defaulting to a new one under the shared folder.

    Reruns overwrite outputs, so the folder must be new, empty or already managed by this library.
    """
    if path is None:
        folder = get_shared_folder(spark) / f"output-{uuid.uuid4().hex}"
    else:
        folder = Folder(spark, str(path))
        entries = folder.names()
        if entries and OWNER_MARKER_FILE not in entries:
            raise UnmanagedFolderError(
                f"{path} holds other files; give the job a folder of its own"
            )
    folder.write_note(
        OWNER_MARKER_FILE, {"application": spark.sparkContext.applicationId}
    )
    log.info("Writing to %s", folder.path)
    return folder


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` in the shared folder until the application or :func:`scratch_scope` ends.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return ScratchFolder(get_shared_folder(rows.sparkSession), "scratch").hold(
        rows, partition_by
    )


def materialize_with_metrics(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, list]:
    """Run :func:`materialize` and compute aggregates in the same pass, using ``write_with_metrics``."""
    return write_with_metrics(materialize, rows, *aggregates)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete everything this thread materialized in the block. Write final results elsewhere."""
    scratch_folders: list[ScratchFolder] = []
    token = _scoped_scratch.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for folder in scratch_folders:
            folder.remove()


def _read_binary_files(paths: Sequence[Folder]) -> DataFrame:
    return paths[0].spark.read.load(
        [folder.pattern for folder in paths], "binaryFile", recursiveFileLookup=True
    )


def fingerprint(*paths: Folder) -> str:
    """Return a fingerprint that changes when data files at or under the paths are added, deleted or rewritten.

    No data is read. Only file metadata is used, because object stores have no modification time for folders.
    """
    if not all(folder.exists() for folder in paths):
        return "absent"
    if not any(folder.is_directory() for folder in paths):
        return "; ".join(
            f"{file.uri()}, {file.byte_count()} bytes, modified {file.modified_at()}"
            for file in paths
        )
    fingerprint_sql = "format_string('%d files, digest %x', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    return _read_binary_files(paths).selectExpr(fingerprint_sql).first()[0]


def checksums(folder: Folder, *tables: str) -> DataFrame:
    """Return the relative path, size and SHA-256 of each data file in the given tables. Supports files of any size."""

    def select_checksums(df: DataFrame, digest: Column) -> DataFrame:
        relative_path = F.expr(f"substr(path, {len(folder.uri()) + 2})")
        filename = F.substring_index("path", "/", -1)
        return df.select(relative_path, filename, "length", digest).toDF(
            "path", "filename", "byte_count", "content_sha256"
        )

    files_df = _read_binary_files([folder / table for table in tables])
    max_bytes = min(
        MAX_LOADED_FILE_BYTES,
        int(folder.spark.conf.get("spark.sql.sources.binaryFile.maxLength")),
    )
    small_files_df = select_checksums(
        files_df.filter(f"length <= {max_bytes}"), F.sha2("content", 256)
    )
    if all((folder / table).byte_count() <= max_bytes for table in tables):
        return small_files_df
    return small_files_df.union(
        select_checksums(
            files_df.filter(f"length > {max_bytes}"),
            F.udf(streamed_sha256, useArrow=False)("path"),
        )
    )
