"""Executor-side file I/O for any file system that Arrow supports: local, S3, GCS, Azure and HDFS.

Spark's built-in readers list files on the driver, skip empty files and names starting with ``_`` or ``.``, and cannot
read just part of a file. Files are identified by unescaped URIs, as in Spark.
"""

import hashlib
import io
import re
import shutil
import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IO_BUFFER_BYTES = 1 << 20
ENTRIES_PER_BATCH = 10_000
ENTRY_SCHEMA = (
    "uri STRING, path STRING, is_folder BOOLEAN, file_bytes BIGINT, changed_at BIGINT"
)

_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to an Arrow file system and path. Cached so that a task connects once per bucket or host."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    root = f"{re.sub('^s3[an]$', 's3', scheme)}://{quote(authority, safe=':@')}/"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = FileSystem.from_uri(root)
    file_system, prefix = _filesystem_cache[root]
    return file_system, prefix.rstrip("/") + path


def is_reachable(uri: str) -> bool:
    """Return whether Arrow can resolve a file system for the URI. Some schemes are only supported by Hadoop."""
    try:
        resolve_filesystem(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def open_file(
    uri: str, buffer_bytes: int = io.DEFAULT_BUFFER_SIZE
) -> io.BufferedReader:
    """Open a buffered, seekable reader over the file's raw bytes."""
    file_system, path = resolve_filesystem(uri)
    return io.BufferedReader(file_system.open_input_file(path), buffer_bytes)


def streamed_sha256(uri: str) -> str:
    """Compute a file's SHA-256 without loading the whole file into memory."""
    with open_file(uri, IO_BUFFER_BYTES) as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the direct children of each ``(uri, path)`` folder as ``ENTRY_SCHEMA`` rows. A file yields its own entry."""
    for folder in (row for batch in batches for row in batch.to_pylist()):
        file_system, location = resolve_filesystem(folder["uri"])
        file_info = file_system.get_file_info(location)
        parent_uri = (
            folder["uri"].rpartition("/")[0]
            if file_info.is_file
            else folder["uri"].rstrip("/")
        )
        entries = (
            [file_info]
            if file_info.is_file
            else file_system.get_file_info(FileSelector(location))
        )
        for start in range(0, len(entries), ENTRIES_PER_BATCH):
            chunk = entries[start : start + ENTRIES_PER_BATCH]
            columns = {
                "uri": [f"{parent_uri}/{entry.base_name}" for entry in chunk],
                "path": [
                    f"{folder['path']}/{entry.base_name}".removeprefix("/")
                    for entry in chunk
                ],
                "is_folder": [entry.type == FileType.Directory for entry in chunk],
                "file_bytes": [entry.size or 0 for entry in chunk],
                "changed_at": [(entry.mtime_ns or 0) // 1000 for entry in chunk],
            }
            yield pa.record_batch(columns)


def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append a ``data`` column with the full contents of each ``uri``, reading one file at a time."""
    for batch in batches:
        for index, uri in enumerate(batch["uri"].to_pylist()):
            with open_file(uri) as file:
                yield batch.slice(index, 1).append_column(
                    "data", pa.array([file.read()], pa.binary())
                )


def write_lines(
    batches: Iterator[pa.RecordBatch], root: str, extension: str
) -> Iterator[pa.RecordBatch]:
    """Write ``(folder, line)`` rows, pre-sorted by folder, to one part file per task in each folder under ``root``.

    Each file is written to a temporary path and renamed when complete, so a task retry safely overwrites it. Yields
    each ``folder`` written.
    """
    task_context = TaskContext.get()
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for folder, folder_rows in groupby(rows, itemgetter(0)):
        file_system, path = resolve_filesystem(f"{root}/{folder}")
        file_system.create_dir(path)
        temp_path = f"{path}/.attempt-{task_context.taskAttemptId()}"
        with file_system.open_output_stream(
            temp_path, buffer_size=io.DEFAULT_BUFFER_SIZE
        ) as stream:
            for _, line in folder_rows:
                stream.write(line + b"\n")
        file_system.move(
            temp_path, f"{path}/part-{task_context.partitionId():05d}{extension}"
        )
        yield pa.record_batch({"folder": [folder]})


def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each ``uri`` to a temporary path, rename it to ``target`` when complete, and yield the batches unchanged."""
    for batch in batches:
        for row in batch.to_pylist():
            file_system, target = resolve_filesystem(row["target"])
            folder = target.rpartition("/")[0]
            file_system.create_dir(folder)
            temp_path = f"{folder}/.attempt-{TaskContext.get().taskAttemptId()}"
            with open_file(row["uri"]) as source, file_system.open_output_stream(
                temp_path
            ) as stream:
                shutil.copyfileobj(source, stream, IO_BUFFER_BYTES)
            file_system.move(temp_path, target)
        yield batch


def rename_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move each ``uri`` to its ``target`` and yield the batches unchanged. Task retries skip files already moved."""
    for batch in batches:
        for row in batch.to_pylist():
            (file_system, source), (_, target) = resolve_filesystem(
                row["uri"]
            ), resolve_filesystem(row["target"])
            if (
                file_system.get_file_info(source).is_file
                or not file_system.get_file_info(target).is_file
            ):
                file_system.move(source, target)
        yield batch
