"""Read input tables as streams and run streaming queries until all available data is processed."""

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from terrapanel.errors import InputChangedError
from terrapanel.sources.folders import Folder, fingerprint
from terrapanel.sources.tables import (
    get_declared_schema,
    require_table,
    read_table,
    estimate_task_count,
)

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 4096

_QUERY_START_LOCK = threading.Lock()


def read_table_stream(input_dir: str, table: str, work_dir: Folder) -> DataFrame:
    """Read a table as a stream with its declared schema, splitting any backlog into several micro-batches.

    A folder of Parquet files is read in place, and files added to it later are picked up by the next run. A
    single-file or CSV table is first staged in ``inbox`` under the stream's ``work_dir``.
    """
    location = require_table(work_dir.spark, input_dir, table)
    if not (location.path.endswith(".parquet") and location.is_directory()):
        location = _stage_replay_files(input_dir, table, work_dir / "inbox")
    files_per_batch = min(
        max(location.file_count() // MIN_BATCHES, 1), MAX_FILES_PER_BATCH
    )
    reader = work_dir.spark.readStream.schema(get_declared_schema(table)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, files more than a week older than the newest are ignored, and copied files can be that old.
    return reader.option("maxFileAge", "36500d").parquet(location.pattern)


def _stage_replay_files(input_dir: str, table: str, staging_dir: Folder) -> Folder:
    """Stage the table as evenly sized files, only once because the stream would ingest restaged files as new rows."""
    source = require_table(staging_dir.spark, input_dir, table)
    metadata = staging_dir.published()
    if metadata is None:
        with staging_dir.publishing() as metadata:
            metadata["original"] = fingerprint(source)
            df = read_table(staging_dir.spark, input_dir, table)
            rows_per_file = math.ceil(
                df.count() / (MIN_BATCHES * estimate_task_count(source))
            )
            (staging_dir / table).write_table(df, maxRecordsPerFile=rows_per_file)
    elif metadata["original"] != fingerprint(source):
        raise InputChangedError(
            f"{source.path} changed after it was streamed; add new rows as files in a folder instead"
        )
    return staging_dir / table


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily set the shuffle partition count. Queries copy the session config at startup, so they retain it."""
    with _QUERY_START_LOCK:
        original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set(
            "spark.sql.shuffle.partitions", partitions or original_partitions
        )
        try:
            yield
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def run_available_now(
    work_dir: Folder,
    writers: Mapping[str, DataStreamWriter],
    partitions: int | None = None,
) -> None:
    """Run the queries concurrently over all available data. Each resumes from its checkpoint in ``work_dir``.

    Stateful queries should set their shuffle ``partitions``: each partition has a state store that writes files in
    every batch, and adaptive query execution cannot coalesce them.
    """
    queries = []
    try:
        with _override_shuffle_partitions(work_dir.spark, partitions):
            for name, writer in writers.items():
                checkpoint = (work_dir / "checkpoints" / name).path
                queries.append(
                    writer.trigger(availableNow=True).start(
                        checkpointLocation=checkpoint
                    )
                )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def append_batch(folder: Folder, batch_id: int, batch_df: DataFrame) -> DataFrame:
    """Append a batch to a table idempotently: each batch has its own partition, which a replay overwrites."""
    return (folder / f"batch={batch_id}").write_table(batch_df)
