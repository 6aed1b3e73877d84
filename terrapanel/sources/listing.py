"""List a folder tree into a DataFrame on the executors, without collecting file names to the driver."""

from functools import partial
from itertools import count, islice

from pyspark.sql import DataFrame

from terrapanel.errors import MissingInputError
from terrapanel.frames import create_local_df, union_all
from terrapanel.functions.quoting import literal
from terrapanel.session import get_shuffle_partitions
from terrapanel.sources import storage
from terrapanel.sources.folders import Folder, materialize_with_metrics

COPIED_BYTES_PER_TASK = 256 << 20

# Matches Spark part files and their Hadoop checksum files.
_IS_PART_FILE = r"path RLIKE r'(\A|/)\.?part-[^/]*\z'"


def list_files(root: Folder, depth: int | None = None) -> DataFrame:
    """List all files up to ``depth`` levels under ``root``, regardless of name or size, or ``root`` if it is a file.

    Returns a materialized DataFrame of ``uri``, ``path`` (relative to the root), ``file_bytes`` and ``changed_at`` (in
    microseconds). The traversal is breadth-first, with each level's folders distributed across tasks. No file is opened.
    """
    if not root.exists():
        raise MissingInputError(f"There is no folder {root.path}")
    folders_df = create_local_df(
        root.spark, [{"uri": root.uri(), "path": ""}], "uri STRING, path STRING"
    )
    level_dfs = []
    for _ in islice(count(), depth):
        listing_df = folders_df.mapInArrow(storage.list_entries, storage.ENTRY_SCHEMA)
        entries_df, (subfolder_count,) = materialize_with_metrics(
            listing_df, "count_if(is_folder)"
        )
        level_dfs.append(entries_df.filter("NOT is_folder").drop("is_folder"))
        if not subfolder_count:
            break
        num_partitions = min(subfolder_count, get_shuffle_partitions(root.spark))
        folders_df = (
            entries_df.filter("is_folder")
            .select("uri", "path")
            .repartition(num_partitions)
        )
    return union_all(level_dfs)


def write_text_folders(folder: Folder, lines_df: DataFrame, extension: str) -> None:
    """Overwrite a partitioned text table with ``(partition value, line)`` rows.

    Rows must be sorted by partition value within each task, and the values must be path-safe.

    For small files, Spark's create and commit overhead far exceeds the time spent writing data. Its writer is therefore
    only used to truncate the table, and tasks write their files directly. Call this inside :meth:`Folder.publishing`.
    """
    partition_column, line_column = lines_df.columns
    lines_df.limit(0).write.partitionBy(partition_column).options(
        partitionOverwriteMode="static"
    ).mode("overwrite").text(folder.path)
    write_partition = partial(
        storage.write_lines, root=folder.uri(), extension=extension
    )
    lines_df.selectExpr(
        f"'{partition_column}=' || {partition_column}", f"binary({line_column})"
    ).mapInArrow(write_partition, "folder STRING").count()


def copy_table(source: Folder, target: Folder, partition_by: str) -> DataFrame:
    """Overwrite ``target`` with a copy of a partitioned table and return a DataFrame backed by the copy.

    Tasks copy the files byte for byte without deserializing rows. Call this inside :meth:`Folder.publishing`.
    """
    target.write_table(source.read_table().limit(0), [partition_by])
    copies_df = (
        list_files(source)
        .filter(_IS_PART_FILE)
        .selectExpr("uri", f"{literal(target.uri())} || '/' || path AS target")
    )
    num_partitions = max(
        source.spark.sparkContext.defaultParallelism,
        source.byte_count() // COPIED_BYTES_PER_TASK,
    )
    copies_df.repartition(num_partitions).mapInArrow(
        storage.copy_files, copies_df.schema
    ).count()
    return target.read_table()


def change_extensions(folder: Folder, old_extension: str, new_extension: str) -> None:
    """Change the extension of newly written part files under a folder to match their actual format.

    Renames run on the executors, since on an object store each one is a copy. Hadoop checksum files are renamed too.
    """
    part_files_df = list_files(folder).filter(_IS_PART_FILE)
    crc_suffix_sql = "IF(endswith(uri, '.crc'), '.crc', '')"
    stem_sql = (
        f"left(uri, length(uri) - length({crc_suffix_sql}) - {len(old_extension)})"
    )
    renames_df = part_files_df.filter(
        f"endswith(uri, {literal(old_extension)} || {crc_suffix_sql})"
    ).selectExpr(
        "uri", f"{stem_sql} || {literal(new_extension)} || {crc_suffix_sql} AS target"
    )
    num_partitions = folder.spark.sparkContext.defaultParallelism
    renames_df.repartition(num_partitions).mapInArrow(
        storage.rename_files, renames_df.schema
    ).count()
