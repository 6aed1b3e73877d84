"""Convert landed files to Silver and publish Silver snapshots."""

import warnings
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from terrapanel.errors import SkippedInputWarning
from terrapanel.operators import conversion, dataset_tables
from terrapanel.operators.landed import (
    resolve_snapshot_date,
    open_blocks,
    open_files,
    list_snapshot_dates,
)
from terrapanel.operators.silver import COMMON_COLUMNS
from terrapanel.session import run_concurrently, get_shuffle_partitions
from terrapanel.sources.csv_files import CsvFiles, list_csv_files
from terrapanel.sources.folders import (
    Folder,
    checksums,
    materialize,
    prepare_output_folder,
)
from terrapanel.sources.listing import write_text_folders
from terrapanel.sources.tables import read_table

RAW_COLUMNS = (
    "snapshot_date",
    "file_id",
    "raw_name",
    "source_file",
    "sheet_name",
    "content",
)


def write_conversion(
    folder: Folder,
    landed: DataFrame,
    converted_at: datetime | None = None,
    partition_by: Sequence[str] = ("snapshot_date",),
) -> DataFrame:
    """Overwrite ``raw``, ``silver``, ``manifest`` and ``checksums`` in the folder as one unit; return the manifest.

    Raw copies and Silver rows are partitioned by snapshot date. Within a snapshot, a file's rows are colocated and
    tagged with ``source_dataset``; partitioning by dataset would create one small file per download.
    """
    part_statuses = materialize(
        conversion.classify_parts(open_files(landed)).select(*conversion.STATUS_COLUMNS)
    )
    failed = materialize(conversion.get_failed_files(part_statuses))
    raw = conversion.get_raw_copies(landed, failed).select(*RAW_COLUMNS)
    silver = conversion.build_silver_rows(
        conversion.get_valid_parts(
            conversion.classify_parts(open_blocks(landed)), failed
        )
    )
    timestamp = (converted_at or datetime.now(UTC)).astimezone(UTC).isoformat()
    manifest = conversion.manifest(part_statuses, failed).selectExpr(
        "*", f"'{timestamp}' AS converted_at_utc"
    )
    write_tasks = {
        "raw": lambda: (folder / "raw").write_table(raw, partition_by),
        "silver": lambda: (folder / "silver").write_table(silver, partition_by),
        "manifest": lambda: (folder / "manifest").write_csv(manifest),
    }
    with folder.publishing() as metadata:
        written = run_concurrently(folder.spark, write_tasks)
        (folder / "checksums").write_json(checksums(folder, *write_tasks))
        metadata["converted_at_utc"] = timestamp
    return written["manifest"].drop("converted_at_utc")


def publish_snapshot(folder: Folder, landed: DataFrame, snapshot: date) -> None:
    """Convert a single snapshot and overwrite the folder with it."""
    write_conversion(
        folder, landed.filter(f"snapshot_date = DATE '{snapshot.isoformat()}'")
    )


def read_published_silver(folder: Folder) -> DataFrame:
    """Read the folder's Silver rows. Fails if the last conversion was interrupted, as its outputs may be inconsistent."""
    folder.require_published()
    return (folder / "silver").read_table()


def convert_landed_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    converted_at: datetime | None = None,
) -> DataFrame:
    """Convert every landed CSV file and workbook to a raw copy and Silver rows under ``converted``.

    Returns the manifest. An unreadable part or conflicting headers fail the entire file without affecting other files.
    """
    landed = read_table(spark, input_dir, "landed_files")
    return write_conversion(
        prepare_output_folder(spark, output_dir) / "converted", landed, converted_at
    )


def standardize_landed_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the common country and time columns for every record of every convertible file."""
    silver = conversion.build_silver_rows(
        conversion.open_valid_parts(
            read_table(spark, input_dir, "landed_files"), open_blocks
        )
    )
    return silver.selectExpr(
        "file_id", "record_number", "source_dataset", "hrp_status", *COMMON_COLUMNS
    )


def silver_column_layout(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each convertible file's Silver columns with their positions and original headers."""
    return conversion.build_column_layout(
        conversion.open_valid_parts(
            read_table(spark, input_dir, "landed_files"), open_files
        )
    )


def replace_silver_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the snapshots to ``published`` in order, each overwriting the last, and summarize the final datasets."""
    landed = read_table(spark, input_dir, "landed_files")
    folder = prepare_output_folder(spark, output_dir) / "published"
    snapshots = list_snapshot_dates(landed)
    for snapshot in snapshots:
        publish_snapshot(folder, landed, snapshot)
    if not snapshots:
        write_conversion(folder, landed)
    return conversion.summarize_datasets(read_published_silver(folder))


def write_silver_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each dataset in the latest snapshot as a separate table and profile the stored columns.

    Each table is a ``silver_tables/silver_name=<name>`` folder of CSV files with headers and only that dataset's columns.
    Workbook sheets are combined. A rerun overwrites all tables. Failed files are listed in ``reports/unconverted_files``.
    """
    landed = read_table(spark, input_dir, "landed_files")
    landed = landed.filter(landed.snapshot_date == resolve_snapshot_date(landed))
    out = prepare_output_folder(spark, output_dir)
    parts = materialize(
        conversion.classify_parts(open_files(landed)).drop("content", "records")
    )
    failed = (out / "reports/unconverted_files").write_csv(
        conversion.get_failed_files(parts)
    )
    layouts = materialize(
        dataset_tables.build_layouts(conversion.get_valid_parts(parts, failed))
    )
    silver = conversion.build_silver_rows(
        conversion.get_valid_parts(
            conversion.classify_parts(open_blocks(landed)), failed
        )
    )

    folder = out / "silver_tables"
    lines = dataset_tables.build_csv_lines(
        silver, layouts, get_shuffle_partitions(spark)
    )
    with folder.publishing(overwritten=True):
        write_text_folders(folder, lines, ".csv")
    if failed_count := failed.count():
        warnings.warn(
            SkippedInputWarning(f"{failed_count} files could not be converted"),
            stacklevel=2,
        )
    stored = (
        open_blocks(landed.limit(0))
        if layouts.isEmpty()
        else CsvFiles(list_csv_files(folder, 2)).open().all
    )
    return dataset_tables.build_column_profiles(
        stored.selectExpr("*", "regexp_extract(file_name, '=(.*)/') AS silver_name")
    )
