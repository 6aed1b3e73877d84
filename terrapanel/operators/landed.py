"""Parse landed files, stored as rows that each hold the CSV text of one file or workbook sheet.

Each file is a single value, so the task that reads it also splits it into records. Small files are processed in that
task and their text is never shuffled. Large files are split into blocks of records and repartitioned across tasks.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from terrapanel.errors import MissingInputError
from terrapanel.frames import collect_bounded, with_pushdown_barrier
from terrapanel.functions.csv_text import (
    count_fields,
    extract_header_line,
    is_lfs_pointer,
    split_fields,
    split_lines,
)
from terrapanel.functions.text import slug

# The Silver dataset name shared by all versions of a file: the slug of its file name without the extension.
DATASET_NAME = slug(r"regexp_replace(file_name, r'\.[^.]*\z', '')")
BYTE_COUNT = "bigint(octet_length(content))"
CONTENT_HASH = "sha2(content, 256)"

LARGE_FILE_BYTES = 2**20
RECORDS_PER_BLOCK = 2_000

# Enough for 100 years of daily download runs.
MAX_SNAPSHOTS = 36_525


def open_files(landed: DataFrame) -> DataFrame:
    """Add ``byte_count`` and ``read_status``, which is ``ok``, ``lfs_pointer`` or ``error``.

    Files with status ``ok`` also get their ``header`` fields, ``records`` as unparsed strings, and ``row_count``.
    """
    with_header_df = with_pushdown_barrier(
        landed,
        f"{BYTE_COUNT} AS byte_count",
        f"{extract_header_line('content')} AS _first_line",
    )
    split_df = with_pushdown_barrier(
        with_header_df,
        f"{split_fields('_first_line')} AS _header",
        f"{split_lines('content', count_fields('_first_line'))} AS _lines",
    )
    status_expr = f"""CASE
        WHEN {is_lfs_pointer("content")} THEN 'lfs_pointer' WHEN try_element_at(_lines, -1) <> '' THEN 'ok' ELSE 'error'
    END"""
    return split_df.selectExpr("*", f"{status_expr} AS read_status").selectExpr(
        "* EXCEPT (_first_line, _header, _lines)",
        "IF(read_status = 'ok', _header, NULL) AS header",
        "IF(read_status = 'ok', slice(_lines, 2, size(_lines)), NULL) AS records",
        "IF(read_status = 'ok', bigint(size(_lines) - 1), NULL) AS row_count",
    )


def open_small_files(landed: DataFrame) -> DataFrame:
    """Parse the small files and drop their content. Each becomes a single block with ``records_before`` set to 0."""
    parsed_df = open_files(
        landed.filter(f"coalesce({BYTE_COUNT}, 0) <= {LARGE_FILE_BYTES}")
    )
    return parsed_df.selectExpr("* EXCEPT (content)", "0 AS records_before")


def open_large_file_blocks(landed: DataFrame) -> DataFrame:
    """Parse the large files into one row per block of records, with at least one row per file.

    The columns match :func:`open_small_files`. The size filter runs before parsing, so no file is parsed by both.
    """
    offsets_expr = f"sequence(0, int(greatest(row_count - 1, 0)), {RECORDS_PER_BLOCK})"
    block_expr = f"struct(start AS records_before, slice(records, start + 1, {RECORDS_PER_BLOCK}) AS records)"
    parsed_df = open_files(landed.filter(f"{BYTE_COUNT} > {LARGE_FILE_BYTES}"))
    blocks_df = parsed_df.selectExpr(
        "* EXCEPT (content, records)",
        f"inline(transform({offsets_expr}, start -> {block_expr}))",
    )
    return blocks_df.repartition("file_id", "records_before")


@dataclass(frozen=True)
class OpenedFiles:
    """Parsed small files (``whole``, one row each) and large-file ``blocks``, both with the same columns."""

    whole: DataFrame
    blocks: DataFrame

    @classmethod
    def of(cls, landed: DataFrame) -> "OpenedFiles":
        return cls(open_small_files(landed), open_large_file_blocks(landed))

    @property
    def all(self) -> DataFrame:
        return self.whole.unionByName(self.blocks)


def open_blocks(landed: DataFrame) -> DataFrame:
    """Parse all files into bounded blocks of records. This is the entry point for record-level processing."""
    return OpenedFiles.of(landed).all


def explode_records(
    blocks_df: DataFrame, *columns: str, outer: bool = False
) -> DataFrame:
    """Return one row per record with the given columns, its 1-based ``record_number`` in the file, and ``fields``.

    With ``outer``, a file without records yields one row in which ``record_number`` and the ``fields`` array are null.
    """
    explode_expr = (
        f"{'posexplode_outer' if outer else 'posexplode'}(records) AS (place, record)"
    )
    records_df = blocks_df.selectExpr(*columns, "records_before", explode_expr)
    numbered_df = records_df.selectExpr(
        *columns, "bigint(records_before + place + 1) AS record_number", "record"
    )
    return with_pushdown_barrier(
        numbered_df, f"{split_fields('record')} AS fields"
    ).drop("record")


def explode_columns(blocks_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per block and header field with the given columns, 0-based ``place``, ``name`` and ``texts``.

    Values repeat within a column, so this lets expensive per-value work run on just the block's distinct values.
    """
    rows_expr = f"transform(records, record -> {split_fields('record')}) AS rows"
    column_expr = (
        "struct(place, name, transform(rows, fields -> get(fields, place)) AS texts)"
    )
    return with_pushdown_barrier(blocks_df, rows_expr).selectExpr(
        *columns, f"inline(transform(header, (name, place) -> {column_expr}))"
    )


def resolve_snapshot_date(landed: DataFrame, wanted: date | None = None) -> date | None:
    """Return the ``wanted`` snapshot date, which must exist. Defaults to the latest, or None if there are none."""
    if wanted and landed.filter(landed.snapshot_date == wanted).isEmpty():
        raise MissingInputError(f"No file landed in a download run of {wanted}")
    return wanted or landed.selectExpr("max(snapshot_date)").first()[0]


def list_snapshot_dates(landed: DataFrame) -> list[date]:
    """Return the distinct snapshot dates, oldest first."""
    rows = collect_bounded(
        landed.select("snapshot_date").distinct(), MAX_SNAPSHOTS, "download runs"
    )
    return sorted(row.snapshot_date for row in rows)
