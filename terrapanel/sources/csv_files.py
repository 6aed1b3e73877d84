"""Read CSV files of any name, size and layout from storage, using the same parsing rules as for landed files.

Only file metadata is materialized or shuffled. Contents are read in place, in four steps that each run only as needed:

1. A task reads just the header of each listed file.
2. Each file's body is divided into fixed-size *splits*. A split may start inside a quoted field, so its final quote
   state is computed for both cases. A prefix scan over these states then resolves each split's first record offset.
3. These offsets divide the body into *spans* of complete records, which are validated and counted.
4. Each time the result is evaluated, spans are read as blocks of records with their file's status and record numbering.
"""

import math
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terrapanel.errors import NoInputFilesError
from terrapanel.frames import union_all
from terrapanel.functions.csv_text import split_fields
from terrapanel.functions.quoting import to_columns
from terrapanel.functions.text import slug
from terrapanel.operators import landed
from terrapanel.operators.landed import OpenedFiles
from terrapanel.sources import csv_bytes
from terrapanel.sources.folders import Folder, materialize
from terrapanel.sources.listing import list_files

SPLIT_BYTES = 8 << 20
SPLITS_PER_TASK = 16
FILES_PER_TASK = 2_000

_FILE_COLUMNS = ("uri", "path", "file_bytes", "changed_at", "header", "slugs")
_SPLIT_WINDOW_SPEC = "PARTITION BY uri ORDER BY start"
_CUMULATIVE_WINDOW = (
    f"OVER ({_SPLIT_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)


def list_csv_files(root: Folder, depth: int | None = 1) -> DataFrame:
    """List the ``.csv`` files found by :func:`~terrapanel.sources.listing.list_files`. Raises if there are none."""
    listing = list_files(root, depth).where("endswith(path, '.csv')")
    if listing.isEmpty():
        raise NoInputFilesError(f"{root.path} holds no CSV files")
    return listing


class CsvFiles:
    """Reader for the files in a materialized ``listing``, such as the one returned by :func:`list_csv_files`."""

    def __init__(self, listing: DataFrame):
        self.listing = listing
        agg_exprs = (
            "count(*)",
            f"sum(file_bytes DIV {SPLIT_BYTES})",
            f"sum(file_bytes) / {SPLIT_BYTES}",
        )
        num_files, self._further_splits, size_in_splits = (
            value or 0 for value in listing.agg(*to_columns(*agg_exprs)).first()
        )
        parallelism = min(
            num_files + self._further_splits,
            listing.sparkSession.sparkContext.defaultParallelism,
        )
        self._tasks = max(
            1,
            parallelism,
            math.ceil(size_in_splits / SPLITS_PER_TASK + num_files / FILES_PER_TASK),
        )

    @cached_property
    def headers(self) -> DataFrame:
        """The listing with each file's ``header_status``, determined by reading only its first record.

        The status is ``lfs_pointer``, ``empty``, ``error`` (malformed quoting or invalid UTF-8) or ``ok``. Files that
        are ``ok`` also have their ``header`` fields, the corresponding ``slugs`` and the ``body_start`` offset.
        """
        extra_schema = "header_status STRING, header_line STRING, body_start BIGINT"
        raw_headers = self._visit(self.listing, csv_bytes.read_header, extra_schema)
        parsed_headers = raw_headers.selectExpr(
            "* EXCEPT (header_line)", f"{split_fields('header_line')} AS header"
        )
        return materialize(
            parsed_headers.selectExpr(
                "*", f"transform(header, name -> {slug('name')}) AS slugs"
            )
        )

    @property
    def unreadable(self) -> DataFrame:
        """The listing of files whose ``read_status`` is ``lfs_pointer`` or ``error``. Empty files count as errors."""
        bad_bodies = self._checked_spans.where(
            "NOT is_readable AND is_first"
        ).selectExpr("*", "'error' AS read_status")
        status = (
            "IF(header_status = 'lfs_pointer', header_status, 'error') AS read_status"
        )
        bad_headers = self.headers.where("header_status <> 'ok'").selectExpr(
            "*", status
        )
        return union_all([bad_bodies, bad_headers]).select(
            *self.listing.columns, "read_status"
        )

    @property
    def blocks(self) -> DataFrame:
        """The readable files as blocks of ``records``. The files must not change while the DataFrame is in use."""
        blocks = self._visit(
            self._checked_spans.where("is_readable"),
            csv_bytes.read_records,
            "records ARRAY<STRING>",
        )
        return blocks.selectExpr(
            *_FILE_COLUMNS,
            "'ok' AS read_status",
            "row_count",
            "records_before",
            "records",
        )

    def open(self) -> OpenedFiles:
        """Return all files as :class:`OpenedFiles`, using the path as both ``file_id`` and ``file_name``."""
        aliases = ("path AS file_id", "path AS file_name", "file_bytes AS byte_count")
        blocks = union_all([self.blocks, self.unreadable]).selectExpr("*", *aliases)
        return OpenedFiles(blocks.limit(0), blocks)

    @cached_property
    def _checked_spans(self) -> DataFrame:
        metadata_exprs = (
            "bool_and(span_records IS NOT NULL) OVER (PARTITION BY uri) AS is_readable",
            "sum(span_records) OVER (PARTITION BY uri) AS row_count",
            f"sum(span_records) {_CUMULATIVE_WINDOW} - span_records AS records_before",
            "start = body_start AS is_first",
            f"{landed.RECORDS_PER_BLOCK} AS block_records",
        )
        span_counts = self._visit(
            self._spans(), csv_bytes.count_records, "span_records BIGINT"
        )
        return materialize(span_counts.selectExpr("*", *metadata_exprs))

    def _spans(self) -> DataFrame:
        """Return each span's ``start`` and ``stop``. A file's first span starts at ``body_start``, even if empty."""
        bodies = self.headers.where("header_status = 'ok'").select(
            *_FILE_COLUMNS, "body_start"
        )
        starts = bodies.selectExpr("*", "body_start AS start")
        if not self._further_splits:
            return starts.selectExpr("*", "file_bytes AS stop")
        splits = bodies.where(f"file_bytes - body_start > {SPLIT_BYTES}").selectExpr(
            "*",
            f"explode(sequence(body_start, file_bytes - 1, {SPLIT_BYTES})) AS start",
        )
        quote_states = self._visit(
            splits.selectExpr("*", f"least(start + {SPLIT_BYTES}, file_bytes) AS stop"),
            csv_bytes.trace_quotes,
            "from_outside BOOLEAN, from_inside BOOLEAN, first_if_outside BIGINT, first_if_inside BIGINT",
        )
        boundaries = (
            _with_first_record_offsets(quote_states)
            .where("first_record > body_start")
            .select(*bodies.columns, "first_record")
        )
        return starts.union(boundaries).selectExpr(
            "*",
            f"coalesce(lead(start) OVER ({_SPLIT_WINDOW_SPEC}), file_bytes) AS stop",
        )

    def _visit(
        self, file_parts: DataFrame, visit: Callable, extra_schema: str
    ) -> DataFrame:
        """Distribute file parts across tasks and apply ``visit`` to each, appending the columns in ``extra_schema``."""
        nullable_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in file_parts.dtypes
        )
        schema = StructType.fromDDL(f"{nullable_schema}, {extra_schema}")
        visit_partition = partial(
            csv_bytes.visit_files, visit=visit, schema=to_arrow_schema(schema)
        )
        return file_parts.repartition(self._tasks).mapInArrow(visit_partition, schema)


def _with_first_record_offsets(quote_states: DataFrame) -> DataFrame:
    """Add each split's ``first_record`` offset, which is null if a single record covers the entire split.

    A split either preserves the incoming quote state, flips it, or resets it to a fixed value. Its final state is
    therefore the most recent reset value, toggled once for each flip since.
    """
    reset_state = "IF(from_outside = from_inside, int(from_outside), NULL)"
    starts_in_quotes = f"lag(ends_inside, 1, FALSE) OVER ({_SPLIT_WINDOW_SPEC})"
    return (
        quote_states.selectExpr(
            "*",
            f"count_if(from_outside AND NOT from_inside) {_CUMULATIVE_WINDOW} AS flips",
        )
        .selectExpr(
            "*",
            f"(coalesce(last({reset_state} + flips, TRUE) {_CUMULATIVE_WINDOW}, 0) + flips) % 2 = 1 AS ends_inside",
        )
        .selectExpr(
            "*",
            f"IF({starts_in_quotes}, first_if_inside, first_if_outside) AS first_record",
        )
    )
