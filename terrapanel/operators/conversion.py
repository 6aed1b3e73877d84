"""Convert landed files with different schemas to Silver rows.

Applies the rules of ``silver.standardize`` with the header treated as data: the positions of the common fields are
resolved per file, so a single query plan converts all schemas instead of running one job per file.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from terrapanel.frames import collect_bounded, with_pushdown_barrier
from terrapanel.functions.csv_text import has_no_records
from terrapanel.functions.months import MONTH_NAME, MONTH_START
from terrapanel.functions.quoting import to_columns, literal, sql_literals, quoted
from terrapanel.functions.reading import read_date, read_month, read_year
from terrapanel.functions.text import is_blank, present, slug
from terrapanel.operators.landed import DATASET_NAME, explode_records, open_files
from terrapanel.operators.reshape import MAX_WIDE_COLUMNS
from terrapanel.operators.silver import (
    FIELD_COLUMNS,
    LEADING_COLUMNS,
    PROVENANCE_COLUMNS,
    hrp_status,
)
from terrapanel.sources.folders import materialize

# Sheets with these slugs hold a workbook's terms of use rather than data.
TERMS_SHEETS = ("tou", "terms", "licensing")
SILVER_SUFFIX = "__country_month_year"
IS_TABULAR = "(endswith(file_name, '.csv') OR endswith(file_name, '.xlsx'))"

_FILE_KEY = ["snapshot_date", "source_file"]
STATUS_COLUMNS = (
    *_FILE_KEY,
    "sheet_name",
    "raw_name",
    "source_dataset",
    "row_count",
    "status",
    "error",
)


def _select_tabular_files(landed: DataFrame) -> DataFrame:
    """Filter to CSV files and workbook sheets, and add their output names."""
    sheet_slug = f"IF(sheet_name IS NULL, NULL, {slug('sheet_name')}) AS sheet_slug"
    return with_pushdown_barrier(
        landed.filter(IS_TABULAR), f"{DATASET_NAME} AS source_dataset", sheet_slug
    ).selectExpr(
        "*",
        "file_name AS source_file",
        "concat_ws('__', source_dataset, sheet_slug) AS raw_name",
    )


def classify_parts(opened: DataFrame) -> DataFrame:
    """Select and validate the parts to convert (CSV files and non-empty sheets) from opened files or blocks.

    Each part gets a ``status``, plus an ``error`` if it causes its file to fail.
    """
    parts = _select_tabular_files(
        opened.filter("sheet_name IS NULL OR NOT row_count <=> 0")
    )
    with_slugs = with_pushdown_barrier(
        parts, f"transform(header, name -> {slug('name')}) AS slugs"
    )
    is_terms = f"sheet_slug IN ({sql_literals(TERMS_SHEETS)})"
    error = f"""CASE
        WHEN read_status = 'lfs_pointer' THEN 'a pointer landed instead of the data'
        WHEN read_status = 'error' THEN 'the content is not readable as CSV'
        WHEN {is_terms} THEN NULL
        WHEN size(array_distinct(slugs)) < size(slugs) THEN 'two headers have the same cleaned name'
        WHEN arrays_overlap(slugs, array({sql_literals(PROVENANCE_COLUMNS)})) THEN 'a header has a reserved name'
    END"""
    return with_slugs.selectExpr(
        "*", f"IF({is_terms}, 'raw_only', 'normalized') AS status", f"{error} AS error"
    )


def get_failed_files(parts: DataFrame) -> DataFrame:
    """Return one row per file with an error from :func:`classify_parts`. Workbook conversion is all-or-nothing."""
    first_error = "min(concat_ws(': ', sheet_name, error)) AS error"
    return (
        parts.filter("error IS NOT NULL")
        .groupBy(*_FILE_KEY)
        .agg(*to_columns(first_error))
    )


def get_valid_parts(parts: DataFrame, failed_files: DataFrame) -> DataFrame:
    """Return the parts that do not belong to a failed file."""
    return parts.join(failed_files, _FILE_KEY, "anti")


def get_raw_copies(landed: DataFrame, failed_files: DataFrame) -> DataFrame:
    """Return the landed rows that :func:`get_valid_parts` keeps, without parsing their content."""
    return get_valid_parts(
        _select_tabular_files(
            landed.filter(f"sheet_name IS NULL OR NOT {has_no_records('content')}")
        ),
        failed_files,
    )


def open_valid_parts(
    landed: DataFrame, opener: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Open landed rows with ``open_files`` or ``open_blocks`` and filter them with :func:`get_valid_parts`.

    Materializing the list of failed files gives Spark its size. If it is small enough, Spark broadcasts it instead of
    shuffling the file content.
    """
    return get_valid_parts(
        classify_parts(opener(landed)),
        materialize(get_failed_files(classify_parts(open_files(landed)))),
    )


def manifest(parts: DataFrame, failed_files: DataFrame) -> DataFrame:
    """Build the conversion manifest, with one row per converted part and one row per failed file."""
    converted = get_valid_parts(parts, failed_files).selectExpr(
        *_FILE_KEY,
        "sheet_name",
        "raw_name",
        f"IF(status = 'normalized', concat(source_dataset, '{SILVER_SUFFIX}'), NULL) AS silver_name",
        "row_count",
        "status",
    )
    return converted.unionByName(
        failed_files.selectExpr("*", "'failed' AS status"), allowMissingColumns=True
    )


def _with_field_positions(valid_parts: DataFrame) -> DataFrame:
    """Filter to the parts to standardize and add ``<field>_at``, each common field's header index (null if absent)."""
    positions = []
    for field, candidates in FIELD_COLUMNS.items():
        first_match = (
            f"get(array_intersect(array({sql_literals(candidates)}), slugs), 0)"
        )
        positions.append(f"int(array_position(slugs, {first_match})) - 1 AS {field}_at")
    return with_pushdown_barrier(
        valid_parts.filter("status = 'normalized'"), *positions
    )


def build_silver_rows(valid_blocks: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one row per record, with provenance, the common columns and a ``fields`` map of header slug to value."""
    blocks = _with_field_positions(valid_blocks).selectExpr(
        "*",
        "sheet_name AS source_sheet_name",
        f"{hrp_status('sheet_name')} AS hrp_status",
    )
    metadata_cols = (
        "snapshot_date",
        "file_id",
        "record_number",
        *PROVENANCE_COLUMNS,
        *extra_cols,
    )
    positions = [f"{field}_at" for field in FIELD_COLUMNS]
    records = explode_records(
        blocks,
        "snapshot_date",
        "file_id",
        *PROVENANCE_COLUMNS,
        *extra_cols,
        "slugs",
        *positions,
    )
    text_exprs = (f"get(fields, {field}_at) AS {field}_text" for field in FIELD_COLUMNS)
    values = f"transform(slugs, (name, position) -> {present('get(fields, position)')})"
    return (
        with_pushdown_barrier(
            records.selectExpr("*", *text_exprs), f"{read_date('date_text')} AS day"
        )
        .selectExpr(
            "*",
            f"IF(year_at IS NULL, year(day), {read_year('year_text')}) AS year",
            f"IF(month_at IS NULL, month(day), {read_month('month_text')}) AS month",
        )
        .selectExpr(
            *metadata_cols,
            f"{present('country_text')} AS country",
            f"{present('iso3_text')} AS iso3",
            "year",
            "month",
            f"{MONTH_NAME} AS month_name",
            f"{MONTH_START} AS country_month",
            f"map_from_arrays(slugs, {values}) AS fields",
        )
    )


def build_column_layout(valid_parts: DataFrame) -> DataFrame:
    """List each standardized part's Silver columns in order, with their origin and source header."""
    order = f"array({sql_literals(PROVENANCE_COLUMNS + LEADING_COLUMNS)})"

    def build_entry(name: str, origin: str, header_index: str = "int(NULL)") -> str:
        rank = f"coalesce(nullif(array_position({order}, {name}), 0), size({order}) + 1 + {header_index})"
        return f"struct({rank} AS rank, {name} AS column_name, '{origin}' AS origin, get(header, {header_index}) AS from_header)"

    has_year, has_month = (
        f"coalesce({field}_at, date_at) IS NOT NULL" for field in ("year", "month")
    )
    conditional_entries = (
        ("TRUE", build_entry("'source_dataset'", "provenance")),
        ("TRUE", build_entry("'source_file'", "provenance")),
        ("sheet_name IS NOT NULL", build_entry("'source_sheet_name'", "provenance")),
        ("sheet_name IS NOT NULL", build_entry("'hrp_status'", "provenance")),
        ("country_at IS NOT NULL", build_entry("'country'", "alias", "country_at")),
        ("iso3_at IS NOT NULL", build_entry("'iso3'", "alias", "iso3_at")),
        ("year_at IS NOT NULL", build_entry("'year'", "alias", "year_at")),
        (f"year_at IS NULL AND {has_year}", build_entry("'year'", "date", "date_at")),
        (
            f"month_at IS NULL AND {has_month}",
            build_entry("'month'", "date", "date_at"),
        ),
        (has_month, build_entry("'month_name'", "derived")),
        (f"{has_year} AND {has_month}", build_entry("'country_month'", "derived")),
    )
    candidates = ", ".join(
        f"IF({condition}, {entry}, NULL)" for condition, entry in conditional_entries
    )
    added_entries = f"filter(array({candidates}), added -> NOT array_contains(slugs, added.column_name))"
    source_entries = (
        f"transform(slugs, (name, place) -> {build_entry('name', 'header', 'place')})"
    )
    return (
        _with_field_positions(valid_parts)
        .selectExpr(
            "file_id",
            f"posexplode(sort_array(concat({source_entries}, {added_entries}))) AS (place, entry)",
        )
        .selectExpr(
            "file_id",
            "place + 1 AS position",
            "entry.column_name",
            "entry.origin",
            "entry.from_header",
        )
    )


def build_dataset_table(silver: DataFrame, dataset: str) -> DataFrame:
    """Select one dataset from the output of :func:`build_silver_rows` and flatten its ``fields`` map into columns."""
    rows = silver.filter(f"source_dataset = {literal(dataset)}")
    positions = (
        rows.selectExpr("posexplode(map_keys(fields)) AS (place, name)")
        .groupBy("name")
        .min("place")
    )
    headers = sorted(
        collect_bounded(positions, MAX_WIDE_COLUMNS, "headers"),
        key=lambda row: (row[1], row.name),
    )
    field_names = [name for name, _ in headers if name not in rows.columns]
    field_names.sort(
        key=lambda name: (
            LEADING_COLUMNS.index(name)
            if name in LEADING_COLUMNS
            else len(LEADING_COLUMNS)
        )
    )
    field_exprs = (
        f"try_element_at(fields, {literal(name)}) AS {quoted(name)}"
        for name in field_names
    )
    return rows.selectExpr("* EXCEPT (fields)", *field_exprs)


def summarize_datasets(silver: DataFrame) -> DataFrame:
    """Return the row count, country count and date range of each dataset from :func:`build_silver_rows`."""
    aggregates = to_columns(
        "count(*) AS row_count",
        f"count(DISTINCT IF({is_blank('iso3')}, NULL, iso3)) AS countries",
        "min(country_month) AS first_month",
        "max(country_month) AS last_month",
    )
    return silver.groupBy("source_dataset", "snapshot_date").agg(*aggregates)
