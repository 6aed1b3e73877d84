"""Read CSV files with headers into one typed DataFrame, using a declared or inferred schema."""

import warnings
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from terrapanel.errors import (
    SchemaMismatchError,
    SkippedInputWarning,
    UnreadableInputError,
)
from terrapanel.frames import collect_bounded, with_pushdown_barrier
from terrapanel.functions.names import require_unique_names, slug_name
from terrapanel.functions.quoting import to_columns, sql_literals, quoted
from terrapanel.functions.reading import parse_as, read_number, infer_value_kind
from terrapanel.functions.text import is_missing
from terrapanel.operators.landed import explode_columns, explode_records
from terrapanel.operators.reshape import MAX_WIDE_COLUMNS
from terrapanel.sources.csv_files import CsvFiles, list_csv_files
from terrapanel.sources.folders import Folder

_MAX_PATHS_IN_MESSAGE = 10


def read_csv_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder of ``.csv`` files, or a single file, with :func:`read_csv_files`."""
    return read_csv_files(CsvFiles(list_csv_files(Folder(spark, path))), schema)


def read_csv_files(
    files: CsvFiles,
    schema: StructType,
    required_columns: Collection[str] | None = None,
    is_numeric_candidate: Callable[[str], bool] = lambda _: False,
    metadata_columns: Sequence[str] = (),
) -> DataFrame:
    """Read all files with the given schema and append ``metadata_columns`` from the file listing.

    Columns are matched by header slug, ignoring order, case, padding and any byte-order mark. Every header is validated
    against ``required_columns`` (default: all) before any record is read. An optional column is null for files that
    lack it, and is omitted if no file has it. A column outside the schema is ignored unless its slug passes
    ``is_numeric_candidate`` and all its values are numeric, in which case it is read as a double.

    Strings are returned unchanged; missing values and values that cannot be cast become null. LF and CRLF line endings
    are accepted, even mixed in one file. Pointer files are skipped with a :class:`SkippedInputWarning`. Malformed
    quoting or a record with more fields than its header fails the read rather than truncating data.
    """
    fields_by_slug = {slug_name(field.name): field for field in schema}
    required_slugs = list(
        fields_by_slug if required_columns is None else map(slug_name, required_columns)
    )
    headers_df = _get_valid_headers(files)
    slugs_df = headers_df.selectExpr("explode(slugs)").distinct()
    found_slugs = {
        slug
        for (slug,) in collect_bounded(slugs_df, MAX_WIDE_COLUMNS, "different headers")
    } or fields_by_slug.keys()
    extra_slugs = sorted(
        filter(is_numeric_candidate, found_slugs - fields_by_slug.keys())
    )
    _validate_headers(headers_df, required_slugs, [*fields_by_slug, *extra_slugs])

    blocks_df = _read_valid_blocks(files)
    types = {
        field.name: field.dataType.simpleString()
        for slug, field in fields_by_slug.items()
        if slug in found_slugs
    }
    types |= dict.fromkeys(_find_numeric_columns(blocks_df, extra_slugs), "double")
    return _parse_typed_records(
        blocks_df, types, _column_positions_sql(map(slug_name, types)), metadata_columns
    )


def infer_csv_table(location: Folder, declared_types: Mapping[str, str]) -> DataFrame:
    """Read a CSV file, or a folder of CSV files with identical headers, and infer the schema.

    A column not in ``declared_types`` is inferred as boolean, bigint or double if all its values fit that type, and as
    string otherwise.
    """
    files = CsvFiles(list_csv_files(location))
    headers = _get_valid_headers(files).select("header").distinct().take(2)
    if len(headers) != 1:
        raise SchemaMismatchError(
            f"The files of {location.path} do not have one header in common"
        )
    names = headers[0].header
    require_unique_names(zip(names, names, strict=True))

    blocks_df = _read_valid_blocks(files)
    values_df = explode_columns(blocks_df).selectExpr(
        "place", "explode(array_distinct(texts)) AS text"
    )
    kinds_df = values_df.selectExpr(
        "place",
        f"{infer_value_kind('text')} AS kind",
        f"{parse_as('text', 'bigint')} AS whole",
    )
    narrowest_type_sql = """CASE
        WHEN bool_and(kind = 'boolean') THEN 'boolean'
        WHEN bool_and(kind = 'integer') AND count(whole) = count(kind) THEN 'bigint'
        WHEN bool_or(kind NOT IN ('integer', 'decimal')) THEN 'string'
        ELSE 'double'
    END"""
    inferred_types = dict(
        kinds_df.groupBy("place").agg(*to_columns(narrowest_type_sql)).collect()
    )
    types = {
        name: declared_types.get(name, inferred_types.get(index, "double"))
        for index, name in enumerate(names)
    }
    return _parse_typed_records(blocks_df, types, f"sequence(0, {len(names) - 1})")


def _texts(values: Collection[str]) -> str:
    return f"CAST(array({sql_literals(values)}) AS ARRAY<STRING>)"


def _get_valid_headers(files: CsvFiles) -> DataFrame:
    if invalid_paths := _format_sample_paths(
        files.headers.filter("header_status = 'error'")
    ):
        raise UnreadableInputError(
            f"Headers that are not UTF-8 or are badly quoted: {invalid_paths}"
        )
    return files.headers.filter("header_status = 'ok'")


def _validate_headers(
    headers_df: DataFrame, required_slugs: Collection[str], used_slugs: Collection[str]
) -> None:
    missing_sql = f"array_except({_texts(required_slugs)}, slugs)"
    duplicates_sql = f"filter({_texts(used_slugs)}, name -> size(array_remove(slugs, name)) < size(slugs) - 1)"
    errors_sql = f"transform({missing_sql}, name -> 'no ' || name) || transform({duplicates_sql}, name -> 'more than one ' || name)"
    invalid_df = headers_df.selectExpr("path", f"{errors_sql} AS faults").filter(
        "size(faults) > 0"
    )
    if details := _format_sample_paths(
        invalid_df.selectExpr("path || ' has ' || array_join(faults, ' and ') AS path")
    ):
        raise SchemaMismatchError(f"Headers do not fit: {details}")


def _column_positions_sql(slugs: Collection[str]) -> str:
    """Build SQL for the zero-based position of each column in a block's records, or -1 if it is absent."""
    return f"transform({_texts(slugs)}, name -> int(array_position(slugs, name)) - 1)"


def _find_numeric_columns(blocks_df: DataFrame, slugs: Sequence[str]) -> list[str]:
    """Return the slugs of columns with at least one number and no non-numeric values, ignoring missing values."""
    if not slugs:
        return []
    records_df = explode_records(
        with_pushdown_barrier(blocks_df, f"{_column_positions_sql(slugs)} AS places"),
        "places",
    )
    values_df = records_df.selectExpr(
        "posexplode(transform(places, place -> get(fields, place))) AS (column, text)"
    )
    all_numeric_sql = f"bool_and({read_number('text')} IS NOT NULL)"
    is_numeric = dict(
        values_df.filter(f"NOT {is_missing('text')}")
        .groupBy("column")
        .agg(*to_columns(all_numeric_sql))
        .collect()
    )
    return [slug for index, slug in enumerate(slugs) if is_numeric.get(index)]


def _read_valid_blocks(files: CsvFiles) -> DataFrame:
    """Return the record blocks, raising on malformed files and warning about pointer files.

    Zero-byte files, which writers produce for empty partitions, are treated as having no records.
    """
    unreadable_df = files.unreadable.filter("file_bytes > 0")
    if not unreadable_df.isEmpty():
        if invalid_paths := _format_sample_paths(
            unreadable_df.filter("read_status = 'error'")
        ):
            raise UnreadableInputError(
                f"Not UTF-8, badly quoted, or with a record that is longer than its header: {invalid_paths}"
            )
        warnings.warn(
            SkippedInputWarning(
                f"Pointers instead of data: {_format_sample_paths(unreadable_df)}"
            ),
            stacklevel=3,
        )
    return files.blocks


def _format_sample_paths(files_df: DataFrame) -> str:
    """Format a sample of file paths for an error or warning. Return an empty string if there are no files."""
    paths = [
        row.path
        for row in files_df.select("path").orderBy("path").take(_MAX_PATHS_IN_MESSAGE)
    ]
    return ", ".join(paths) + (
        f" ({files_df.count()} in all)" if len(paths) == _MAX_PATHS_IN_MESSAGE else ""
    )


def _parse_typed_records(
    blocks_df: DataFrame,
    types: Mapping[str, str],
    positions_sql: str,
    metadata_columns: Sequence[str] = (),
) -> DataFrame:
    records_df = explode_records(
        with_pushdown_barrier(blocks_df, f"{positions_sql} AS places"),
        "places",
        *metadata_columns,
    )
    field_exprs = (
        f"get(fields, places[{index}]) AS _{index}" for index in range(len(types))
    )
    cast_exprs = (
        f"{parse_as(f'_{index}', dtype)} AS {quoted(name)}"
        for index, (name, dtype) in enumerate(types.items())
    )
    return records_df.selectExpr(*field_exprs, *metadata_columns).selectExpr(
        *cast_exprs, *metadata_columns
    )
