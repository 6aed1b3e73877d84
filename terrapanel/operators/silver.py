"""Silver layer: all source rows, with standardized country, time and provenance columns."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from terrapanel.catalog import get_table_sources
from terrapanel.functions.months import MONTH_NAME, MONTH_START
from terrapanel.functions.names import (
    find_first_column,
    require_unique_names,
    slug_name,
)
from terrapanel.functions.quoting import literal, sql_literals, quoted
from terrapanel.functions.reading import read_date, read_month, read_year
from terrapanel.functions.text import is_whitespace, present

# Candidate source columns for each common field, in priority order. The first one present in a table populates
# the field for all rows.
FIELD_COLUMNS = {
    "country": ("country", "countryname", "wri_country", "name", "location"),
    "iso3": ("iso3", "iso3_code", "isoab", "locationcode", "country_code", "iso"),
    "year": ("year", "gnayear"),
    "month": ("month",),
    "date": ("date_reported", "from_date", "to_date"),
}

PROVENANCE_COLUMNS = (
    "source_dataset",
    "source_file",
    "source_sheet_name",
    "hrp_status",
)
COMMON_COLUMNS = ("country", "iso3", "year", "month", "month_name", "country_month")

# Columns placed directly after the provenance columns, in this order, when present.
LEADING_COLUMNS = (
    *COMMON_COLUMNS,
    "admin1",
    "admin2",
    "admin1_pcode",
    "admin2_pcode",
    "events",
    "fatalities",
)

# Predicate for rejecting a Silver row. Never evaluates to null.
IS_MISSING_CODE = f"(iso3 IS NULL OR {is_whitespace('raw_code')})"


def hrp_status(sheet_name: str) -> str:
    """Build a SQL expression for a sheet's humanitarian response plan status from its slug: ``hrp_*`` or ``non_hrp``.

    The patterns match the raw name, which is much cheaper per row than building the slug.
    """
    separator = "[^A-Za-z0-9]"
    return rf"""CASE
        WHEN {sheet_name} RLIKE r'(?i)\A{separator}*+hrp{separator}++[a-z0-9]' THEN 'hrp'
        WHEN {sheet_name} RLIKE r'(?i)\A{separator}*+non{separator}++hrp{separator}*+\z' THEN 'non_hrp'
    END"""


def standardize(raw_df: DataFrame, verbatim_cols: Collection[str] = ()) -> DataFrame:
    """Standardize a table of any schema, adding each common column that can be derived from it.

    Column names are slugified and missing-value markers become null, except in ``verbatim_cols`` (e.g. where ``NA`` is
    the country code for Namibia). A missing year or month column is derived from the date. ``raw_code`` preserves
    the original country code. This is a projection, so it drops no rows and supports streaming DataFrames.
    """
    require_unique_names(
        (name, slug_name(name)) for name in [*raw_df.columns, "raw_code"]
    )
    raw_cols = {slug_name(name): quoted(name) for name in raw_df.columns}
    dtypes = {slug_name(name): data_type for name, data_type in raw_df.dtypes}
    source_cols = {
        field: find_first_column(candidates, raw_cols)
        for field, candidates in FIELD_COLUMNS.items()
    }

    exprs = {
        name: column if name in verbatim_cols else present(column, dtypes[name])
        for name, column in raw_cols.items()
    }
    exprs |= {
        field: exprs[source_cols[field]]
        for field in ("country", "iso3")
        if source_cols[field]
    }
    for field, parse in (("year", read_year), ("month", read_month)):
        if source_cols[field]:
            exprs[field] = parse(
                raw_cols[source_cols[field]], dtypes[source_cols[field]]
            )
        elif source_cols["date"]:
            exprs[field] = f"{field}(_day)"
    if source_cols["iso3"]:
        exprs["raw_code"] = raw_cols[source_cols["iso3"]]
    if source_cols["date"]:
        raw_df = raw_df.selectExpr(
            "*",
            f"{_to_utc_date(raw_cols[source_cols['date']], dtypes[source_cols['date']])} AS _day",
        )

    derived_exprs = {}
    if "month" in exprs:
        derived_exprs["month_name"] = MONTH_NAME
    if "month" in exprs and "year" in exprs:
        derived_exprs["country_month"] = MONTH_START
    output_exprs = {name: quoted(name) for name in exprs} | derived_exprs
    positions = {
        name: position
        for position, name in enumerate(PROVENANCE_COLUMNS + LEADING_COLUMNS)
    }
    ordered_cols = sorted(
        output_exprs, key=lambda name: positions.get(name, len(positions))
    )
    parsed_df = raw_df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in exprs.items())
    )
    return parsed_df.selectExpr(
        *(f"{output_exprs[name]} AS {quoted(name)}" for name in ordered_cols)
    )


def _to_utc_date(expr: str, data_type: str) -> str:
    if data_type == "timestamp":
        return f"date_from_unix_date(int(floor(unix_seconds({expr}) / 86400)))"
    return (
        f"date({expr})"
        if data_type in ("date", "timestamp_ntz")
        else read_date(f"string({expr})")
    )


def to_silver(
    table: str, raw_df: DataFrame, verbatim_cols: Collection[str] = ()
) -> DataFrame:
    """Convert a raw table to Silver. ``source_dataset`` is the workbook name if available, otherwise the table name."""
    if "workbook" in raw_df.columns:
        with_provenance_df = raw_df.selectExpr(
            "workbook AS source_dataset",
            "concat(workbook, '.xlsx') AS source_file",
            "sheet_name AS source_sheet_name",
            f"{hrp_status('sheet_name')} AS hrp_status",
            "* EXCEPT (workbook, sheet_name)",
        )
    else:
        file_name = literal(f"{table}.csv")
        with_provenance_df = raw_df.selectExpr(
            f"{literal(table)} AS source_dataset", f"{file_name} AS source_file", "*"
        )
    return standardize(with_provenance_df, {*PROVENANCE_COLUMNS, *verbatim_cols})


def filter_known_sources(table: str, silver: DataFrame) -> DataFrame:
    """Return the Silver rows whose source is in the catalog."""
    return silver.filter(
        f"source_dataset IN ({sql_literals(source.name for source in get_table_sources(table))})"
    )


def filter_accepted_rows(silver: DataFrame) -> DataFrame:
    """Return rows with a country code, which is required to join with other sources."""
    return silver.filter(f"NOT {IS_MISSING_CODE}")


def rejected(silver: DataFrame) -> DataFrame:
    """Return rows with a blank country code, the exact complement of :func:`filter_accepted_rows`."""
    return silver.filter(IS_MISSING_CODE)
