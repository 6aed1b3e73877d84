"""Convert the routed records of landed files into the typed source tables that the cleaning step reads."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from terrapanel.catalog import SOURCES, get_table_sources
from terrapanel.functions.quoting import (
    to_columns,
    literal,
    sql_literals,
    map_lookup,
    quoted,
)
from terrapanel.functions.reading import parse_as, read_number
from terrapanel.operators.silver import (
    COMMON_COLUMNS,
    FIELD_COLUMNS,
    PROVENANCE_COLUMNS,
)

# The only table with a dynamic schema: every numeric column its publisher includes becomes a feature.
DYNAMIC_SCHEMA_TABLE = "risk_index"

_COLUMN_TO_FIELD = {
    column: field for field, columns in FIELD_COLUMNS.items() for column in columns
}
# Raw table columns that are populated from file metadata rather than from the records.
_FILE_METADATA_COLUMNS = {
    "workbook": "source_name",
    "sheet_name": "source_sheet_name",
    "retrieved_at_utc": "retrieved_at_utc",
}
_NON_SCORE_COLUMNS = {
    *_COLUMN_TO_FIELD,
    *_FILE_METADATA_COLUMNS,
    *PROVENANCE_COLUMNS,
    *COMMON_COLUMNS,
    "raw_code",
    "landed_file",
}


def may_be_score(table: str, column: str) -> bool:
    """Return whether an undeclared column qualifies as a feature, provided all its values are numeric."""
    return table == DYNAMIC_SCHEMA_TABLE and column not in _NON_SCORE_COLUMNS


def extract_score_fields(
    records_df: DataFrame, declared_types: Mapping[str, str]
) -> DataFrame:
    """Return each non-null declared or candidate ``score`` field of the dynamic-schema table, with ``is_declared``."""
    declared_scores = [
        name for name, data_type in declared_types.items() if data_type == "double"
    ]
    excluded_columns = sorted(
        {*_NON_SCORE_COLUMNS, *declared_types} - set(declared_scores)
    )
    return (
        records_df.filter(f"source_name = '{DYNAMIC_SCHEMA_TABLE}'")
        .selectExpr(
            "source_file AS landed_file",
            "iso3",
            "country",
            "year",
            "explode(fields) AS (score, text)",
        )
        .filter(f"text IS NOT NULL AND score NOT IN ({sql_literals(excluded_columns)})")
        .selectExpr("*", f"score IN ({sql_literals(declared_scores)}) AS is_declared")
    )


def compute_column_stats(records_df: DataFrame) -> DataFrame:
    """Count, per table and header slug, the records in which the column is present, non-null and numeric."""
    table_expr = map_lookup(
        "source_name", {name: source.table for name, source in SOURCES.items()}
    )
    aggregates = to_columns(
        "count(*) AS row_count",
        "count(text) AS filled_rows",
        f"count({read_number('text')}) AS numeric_rows",
    )
    values_df = records_df.selectExpr(
        f"{table_expr} AS table_name", "explode(fields) AS (column_name, text)"
    )
    return values_df.groupBy("table_name", "column_name").agg(*aggregates)


def infer_score_columns(column_stats_df: DataFrame) -> DataFrame:
    """Return the ``column_name`` of each candidate score in the dynamic-schema table whose values are all numeric."""
    numeric_df = column_stats_df.filter(
        f"table_name = '{DYNAMIC_SCHEMA_TABLE}' AND filled_rows > 0 AND numeric_rows = filled_rows"
    )
    return numeric_df.filter(
        f"column_name NOT IN ({sql_literals(sorted(_NON_SCORE_COLUMNS))})"
    ).select("column_name")


def build_typed_table(
    records_df: DataFrame,
    table: str,
    declared_types: Mapping[str, str],
    scores: Iterable[str],
) -> DataFrame:
    """Project a table's records onto its declared schema, keeping the landed file that each came from.

    Country code, country name, year and month use the standardized values, regardless of their header in the file.
    Tables with a date column also get year and month columns. Other columns are matched to headers by name.
    """

    def build_column_expr(name: str, data_type: str) -> str:
        field = _COLUMN_TO_FIELD.get(name, "date")
        text_expr = f"try_element_at(fields, {literal(name)})"
        value_expr = (
            text_expr if data_type == "string" else parse_as(text_expr, data_type)
        )
        return f"{_FILE_METADATA_COLUMNS.get(name, value_expr) if field == 'date' else field} AS {quoted(name)}"

    column_types = dict(declared_types)
    if declared_types.keys() & set(FIELD_COLUMNS["date"]):
        column_types |= {"year": "int", "month": "int"}
    if table == DYNAMIC_SCHEMA_TABLE:
        column_types |= {
            score: "double" for score in sorted(scores) if score not in declared_types
        }
    table_df = records_df.filter(
        f"source_name IN ({sql_literals(source.name for source in get_table_sources(table))})"
    )
    return table_df.selectExpr(
        *(build_column_expr(*entry) for entry in column_types.items()),
        "source_file AS landed_file",
    )
