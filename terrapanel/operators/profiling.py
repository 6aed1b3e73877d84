"""Column-level profiling of raw and cleaned tables. Each profile scans a table once, regardless of its width."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from terrapanel.catalog import ANNUAL_KEY, ID_COLUMNS, KEY, SOURCES
from terrapanel.frames import get_numeric_columns, create_local_df, union_all
from terrapanel.functions.aggregates import (
    most_frequent,
    nulls_last_sort_fields,
    percent,
)
from terrapanel.functions.months import MONTH_NAME
from terrapanel.functions.quoting import (
    to_columns,
    literal,
    sql_literals,
    map_lookup,
    quoted,
)
from terrapanel.functions.reading import (
    detect_month_format,
    read_date,
    read_month,
    read_number,
    read_year,
)
from terrapanel.functions.text import is_missing, present, slug
from terrapanel.operators.cleaning import INDEX_PREFIX, Cleaned, get_index_score_columns
from terrapanel.operators.reshape import CARRIED_FLAG

# String columns that the cleaning step parses leniently, and the parser for each.
COLUMN_PARSERS = {
    "conflict_events": {"month": read_month},
    "epidemic_daily": {
        "date_reported": read_date,
        "new_cases": read_number,
        "cumulative_cases": read_number,
        "new_deaths": read_number,
        "cumulative_deaths": read_number,
    },
    "disaster_alerts": {"from_date": read_date, "to_date": read_date},
    "health_statistics": {"year": read_year, "numericvalue": read_number},
}


def profile_columns(table: str, raw_df: DataFrame) -> DataFrame:
    """Return one row per column of a raw table with its missing count, numeric range and maximum string length."""
    numeric_columns = get_numeric_columns(raw_df)
    profile_exprs = []
    for position, (name, data_type) in enumerate(raw_df.dtypes, start=1):
        value_expr = present(quoted(name), data_type)
        min_expr, max_expr = (
            (f"min({value_expr})", f"max({value_expr})")
            if name in numeric_columns
            else ("NULL", "NULL")
        )
        max_length_expr = (
            f"max(length({value_expr}))" if data_type == "string" else "NULL"
        )
        profile_exprs.append(f"""struct(
                {literal(name)} AS column_name, {position} AS position, count({value_expr}) AS filled,
                double({min_expr}) AS min_value, double({max_expr}) AS max_value, int({max_length_expr}) AS max_length
            )""")
    summary_df = raw_df.selectExpr(
        "count(*) AS row_count", f"array({', '.join(profile_exprs)}) AS profiles"
    )
    return summary_df.selectExpr("row_count", "inline(profiles)").selectExpr(
        f"{literal(table)} AS table_name",
        "column_name",
        "position",
        "row_count",
        "row_count - filled AS missing_count",
        f"{percent('row_count - filled', 'row_count')} AS missing_percent",
        "min_value",
        "max_value",
        "max_length",
    )


def build_column_manifest(df: DataFrame) -> DataFrame:
    """Return one row per column of any table with its position, its non-null count and the table's row count."""
    column_exprs = (
        f"struct({position} AS position, {literal(name)} AS column_name, count({quoted(name)}) AS filled_rows)"
        for position, name in enumerate(df.columns, start=1)
    )
    summary_df = df.selectExpr(
        f"array({', '.join(column_exprs)}) AS columns", "count(*) AS row_count"
    )
    return summary_df.selectExpr("inline(columns)", "row_count")


def profile_month_formats(raw_df: DataFrame) -> DataFrame:
    """Return each distinct raw ``month`` value with its row count, parsed value and matching parsing rule."""
    month_counts_df = raw_df.groupBy(*to_columns("month AS month_raw")).agg(
        *to_columns("count(*) AS row_count")
    )
    return month_counts_df.selectExpr(
        "*", f"{read_month('month_raw')} AS month"
    ).selectExpr(
        "month_raw",
        f"{detect_month_format('month_raw')} AS rule",
        "month",
        f"{MONTH_NAME} AS month_name",
        "row_count",
    )


def audit_parsing(table: str, raw_df: DataFrame) -> DataFrame:
    """Count the parsing outcomes for each of a raw table's columns in :data:`COLUMN_PARSERS`.

    A value is null, a missing-value token, parsed, or unparseable and therefore silently lost.
    Values are grouped first, so each distinct value is parsed only once.
    """
    parsers = COLUMN_PARSERS[table]
    stack_args = ", ".join(f"'{column}', string({column})" for column in parsers)
    values_df = raw_df.selectExpr(
        f"stack({len(parsers)}, {stack_args}) AS (column_name, value)"
    )
    # Zero-count placeholder rows keep every column in the report, even if the table is empty.
    placeholder_rows = ({"column_name": column, "count": 0} for column in parsers)
    value_counts_df = union_all(
        [
            values_df.groupBy("column_name", "value").count(),
            create_local_df(
                raw_df.sparkSession,
                placeholder_rows,
                "column_name STRING, count BIGINT",
            ),
        ]
    )
    parseable_clauses = " ".join(
        f"WHEN '{column}' THEN {parse('value')} IS NOT NULL"
        for column, parse in parsers.items()
    )
    outcome_expr = f"""CASE
        WHEN value IS NULL THEN 'null'
        WHEN {is_missing("value")} THEN 'token'
        WHEN CASE column_name {parseable_clauses} END THEN 'parsed'
        ELSE 'unparsed'
    END"""
    aggregates = to_columns(
        "sum(count) AS total_rows",
        *(
            f"sum(IF(outcome = '{name}', count, 0)) AS {name}_rows"
            for name in ("null", "token", "parsed", "unparsed")
        ),
        most_frequent("IF(outcome = 'unparsed', value, NULL)", "count")
        + " AS top_unparsed",
    )
    audit_df = (
        value_counts_df.selectExpr("*", f"{outcome_expr} AS outcome")
        .groupBy("column_name")
        .agg(*aggregates)
    )
    return audit_df.selectExpr(f"{literal(table)} AS table_name", "*")


def _count_non_null_rows(cleaned_tables: Sequence[Cleaned]) -> DataFrame:
    """Return ``total_rows`` and ``filled_rows`` for each column of each non-empty cleaned table."""

    def count_long_format(df: DataFrame) -> DataFrame:
        """Count each annual row as twelve monthly rows, in which the key and the flag are always non-null."""
        non_null_columns_expr = f"concat(array({sql_literals([*KEY, CARRIED_FLAG])}), collect_list(feature)) AS filled"
        return (
            df.groupBy("source", *ANNUAL_KEY)
            .agg(*to_columns(non_null_columns_expr))
            .selectExpr("source", "explode(filled) AS column_name")
            .groupBy("source", "column_name")
            .agg(*to_columns("12 * count(*) AS filled_rows"))
            .groupBy("source")
            .agg(
                *to_columns(
                    "max(filled_rows) AS total_rows",
                    "collect_list(struct(column_name, filled_rows)) AS columns",
                )
            )
        )

    def count_table(cleaned: Cleaned) -> DataFrame:
        if cleaned.is_long:
            return count_long_format(cleaned.rows)
        when_clauses = []
        for source in cleaned.sources:
            count_exprs = (
                f"struct('{name}' AS column_name, count({name}) AS filled_rows)"
                for name in cleaned.columns(source)
            )
            when_clauses.append(
                f"WHEN {literal(source.name)} THEN array({', '.join(count_exprs)})"
            )
        aggregates = to_columns(
            "count(*) AS total_rows",
            f"CASE source {' '.join(when_clauses)} END AS columns",
        )
        return cleaned.wide.groupBy("source").agg(*aggregates)

    return union_all(map(count_table, cleaned_tables)).selectExpr(
        "source", "total_rows", "inline(columns)"
    )


def compute_missingness(cleaned_tables: Sequence[Cleaned]) -> DataFrame:
    """Compute the null count and null rate for each column of each cleaned table."""
    return _count_non_null_rows(cleaned_tables).selectExpr(
        "source",
        "column_name",
        "total_rows",
        "total_rows - filled_rows AS missing_rows",
        "(total_rows - filled_rows) / total_rows AS missing_rate",
    )


def build_column_catalog(cleaned_tables: Sequence[Cleaned]) -> DataFrame:
    """List each column of the feature table with its source, original name and non-null count after cleaning.

    Evaluating the result raises an error if two column names would collide.
    """
    counts_df = (
        _count_non_null_rows(cleaned_tables)
        .filter(f"column_name NOT IN ({sql_literals(KEY + ID_COLUMNS)})")
        .drop("total_rows")
    )
    # Zero-count placeholder rows keep the columns of empty tables in the catalog.
    placeholder_rows = (
        {"source": source.name, "column_name": column, "filled_rows": 0}
        for cleaned in cleaned_tables
        for source in cleaned.sources
        for column in cleaned.without_indicators.feature_columns(source)
    )
    prefix_expr = map_lookup(
        "source",
        {
            source.name: f"{source.prefix}_"
            for cleaned in cleaned_tables
            for source in cleaned.sources
        },
    )
    name_expr = f"IF(startswith(column_name, {prefix_expr}), column_name, concat({prefix_expr}, column_name)) AS assembled_column"
    is_unique = "min(struct(source, column_name)) = max(struct(source, column_name))"
    collision_error_expr = "raise_error(concat('Several columns would be named ', max(column_name), ' in the feature table'))"
    aggregates = to_columns(
        f"IF({is_unique}, min(source), {collision_error_expr}) AS source",
        "min(column_name) AS original_column",
        "sum(filled_rows) AS filled_rows",
    )
    columns_df = counts_df.unionByName(
        create_local_df(
            counts_df.sparkSession,
            placeholder_rows,
            counts_df.schema.toNullable().toDDL(),
        )
    )
    return columns_df.groupBy(*to_columns(name_expr)).agg(*aggregates)


def describe_scores(risk_index_df: DataFrame, codebook_df: DataFrame) -> DataFrame:
    """Return summary statistics and the codebook entry for each risk index score, preferring the main sheet's entry."""
    stats_exprs = (f"""struct(
            {literal(score)} AS variable,
            {literal(SOURCES["risk_index"].feature_name(INDEX_PREFIX + score))} AS assembled_column,
            count({quoted(score)}) AS value_count,
            double(min({quoted(score)})) AS min_value,
            double(avg({quoted(score)})) AS mean_value,
            double(max({quoted(score)})) AS max_value
        )""" for score in get_index_score_columns(risk_index_df))
    scores_df = risk_index_df.selectExpr(
        f"array({', '.join(stats_exprs)}) AS scores"
    ).selectExpr("inline(scores)")
    preferred_entry_expr = (
        f"min(struct(sheet_name <> 'Index', {nulls_last_sort_fields('label', 'unit')}))"
    )
    entries_df = codebook_df.groupBy(*to_columns(f"{slug('code')} AS variable")).agg(
        *to_columns("count(*) AS codebook_rows", f"{preferred_entry_expr} AS entry")
    )
    return scores_df.join(entries_df, "variable", "left").selectExpr(
        "variable",
        "assembled_column",
        "int(coalesce(codebook_rows, 0)) AS codebook_rows",
        "entry.label",
        "entry.unit",
        "value_count",
        "min_value",
        "mean_value",
        "max_value",
    )
