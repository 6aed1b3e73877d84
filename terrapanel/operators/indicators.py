"""Transformations for the two sources that publish one row per country, year and indicator."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from terrapanel.catalog import ANNUAL_KEY
from terrapanel.frames import union_all
from terrapanel.functions.quoting import to_columns, sql_literals
from terrapanel.functions.reading import read_number
from terrapanel.functions.text import slugify_feature_label, listing
from terrapanel.operators.reshape import expand_annual_to_monthly, widen
from terrapanel.operators.silver import IS_MISSING_CODE

LABEL_COLUMNS = {"risk_indicators": "indicatorid", "health_statistics": "indicatorcode"}
# Only rows with a complete key and a non-null value can become cells of the pivoted table.
IS_VALID_CELL = "country IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL"

_RISK_FEATURE = f"concat('inform_', {slugify_feature_label('indicatorid')})"
_HEALTH_FEATURE = f"concat('whs_', {slugify_feature_label('indicatorcode')})"
_HEALTH_VALUE = read_number("numericvalue")
# SQL expressions for a row's feature name and value, by table.
FEATURE_VALUE_EXPRS = {
    "risk_indicators": (_RISK_FEATURE, "indicatorscore"),
    "health_statistics": (_HEALTH_FEATURE, _HEALTH_VALUE),
}


def _select_feature_values(
    rows: DataFrame, feature_expr: str, value_expr: str, *extra_exprs: str
) -> DataFrame:
    columns = (f"{feature_expr} AS feature", f"{value_expr} AS value", *extra_exprs)
    return rows.selectExpr("source_dataset AS source", *ANNUAL_KEY, *columns)


def _aggregate_annual(features_df: DataFrame, *extra_aggregates: str) -> DataFrame:
    return features_df.groupBy("source", *ANNUAL_KEY, "feature").agg(
        *to_columns("avg(value) AS value", *extra_aggregates)
    )


def risk_indicator_groups(rows: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Return the mean score per country, year and indicator, merging IDs that differ only in case or punctuation."""
    return _aggregate_annual(
        _select_feature_values(rows, *FEATURE_VALUE_EXPRS["risk_indicators"]),
        *extra_aggregates,
    )


def health_groups(rows: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Return the mean value per country, year and indicator across all population groups."""
    return _aggregate_annual(
        _select_feature_values(rows, *FEATURE_VALUE_EXPRS["health_statistics"]),
        *extra_aggregates,
    )


def pivot_selected_indicators(
    means_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Pivot to monthly rows with exactly the given features, even those without data, to keep the schema stable."""
    return expand_annual_to_monthly(
        widen(
            means_df.filter(f"feature IN ({sql_literals(features)})"),
            ANNUAL_KEY,
            features,
        )
    )


def compute_health_means_by_group(rows: DataFrame) -> DataFrame:
    """Compute annual health features, suffixing names with the population group if an indicator has more than one."""
    subgroup_expr = f"{slugify_feature_label('disaggregation')} AS subgroup"
    observations_df = _select_feature_values(
        rows, _HEALTH_FEATURE, _HEALTH_VALUE, subgroup_expr
    ).filter(IS_VALID_CELL)
    means_df = observations_df.groupBy(*ANNUAL_KEY, "feature", "subgroup").agg(
        *to_columns("avg(value) AS value", "count(*) AS row_count")
    )
    split_flags_df = observations_df.groupBy("feature").agg(
        *to_columns("count(DISTINCT subgroup) > 1 AS is_split")
    )
    return means_df.join(split_flags_df, "feature").selectExpr(
        *ANNUAL_KEY,
        "IF(is_split, concat(feature, '__', subgroup), feature) AS feature",
        "value",
        "row_count",
    )


def count_health_row_outcomes(silver_df: DataFrame) -> DataFrame:
    """Count, per indicator and year, the rows used as features and the rows dropped for each reason."""
    outcome_conditions = {
        "rejected": IS_MISSING_CODE,
        "no_key": "country IS NULL OR year IS NULL",
        "missing_value": "numericvalue IS NULL",
        "not_numeric": f"{_HEALTH_VALUE} IS NULL",
        "used": "TRUE",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{outcome}'"
        for outcome, condition in outcome_conditions.items()
    )
    aggregates = to_columns(
        "count(*) AS total_rows",
        *(
            f"count_if(fate = '{outcome}') AS {outcome}_rows"
            for outcome in outcome_conditions
        ),
        "count_if(fate <> 'used') / count(*) AS unused_rate",
        "count(DISTINCT IF(fate = 'used', iso3, NULL)) AS countries_with_value",
    )
    outcomes_df = silver_df.selectExpr(
        f"{_HEALTH_FEATURE} AS indicator",
        "year",
        "iso3",
        f"CASE {when_clauses} END AS fate",
    )
    return outcomes_df.groupBy("indicator", "year").agg(*aggregates)


def find_non_numeric_health_rows(silver_df: DataFrame) -> DataFrame:
    """Return the rows whose value is non-null but cannot be parsed as a number."""
    return silver_df.filter(f"numericvalue IS NOT NULL AND {_HEALTH_VALUE} IS NULL")


def find_label_collisions(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the cleaned labels shared by multiple distinct raw labels, which cleaning therefore merges."""
    labels_df = union_all(
        silver_tables[table].selectExpr(
            "source_dataset AS source", f"{column} AS label"
        )
        for table, column in LABEL_COLUMNS.items()
    )
    aggregates = to_columns(
        "int(count(*)) AS label_count",
        f"{listing('collect_list(label)')} AS raw_labels",
        "sum(count) AS row_count",
    )
    return (
        labels_df.groupBy("source", "label")
        .count()
        .groupBy(
            *to_columns("source", f"{slugify_feature_label('label')} AS clean_label")
        )
        .agg(*aggregates)
        .filter("label_count > 1")
    )
