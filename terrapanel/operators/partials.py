"""Partial aggregation states: the contribution of one *origin*, such as a file, to each feature cell.

A state holds an ``amount`` (a sum or a maximum, depending on the cell's ``kind``) and, for means, the value count as
``weight``. Merging the states of any set of origins gives the same cells as cleaning their rows together. An origin is
therefore retracted by excluding its states, which also works for maximums and leaves no residual rounding error.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from terrapanel.catalog import ANNUAL_KEY, KEY, SOURCES, Source, get_table_sources
from terrapanel.frames import union_all
from terrapanel.functions.months import HAS_YEAR_MONTH
from terrapanel.functions.quoting import to_columns
from terrapanel.functions.reading import read_number
from terrapanel.functions.text import is_blank
from terrapanel.operators import extraction
from terrapanel.operators.cells import feature_name_by_source, prefixed_feature_name
from terrapanel.operators.cleaning import FORECAST_FIELDS, INDEX_PREFIX
from terrapanel.operators.indicators import IS_VALID_CELL, FEATURE_VALUE_EXPRS
from terrapanel.operators.rollups import Measure, get_measures
from terrapanel.operators.silver import filter_accepted_rows

CELL_KEY = (*KEY, "feature", "source")


def compute_partial_states(
    table: str, silver_df: DataFrame, origin_column: str
) -> DataFrame:
    """Aggregate a table's Silver rows into partial states per ``origin_column``. Annual states have a null month."""
    accepted_df = filter_accepted_rows(silver_df).withColumnRenamed(
        "source_dataset", "source"
    )
    if table in FEATURE_VALUE_EXPRS:
        feature_expr, value_expr = FEATURE_VALUE_EXPRS[table]
        features_df = accepted_df.selectExpr(
            origin_column,
            *ANNUAL_KEY,
            f"{feature_expr} AS feature",
            f"{value_expr} AS value",
        )
        return _compute_annual_mean_states(
            SOURCES[table], features_df.filter(IS_VALID_CELL), origin_column
        )
    if table == "conflict_forecasts":
        mean_measures = [
            Measure(f"views_{field}", "mean", field)
            for field in FORECAST_FIELDS
            if field in accepted_df.columns
        ]
        return _compute_monthly_states(table, mean_measures, accepted_df, origin_column)
    return _compute_monthly_states(
        table, get_measures(table, accepted_df.columns), accepted_df, origin_column
    )


def compute_score_states(score_fields_df: DataFrame, origin_column: str) -> DataFrame:
    """Compute the dynamic-schema table's states from :func:`~terrapanel.operators.extraction.extract_score_fields`.

    An undeclared column is a score only while no origin has non-numeric values in it. To keep this retractable, such
    an origin emits a *disqualification marker*: a state for that feature with a null key.
    See :func:`drop_disqualified_features`.
    """
    source = SOURCES[extraction.DYNAMIC_SCHEMA_TABLE]
    parsed_df = score_fields_df.selectExpr(
        "*", f"'{INDEX_PREFIX}' || score AS feature", f"{read_number('text')} AS value"
    )
    valid_df = parsed_df.filter(
        f"NOT {is_blank('iso3')} AND year IS NOT NULL AND value IS NOT NULL"
    )
    disqualified_df = parsed_df.filter("value IS NULL AND NOT is_declared").selectExpr(
        origin_column, "feature", "1D AS value"
    )
    return _compute_annual_mean_states(
        source, union_all([valid_df, disqualified_df]), origin_column
    )


def drop_disqualified_features(cells_df: DataFrame) -> DataFrame:
    """Drop all cells of features that have a disqualification marker (a row with a null ``iso3``)."""
    return cells_df.join(
        cells_df.filter("iso3 IS NULL").select("feature"), "feature", "anti"
    ).select(*cells_df.columns)


def merge_states_expr(window: str = "") -> str:
    """Return the SQL aggregate that merges partial states into a cell value, optionally over a ``window`` clause."""
    return f"IF(kind = 'max', max(amount) {window}, sum(amount) {window} / coalesce(sum(weight) {window}, 1))"


def _compute_monthly_states(
    table: str, measures: Sequence[Measure], df: DataFrame, origin_column: str
) -> DataFrame:
    state_exprs = [f"""struct(
            {feature_name_by_source(get_table_sources(table), measure.name)},
            '{measure.kind}',
            double({f"sum({measure.value})" if measure.kind == "mean" else measure.aggregate}),
            bigint({f"count({measure.value})" if measure.kind == "mean" else "NULL"})
        )""" for measure in measures]
    state_array_expr = f"array({', '.join(state_exprs)})::ARRAY<STRUCT<feature: STRING, kind: STRING, amount: DOUBLE, weight: BIGINT>>"
    return (
        df.groupBy(origin_column, "source", *KEY)
        .agg(*to_columns(f"IF({HAS_YEAR_MONTH}, {state_array_expr}, NULL) AS states"))
        .selectExpr(origin_column, "source", *KEY, "inline(states)")
        .filter("feature IS NOT NULL AND amount IS NOT NULL")
    )


def _compute_annual_mean_states(
    source: Source, values_df: DataFrame, origin_column: str
) -> DataFrame:
    totals_df = values_df.groupBy(origin_column, *ANNUAL_KEY, "feature").agg(
        *to_columns("sum(value) AS amount", "count(*) AS weight")
    )
    constant_exprs = (
        "int(NULL) AS month",
        f"'{source.name}' AS source",
        "'mean' AS kind",
    )
    return totals_df.selectExpr(
        "* EXCEPT (feature)",
        f"{prefixed_feature_name(source)} AS feature",
        *constant_exprs,
    )
