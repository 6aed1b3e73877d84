"""The feature table in long format. A cell is one value of one feature: key, ``feature``, ``source``, ``value``.

An annual value is stored as a single cell with a null ``month``, which cuts its shuffle size by a factor of twelve.
``reshape.monthly`` expands these cells to monthly rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from terrapanel.catalog import ANNUAL_KEY, ID_COLUMNS, KEY, Source
from terrapanel.frames import get_numeric_columns
from terrapanel.functions.months import HAS_YEAR_MONTH
from terrapanel.functions.quoting import to_columns, literal, sql_literals
from terrapanel.operators.cleaning import Cleaned
from terrapanel.operators.reshape import CARRIED_FLAG, monthly
from terrapanel.session import get_shuffle_partitions

CELL_SCHEMA = "iso3 STRING, country STRING, year INT, month INT, feature STRING, source STRING, value DOUBLE"

_COLUMNS = (*KEY, "feature", "source", "value")
_NULL_MONTH = "int(NULL) AS month"


def feature_name_by_source(sources: Sequence[Source], column: str) -> str:
    """Build a SQL expression for a column's feature name by ``source``; null if the source does not report it."""
    if len(sources) == 1:
        return literal(sources[0].feature_name(column))
    reporting_sources = (
        source for source in sources if column not in source.unreported
    )
    when_clauses = (
        f"WHEN {literal(source.name)} THEN {literal(source.feature_name(column))}"
        for source in reporting_sources
    )
    return f"CASE source {' '.join(when_clauses)} END"


def prefixed_feature_name(source: Source) -> str:
    """Build a SQL expression that adds the source's prefix to ``feature`` unless it is already present."""
    prefix = literal(f"{source.prefix}_")
    return f"IF(startswith(feature, {prefix}), feature, concat({prefix}, feature))"


def cells_of(cleaned: Cleaned) -> DataFrame:
    """Return one cell per dated key and non-null numeric feature, averaging the values of duplicate keys."""
    if cleaned.is_long:
        (source,) = cleaned.sources
        feature_expr = f"{prefixed_feature_name(source)} AS feature"
        return cleaned.rows.selectExpr(
            *ANNUAL_KEY, _NULL_MONTH, feature_expr, "source", "value"
        )
    if cleaned.is_annual:
        return _unpivot(
            cleaned, cleaned.rows.selectExpr("*", _NULL_MONTH), "year IS NOT NULL"
        )
    if CARRIED_FLAG in cleaned.rows.columns:
        # A table expanded from annual data has the same values in all twelve months, so one month is enough.
        annual_rows = cleaned.rows.filter("month = 1").selectExpr(
            "* EXCEPT (month)", _NULL_MONTH
        )
        return _unpivot(cleaned, annual_rows, "year IS NOT NULL")
    return _unpivot(cleaned, cleaned.rows, HAS_YEAR_MONTH)


def _unpivot(cleaned: Cleaned, rows: DataFrame, has_date: str) -> DataFrame:
    numeric_columns = get_numeric_columns(cleaned.rows, excluding=KEY + ID_COLUMNS)
    if numeric_columns and cleaned.keys_may_repeat:
        rows = rows.groupBy("source", *KEY).agg(
            *to_columns(*(f"avg({column}) AS {column}" for column in numeric_columns))
        )
    stack_pairs = [
        f"{feature_name_by_source(cleaned.sources, column)}, double({column})"
        for column in numeric_columns
    ]
    stack_pairs = stack_pairs or ["string(NULL), double(NULL)"]
    unpivoted_df = rows.selectExpr(
        "source",
        *KEY,
        f"stack({len(stack_pairs)}, {', '.join(stack_pairs)}) AS (feature, value)",
    )
    # Use a single predicate: a separate filter on the key would be pushed down to the scan and parse dates twice.
    return unpivoted_df.filter(f"IF({has_date}, value, NULL) IS NOT NULL").selectExpr(
        *_COLUMNS
    )


def monthly_cells_of(cleaned: Cleaned) -> DataFrame:
    """Return :func:`cells_of` with annual cells expanded to monthly rows.

    Each annual row fans out to twelve rows per column, so the cells are repartitioned first. The session's shuffle
    partition count suits this data size and is passed explicitly to stop adaptive query execution from coalescing.
    """
    cells = cells_of(cleaned)
    if cleaned.is_annual or CARRIED_FLAG in cleaned.rows.columns:
        return monthly(
            cells.repartition(get_shuffle_partitions(cells.sparkSession), *ANNUAL_KEY)
        )
    return cells


def drop_carried_months(cells: DataFrame, cleaned: Sequence[Cleaned]) -> DataFrame:
    """Collapse the output of :func:`monthly_cells_of` back to that of :func:`cells_of`, without a shuffle."""
    annual_datasets = (
        dataset
        for dataset in cleaned
        if dataset.is_annual or CARRIED_FLAG in dataset.rows.columns
    )
    annual_source_names = [
        source.name for dataset in annual_datasets for source in dataset.sources
    ]
    if not annual_source_names:
        return cells
    is_annual = f"source IN ({sql_literals(annual_source_names)})"
    month_expr = f"IF({is_annual}, NULL, month) AS month"
    return cells.filter(f"month = 1 OR NOT {is_annual}").selectExpr(
        *ANNUAL_KEY, month_expr, "feature", "source", "value"
    )
