"""Loaders for the sources in an input folder at each pipeline stage.

Loaders that need cleaned tables also accept the output folder of a cleaning run. They then reuse its persisted
tables, so repeated analyses of large sources avoid rescanning the raw data.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from terrapanel.catalog import SOURCE_TABLES, CleaningRule
from terrapanel.cleaned_store import (
    CLEAN_FOLDER,
    has_cleaned_output,
    load_last_cleaned_tables,
)
from terrapanel.frames import collect_bounded, union_all
from terrapanel.operators.cells import cells_of, monthly_cells_of
from terrapanel.operators.cleaning import Cleaned, clean
from terrapanel.operators.silver import filter_known_sources, to_silver
from terrapanel.session import map_concurrently
from terrapanel.sources.folders import Folder, fingerprint
from terrapanel.sources.tables import require_table, read_table

T = TypeVar("T")

MAX_RULES = 10_000


def load_silver_table(
    spark: SparkSession, input_dir: str, table: str, spread: bool = False
) -> DataFrame:
    """Load all rows of a raw table in the Silver schema. ``spread`` is passed through to ``read_table``."""
    return to_silver(table, read_table(spark, input_dir, table, spread))


def known_silver(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Return the rows of :func:`load_silver_table` whose source is in the catalog."""
    return filter_known_sources(table, load_silver_table(spark, input_dir, table))


def silver_tables(
    spark: SparkSession, input_dir: str, tables: Sequence[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Return the :func:`known_silver` DataFrames, keyed by raw table name."""
    return map_concurrently(spark, partial(known_silver, spark, input_dir), tables)


def load_silver_columns(
    spark: SparkSession, input_dir: str, *columns: str
) -> DataFrame:
    """Union ``source`` and the given columns across all Silver tables, filling missing columns with null."""
    return union_all(
        silver_df.selectExpr(
            "source_dataset AS source",
            *(name for name in columns if name in silver_df.columns),
        )
        for silver_df in silver_tables(spark, input_dir).values()
    )


def load_cleaned_table(spark: SparkSession, input_dir: str, table: str) -> Cleaned:
    """Load one raw table and clean its known sources."""
    return clean(table, known_silver(spark, input_dir, table))


def _map_cleaned_tables(
    spark: SparkSession,
    input_dir: str,
    transform: Callable[[Cleaned], T],
    tables: Sequence[str],
) -> list[T]:
    folder = Folder(spark, str(input_dir))
    if has_cleaned_output(folder):
        return [
            transform(cleaned) for cleaned in load_last_cleaned_tables(folder, tables)
        ]
    return list(
        map_concurrently(
            spark,
            lambda table: transform(load_cleaned_table(spark, input_dir, table)),
            tables,
        ).values()
    )


def load_cleaned_tables(spark: SparkSession, input_dir: str) -> list[Cleaned]:
    """Load all cleaned sources. Long-format tables are materialized because reports count both keys and features."""
    return _map_cleaned_tables(
        spark,
        input_dir,
        lambda cleaned: cleaned.materialized() if cleaned.is_long else cleaned,
        SOURCE_TABLES,
    )


def load_panel_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the ``source`` and key columns of every cleaned row."""
    return union_all(_map_cleaned_tables(spark, input_dir, Cleaned.keys, SOURCE_TABLES))


def feature_cells(
    spark: SparkSession, input_dir: str, tables: Sequence[str] = SOURCE_TABLES
) -> DataFrame:
    """Load one cell per feature value, without expanding annual values to monthly rows."""
    return union_all(_map_cleaned_tables(spark, input_dir, cells_of, tables))


def load_monthly_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load :func:`feature_cells` with annual values expanded to monthly rows."""
    return union_all(
        _map_cleaned_tables(spark, input_dir, monthly_cells_of, SOURCE_TABLES)
    )


def load_rules(spark: SparkSession, input_dir: str) -> list[CleaningRule]:
    """Collect the cleaning rules, a configuration table with one row per source."""
    rules_df = read_table(spark, input_dir, "cleaning_rules").select(
        "source_name", "output_name", "source_role"
    )
    return [
        CleaningRule(*row)
        for row in collect_bounded(rules_df, MAX_RULES, "cleaning rules")
    ]


def get_input_fingerprints(
    spark: SparkSession, input_dir: str, tables: Sequence[str]
) -> dict[str, str]:
    """Return a fingerprint per input table, used to detect stale outputs. Raises if a table is missing."""
    return {
        table: fingerprint(require_table(spark, input_dir, table)) for table in tables
    }


def get_cell_fingerprints(spark: SparkSession, input_dir: str) -> dict[str, str]:
    """Return the fingerprints of the inputs that :func:`feature_cells` would read from this folder."""
    folder = Folder(spark, str(input_dir))
    if has_cleaned_output(folder):
        return {CLEAN_FOLDER: fingerprint(folder / CLEAN_FOLDER)}
    return get_input_fingerprints(spark, input_dir, SOURCE_TABLES)
