"""Standardize the raw source tables to Silver."""

import warnings
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from terrapanel.catalog import SOURCE_TABLES, get_table_sources
from terrapanel.errors import SkippedInputWarning
from terrapanel.frames import create_local_df, union_all
from terrapanel.functions.quoting import to_columns
from terrapanel.inputs import load_silver_table
from terrapanel.operators.countries import (
    fill_country_from_post,
    deduplicate_post_lookup,
)
from terrapanel.operators.silver import (
    COMMON_COLUMNS,
    LEADING_COLUMNS,
    PROVENANCE_COLUMNS,
)
from terrapanel.session import FEW_PARTITIONS_SETTINGS, try_run_concurrently, preferring
from terrapanel.sources.folders import Folder, prepare_output_folder
from terrapanel.sources.tables import read_table

SILVER_FOLDER = "silver"
FLAT_TABLES = tuple(
    table for table in SOURCE_TABLES if len(get_table_sources(table)) == 1
)


def store_silver(out: Folder, input_dir: str, table: str) -> DataFrame:
    """Write one raw table to ``silver/<table>``, partitioned by source if it has more than one.

    On failure, any output from a previous run is marked incomplete and can no longer be read.
    """
    folder = out / SILVER_FOLDER / table
    with folder.publishing(overwritten=True):
        if table in FLAT_TABLES:
            return folder.write_table(load_silver_table(out.spark, input_dir, table))
        with preferring(out.spark, FEW_PARTITIONS_SETTINGS):
            return folder.write_table(
                load_silver_table(out.spark, input_dir, table, spread=True),
                ["source_dataset"],
            )


def standardize_conflict_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one Silver table per conflict workbook, combining its sheets and converting months to numbers."""
    silver = store_silver(
        prepare_output_folder(spark, output_dir), input_dir, "conflict_events"
    )
    return silver.selectExpr(*PROVENANCE_COLUMNS, *LEADING_COLUMNS)


def standardize_flat_sources(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one Silver table per flat source and return their union, restricted to the common columns.

    A failed source is reported in a :class:`SkippedInputWarning` and in ``silver/_failures.json``; the others continue.
    """
    out = prepare_output_folder(spark, output_dir)
    stored, errors = try_run_concurrently(
        spark,
        {table: partial(store_silver, out, input_dir, table) for table in FLAT_TABLES},
    )
    if not stored:
        raise next(iter(errors.values()))
    (out / SILVER_FOLDER).write_note(
        "_failures.json", {table: str(error) for table, error in errors.items()}
    )
    for table, error in errors.items():
        warnings.warn(
            SkippedInputWarning(f"{table} could not be standardized: {error}"),
            stacklevel=2,
        )
    # The empty DataFrame supplies the month columns in case only annual sources succeeded.
    empty_df = create_local_df(
        spark, [], "month INT, month_name STRING, country_month DATE"
    )
    return union_all([*stored.values(), empty_df]).selectExpr(
        "source_dataset AS source", *COMMON_COLUMNS
    )


def dedupe_post_lookup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the post lookup to one row per post in ``lookups/posts``, flagging posts with multiple codes."""
    post_lookup = deduplicate_post_lookup(read_table(spark, input_dir, "post_lookup"))
    return (prepare_output_folder(spark, output_dir) / "lookups/posts").write_table(
        post_lookup
    )


def standardize_country_by_post(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill in the country from the post lookup for alerts that only have a reporting post.

    Writes the alerts to ``silver_by_post/disaster_alerts`` and counts per method to ``reports/post_resolution``.
    """
    alerts = load_silver_table(spark, input_dir, "disaster_alerts")
    out = prepare_output_folder(spark, output_dir)
    post_lookup = dedupe_post_lookup(spark, input_dir, out.path)
    stored = (out / "silver_by_post/disaster_alerts").write_table(
        fill_country_from_post(alerts, post_lookup)
    )
    (out / "reports/post_resolution").write_csv(
        stored.groupBy("resolved_by").agg(*to_columns("count(*) AS row_count"))
    )
    return stored.selectExpr(
        "id",
        "post",
        "iso3",
        "country",
        "mission",
        "region",
        "year",
        "month",
        "resolved_by",
    )
