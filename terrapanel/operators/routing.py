"""Route each landed file to a source, or record why it was not routed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.catalog import SOURCES
from terrapanel.functions.quoting import to_columns, sql_literals
from terrapanel.functions.text import is_blank
from terrapanel.operators import conversion
from terrapanel.operators.landed import open_blocks, open_files
from terrapanel.sources.folders import materialize

# Routing statuses that require manual review.
QUARANTINE_STATUSES = ("failed", "unrouted", "missing_handler")


def assign_routing_status(
    landed_df: DataFrame,
    routes_df: DataFrame,
    rules_df: DataFrame,
    latest_snapshot: date | None,
) -> DataFrame:
    """Return each landed row's ``source_name``, ``record_count`` and first matching routing status (``fate``)."""
    files_df = materialize(open_files(landed_df).drop("content", "records"))
    parts_df = conversion.classify_parts(
        files_df.filter(F.col("snapshot_date") == latest_snapshot)
    )
    failed_df = conversion.get_failed_files(parts_df).selectExpr(
        "source_file AS file_name", "error"
    )
    sources_df = routes_df.filter(f"NOT {is_blank('source_name')}").select(
        "file_name", "source_name"
    )
    status_expr = f"""CASE
        WHEN NOT is_newest THEN 'superseded'
        WHEN NOT {conversion.IS_TABULAR} THEN 'ignored'
        WHEN error IS NOT NULL THEN 'failed'
        WHEN status IS NULL THEN 'empty_sheet'
        WHEN status = 'raw_only' THEN 'raw_only'
        WHEN source_name IS NULL THEN 'unrouted'
        WHEN source_role = 'metadata' THEN 'metadata_skipped'
        WHEN has_rule IS NULL OR source_name NOT IN ({sql_literals(SOURCES)}) THEN 'missing_handler'
        ELSE 'routed'
    END"""
    return (
        files_df.select(
            "file_id",
            "file_name",
            "row_count",
            (F.col("snapshot_date") == latest_snapshot).alias("is_newest"),
        )
        .join(parts_df.select("file_id", "status"), "file_id", "left")
        .join(failed_df, "file_name", "left")
        .join(sources_df, "file_name", "left")
        .join(
            rules_df.selectExpr("source_name", "source_role", "TRUE AS has_rule"),
            "source_name",
            "left",
        )
        .selectExpr(
            "file_id",
            "file_name",
            "source_name",
            f"{status_expr} AS fate",
            "row_count AS record_count",
            "error",
        )
    )


def get_routed_records(landed_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Return the Silver rows of files routed to cleaning, with their ``source_name`` and arrival time."""
    routed_df = landed_df.join(
        status_df.filter("fate = 'routed'").select("file_id", "source_name"), "file_id"
    )
    return conversion.build_silver_rows(
        conversion.classify_parts(open_blocks(routed_df)),
        "source_name",
        "retrieved_at_utc",
    )


def account(status_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the routing statuses with the number of records that cleaning accepts and rejects per routed file."""
    is_missing_code = is_blank("iso3")
    counts_df = records_df.groupBy("file_id").agg(
        *to_columns(
            f"count_if(NOT {is_missing_code}) AS accepted_rows",
            f"count_if({is_missing_code}) AS rejected_rows",
        )
    )
    count_exprs = (
        f"IF(fate = 'routed', coalesce({name}, 0), NULL) AS {name}"
        for name in counts_df.columns[1:]
    )
    return status_df.join(counts_df, "file_id", "left").selectExpr(
        *status_df.drop("error").columns, *count_exprs
    )
