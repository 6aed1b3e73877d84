"""Streaming jobs that maintain stored tables. Each call ingests data added since the last run and returns the table.

A stream's checkpoints, quarantine and tables are stored under ``streams/<name>`` in the output folder. No stream uses
a watermark, because rows can arrive more than a year late and none may be dropped. State with one row per
country-month is kept in Spark's state store. State that grows with the raw rows is kept in the stored table itself.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from terrapanel.catalog import KEY
from terrapanel.operators import acquisition, disasters, revisions
from terrapanel.operators.rollups import roll_up
from terrapanel.operators.silver import filter_accepted_rows, rejected, to_silver
from terrapanel.session import run_concurrently
from terrapanel.sources.folders import materialize, prepare_output_folder, scratch_scope
from terrapanel.sources.merged_table import MergedTable, UpsertedTable
from terrapanel.streaming.feeds import (
    append_batch,
    run_available_now,
    read_table_stream,
)

# Each partition can hold a few hundred thousand country-months.
STATE_PARTITIONS = 8


def stream_epidemic_monthly(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Incrementally update the monthly epidemic features from daily reports.

    The number of state partitions is fixed by the stream's first run.
    """
    work_dir = prepare_output_folder(spark, output_dir) / "streams/epidemic_monthly"
    reports_df = to_silver(
        "epidemic_daily", read_table_stream(input_dir, "epidemic_daily", work_dir)
    )
    table = UpsertedTable(work_dir / "months", KEY)
    ingestion_aggs = (
        "count(*) AS row_count",
        "max(retrieved_at_utc) AS last_retrieved_at_utc",
    )
    monthly_df = roll_up(
        "epidemic_daily", filter_accepted_rows(reports_df), *ingestion_aggs
    ).drop("source")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Already committed before a restart, but the state store only advances if the replayed batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_id, batch_df)

    writers = {
        "months": monthly_df.writeStream.outputMode("update").foreachBatch(
            upsert_batch
        ),
        "quarantine": rejected(reports_df)
        .writeStream.format("parquet")
        .option("path", (work_dir / "quarantine").path),
    }
    run_available_now(work_dir, writers, state_partitions)
    return table.read()


def stream_landed_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a manifest of all landed files and a register of the latest readable version of each file and sheet."""
    work_dir = prepare_output_folder(spark, output_dir) / "streams/landed_files"
    register = MergedTable(
        work_dir / "register", acquisition.ARTIFACT_KEY, acquisition.combine_entries
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        manifest_df = append_batch(
            work_dir / "manifest",
            batch_id,
            acquisition.build_arrival_manifest(batch_df),
        )
        failed_df = batch_df.join(
            manifest_df.filter("read_status <> 'ok'").select("file_id", "read_status"),
            "file_id",
        )
        append_batch(work_dir / "quarantine", batch_id, failed_df)
        register.merge(str(batch_id), acquisition.to_register_entries(manifest_df))

    run_available_now(
        work_dir,
        {
            "register": read_table_stream(
                input_dir, "landed_files", work_dir
            ).writeStream.foreachBatch(process_batch)
        },
    )
    current_columns = (
        "current.file_id AS current_file_id",
        "current.row_count",
        "current.content_sha256",
    )
    return register.read().selectExpr("* EXCEPT (current)", *current_columns)


def stream_latest_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate a feed of repeated and reissued alerts, keeping the latest state of each alert.

    Distinct issues are stored as rows in a separate table, so an alert's history need not fit in one row or one task.
    """
    work_dir = prepare_output_folder(spark, output_dir) / "streams/latest_alerts"
    issues = MergedTable(
        work_dir / "issues", ("id", "retrieved_at_utc"), disasters.one_row_per_issue
    )
    alerts = UpsertedTable(work_dir / "alerts", ("id",))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def update_alerts() -> None:
            _merge_and_summarize(
                batch_id,
                disasters.issues(batch_df),
                issues,
                disasters.current_alerts,
                alerts,
            )

        def quarantine_invalid_rows() -> None:
            append_batch(
                work_dir / "quarantine", batch_id, batch_df.filter("id IS NULL")
            )

        run_concurrently(
            spark, {"update": update_alerts, "quarantine": quarantine_invalid_rows}
        )

    silver_df = to_silver(
        "disaster_alerts", read_table_stream(input_dir, "disaster_alerts", work_dir)
    )
    run_available_now(
        work_dir, {"alerts": silver_df.writeStream.foreachBatch(process_batch)}
    )
    return alerts.read()


def stream_conflict_revised_totals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update country-month conflict totals, using only the latest revision for each area."""
    work_dir = prepare_output_folder(spark, output_dir) / "streams/conflict_totals"
    areas = MergedTable(
        work_dir / "areas", revisions.STORAGE_ORDER, revisions.latest_statements
    )
    totals = UpsertedTable(work_dir / "totals", revisions.MONTH_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def update_totals() -> None:
            _merge_and_summarize(
                batch_id,
                revisions.select_revisions(batch_df),
                areas,
                revisions.revised_totals,
                totals,
            )

        def quarantine_invalid_rows() -> None:
            append_batch(
                work_dir / "quarantine",
                batch_id,
                revisions.get_rows_missing_key(batch_df),
            )

        run_concurrently(
            spark, {"update": update_totals, "quarantine": quarantine_invalid_rows}
        )

    silver_df = to_silver(
        "conflict_events", read_table_stream(input_dir, "conflict_events", work_dir)
    )
    run_available_now(
        work_dir, {"totals": silver_df.writeStream.foreachBatch(process_batch)}
    )
    return totals.read()


def _merge_and_summarize(
    batch_id: int,
    batch_df: DataFrame,
    detail_table: MergedTable,
    summarize: Callable[[DataFrame], DataFrame],
    summary_table: UpsertedTable,
) -> None:
    """Merge a batch into the detail table and recompute summaries for the affected keys only."""
    with scratch_scope():
        # Materialize the batch so it is parsed only once and its size can determine the merge's task count.
        batch_df = materialize(batch_df)
        detail_table.merge(str(batch_id), batch_df)
        affected_keys_df = materialize(batch_df.select(*summary_table.key).distinct())
        summary_table.upsert(
            batch_id, summarize(detail_table.read_matching(affected_keys_df))
        )
