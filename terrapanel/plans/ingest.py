"""Ingest downloaded CSV files and workbooks into the input tables for all other jobs, and build the feature table.

Tables are written to ``tables`` in the output folder, which can then be used as an ``input_dir``. The ``source_routes``
table maps each file to its source.
"""

import warnings
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from terrapanel.catalog import SOURCE_TABLES
from terrapanel.cleaned_store import clean_and_write_sources, load_last_cleaned_tables
from terrapanel.errors import IncompleteOutputError, SkippedInputWarning
from terrapanel.frames import collect_bounded, union_all
from terrapanel.functions.quoting import sql_literals
from terrapanel.inputs import get_input_fingerprints, load_rules
from terrapanel.operators import extraction, routing
from terrapanel.operators.cells import monthly_cells_of
from terrapanel.operators.inventory import misreported_files
from terrapanel.operators.landed import resolve_snapshot_date
from terrapanel.operators.reshape import MAX_WIDE_COLUMNS
from terrapanel.operators.silver import to_silver
from terrapanel.plans import assemble
from terrapanel.session import run_concurrently
from terrapanel.sources.downloads import read_downloads
from terrapanel.sources.folders import Folder, materialize, prepare_output_folder
from terrapanel.sources.tables import get_declared_types, read_table, read_tables

ROUTING_REPORT = "reports/landed_account"
QUARANTINE_TABLE = "quarantine/landed_files"
COLUMN_STATS_REPORT = "reports/extracted_columns"

_INPUT_TABLES = ("landed_files", "source_routes", "cleaning_rules")


def land_downloads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot: date | None = None,
) -> DataFrame:
    """Load a folder of downloaded files into the landing area as one snapshot, dated today (UTC) by default.

    A rerun overwrites only that snapshot's partition. Returns the landed rows without the ``content`` column.
    """
    snapshot = snapshot or datetime.now(UTC).date()
    landed = read_downloads(spark, input_dir, snapshot).drop("snapshot_date")
    partition = (
        prepare_output_folder(spark, output_dir)
        / f"tables/landed_files.parquet/snapshot_date={snapshot}"
    )
    return partition.write_table(landed).drop("content")


def write_routing_report(out: Folder, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write and validate the routing status of every landed row, and quarantine unprocessable rows with a warning.

    Returns the routing report and the materialized records to be cleaned.
    """
    landed, routes, rules = read_tables(out.spark, input_dir, _INPUT_TABLES).values()
    latest_snapshot = resolve_snapshot_date(landed)
    latest_files = landed.filter(landed.snapshot_date == latest_snapshot)
    statuses = materialize(
        routing.assign_routing_status(landed, routes, rules, latest_snapshot)
    )
    records = materialize(
        routing.get_routed_records(latest_files, statuses), partition_by=["source_name"]
    )
    to_quarantine = statuses.filter(
        f"fate IN ({sql_literals(routing.QUARANTINE_STATUSES)})"
    ).drop("file_name")
    write_tasks = {
        "account": partial(
            (out / ROUTING_REPORT).write_csv, routing.account(statuses, records)
        ),
        "quarantine": partial(
            (out / QUARANTINE_TABLE).write_table,
            latest_files.join(to_quarantine, "file_id"),
        ),
    }
    report, quarantined = run_concurrently(out.spark, write_tasks).values()

    count_mismatches = report.filter(
        "accepted_rows + rejected_rows <> record_count"
    ).select("file_id")
    if (
        mismatch := misreported_files(landed, report)
        .select("file_id")
        .union(count_mismatches)
        .first()
    ):
        raise IncompleteOutputError(
            f"File {mismatch.file_id} does not have exactly one fate for all its records"
        )
    if status_counts := sorted(quarantined.groupBy("fate").count().collect()):
        summary = ", ".join(f"{count} {status}" for status, count in status_counts)
        warnings.warn(
            SkippedInputWarning(f"Landed rows in {QUARANTINE_TABLE}: {summary}"),
            stacklevel=3,
        )
    return report, records


def _build_source_tables(
    out: Folder, input_dir: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Build typed raw tables from the routed records and write their column statistics. Return both."""
    _, records = write_routing_report(out, input_dir)
    column_stats = (out / COLUMN_STATS_REPORT).write_csv(
        extraction.compute_column_stats(records)
    )
    scores = [
        name
        for (name,) in collect_bounded(
            extraction.infer_score_columns(column_stats), MAX_WIDE_COLUMNS, "scores"
        )
    ]
    tables = {
        table: extraction.build_typed_table(
            records, table, get_declared_types(table), scores
        )
        for table in SOURCE_TABLES
    }
    return tables, column_stats


def account_landed_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which source each landed file and sheet is routed to, or why it is excluded from cleaning.

    Only the latest snapshot is routed. Files that failed, have no route or are routed to a source without a handler
    are written to ``quarantine/landed_files``, and a :class:`SkippedInputWarning` reports their counts.
    """
    report, _ = write_routing_report(
        prepare_output_folder(spark, output_dir), input_dir
    )
    return report


def extract_source_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the raw source tables from the latest snapshot's routed files, and report the status of all other files.

    Also copies the rules table unless it is already in place. Returns column statistics for the routed files.
    """
    out = prepare_output_folder(spark, output_dir)
    tables, column_stats = _build_source_tables(out, input_dir)
    if (out / "tables").uri() != Folder(spark, str(input_dir)).uri():
        tables["cleaning_rules"] = read_table(spark, input_dir, "cleaning_rules")
    run_concurrently(
        spark,
        {
            name: partial((out / f"tables/{name}.parquet").write_table, df)
            for name, df in tables.items()
        },
    )
    return column_stats


def build_features_from_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert, route, clean and assemble the latest landed files into the feature table. Return it in long format.

    Writes the routing report, the cleaned tables, the rejected records with their ``landed_file``, the wide and
    long tables, and each step's reports. Duplicate keys emit a :class:`QualityGateWarning` at the end.
    """
    fingerprints = get_input_fingerprints(spark, input_dir, _INPUT_TABLES)
    out = prepare_output_folder(spark, output_dir)
    tables, _ = _build_source_tables(out, input_dir)
    clean_and_write_sources(
        out,
        lambda table: to_silver(table, tables[table]),
        load_rules(spark, input_dir),
        fingerprints,
    )
    cleaned = load_last_cleaned_tables(out)
    write_tasks = {
        "wide": partial(assemble.store_wide, out, cleaned),
        "long": partial(
            assemble.store_long, out, union_all(map(monthly_cells_of, cleaned))
        ),
    }
    (_, duplicate_key_sources), cells = run_concurrently(spark, write_tasks).values()
    assemble.warn_on_duplicate_keys(duplicate_key_sources)
    return cells
