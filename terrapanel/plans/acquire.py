"""Acquisition jobs: resolve download URLs and audit landed files."""

from pyspark.sql import DataFrame, SparkSession

from terrapanel.operators import acquisition
from terrapanel.session import run_concurrently
from terrapanel.sources.folders import prepare_output_folder
from terrapanel.sources.tables import read_table


def choose_catalog_resource(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Choose each registered source's download address. Those without one go to ``reports/unresolved_sources``."""
    urls_df = acquisition.resolve_download_urls(
        read_table(spark, input_dir, "source_registry")
    )
    unresolved_df = urls_df.filter("chosen_by = 'none'").select(
        "source_id", "dataset_slug", "expected_filename"
    )
    (prepare_output_folder(spark, output_dir) / "reports/unresolved_sources").write_csv(
        unresolved_df
    )
    return urls_df.select(
        "source_id", "chosen_by", "url", "resource_id", "resource_name"
    )


def acquire_source_manifest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record the origin, arrival time, size and hash of every landed version of every registered source.

    Writes ``reports/source_manifest``, and ``reports/failed_sources`` for sources missing a URL or a file.
    """
    urls_df = acquisition.resolve_download_urls(
        read_table(spark, input_dir, "source_registry")
    )
    landed_df = read_table(spark, input_dir, "landed_files")
    reports_folder = prepare_output_folder(spark, output_dir) / "reports"
    write_tasks = {
        "manifest": lambda: (reports_folder / "source_manifest").write_csv(
            acquisition.source_manifest(urls_df, landed_df)
        ),
        "failures": lambda: (reports_folder / "failed_sources").write_csv(
            acquisition.failed_sources(urls_df, landed_df)
        ),
    }
    return run_concurrently(spark, write_tasks)["manifest"]


def file_checksums(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the size and SHA-256 of every landed file and sheet to ``reports/landed_checksums`` as JSON."""
    checksums_df = acquisition.fingerprint_files(
        read_table(spark, input_dir, "landed_files")
    )
    report_folder = (
        prepare_output_folder(spark, output_dir) / "reports/landed_checksums"
    )
    return report_folder.write_json(
        checksums_df.select(
            "file_id", "path", "filename", "byte_count", "content_sha256"
        )
    )


def detect_changed_artifacts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect files and sheets that were added, removed or changed between consecutive download runs."""
    return acquisition.detect_artifact_changes(
        read_table(spark, input_dir, "landed_files")
    )


def detect_schema_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect columns added to or removed from a file since its previous readable version."""
    return acquisition.schema_drift(read_table(spark, input_dir, "landed_files"))


def snapshot_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each download run for missing, unreadable and unregistered files."""
    registry_df = read_table(spark, input_dir, "source_registry")
    return acquisition.check_completeness(
        registry_df, read_table(spark, input_dir, "landed_files")
    )
