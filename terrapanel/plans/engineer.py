"""Engineer and export target-independent features."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapanel.errors import IncompleteOutputError
from terrapanel.frames import write_with_metrics
from terrapanel.functions.aggregates import total
from terrapanel.functions.months import month_start_from_index
from terrapanel.functions.quoting import to_columns, literal
from terrapanel.inputs import get_cell_fingerprints, feature_cells
from terrapanel.operators.correlation import (
    HIGH_CORRELATION_THRESHOLD,
    prune_redundant_features,
)
from terrapanel.operators.distributions import scale_among_peers
from terrapanel.operators.signals import forward_fill, with_signals
from terrapanel.session import FEW_PARTITIONS_SETTINGS, preferring
from terrapanel.sources.folders import Folder, checksums, prepare_output_folder
from terrapanel.sources.listing import copy_table
from terrapanel.sources.storage import is_reachable

ENGINEERED_TABLE = "features/engineered"
FEATURE_MANIFEST = "reports/feature_manifest"
EXPORT_FOLDER = "export"

# Keeps exported files small enough to transfer easily and to hash in a single task.
EXPORT_ROWS_PER_FILE = 2_000_000


def _write_by_source(table: Folder, engineered: DataFrame) -> DataFrame:
    with preferring(table.spark, FEW_PARTITIONS_SETTINGS):
        return table.write_table(
            engineered, ["source"], maxRecordsPerFile=EXPORT_ROWS_PER_FILE
        )


def write_engineered_features(
    out: Folder, cells: DataFrame, inputs: dict[str, str] | None = None
) -> DataFrame:
    """Write engineered features, partitioned by source, and a manifest. ``inputs`` holds the input fingerprints."""
    with (out / ENGINEERED_TABLE).publishing(overwritten=True) as metadata:
        stored = _write_by_source(out / ENGINEERED_TABLE, with_signals(cells))
        metadata["inputs"] = inputs
    manifest_columns = to_columns(
        "count(*) AS row_count",
        f"{len(stored.columns)} AS column_count",
        f"{literal('|'.join(stored.columns))} AS column_names",
    )
    (out / FEATURE_MANIFEST).write_csv(stored.groupBy("source").agg(*manifest_columns))
    return stored


def write_export(out: Folder, engineered: DataFrame) -> DataFrame:
    """Overwrite the export: ``features`` partitioned by source, ``checksums``, and a ``manifest`` built from the files.

    The export is marked complete only if the stored row count matches the input row count. Returns the manifest.
    """

    def write_features(destination: Folder) -> tuple[DataFrame, int]:
        exported, (row_count,) = write_with_metrics(
            partial(_write_by_source, destination), engineered, "count(*)"
        )
        return exported, row_count or 0

    return _publish_export(out, write_features)


def export_engineered(out: Folder) -> DataFrame:
    """Export the output of :func:`write_engineered_features` by copying its files, falling back to :func:`write_export`."""
    table = out / ENGINEERED_TABLE
    engineered = table.read_table()
    if not is_reachable(table.uri()):
        return write_export(out, engineered)
    return _publish_export(
        out,
        lambda destination: (
            copy_table(table, destination, "source"),
            engineered.count(),
        ),
    )


def _publish_export(
    out: Folder, write_features: Callable[[Folder], tuple[DataFrame, int]]
) -> DataFrame:
    """Publish the export. ``write_features`` writes to the given folder and returns the stored rows and expected count."""
    export = out / EXPORT_FOLDER
    with export.publishing() as metadata:
        exported, expected_count = write_features(export / "features")
        files = (export / "checksums").write_json(checksums(export, "features"))
        manifest = (export / "manifest").write_csv(_describe_export(exported, files))
        (metadata["rows"],) = manifest.selectExpr(total("row_count")).first()
        if metadata["rows"] != expected_count:
            raise IncompleteOutputError(
                f"{export.path} holds {metadata['rows']} of {expected_count} rows"
            )
    return manifest


def _describe_export(exported: DataFrame, files: DataFrame) -> DataFrame:
    series_stats = exported.groupBy("source", "iso3", "feature").agg(
        *to_columns(
            "count(*) AS row_count",
            "min(month_index) AS first_index",
            "max(month_index) AS last_index",
        )
    )
    source_stats = series_stats.groupBy("source").agg(
        *to_columns(
            "sum(row_count) AS row_count",
            "int(count(DISTINCT feature)) AS feature_count",
            "count(DISTINCT iso3) AS country_count",
            f"{month_start_from_index('min(first_index)')} AS first_month",
            f"{month_start_from_index('max(last_index)')} AS last_month",
        )
    )
    file_stats = files.groupBy(
        *to_columns("regexp_extract(path, 'source=([^/]+)/') AS source")
    ).agg(*to_columns("count(*) AS file_count", "sum(byte_count) AS byte_count"))
    # Safe to broadcast: file_stats has one row per catalog source.
    return source_stats.join(F.broadcast(file_stats), "source")


def engineer_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add calendar fields, lags and rolling statistics to every feature of every country."""
    fingerprints = get_cell_fingerprints(spark, input_dir)
    cells = feature_cells(spark, input_dir)
    return write_engineered_features(
        prepare_output_folder(spark, output_dir), cells, fingerprints
    )


def export_feature_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export only the engineered features for use on another platform and return the export manifest.

    Reuses the features that :func:`engineer_features` wrote to the output folder if the input fingerprints match.
    """
    out = prepare_output_folder(spark, output_dir)
    metadata = (out / ENGINEERED_TABLE).published()
    if metadata and metadata["inputs"] == get_cell_fingerprints(spark, input_dir):
        return export_engineered(out)
    return write_export(out, with_signals(feature_cells(spark, input_dir)))


def dense_panel_forward_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forward-fill the gaps in every series and record the age of each filled value."""
    return forward_fill(feature_cells(spark, input_dir))


def scale_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scale each feature across countries within the same month."""
    return scale_among_peers(feature_cells(spark, input_dir))


def prune_correlated_features(
    spark: SparkSession, input_dir: str, threshold: float = HIGH_CORRELATION_THRESHOLD
) -> DataFrame:
    """Run unsupervised feature selection: drop each feature that is highly correlated with one that has better coverage."""
    return prune_redundant_features(feature_cells(spark, input_dir), threshold)
