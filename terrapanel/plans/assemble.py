"""Assemble the cleaned sources into wide and long feature tables."""

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from terrapanel.bucketed_store import BucketedPanel
from terrapanel.catalog import KEY_TYPES, SOURCE_TABLES, SOURCES, get_table_sources
from terrapanel.errors import (
    QualityGateWarning,
    IncompleteOutputError,
    MissingInputError,
)
from terrapanel.frames import collect_bounded, create_local_df, union_all
from terrapanel.inputs import (
    load_cleaned_table,
    load_cleaned_tables,
    get_input_fingerprints,
    load_monthly_cells,
    silver_tables,
)
from terrapanel.operators import assembly
from terrapanel.operators.cells import cells_of
from terrapanel.operators.cleaning import Cleaned, clean
from terrapanel.operators.countries import normalize_country_keys, with_canonical_names
from terrapanel.operators.indicators import LABEL_COLUMNS
from terrapanel.operators.keys import check_key
from terrapanel.operators.profiling import build_column_catalog, build_column_manifest
from terrapanel.operators.reshape import monthly
from terrapanel.operators.silver import filter_known_sources, to_silver
from terrapanel.plans.clean import ensure_cleaned
from terrapanel.session import (
    FEW_PARTITIONS_SETTINGS,
    WIDE_TABLE_SETTINGS,
    preferring,
    run_concurrently,
    map_concurrently,
)
from terrapanel.sources.folders import (
    Folder,
    checksums,
    materialize,
    prepare_output_folder,
)
from terrapanel.sources.tables import (
    discover_tables,
    find_table,
    read_table,
    read_tables,
)

WIDE_TABLE = "features/wide"
LONG_TABLE = "features/long"
REASSEMBLED_TABLE = "features/reassembled"
BUCKETED_SOURCES = "bucketed"
ASSEMBLY_REPORT = "reports/assembly"
COLUMN_CATALOG = "reports/feature_columns"

# Keeps exported files at a size that other tools can open.
ROWS_PER_FILE = 500_000

PREVIEW_KEYS = 100
PREVIEW_FEATURES = ("political_violence_events", "gdacs_event_count")


def store_wide(
    out: Folder, cleaned: Sequence[Cleaned], catalog: DataFrame | None = None
) -> tuple[DataFrame, list[str]]:
    """Write the wide table, assembly report and column catalog. Return the table and the sources with duplicate keys."""
    catalog = build_column_catalog(cleaned) if catalog is None else catalog
    with preferring(out.spark, WIDE_TABLE_SETTINGS):
        aligned = materialize(assembly.align_sources(cleaned))
        write_tasks = {
            "table": lambda: (out / WIDE_TABLE).write_table(
                assembly.feature_table(aligned, cleaned)
            ),
            "report": lambda: (out / ASSEMBLY_REPORT).write_csv(
                assembly.build_key_report(aligned, cleaned)
            ),
            "catalog": lambda: (out / COLUMN_CATALOG).write_csv(catalog),
        }
        written = run_concurrently(out.spark, write_tasks)
    source_count = sum(len(table.sources) for table in cleaned)
    report = collect_bounded(written["report"], source_count, "sources")
    row_count = written["table"].count()
    if row_count != report[0].assembled_rows:
        raise IncompleteOutputError(
            f"The feature table has {row_count} rows, but its keys call for {report[0].assembled_rows}"
        )
    return written["table"], [row.source for row in report if not row.key_unique]


def warn_on_duplicate_keys(sources: Sequence[str]) -> None:
    """Emit a quality gate warning for sources with duplicate keys. Call this after all outputs are written."""
    if sources:
        warnings.warn(
            QualityGateWarning(
                f"The feature table repeats keys, because of {', '.join(sources)}"
            ),
            stacklevel=3,
        )


def store_long(out: Folder, cells: DataFrame) -> DataFrame:
    """Write monthly cells to the long table, partitioned by source."""
    with preferring(out.spark, FEW_PARTITIONS_SETTINGS):
        return (out / LONG_TABLE).write_table(cells, ["source"])


def assemble_feature_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine all cleaned sources into one wide table keyed by country and month, cleaning them first if needed.

    The stored table has every indicator column. The returned DataFrame has a non-null indicator count per source
    instead, so its schema does not depend on the data. Duplicate keys emit a :class:`QualityGateWarning` at the end.
    """
    out = prepare_output_folder(spark, output_dir)
    table, duplicate_key_sources = store_wide(out, ensure_cleaned(out, input_dir))
    warn_on_duplicate_keys(duplicate_key_sources)
    return assembly.count_non_null_indicators(
        table, [SOURCES[name] for name in LABEL_COLUMNS]
    )


def reassemble_feature_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the wide table in ``features/reassembled``, cleaning only the raw tables that have changed.

    Cleaned sources are stored with identical bucketing under ``bucketed``, so an unchanged source needs no raw read
    and no shuffle before the final sort. Returns the same result as :func:`assemble_feature_table`.
    """
    out = prepare_output_folder(spark, output_dir)
    update_buckets(out, input_dir)
    return _write_reassembled_table(out)


def reassemble_after_delivery(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a delivery containing a subset of the raw tables and rebuild the wide table.

    The other sources are read from the buckets that :func:`reassemble_feature_table` wrote to the output folder, so
    their raw tables are no longer required. Returns the same result as that job.
    """
    delivered_tables = [
        table for table in SOURCE_TABLES if find_table(spark, input_dir, table)
    ]
    if not delivered_tables:
        raise MissingInputError(f"{input_dir} holds none of the raw source tables")
    return replace_raw_tables(
        prepare_output_folder(spark, output_dir),
        read_tables(spark, input_dir, delivered_tables),
    )


def update_buckets(out: Folder, input_dir: str) -> None:
    """Clean the raw tables whose input fingerprints have changed and overwrite their stale bucketed sources."""
    fingerprints = get_input_fingerprints(out.spark, input_dir, SOURCE_TABLES)
    panel = BucketedPanel(out / BUCKETED_SOURCES)

    def refresh_table(table: str) -> None:
        metadata = {"input": fingerprints[table]}
        if stale_sources := [
            source.name
            for source in get_table_sources(table)
            if panel.facts(source) != metadata
        ]:
            cleaned = load_cleaned_table(out.spark, input_dir, table).materialized()
            map_concurrently(
                out.spark,
                lambda name: panel.replace(SOURCES[name], cleaned, metadata),
                stale_sources,
            )

    map_concurrently(out.spark, refresh_table, SOURCE_TABLES)


def replace_raw_tables(out: Folder, raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Clean the given raw tables, overwrite all of their bucketed sources, and reassemble the wide table.

    Fails before overwriting anything if a source is neither delivered nor already stored.
    """
    panel = BucketedPanel(out / BUCKETED_SOURCES)
    other_sources = (
        source for source in SOURCES.values() if source.table not in raw_tables
    )
    if missing_sources := [
        source.name for source in other_sources if panel.facts(source) is None
    ]:
        raise MissingInputError(
            f"Neither delivered nor stored in {out.path}: {', '.join(missing_sources)}"
        )

    def replace_table(table: str) -> None:
        cleaned = clean(
            table, filter_known_sources(table, to_silver(table, raw_tables[table]))
        ).materialized()
        for source in get_table_sources(table):
            panel.replace(source, cleaned, {"input": None})

    map_concurrently(out.spark, replace_table, list(raw_tables))
    return _write_reassembled_table(out)


def _write_reassembled_table(out: Folder) -> DataFrame:
    with preferring(out.spark, WIDE_TABLE_SETTINGS):
        joined = BucketedPanel(out / BUCKETED_SOURCES).assemble()
        table = (out / REASSEMBLED_TABLE).write_table(assembly.sort_by_key(joined))
    if duplicate_count := check_key(table).duplicate_key_rows:
        warnings.warn(
            QualityGateWarning(
                f"The feature table has {duplicate_count} rows that repeat a key"
            ),
            stacklevel=3,
        )
    return assembly.count_non_null_indicators(
        table, [SOURCES[name] for name in LABEL_COLUMNS]
    )


def export_feature_table_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble the wide table and export it as CSV with headers, sorted by key, for tools that cannot read Parquet.

    Writes data files, checksums and a manifest to ``export_csv``; reading the files in name order preserves the sort.
    Returns the manifest, computed from the CSV files, with each column's position and number of populated rows.
    """
    out = prepare_output_folder(spark, output_dir)
    table, duplicate_key_sources = store_wide(out, ensure_cleaned(out, input_dir))
    export = out / "export_csv"
    with export.publishing(), preferring(spark, WIDE_TABLE_SETTINGS):
        exported = (export / "feature_table").write_csv(
            assembly.sort_by_key(table), maxRecordsPerFile=ROWS_PER_FILE
        )
        write_tasks = {
            "manifest": lambda: (export / "manifest").write_csv(
                build_column_manifest(exported)
            ),
            "checksums": lambda: (export / "checksums").write_json(
                checksums(export, "feature_table")
            ),
        }
        manifest = run_concurrently(spark, write_tasks)["manifest"]
        if (written_count := manifest.first().row_count) != (
            expected_count := table.count()
        ):
            raise IncompleteOutputError(
                f"{export.path} holds {written_count} of {expected_count} rows"
            )
    warn_on_duplicate_keys(duplicate_key_sources)
    return manifest


def assemble_clean_folder(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Discover and assemble the cleaned tables in a folder, so adding a source requires no code changes.

    A table is a CSV or Parquet file, or a folder of them, with the four key columns. Its features get a prefix derived
    from the table name. Writes the wide table with its report and catalog, and returns completeness stats per column.
    Duplicate keys emit a :class:`QualityGateWarning` at the end.
    """
    tables = discover_tables(Folder(spark, str(input_dir)), KEY_TYPES)
    sources = map_concurrently(
        spark, lambda name: assembly.table_to_source(name, tables[name]), tables
    )
    lineage = (
        {"assembled_column": feature, "source_file": name, "original_column": column}
        for name, (_, original_columns) in sources.items()
        for feature, column in original_columns.items()
    )
    catalog = create_local_df(
        spark,
        lineage,
        "assembled_column STRING, source_file STRING, original_column STRING",
    )
    cleaned = [cleaned_table for cleaned_table, _ in sources.values()]
    table, duplicate_key_sources = store_wide(
        prepare_output_folder(spark, output_dir), cleaned, catalog.coalesce(1)
    )
    key_check = check_key(table)
    warn_on_duplicate_keys(duplicate_key_sources)
    column_stats = catalog.join(
        assembly.compute_column_totals(table), "assembled_column", "left"
    )
    return column_stats.fillna(0, ["filled_rows", "countries"]).selectExpr(
        "*",
        f"{key_check.rows}L AS assembled_rows",
        f"{key_check.duplicate_key_rows}L AS assembled_duplicate_key_rows",
    )


def assembly_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report what each source adds to the feature table and whether keys are unique, without building the table."""
    cleaned = load_cleaned_tables(spark, input_dir)
    report = assembly.build_key_report(
        assembly.align_sources([table.without_indicators for table in cleaned]), cleaned
    )
    return (prepare_output_folder(spark, output_dir) / ASSEMBLY_REPORT).write_csv(
        report
    )


def feature_column_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a catalog mapping each column of the feature table to its source and original name."""
    catalog = build_column_catalog(load_cleaned_tables(spark, input_dir))
    return (prepare_output_folder(spark, output_dir) / COLUMN_CATALOG).write_csv(
        catalog
    )


def feature_table_preview(
    spark: SparkSession, input_dir: str, keys: int = PREVIEW_KEYS
) -> DataFrame:
    """Preview the first keys of the feature table in its stored sort order."""
    cleaned = [
        table.without_indicators for table in load_cleaned_tables(spark, input_dir)
    ]
    return assembly.preview_keys(
        assembly.align_sources(cleaned), cleaned, keys, PREVIEW_FEATURES
    )


def feature_table_long(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all numeric features in long format (one value per row) for exploration and feature engineering."""
    cells = load_monthly_cells(spark, input_dir)
    return store_long(prepare_output_folder(spark, output_dir), cells)


def canonical_country_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the long feature table keyed only by ISO3 code, year and month, merging country name variants."""
    cleaned = (
        clean(table, normalize_country_keys(silver))
        for table, silver in silver_tables(spark, input_dir).items()
    )
    cells = with_canonical_names(
        union_all(map(cells_of, cleaned)), read_table(spark, input_dir, "post_lookup")
    )
    return monthly(
        cells.selectExpr(
            "iso3", "year", "month", "feature", "country", "source", "value"
        )
    )
