"""Declared schemas of the input tables, and helpers to locate and read them in an input folder."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terrapanel.catalog import SOURCE_TABLES, Source
from terrapanel.errors import MissingInputError, NoInputFilesError
from terrapanel.frames import create_local_df
from terrapanel.operators.extraction import may_be_score
from terrapanel.session import map_concurrently
from terrapanel.sources.csv_files import CsvFiles, list_csv_files
from terrapanel.sources.csv_folder import infer_csv_table, read_csv_files
from terrapanel.sources.folders import Folder, materialize

MIN_BYTES_PER_TASK = 400_000

SCHEMAS = {
    "conflict_events": """
        iso3 STRING, country STRING, admin1 STRING, admin2 STRING, admin1_pcode STRING, admin2_pcode STRING,
        month STRING, year INT, events BIGINT, fatalities BIGINT, workbook STRING, sheet_name STRING,
        retrieved_at_utc TIMESTAMP_NTZ""",
    "epidemic_daily": """
        date_reported STRING, country_code STRING, country STRING, region STRING, new_cases STRING,
        cumulative_cases STRING, new_deaths STRING, cumulative_deaths STRING, retrieved_at_utc TIMESTAMP_NTZ""",
    "disaster_alerts": """
        id BIGINT, iso3 STRING, country STRING, post STRING, event_type STRING, severity_value DOUBLE,
        severity_unit STRING, from_date STRING, to_date STRING, summary STRING, retrieved_at_utc TIMESTAMP_NTZ""",
    "conflict_forecasts": """
        country_id BIGINT, month_id BIGINT, name STRING, isoab STRING, year INT, month INT,
        main_mean DOUBLE, main_dich DOUBLE, main_mean_ln DOUBLE""",
    "risk_indicators": """
        iso3 STRING, countryname STRING, gnayear INT, indicatorid STRING, fullname STRING, indicatorscore DOUBLE""",
    "health_statistics": """
        indicatorname STRING, indicatorcode STRING, location STRING, locationcode STRING, year STRING,
        disaggregation STRING, numericvalue STRING, displayvalue STRING, comments STRING""",
    "risk_index": """
        wri_country STRING, iso3_code STRING, year INT, w DOUBLE, e DOUBLE, v DOUBLE, s DOUBLE, c DOUBLE, a DOUBLE,
        e_01 DOUBLE, e_02 DOUBLE, s_01 DOUBLE, s_02 DOUBLE, c_01 DOUBLE, a_01 DOUBLE, risk_class STRING""",
    "landed_files": """
        file_id BIGINT, snapshot_date DATE, file_name STRING, sheet_name STRING, retrieved_at_utc TIMESTAMP_NTZ,
        content STRING""",
    "source_registry": """
        source_id STRING, dataset_slug STRING, direct_url STRING, expected_filename STRING, file_type STRING,
        source_family STRING, catalog_response STRING""",
    "source_routes": "file_name STRING, source_name STRING",
    "post_lookup": "post STRING, mission STRING, country STRING, iso3 STRING, region STRING",
    "cleaning_rules": "source_name STRING, source_role STRING, observed_grain STRING, output_name STRING",
    "index_codebook": "sheet_name STRING, code STRING, label STRING, unit STRING",
}

# Columns a source's CSV files must have to build its features. Other tables require all their columns.
REQUIRED_COLUMNS = {
    "conflict_events": "iso3 country month year workbook sheet_name",
    "epidemic_daily": "date_reported country_code country new_cases cumulative_cases new_deaths cumulative_deaths",
    "disaster_alerts": "id iso3 country severity_value from_date",
    "conflict_forecasts": "name isoab year month",
    "risk_indicators": "iso3 countryname gnayear indicatorid indicatorscore",
    "health_statistics": "indicatorcode location locationcode year numericvalue",
    "risk_index": "wri_country iso3_code year",
}


def get_declared_schema(table: str) -> StructType:
    """Return the schema used to read a table from CSV or as a stream."""
    return StructType.fromDDL(SCHEMAS[table])


def get_declared_types(table: str) -> dict[str, str]:
    """Map each declared column to its type name."""
    return {
        field.name: field.dataType.simpleString()
        for field in get_declared_schema(table)
    }


def find_table(spark: SparkSession, input_dir: str, table: str) -> Folder | None:
    """Find the file or folder ``<table>.parquet`` in the input folder, falling back to ``<table>.csv``."""
    candidates = (
        Folder(spark, str(input_dir)) / f"{table}.{extension}"
        for extension in ("parquet", "csv")
    )
    return next(filter(Folder.exists, candidates), None)


def require_table(spark: SparkSession, input_dir: str, table: str) -> Folder:
    """Like :func:`find_table`, but raise ``MissingInputError`` if the table does not exist."""
    location = find_table(spark, input_dir, table)
    if location is None:
        raise MissingInputError(
            f"{input_dir} holds neither {table}.parquet nor {table}.csv"
        )
    return location


def estimate_task_count(location: Folder) -> int:
    """Estimate the task count for a table: the default parallelism, or fewer for a very small table."""
    return max(
        1,
        min(
            location.spark.sparkContext.defaultParallelism,
            location.byte_count() // MIN_BYTES_PER_TASK,
        ),
    )


def read_table(
    spark: SparkSession, input_dir: str, table: str, spread: bool = False
) -> DataFrame:
    """Read an input table. Columns are resolved by name, so a publisher may add columns or omit optional ones.

    These tables compress so well in Parquet that a million rows can be a single split. For expensive per-row work, set
    ``spread`` to repartition such a table across cores in blocks of rows. A table with enough splits is not shuffled.
    """
    location = require_table(spark, input_dir, table)
    if location.path.endswith(".csv"):
        return read_csv_table(CsvFiles(list_csv_files(location)), table)
    df = spark.read.parquet(location.pattern)
    if (
        spread
        and (task_count := estimate_task_count(location)) > 2
        and task_count > 2 * df.rdd.getNumPartitions()
    ):
        return df.repartition(task_count, F.expr("_metadata.row_index DIV 256"))
    return df


def read_csv_table(
    files: CsvFiles,
    table: str,
    without: Sequence[str] = (),
    of_file: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files with a table's declared schema, excluding the columns in ``without``. See ``read_csv_files``."""
    schema = StructType(
        [field for field in get_declared_schema(table) if field.name not in without]
    )
    all_required_columns = (
        REQUIRED_COLUMNS[table].split() if table in REQUIRED_COLUMNS else schema.names
    )
    required_columns = [name for name in all_required_columns if name not in without]
    return read_csv_files(
        files, schema, required_columns, partial(may_be_score, table), of_file
    )


def read_source_csv(folder: Folder, source: Source) -> DataFrame:
    """Read the file or folder ``<source>.csv`` as the source's table. Return an empty DataFrame if it is missing."""
    location = folder / f"{source.name}.csv"
    if not location.exists():
        return create_local_df(folder.spark, [], SCHEMAS[source.table])
    # When sources share a table, the ``workbook`` column is derived from the file name.
    lineage_columns = (
        {}
        if source.name == source.table
        else {"workbook": source.name, "sheet_name": None}
    )
    df = read_csv_table(
        CsvFiles(list_csv_files(location)), source.table, without=list(lineage_columns)
    )
    return df.select(
        "*",
        *(
            F.lit(value).cast("string").alias(name)
            for name, value in lineage_columns.items()
        ),
    )


def read_tables(
    spark: SparkSession, input_dir: str, tables: Sequence[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """List and open several input tables concurrently, and return them keyed by name."""
    return map_concurrently(spark, partial(read_table, spark, input_dir), tables)


def discover_tables(
    folder: Folder, declared_types: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Return all tables in a folder, keyed by name and ready for repeated reads.

    ``*.parquet`` is read as Parquet. ``*.csv`` and any other folder are read as CSV, with types inferred unless given
    in ``declared_types``. Names starting with ``.`` or ``_`` are skipped as writer metadata, except for ``*.csv``.
    """
    if not folder.exists():
        raise MissingInputError(f"There is no folder {folder.path}")

    def is_table(name: str) -> bool:
        is_visible = not name.startswith((".", "_"))
        return name.endswith(".csv") or (
            is_visible and (name.endswith(".parquet") or (folder / name).is_directory())
        )

    table_names = list(filter(is_table, folder.names()))
    if not table_names:
        raise NoInputFilesError(f"{folder.path} holds no tables")

    def load_table(name: str) -> DataFrame:
        if name.endswith(".parquet"):
            return (folder / name).read_table()
        return materialize(infer_csv_table(folder / name, declared_types))

    return map_concurrently(folder.spark, load_table, table_names)
