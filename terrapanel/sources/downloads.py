"""Ingest a folder of downloaded files as landing zone rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapanel.errors import NoInputFilesError
from terrapanel.frames import union_all
from terrapanel.session import get_shuffle_partitions
from terrapanel.sources.folders import Folder
from terrapanel.sources.listing import list_files
from terrapanel.sources.storage import read_files
from terrapanel.sources.workbook import sheets_as_csv


def read_downloads(spark: SparkSession, path: str, snapshot_date: date) -> DataFrame:
    """Return one ``landed_files`` row per file in the folder, or per sheet for workbooks.

    Content is null for corrupt workbooks, non-UTF-8 text, and files that are empty or too large for a single value.
    These are reported as unreadable downstream. Names starting with ``.`` or ``_`` usually belong to tool metadata, so
    they are only ingested if they have a CSV or workbook extension.
    """
    listing_df = list_files(Folder(spark, path), depth=1).filter(
        r"path RLIKE r'\A[^._]|\.(csv|xlsx)\z'"
    )
    if not (file_count := listing_df.count()):
        raise NoInputFilesError(f"{path} holds no files")

    def load_contents(files_df: DataFrame) -> DataFrame:
        repartitioned_df = files_df.select("uri", "path", "changed_at").repartition(
            min(file_count, get_shuffle_partitions(spark))
        )
        return repartitioned_df.mapInArrow(
            read_files, "uri STRING, path STRING, changed_at BIGINT, data BINARY"
        )

    has_valid_size = F.col("file_bytes").between(
        1, int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
    )
    parse_workbook_udf = F.udf(
        sheets_as_csv,
        "ARRAY<STRUCT<sheet_name: STRING, content: STRING>>",
        useArrow=False,
    )
    is_workbook = F.col("path").endswith(".xlsx")
    text_df = load_contents(
        listing_df.filter(has_valid_size & ~is_workbook)
    ).selectExpr("*", "try_validate_utf8(string(data)) AS content")
    sheets_df = load_contents(listing_df.filter(has_valid_size & is_workbook)).select(
        "*", F.inline_outer(parse_workbook_udf("data"))
    )
    return union_all(
        [text_df, sheets_df, listing_df.filter(~has_valid_size)]
    ).selectExpr(
        f"xxhash64('{snapshot_date}', path, sheet_name) AS file_id",
        f"DATE '{snapshot_date}' AS snapshot_date",
        "path AS file_name",
        "sheet_name",
        "timestampadd(MICROSECOND, changed_at, TIMESTAMP_NTZ '1970-01-01') AS retrieved_at_utc",
        "content",
    )
