"""Register Parquet folders as external tables in the Spark catalog. Dropping a table does not delete its files."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from terrapanel.functions.quoting import literal, quoted
from terrapanel.sources.folders import Folder

BUCKET_METADATA_FILE = "_buckets.json"


def register_external_table(table_name: str, folder: Folder) -> None:
    """Atomically point a catalog table at the folder. Running queries keep using the files they already listed."""
    _create_external_table(table_name, folder, folder.read_table().schema)
    folder.spark.sql(f"ALTER TABLE {table_name} SET LOCATION {literal(folder.uri())}")


def write_bucketed(folder: Folder, df: DataFrame, key: str, buckets: int) -> None:
    """Write the DataFrame bucketed by ``key``, one sorted file per bucket, overwriting any previous attempt."""
    with bucketed_table(folder, df.schema, key, buckets) as table_name:
        df.repartition(buckets, key).write.insertInto(table_name, overwrite=True)
    folder.write_note(
        BUCKET_METADATA_FILE,
        {"schema": df.schema.jsonValue(), "key": key, "buckets": buckets},
    )


def read_bucketed(root: Folder, *paths: str) -> DataFrame:
    """Read the :func:`write_bucketed` outputs at ``paths`` under ``root`` as one table, using the first one's schema.

    All paths must share the same bucket key and bucket count. Joins and aggregations on that key avoid a shuffle.
    """
    metadata = (root / paths[0]).read_note(BUCKET_METADATA_FILE)
    glob_folder = Folder(root.spark, f"{root.pattern}/{{{','.join(paths)}}}")
    with bucketed_table(
        glob_folder,
        StructType.fromJson(metadata.pop("schema")),
        **metadata,
        is_pattern=True,
    ) as table_name:
        return root.spark.table(table_name)


@contextmanager
def bucketed_table(
    folder: Folder, schema: StructType, key: str, buckets: int, is_pattern: bool = False
) -> Iterator[str]:
    """Register a bucketed table, yield its name and drop it on exit.

    Spark only gets bucketing metadata from the catalog, but a resolved plan retains it after the table is dropped.
    """
    table_name = f"bucketed_{uuid.uuid4().hex}"
    quoted_key = quoted(key)
    _create_external_table(
        table_name,
        folder,
        schema,
        f"CLUSTERED BY ({quoted_key}) SORTED BY ({quoted_key}) INTO {buckets} BUCKETS",
        is_pattern,
    )
    try:
        yield table_name
    finally:
        folder.spark.sql(f"DROP TABLE {table_name}")


def _create_external_table(
    table_name: str,
    folder: Folder,
    schema: StructType,
    bucket_clause: str = "",
    is_pattern: bool = False,
) -> None:
    """Create the table if it does not exist. Glob characters in the path are literal unless ``is_pattern`` is set."""
    columns_ddl = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    folder.spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet OPTIONS (__globPaths__ = {is_pattern})
        {bucket_clause} LOCATION {literal(folder.uri())}""")
