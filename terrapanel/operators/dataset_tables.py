"""Build a separate Silver table for each dataset, with one column per field.

Every download is its own dataset, so one job per dataset would not scale. Column layouts are treated as data instead,
and a single query plan serializes all records to lines of CSV files with headers.
"""

from pyspark.sql import DataFrame

from terrapanel.frames import with_pushdown_barrier
from terrapanel.functions.csv_text import join_fields
from terrapanel.functions.quoting import to_columns
from terrapanel.functions.text import present
from terrapanel.operators import conversion
from terrapanel.operators.landed import explode_records
from terrapanel.operators.silver import COMMON_COLUMNS, PROVENANCE_COLUMNS

RECORDS_PER_PART = 500_000

_SILVER_NAME = f"concat(source_dataset, '{conversion.SILVER_SUFFIX}') AS silver_name"


def build_layouts(valid_parts: DataFrame) -> DataFrame:
    """Return each dataset's ``columns`` in order of first appearance, and its number of output ``parts``."""
    files = valid_parts.filter("status = 'normalized'").selectExpr(
        "file_id", _SILVER_NAME, "row_count"
    )
    columns = (
        conversion.build_column_layout(valid_parts)
        .join(files, "file_id")
        .groupBy("silver_name", "column_name")
        .agg(*to_columns("min(struct(file_id, position)) AS first_seen"))
        .groupBy("silver_name")
        .agg(
            *to_columns(
                "sort_array(collect_list(struct(first_seen, column_name))).column_name AS columns"
            )
        )
    )
    part_counts = files.groupBy("silver_name").agg(
        *to_columns(f"int(sum(row_count) DIV {RECORDS_PER_PART} + 1) AS parts")
    )
    return columns.join(part_counts, "silver_name")


def build_csv_lines(
    silver: DataFrame, materialized_layouts: DataFrame, num_partitions: int
) -> DataFrame:
    """Return ``(silver_name, line)`` rows, with each dataset's header before its records within every partition.

    An empty dataset produces only its header.
    """
    common_cases = " ".join(
        f"WHEN '{name}' THEN string({name})"
        for name in (*PROVENANCE_COLUMNS, *COMMON_COLUMNS)
    )
    values = f"transform(columns, name -> CASE name {common_cases} ELSE try_element_at(fields, name) END)"
    records = (
        silver.selectExpr("*", _SILVER_NAME)
        .join(materialized_layouts, "silver_name")
        .selectExpr(
            "silver_name",
            "pmod(hash(file_id, record_number DIV 1000), parts) AS part",
            "file_id",
            "record_number",
            f"{join_fields(values)} AS line",
        )
    )
    header = f"{join_fields('columns')} AS line"
    headers = materialized_layouts.selectExpr(
        "silver_name", "explode(sequence(0, parts - 1)) AS part", header
    )

    def with_partition_id(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "* EXCEPT (part)",
            f"int(pmod(bigint(hash(silver_name)) + part, {num_partitions})) AS task",
        )

    lines = with_partition_id(records).unionByName(
        with_partition_id(headers).distinct(), allowMissingColumns=True
    )
    sorted_lines = lines.repartitionById(num_partitions, "task").sortWithinPartitions(
        "silver_name", "file_id", "record_number"
    )
    return sorted_lines.select("silver_name", "line")


def build_column_profiles(blocks: DataFrame) -> DataFrame:
    """Profile each column of the opened files by ``silver_name``: row, non-blank and distinct counts, min and max."""
    records = explode_records(blocks, "silver_name", "header", outer=True)
    fields = records.selectExpr(
        "* EXCEPT (header)", "posexplode(header) AS (place, column_name)"
    )
    column_key = ("silver_name", "place + 1 AS position", "column_name")
    aggregates = to_columns(
        "sum(records) AS row_count",
        "sum(IF(value IS NULL, 0, records)) AS filled_rows",
        "count(value) AS distinct_values",
        "min(value) AS min_value",
        "max(value) AS max_value",
    )
    return (
        with_pushdown_barrier(fields, f"{present('get(fields, place)')} AS value")
        .groupBy(*to_columns(*column_key, "value"))
        .agg(*to_columns("count(record_number) AS records"))
        .groupBy("silver_name", "position", "column_name")
        .agg(*aggregates)
    )
