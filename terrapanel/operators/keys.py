"""Uniqueness checks and cardinality estimates for country-month keys."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from terrapanel.catalog import KEY
from terrapanel.frames import create_local_df, union_all
from terrapanel.functions.aggregates import nulls_last_sort_fields
from terrapanel.functions.quoting import to_columns, literal, quoted
from terrapanel.operators.silver import filter_known_sources, to_silver

# 2**14 registers give a sketch of 16 KiB at most, with a standard error of 0.8 percent.
_SKETCH_BITS = 14
_FINGERPRINT_COLUMNS = ("hash_high", "hash_low")


@dataclass(frozen=True)
class KeyCheck:
    """Result of a key uniqueness check. ``key_unique`` is None if any key column is missing."""

    rows: int
    duplicate_key_rows: int | None
    missing_key_columns: tuple[str, ...] = ()

    @property
    def key_unique(self) -> bool | None:
        return None if self.missing_key_columns else self.duplicate_key_rows == 0


def check_key(df: DataFrame) -> KeyCheck:
    """Count a table's rows and its duplicates (rows beyond the first per key). Key comparison is null-safe."""
    return check_keys({"table": df})["table"]


def check_keys(tables: Mapping[str, DataFrame]) -> dict[str, KeyCheck]:
    """Run :func:`check_key` for multiple tables in one job."""
    checks, key_dfs = {}, []
    for name, df in tables.items():
        if missing_columns := tuple(
            column for column in KEY if column not in df.columns
        ):
            checks[name] = KeyCheck(df.count(), None, missing_columns)
        else:
            checks[name] = KeyCheck(0, 0)
            key_dfs.append(df.selectExpr(f"{literal(name)} AS name", *KEY))
    if key_dfs:
        key_counts_df = union_all(key_dfs).groupBy("name", *KEY).count()
        totals = (
            key_counts_df.groupBy("name")
            .agg(*to_columns("sum(count)", "sum(count - 1)"))
            .collect()
        )
        checks |= {
            name: KeyCheck(row_count, duplicate_count)
            for name, row_count, duplicate_count in totals
        }
    return checks


def find_duplicate_raw_keys(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find the (source, iso3, year, month) keys with multiple raw rows, and count the exact duplicates among them.

    Exact duplicates are detected on the raw values before parsing, ignoring the retrieval timestamp.
    Rows are compared by a 128-bit fingerprint of these values to avoid shuffling long strings.
    """

    def fingerprint_rows(table: str, raw_df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so include null indicators in its input.
        hash_inputs = nulls_last_sort_fields(
            *(
                quoted(column)
                for column in raw_df.columns
                if column != "retrieved_at_utc"
            )
        )
        hash_exprs = (
            f"xxhash64('{hash_column}', {hash_inputs}) AS {hash_column}"
            for hash_column in _FINGERPRINT_COLUMNS
        )
        silver_df = filter_known_sources(
            table, to_silver(table, raw_df.selectExpr("*", *hash_exprs))
        )
        month_expr = "month" if "month" in silver_df.columns else "int(NULL) AS month"
        return silver_df.selectExpr(
            "source_dataset AS source",
            "iso3",
            "year",
            month_expr,
            *_FINGERPRINT_COLUMNS,
        )

    key_columns = ("source", "iso3", "year", "month")
    aggregates = to_columns(
        "sum(count) AS row_count",
        "sum(count) - 1 AS duplicate_key_rows",
        "count(*) AS distinct_rows",
        "sum(count) - count(*) AS copied_rows",
    )
    fingerprints_df = union_all(
        fingerprint_rows(table, raw_df) for table, raw_df in raw_tables.items()
    )
    return (
        fingerprints_df.groupBy(*key_columns, *_FINGERPRINT_COLUMNS)
        .count()
        .groupBy(*key_columns)
        .agg(*aggregates)
        .filter("row_count > 1")
    )


def estimate_key_counts(df: DataFrame) -> DataFrame:
    """Estimate distinct countries and keys per source with HyperLogLog, merging the sketches for an ``all`` row."""
    sketches_df = df.groupBy("source").agg(
        *to_columns(
            "count(*) AS row_count",
            f"hll_sketch_agg(xxhash64(iso3), {_SKETCH_BITS}) AS countries",
            f"hll_sketch_agg(xxhash64(iso3, coalesce(year, 0), coalesce(month, 0)), {_SKETCH_BITS}) AS keys",
        )
    )
    aggregates = to_columns(
        "sum(row_count) AS row_count",
        "hll_sketch_estimate(hll_union_agg(countries)) AS approx_countries",
        "hll_sketch_estimate(hll_union_agg(keys)) AS approx_keys",
    )
    exploded_df = sketches_df.selectExpr(
        "explode(array(source, 'all')) AS source", "* EXCEPT (source)"
    )
    zero_total_df = create_local_df(
        df.sparkSession,
        [{"source": "all", "row_count": 0}],
        "source STRING, row_count BIGINT",
    )
    return union_all([exploded_df, zero_total_df]).groupBy("source").agg(*aggregates)
