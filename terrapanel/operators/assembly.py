"""Assemble the cleaned tables into one wide table, equivalent to a null-safe full outer join.

Joining nine tables in sequence would shuffle the growing result eight times. A union followed by a groupBy on the key
gives the same rows in one shuffle. Only keys duplicated within a source need a join, to produce every row combination.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.catalog import ID_COLUMNS, KEY, Source
from terrapanel.errors import SchemaMismatchError
from terrapanel.frames import join_null_safe, get_numeric_columns, union_all
from terrapanel.functions.aggregates import total
from terrapanel.functions.names import require_unique_names
from terrapanel.functions.quoting import to_columns, literal, quoted
from terrapanel.operators.cleaning import Cleaned
from terrapanel.operators.keys import check_key
from terrapanel.operators.reshape import CARRIED_FLAG
from terrapanel.sources.sizing import repartition_by_size


def _sort_sources_by_prefix(cleaned: Sequence[Cleaned]) -> list[tuple[Source, Cleaned]]:
    return sorted(
        ((source, dataset) for dataset in cleaned for source in dataset.sources),
        key=lambda pair: pair[0].prefix,
    )


def _row_count_column(source: Source) -> str:
    return quoted(f"_rows_{source.name}")


def feature_columns(cleaned: Sequence[Cleaned]) -> list[str]:
    """Return the feature table's non-key columns. Raises if feature names collide."""
    renames = [
        (f"{source.name}.{column}", feature)
        for source, dataset in _sort_sources_by_prefix(cleaned)
        for column, feature in dataset.feature_columns(source).items()
    ]
    require_unique_names(renames)
    return [feature for _, feature in renames]


def table_to_source(name: str, table: DataFrame) -> tuple[Cleaned, dict[str, str]]:
    """Wrap a keyed table as a source with a prefix derived from ``name``, and map features to their original names."""
    key_check = check_key(table)
    if key_check.missing_key_columns:
        raise SchemaMismatchError(
            f"{name} lacks the key columns {', '.join(key_check.missing_key_columns)}"
        )
    source = Source(name, table=name, output_name=name)
    renames = [
        (column, source.feature_name(column))
        for column in table.columns
        if column not in KEY + ID_COLUMNS
    ]
    require_unique_names((f"{name}.{column}", feature) for column, feature in renames)
    renamed_df = table.selectExpr(
        *KEY, *(f"{quoted(column)} AS {quoted(feature)}" for column, feature in renames)
    )
    return Cleaned.of_table(source, renamed_df, not key_check.key_unique), {
        feature: column for column, feature in renames
    }


def align_sources(cleaned: Sequence[Cleaned]) -> DataFrame:
    """Return one row per distinct key across all sources, with every feature and a row count per source.

    Where a source's row count exceeds one, its features are placeholders that :func:`feature_table` replaces.
    """

    def build_source_exprs(dataset: Cleaned) -> Iterator[str]:
        for source in dataset.sources:
            matches_source = f"source = {literal(source.name)}"
            yield f"IF({matches_source}, 1, NULL) AS {_row_count_column(source)}"
            for column, feature in dataset.feature_columns(source).items():
                yield f"IF({matches_source}, {quoted(column)}, NULL) AS {quoted(feature)}"

    feature_exprs = [
        f"max({feature}) AS {feature}"
        for feature in map(quoted, feature_columns(cleaned))
    ]
    count_exprs = [
        f"count({_row_count_column(source)}) AS {_row_count_column(source)}"
        for source, _ in _sort_sources_by_prefix(cleaned)
    ]
    unioned_df = union_all(
        dataset.wide.selectExpr(*KEY, *build_source_exprs(dataset))
        for dataset in cleaned
    )
    # Each source has about one row per key, so partial aggregation would fill task memory without reducing the shuffle.
    return (
        repartition_by_size(unioned_df, *KEY)
        .groupBy(*KEY)
        .agg(*to_columns(*feature_exprs, *count_exprs))
    )


def feature_table(aligned_df: DataFrame, cleaned: Sequence[Cleaned]) -> DataFrame:
    """Build the wide table, sorted by key, with one row per combination of source rows for duplicate keys.

    Uses inner joins so that adaptive query execution can split skewed partitions on either side.
    """
    table = aligned_df
    for source, dataset in _sort_sources_by_prefix(cleaned):
        if dataset.keys_may_repeat:
            renames = dataset.feature_columns(source)
            source_rows = (
                dataset.table(source)
                .selectExpr(*KEY, *map(quoted, renames))
                .toDF(*KEY, *renames.values())
            )
            duplicate_keys = table.filter(f"{_row_count_column(source)} > 1").drop(
                *renames.values()
            )
            table = table.filter(f"{_row_count_column(source)} <= 1").unionByName(
                join_null_safe(duplicate_keys, source_rows, KEY)
            )
    return sort_by_key(table.selectExpr(*KEY, *map(quoted, feature_columns(cleaned))))


def sort_by_key(table: DataFrame) -> DataFrame:
    """Sort deterministically by key, with nulls last.

    Ties are broken by row hash and then by input partition ID, so a heavily skewed key can span output files.
    """
    with_tiebreakers = table.selectExpr(
        "*", "xxhash64(*) AS _content", "spark_partition_id() AS _origin"
    )
    return with_tiebreakers.orderBy(
        *map(F.asc_nulls_last, KEY), "_content", "_origin"
    ).drop("_content", "_origin")


def count_non_null_indicators(table: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Replace each given source's data-dependent indicator columns with a per-row count of non-null values."""
    columns = list(table.columns)
    for source in sources:
        flag_column = source.feature_name(CARRIED_FLAG)
        indicators = [
            name
            for name in table.columns
            if name.startswith(f"{source.prefix}_") and name != flag_column
        ]
        columns = [column for column in columns if column not in indicators]
        if flag_column in columns:
            count_expr = f"size(array_compact(array({', '.join(indicators)})))"
            columns.insert(
                columns.index(flag_column), f"{count_expr} AS {source.prefix}_filled"
            )
    return table.selectExpr(*columns)


def build_key_report(aligned_df: DataFrame, cleaned: Sequence[Cleaned]) -> DataFrame:
    """Report row counts, column counts and key uniqueness for each source and for the assembled table."""
    sources = _sort_sources_by_prefix(cleaned)
    source_stats_exprs = (f"""struct(
            {literal(source.name)} AS source,
            {total(_row_count_column(source))} AS input_rows,
            {dataset.feature_count(source)} AS feature_columns,
            {total(f"greatest({_row_count_column(source)} - 1, 0)")} AS duplicate_key_rows
        )""" for source, dataset in sources)
    rows_per_key_expr = " * ".join(
        f"greatest({_row_count_column(source)}, 1)" for source, _ in sources
    )
    totals = aligned_df.selectExpr(
        f"array({', '.join(source_stats_exprs)}) AS sources",
        f"{total(rows_per_key_expr)} AS assembled_rows",
        "count(*) AS keys",
    )
    return totals.selectExpr("inline(sources)", "assembled_rows", "keys").selectExpr(
        "* EXCEPT (assembled_rows, keys)",
        "duplicate_key_rows = 0 AS key_unique",
        "assembled_rows",
        f"{len(KEY) + sum(dataset.feature_count(source) for source, dataset in sources)} AS assembled_columns",
        "assembled_rows - keys AS assembled_duplicate_key_rows",
        "assembled_rows = keys AS assembled_key_unique",
        # Duplicate keys in any source propagate to the result, so checking the result also validates the sources.
        "assembled_rows = keys AS gate_passed",
    )


def preview_keys(
    aligned_df: DataFrame,
    cleaned: Sequence[Cleaned],
    limit: int,
    features: Sequence[str],
) -> DataFrame:
    """Return the first ``limit`` keys in feature table order, with row counts, source counts and selected features."""
    count_columns = [
        _row_count_column(source) for source, _ in _sort_sources_by_prefix(cleaned)
    ]
    summary = aligned_df.selectExpr(
        *KEY,
        f"{' * '.join(f'greatest({column}, 1)' for column in count_columns)} AS row_count",
        f"{' + '.join(f'int({column} > 0)' for column in count_columns)} AS source_count",
        *features,
    )
    position_expr = f"row_number() OVER (ORDER BY {', '.join(f'{column} NULLS LAST' for column in KEY)}) AS position"
    return (
        summary.orderBy(*map(F.asc_nulls_last, KEY))
        .limit(limit)
        .selectExpr(position_expr, "*")
    )


def compute_column_totals(table: DataFrame) -> DataFrame:
    """Compute the non-null row count, country count and sum of each feature in a wide table. True counts as 1."""
    features = [name for name in table.columns if name not in KEY]
    summable_columns = {
        *get_numeric_columns(table),
        *(name for name, data_type in table.dtypes if data_type == "boolean"),
    }
    feature_stats_exprs = (
        f"struct({literal(name)}, count({quoted(name)}), sum(double({quoted(name) if name in summable_columns else 'NULL'})))"
        for name in features
    )
    struct_fields = "assembled_column: STRING, filled: BIGINT, amount: DOUBLE"
    aggregates = to_columns(
        "sum(filled) AS filled_rows",
        "count(IF(filled > 0, iso3, NULL)) AS countries",
        "sum(amount) AS value_sum",
    )
    return (
        table.groupBy("iso3")
        .agg(
            *to_columns(
                f"CAST(array({', '.join(feature_stats_exprs)}) AS ARRAY<STRUCT<{struct_fields}>>) AS features"
            )
        )
        .selectExpr("iso3", "inline(features)")
        .groupBy("assembled_column")
        .agg(*aggregates)
    )
