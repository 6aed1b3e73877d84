"""Test physical plan properties that have no visible effect on small tables but determine how jobs scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from terrapanel.catalog import SOURCE_TABLES, SOURCES
from terrapanel.cli import jobs
from terrapanel.frames import join_null_safe
from terrapanel.inputs import load_cleaned_table, feature_cells
from terrapanel.operators import assembly, cleaning, landed
from terrapanel.operators.cleaning import Cleaned
from terrapanel.plans import analyze, convert, explore, quality, revise
from terrapanel.sources.folders import Folder, materialize
from tests.support import get_executed_plan

# HotSpot interprets methods larger than this many bytes instead of JIT-compiling them.
JIT_BYTECODE_LIMIT = 8000

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange ", get_executed_plan(df)))


def make_keyed_df(spark, num_rows: int, iso3_expr: str) -> DataFrame:
    return spark.range(num_rows, numPartitions=4).selectExpr(
        f"string({iso3_expr}) AS iso3",
        "string(NULL) AS country",
        "2020 AS year",
        "1 AS month",
        "hash(id) AS x",
    )


@pytest.fixture
def plans_run(spark, monkeypatch, with_settings) -> list[str]:
    """Capture the physical plan of every DataFrame that the test writes, collects or counts."""
    with_settings({"spark.sql.maxMetadataStringLength": "2000"})
    plans = []

    def spy_on(cls: type, method_name: str, df_arg_index: int) -> None:
        def wrapper(*args, original=getattr(cls, method_name), **kwargs):
            plans.append(get_executed_plan(args[df_arg_index]))
            return original(*args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    for method_name in ("write_table", "write_csv"):
        spy_on(Folder, method_name, 1)
    for method_name in ("collect", "count"):
        spy_on(type(spark.range(0)), method_name, 0)
    return plans


def count_table_scans(plans: list[str]) -> Counter:
    return Counter(re.findall(r"Location: .*/(\w+)\.parquet", "\n".join(plans)))


def test_conversion_splits_file_content_twice(spark, small_dir, plans_run):
    convert.convert_landed_files(spark, small_dir)
    assert sum("regexp_extract_all(content" in plan for plan in plans_run) == 2


@pytest.mark.parametrize(
    "name",
    [
        "missingness_report",
        "top_missing_columns",
        "source_coverage_summary",
        "feature_column_catalog",
        "assembly_report",
        "feature_table_preview",
    ],
)
def test_reports_scan_each_table_once_without_pivoting(
    spark, small_dir, plans_run, monkeypatch, name
):
    monkeypatch.delattr(cleaning, "widen")
    jobs()[name](spark, small_dir).collect()
    assert count_table_scans(plans_run) == dict.fromkeys(SOURCE_TABLES, 1)


def test_feature_cells_scan_each_table_once_with_column_pruning(
    spark, small_dir, with_settings
):
    with_settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(feature_cells(spark, small_dir))
    assert sorted(re.findall(r"Location: .*/(\w+)\.parquet", plan)) == sorted(
        SOURCE_TABLES
    )
    assert not re.search(
        r"ReadSchema: .*(admin2|summary|comments|retrieved_at_utc)", plan
    )
    assert (
        "PushedFilters: [In(workbook" in plan
        and "Join" not in plan
        and "Python" not in plan
    )


@pytest.mark.parametrize(
    "table", ["conflict_events", "epidemic_daily", "disaster_alerts"]
)
def test_raw_rows_are_partially_aggregated_before_single_shuffle(
    spark, small_dir, table
):
    df = load_cleaned_table(spark, small_dir, table).rows
    assert count_shuffles(df) == 1 and re.search(
        r"Exchange .*\n.*HashAggregate.*partial_", get_executed_plan(df)
    )


def test_assembly_shuffles_once_regardless_of_source_count(spark):
    cleaned_sources = [
        Cleaned.of_table(source, make_keyed_df(spark, 10, "id"))
        for source in SOURCES.values()
    ]
    assert count_shuffles(assembly.align_sources(cleaned_sources)) == 1


def test_scan_filters_by_size_and_only_large_files_are_shuffled(
    spark, small_dir, with_settings
):
    with_settings({"spark.sql.maxMetadataStringLength": "2000"})
    df = convert.standardize_landed_rows(spark, small_dir)
    assert count_shuffles(df) == 1
    assert (
        len(
            re.findall(
                rf"DataFilters: .*octet_length.*{landed.LARGE_FILE_BYTES}",
                get_executed_plan(df),
            )
        )
        == 2
    )


def test_correlations_avoid_self_join(spark, small_dir):
    assert "Join" not in get_executed_plan(explore.top_correlations(spark, small_dir))


def test_hotspots_apply_window_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(analyze.conflict_hotspots(spark, small_dir)),
    )


def test_hot_key_uses_skew_join_when_joined_to_its_own_aggregate(spark, with_settings):
    with_settings(LOW_SKEW_THRESHOLD_CONF)
    skewed_df = make_keyed_df(spark, 20_000, "IF(id % 20 = 0, id, 0)")
    joined_df = join_null_safe(skewed_df, skewed_df.groupBy("iso3").count(), ["iso3"])
    assert len(joined_df.collect()) == 20_000 and "skew=true" in get_executed_plan(
        joined_df
    )


def test_hot_key_uses_skew_join_in_assembly(spark, with_settings):
    with_settings(LOW_SKEW_THRESHOLD_CONF)
    skewed_df = materialize(make_keyed_df(spark, 20_000, "IF(id % 20 = 0, id, 0)"))
    cleaned_sources = [Cleaned.of_table(SOURCES["risk_index"], skewed_df)]
    features_df = assembly.feature_table(
        materialize(assembly.align_sources(cleaned_sources)), cleaned_sources
    )
    assert len(features_df.collect()) == 20_000 and "skew=true" in get_executed_plan(
        features_df
    )


@pytest.mark.parametrize(
    "job",
    [
        feature_cells,
        convert.standardize_landed_rows,
        analyze.forecast_backtest,
        analyze.disaster_active_days,
        quality.confirm_missing_daily_as_zero,
        revise.conflict_totals_as_known,
    ],
)
def test_text_parsing_codegen_stays_below_jit_limit(
    spark, small_dir, with_settings, capsys, job
):
    with_settings({"spark.sql.adaptive.enabled": "false"})
    job(spark, small_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_BYTECODE_LIMIT
    )
