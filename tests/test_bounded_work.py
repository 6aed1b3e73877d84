"""Tests that task sizes and shuffles stay bounded as tables grow. All test data is synthetic."""

import re

import pytest

from terrapanel import cell_store
from terrapanel.catalog import FATALITIES_FEATURE
from terrapanel.frames import create_local_df
from terrapanel.models import forecasting, violence
from terrapanel.operators import correlation, revisions
from terrapanel.plans import convert
from terrapanel.sources import csv_folder, sizing
from terrapanel.sources.folders import Folder, materialize
from tests.support import write_download_runs, get_executed_plan, write_files


@pytest.fixture(scope="module")
def cells(spark):
    """Return three years of monthly fatalities and annual scores for two countries with null names."""
    key_exprs = (
        "string(id % 2) AS iso3",
        "string(NULL) AS country",
        "int(2020 + id DIV 2 % 3) AS year",
    )
    fatalities_df = spark.range(72).selectExpr(
        *key_exprs,
        "int(id DIV 6 + 1) AS month",
        f"'{FATALITIES_FEATURE}' AS feature",
        "id",
    )
    scores_df = spark.range(6).selectExpr(
        *key_exprs, "int(NULL) AS month", "'score' AS feature", "id"
    )
    return materialize(
        fatalities_df.union(scores_df).selectExpr(
            "* EXCEPT (id)", "'any' AS source", "double(id) AS value"
        )
    )


def shuffles(rows) -> int:
    return len(re.findall(r"\bExchange ", get_executed_plan(rows)))


def spy_on_materialize(monkeypatch, module) -> list:
    """Return a list that records each DataFrame the module materializes."""
    materialized_dfs = []
    monkeypatch.setattr(
        module,
        "materialize",
        lambda rows: materialized_dfs.append(rows) or materialize(rows),
    )
    return materialized_dfs


def test_partition_count_scales_with_input_size(spark, out_dir, monkeypatch):
    dfs = [
        (Folder(spark, out_dir) / name).write_table(spark.range(1_000, numPartitions=1))
        for name in "ab"
    ]
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sizing,
        "STORED_BYTES_PER_TASK",
        sizing.estimate_scan_bytes(dfs[0]) // (2 * cores) + 1,
    )
    partition_counts = [
        sizing.repartition_by_size(df, "id").rdd.getNumPartitions()
        for df in (dfs[0], dfs[0].union(dfs[1]))
    ]
    assert partition_counts == [2 * cores, 4 * cores]


def test_forecast_examples_use_single_shuffle(cells, monkeypatch):
    materialized_dfs = spy_on_materialize(monkeypatch, forecasting)
    examples_df, _ = forecasting.build_examples(cells, [1, 3])
    assert examples_df.count() == 2 * (35 + 33) and list(
        map(shuffles, materialized_dfs)
    ) == [1]


def test_violence_examples_use_single_shuffle(cells):
    examples_df = violence.examples(cells)
    assert shuffles(examples_df) == 1
    features_by_month = {
        (row.year, row.month): set(row.latest) for row in examples_df.collect()
    }
    assert (features_by_month[2021, 1], features_by_month[2021, 2]) == (
        {FATALITIES_FEATURE},
        {FATALITIES_FEATURE, "score"},
    )


def test_writes_one_file_per_dataset_without_sidecar_files(spark, tmp_path):
    files = [(f"{name}.csv", None, None, f"{name}\né\n") for name in "ab"]
    convert.write_silver_tables(
        spark, write_download_runs(tmp_path, files), str(tmp_path / "out")
    )
    output_paths = sorted((tmp_path / "out/silver_tables").glob("silver_name=*/*"))
    assert [path.suffix for path in output_paths] == [".csv", ".csv"]
    assert (
        output_paths[0].read_bytes().decode()
        == "source_dataset,source_file,a\na,a.csv,é\n"
    )


def test_schema_inference_uses_distinct_values_per_block(spark, tmp_path, monkeypatch):
    df_class, plans = type(spark.range(0)), []
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda rows, original=df_class.collect: plans.append(get_executed_plan(rows))
        or original(rows),
    )
    folder = Folder(
        spark,
        write_files(
            tmp_path, {"t.csv": "a,b,c,d,e\n" + "1,1,true,1\n" * 50 + "2,.5,False,x\n"}
        ),
    )
    types = [dtype for _, dtype in csv_folder.infer_csv_table(folder, {}).dtypes]
    assert types == ["bigint", "double", "boolean", "string", "double"]
    assert any("explode(array_distinct(" in plan for plan in plans)


def test_update_materializes_affected_cells_only_once(spark, out_dir, monkeypatch):
    store = cell_store.CellStore(Folder(spark, out_dir), "name STRING")
    cell_exprs = (
        "'A' AS iso3",
        "'a' AS country",
        "2020 AS year",
        "int(id) AS month",
        "'f' AS feature",
        "'s' AS source",
    )
    state_exprs = ("'sum' AS kind", "1D AS amount", "bigint(NULL) AS weight")
    for load_id in (1, 2):
        materialized_dfs = spy_on_materialize(monkeypatch, cell_store)
        ledger_df = create_local_df(
            spark,
            ({"origin": origin + 1} for origin in range(load_id)),
            "origin BIGINT, name STRING",
        )
        store.update(
            load_id,
            spark.range(1, 13).selectExpr(
                f"{load_id}L AS origin", *cell_exprs, *state_exprs
            ),
            ledger_df,
            {},
        )
    assert [row.value for row in store.cells().collect()] == [2] * 12
    assert sum(df.count() for df in materialized_dfs) == 12


def test_annual_cells_join_outcomes_before_expanding_to_months(cells):
    correlations_df = correlation.compute_lead_correlations(
        cells, FATALITIES_FEATURE, [1, 12]
    )
    (join,) = re.findall(r"Join .*", get_executed_plan(correlations_df))
    assert "year" in join and "month" not in join
    assert {(row.lag_months, row.pair_count) for row in correlations_df.collect()} == {
        (1, 70),
        (12, 48),
    }


def test_deduplication_and_storage_order_share_single_sort(spark):
    key_exprs = (
        "'w' AS workbook",
        "string(id % 2) AS iso3",
        "string(NULL) AS admin2_pcode",
        "2020 AS year",
    )
    value_exprs = (
        "id AS events",
        "id AS fatalities",
        "id AS retrieved_at_utc",
        "id AS first_retrieved_at_utc",
    )
    input_df = materialize(
        spark.range(12).selectExpr(*key_exprs, "int(id % 3 + 1) AS month", *value_exprs)
    )
    latest_df = revisions.latest_statements(input_df).sortWithinPartitions(
        *revisions.STORAGE_ORDER
    )
    assert get_executed_plan(latest_df).count("Sort ") == 1
    assert sorted(
        (row.first_retrieved_at_utc, row.events) for row in latest_df.collect()
    ) == [
        (first_retrieved_at, first_retrieved_at + 6) for first_retrieved_at in range(6)
    ]
