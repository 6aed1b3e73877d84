"""Tests that downstream stages reuse stored upstream outputs instead of recomputing them. All data is synthetic."""

from pathlib import Path

import pytest

from terrapanel.catalog import SOURCES
from terrapanel.frames import union_all
from terrapanel.operators import cells
from terrapanel.operators.cleaning import Cleaned
from terrapanel.operators.reshape import expand_annual_to_monthly
from terrapanel.plans import assemble, engineer, lifecycle
from terrapanel.sources import storage
from terrapanel.sources.folders import Folder, prepare_output_folder
from tests.support import list_data_files


def write_engineered_stage(spark, out_dir: str, num_months: int) -> Folder:
    folder = prepare_output_folder(spark, out_dir)
    key_exprs = ("'AAA' AS iso3", "'a' AS country", "2020 AS year")
    cell_exprs = (
        "int(id + 1) AS month",
        "'f' || id % 2 AS feature",
        "'s' || id % 2 AS source",
        "double(id) AS value",
    )
    engineer.write_engineered_features(
        folder, spark.range(num_months).selectExpr(*key_exprs, *cell_exprs)
    )
    return folder


def read_file_contents(folder: Path) -> dict[Path, bytes]:
    return {
        path.relative_to(folder): path.read_bytes() for path in list_data_files(folder)
    }


def test_export_stage_copies_engineered_files_and_replaces_previous_export(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(engineer, "EXPORT_ROWS_PER_FILE", 4)
    for num_months, expected in (
        (12, {("s0", 6, 2), ("s1", 6, 2)}),
        (1, {("s0", 1, 1)}),
    ):
        (manifest_df,) = (
            lifecycle.STAGES[-1]
            .run(write_engineered_stage(spark, out_dir, num_months), "")
            .outputs.values()
        )
        assert {
            (row.source, row.row_count, row.file_count) for row in manifest_df.collect()
        } == expected
        assert read_file_contents(
            Path(out_dir, "export/features")
        ) == read_file_contents(Path(out_dir, engineer.ENGINEERED_TABLE))


def test_export_falls_back_to_spark_write_on_hadoop_only_filesystem(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(
        engineer, "is_reachable", lambda _: storage.is_reachable("viewfs://store/out")
    )
    monkeypatch.delattr(engineer, "copy_table")
    manifest_df = engineer.export_engineered(write_engineered_stage(spark, out_dir, 3))
    assert {(row.source, row.row_count) for row in manifest_df.collect()} == {
        ("s0", 2),
        ("s1", 1),
    }


@pytest.mark.parametrize(("sources", "count"), [(1, 2), (2, 4)])
def test_annual_values_from_long_table_are_deduplicated(spark, out_dir, sources, count):
    annual_df = spark.range(2).selectExpr(
        "'AAA' AS iso3", "string(NULL) AS country", "int(2020 + id) AS year", "id AS x"
    )
    cleaned = [
        Cleaned.of_table(
            SOURCES["conflict_forecasts"],
            annual_df.selectExpr("*", "int(x + 1) AS month"),
        ),
        Cleaned.of_table(SOURCES["risk_index"], expand_annual_to_monthly(annual_df)),
    ][:sources]
    long_df = assemble.store_long(
        Folder(spark, out_dir), union_all(map(cells.monthly_cells_of, cleaned))
    )
    actual = cells.drop_carried_months(long_df, cleaned).collect()
    assert len(actual) == count and set(actual) == set(
        union_all(map(cells.cells_of, cleaned)).collect()
    )
