"""Test operators on handwritten rows, using brute-force references where SQL cannot express the result."""

import random
from datetime import date
from functools import reduce
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrapanel.catalog import KEY, SOURCES
from terrapanel.errors import NameCollisionError
from terrapanel.frames import create_local_df
from terrapanel.operators import assembly, distributions
from terrapanel.operators.cleaning import Cleaned, clean
from terrapanel.operators.components import smallest_connected
from terrapanel.operators.correlation import (
    compute_pairwise_correlations,
    prune_redundant_features,
)
from terrapanel.operators.keys import check_key
from terrapanel.operators.ranking import with_running_totals
from terrapanel.operators.silver import (
    filter_accepted_rows,
    rejected,
    standardize,
    to_silver,
)
from terrapanel.plans.engineer import prune_correlated_features
from terrapanel.plans.explore import approx_feature_quantiles
from tests.support import assert_same_rows

KEY_SCHEMA = "iso3 STRING, country STRING, year INT, month INT"


def make_df(spark, schema: str, *rows: tuple):
    names = [column.split()[0].strip("`") for column in schema.split(",")]
    return create_local_df(
        spark, (dict(zip(names, row, strict=True)) for row in rows), schema
    )


def cells(spark, rows):
    """Build a DataFrame of feature cells from (iso3, year, month, feature, value) tuples."""
    records = (
        (iso3, None, year, month, feature, "source", float(value))
        for iso3, year, month, feature, value in rows
    )
    return make_df(
        spark, f"{KEY_SCHEMA}, feature STRING, source STRING, value DOUBLE", *records
    )


def test_standardize_uses_first_matching_column_even_if_null(spark):
    schema = "Note STRING, Location STRING, Name STRING, `ISO3.Code` STRING, GNAYear INT, to_date STRING, Events INT"
    silver_df = standardize(
        make_df(spark, schema, ("n/a", "Shire", None, " aaa", 2020, "2021-03-05", 4))
    )
    assert list(silver_df.first().asDict().items())[:8] == [
        ("country", None),
        ("iso3", " aaa"),
        ("year", 2020),
        ("month", 3),
        ("month_name", "March"),
        ("country_month", date(2020, 3, 1)),
        ("events", 4),
        ("note", None),
    ]


def test_standardize_omits_columns_it_cannot_derive(spark):
    assert standardize(make_df(spark, "Station STRING, Reading DOUBLE")).columns == [
        "station",
        "reading",
    ]


@pytest.mark.parametrize(
    "schema", ["`Year` INT, `year!` INT", "iso3 STRING, `Source-File` STRING"]
)
def test_standardize_raises_on_column_name_collision(spark, schema):
    with pytest.raises(NameCollisionError):
        to_silver("table", make_df(spark, schema))


def test_keep_literal_preserves_codes_matching_null_markers(spark):
    raw_df = make_df(spark, "country_code STRING", ("NA",), ("AAA",), (" ",), (None,))
    for keep_literal, expected_codes in (
        ((), ["AAA"]),
        (["country_code"], ["AAA", "NA"]),
    ):
        silver_df = standardize(raw_df, keep_literal)
        assert (
            sorted(row.iso3 for row in filter_accepted_rows(silver_df).collect())
            == expected_codes
        )
        assert rejected(silver_df).count() == 4 - len(expected_codes)


def test_forecasts_do_not_require_id_columns(spark):
    schema = "name STRING, isoab STRING, year INT, month INT, main_mean DOUBLE"
    raw_df = make_df(spark, schema, ("Avalon", "AAA", 2024, 13, 1.0))
    cleaned_df = clean(
        "conflict_forecasts", to_silver("conflict_forecasts", raw_df)
    ).table(SOURCES["conflict_forecasts"])
    assert cleaned_df.first().asDict() == dict(
        iso3="AAA", country="Avalon", year=2024, month=None, views_main_mean=1
    )


def test_risk_index_includes_all_numeric_columns(spark):
    schema = "wri_country STRING, iso3_code STRING, year INT, `EI.07` INT, 2050_goal DOUBLE, remark STRING"
    raw_df = make_df(spark, schema, ("Avalon", "AAA", 2024, 3, 0.5, "high"))
    cleaned_df = clean("risk_index", to_silver("risk_index", raw_df)).table(
        SOURCES["risk_index"]
    )
    assert cleaned_df.columns == [
        *KEY,
        "wri_ei_07",
        "wri_2050_goal",
        "annual_carried_monthly",
    ]
    assert sorted(row.month for row in cleaned_df.collect()) == list(range(1, 13))


def test_key_check_treats_nulls_as_equal_and_reports_missing_columns(spark):
    df = make_df(
        spark, KEY_SCHEMA, *[("AAA", None, None, 1)] * 3, ("AAA", None, 1, None)
    )
    assert (check_key(df).duplicate_key_rows, check_key(df).key_unique) == (2, False)
    result = check_key(df.drop("country", "month"))
    assert (result.rows, result.key_unique, result.missing_key_columns) == (
        4,
        None,
        ("country", "month"),
    )


def test_assembly_matches_chained_null_safe_outer_joins(spark):
    rng = random.Random(1)
    cleaned_sources, prefixed_dfs = [], []
    for name in ("civilian_targeting", "disaster_alerts", "risk_index"):
        rows = [
            (*(rng.choice([key_value, None]) for key_value in ("A", "a", 2020, 1)), i)
            for i in range(14)
        ]
        table = make_df(spark, f"{KEY_SCHEMA}, x INT", *rows)
        cleaned_sources.append(Cleaned.of_table(SOURCES[name], table))
        prefixed_dfs.append(
            table.select(
                F.struct(*KEY).alias("key"),
                F.col("x").alias(SOURCES[name].feature_name("x")),
            )
        )
    joined_df = reduce(
        lambda left, right: left.join(right, "key", "full"), prefixed_dfs
    )
    table = assembly.feature_table(
        assembly.align_sources(cleaned_sources), cleaned_sources
    ).toArrow()
    assert_same_rows(table, joined_df.select("key.*", *joined_df.columns[1:]))
    key_null_masks = [
        [row[column] is None for column in KEY] for row in table.to_pylist()
    ]
    assert key_null_masks == sorted(key_null_masks)


def test_assembly_raises_on_feature_name_collision(spark):
    df = make_df(spark, f"{KEY_SCHEMA}, count INT, gdacs_count INT")
    with pytest.raises(NameCollisionError, match="gdacs_count"):
        assembly.align_sources([Cleaned.of_table(SOURCES["disaster_alerts"], df)])


def test_correlations_merge_exactly_across_batches_and_tasks(spark, with_settings):
    with_settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    rng = np.random.default_rng(0)
    base = rng.normal(size=400)
    series = {
        "far": 1e7 + base,
        "noisy": base + rng.normal(size=400),
        "sparse": np.where(base > 0, base**2, np.nan),
    }
    # On rows where "sparse" is present, the spread of "stepped" is about a millionth of its overall spread.
    series["stepped"] = np.where(base > 0, 1e6 + base, -1e6)
    rows = [
        (f"C{i}", 2020, 1, name, x)
        for name in series
        for i, x in enumerate(series[name])
        if not np.isnan(x)
    ]
    actual = {
        (a, b): (count, r)
        for a, b, count, r in compute_pairwise_correlations(
            cells(spark, rows)
        ).collect()
    }
    for a, b in combinations(series, 2):
        mask = ~np.isnan(series[a] + series[b])
        assert actual[a, b] == pytest.approx(
            (mask.sum(), np.corrcoef(series[a][mask], series[b][mask])[0, 1]), abs=2e-9
        )


def test_feature_pruning_is_not_transitive(spark):
    angles = np.linspace(0, 2 * np.pi, 12, endpoint=False)
    waves = {name: np.cos(angles + 0.4 * step) for step, name in enumerate("abc")}
    rows = [
        ("AAA", 2020, month, name, wave[month - 1])
        for name, wave in waves.items()
        for month in range(1, 13)
    ]
    replacements_df = prune_redundant_features(cells(spark, rows)).select(
        "feature", "replaced_by"
    )
    assert dict(replacements_df.collect()) == {"a": None, "b": "a", "c": None}


def test_running_totals_are_exact_when_groups_are_split(spark):
    rng = random.Random(2)
    rows = [
        (group, rng.choice([0, 0, 0.5, rng.random()]), rng.randrange(3))
        for group in "a" * 500 + "b" * 3
    ]
    df = make_df(spark, "name STRING, value DOUBLE, weight INT", *rows)
    totals_df = with_running_totals(
        df, ["name"], {"w": "weight"}, largest=500, rows_per_task=40
    )
    assert sorted(map(tuple, totals_df.collect())) == sorted(
        (
            *row,
            sum(
                weight
                for name, value, weight in rows
                if name == row[0] and value <= row[1]
            ),
            sum(
                weight
                for name, value, weight in rows
                if name == row[0] and value == row[1]
            ),
        )
        for row in rows
    )


@pytest.mark.parametrize(
    "operator", [distributions.scale_among_peers, distributions.drift_by_year]
)
def test_splitting_groups_does_not_change_distributions(spark, operator):
    rng = random.Random(3)
    rows = [
        (f"C{country}", year, month, feature, rng.choice([0, rng.gauss(year, 1)]))
        for country in range(60)
        for year in (2020, 2021)
        for feature, month in (("annual", None), ("monthly", 1))
    ]
    assert_same_rows(
        operator(cells(spark, rows), rows_per_task=10), operator(cells(spark, rows))
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(300, 600)),
        (700, 700),
    ]
    roots = dict(smallest_connected(make_df(spark, "a INT, b INT", *edges)).collect())
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(301, 600), 999], 300
    )
