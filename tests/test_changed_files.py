"""Tests for tracking updated, deleted and restored files. All test data is synthetic."""

import random
from collections import Counter

import pytest

from terrapanel.cell_store import CellStore
from terrapanel.errors import MissingInputError
from terrapanel.frames import create_local_df
from terrapanel.operators import differences
from terrapanel.plans import sync
from terrapanel.sources import merged_table
from terrapanel.sources.folders import Folder
from tests.support import (
    RUN_DATES,
    write_download_runs,
    get_executed_plan,
    read_output_report,
)

ALERTS_HEADER = "id,iso3,from_date,severity_value\n"
UNCHANGED_ALERT_FILE = (
    "steady.csv",
    None,
    "disaster_alerts",
    f"{ALERTS_HEADER}1,AAA,2021-03-05,2\n",
)
SEVERE_ALERT_FILE = (
    "severe.csv",
    None,
    "disaster_alerts",
    f"{ALERTS_HEADER}2,AAA,2021-03-09,9\n",
)
DOWNGRADED_ALERT_FILE = (
    "severe.csv",
    None,
    "disaster_alerts",
    f"{ALERTS_HEADER}2,AAA,2021-03-09,1\n",
)
VALID_SHEET = (
    "unrest.xlsx",
    "HRP_1",
    "demonstration_events",
    "iso3,year,month,events\nAAA,2021,3,4\n",
)
MALFORMED_SHEET = ("unrest.xlsx", "HRP_2", "demonstration_events", '"open')
NUMERIC_GRADE_FILE = ("index.csv", None, "risk_index", "iso3,year,grade\nAAA,2021,3\n")
TEXT_GRADE_FILE = ("annex.csv", None, "risk_index", "iso3,year,grade\n,2021,high\n")
RUNS = [
    [UNCHANGED_ALERT_FILE, SEVERE_ALERT_FILE, VALID_SHEET, NUMERIC_GRADE_FILE],
    [
        UNCHANGED_ALERT_FILE,
        DOWNGRADED_ALERT_FILE,
        VALID_SHEET,
        MALFORMED_SHEET,
        NUMERIC_GRADE_FILE,
        TEXT_GRADE_FILE,
    ],
    [SEVERE_ALERT_FILE, VALID_SHEET, NUMERIC_GRADE_FILE],
]


def read_reported_changes(out_dir: str, run_index: int) -> dict[str, str]:
    report = read_output_report(
        out_dir, f"{sync.FILE_REPORT}/snapshot_date={RUN_DATES[run_index]}"
    )
    return {row["file_name"].partition(".")[0]: row["change"] for row in report}


def test_reroutes_unchanged_file_and_rejects_unknown_run(spark, tmp_path, out_dir):
    for source in ("demonstration_events", "civilian_targeting"):
        input_dir = write_download_runs(
            tmp_path, [(*VALID_SHEET[:2], source, VALID_SHEET[3])]
        )
        assert {
            cell.source
            for cell in sync.apply_download_run(spark, input_dir, out_dir).collect()
        } == {source}
    with pytest.raises(MissingInputError):
        sync.apply_download_run(spark, input_dir, out_dir, snapshot=RUN_DATES[5])


def test_store_matches_full_rebuild_after_deletes_and_compactions(
    spark, out_dir, monkeypatch
):
    """Deleting the huge amount by subtraction would lose the small amounts to floating-point rounding."""
    monkeypatch.setattr(merged_table, "COMPACTED_TOGETHER", 2)
    schema = """
        origin BIGINT, iso3 STRING, country STRING, year INT, month INT, feature STRING, source STRING, kind STRING,
        amount DOUBLE, weight BIGINT"""
    amounts = {0: 0.25, 1: 1e30, 2: -2.0, 3: 7.0}
    agg_funcs = {"sum": sum, "max": max}
    previous_origins = set()
    for load_id, origins in enumerate([{0, 1}, {0, 2}, set(), {3}], 1):
        new_states = [
            {"origin": origin, "amount": amounts[origin]}
            for origin in origins - previous_origins
        ]
        added_rows = (
            state | {"feature": kind, "kind": kind}
            for state in new_states
            for kind in agg_funcs
        )
        ledger_df = create_local_df(
            spark,
            ({"origin": origin} for origin in origins),
            "origin BIGINT, note STRING",
        )
        CellStore(Folder(spark, out_dir), "note STRING").update(
            load_id, create_local_df(spark, added_rows, schema), ledger_df, {}
        )
        cells_df, previous_origins = (
            CellStore(Folder(spark, out_dir), "note STRING").cells(),
            origins,
        )
        expected = {
            kind: agg_func(amounts[origin] for origin in origins)
            for kind, agg_func in agg_funcs.items()
            if origins
        }
        assert dict(cells_df.select("feature", "value").collect()) == expected


def test_record_diff_reports_only_data_changes(spark, tmp_path):
    versions = [
        "Code,Count,Old\nAAA,1,x\nBBB,NA,x\nAAA,1,y\nCCC,3,x\n",
        '"torn',
        'count,New,"code"\r\n,z,BBB\r\n4,z,CCC\r\n"1",z,AAA',
        "Unrelated\n1\n2\n3\n4\n",
    ]
    input_dir = write_download_runs(
        tmp_path, *([("a.csv", None, None, content)] for content in versions)
    )
    assert sorted(
        map(
            tuple,
            sync.diff_landed_records(spark, input_dir)
            .drop("file_name", "sheet_name")
            .collect(),
        )
    ) == [
        (2, 0, "added", 2, "CCC|4"),
        (2, 0, "removed", 3, "AAA|1"),
        (2, 0, "removed", 4, "CCC|3"),
        (3, 2, "added", 4, ""),
    ]


def test_unmatched_rows_are_last_occurrences_even_with_skew(spark, monkeypatch):
    monkeypatch.setattr(differences, "BITS_PER_LEVEL", 3)
    monkeypatch.setattr(differences, "STRETCH_ROWS", 7)
    rng, rows, expected = random.Random(0), [], set()
    for comparison in range(6):
        skewed_values = ["hot"] * 100 + [str(number) for number in range(200)]
        values_by_sign = {
            sign: rng.choices(skewed_values, k=rng.choice([0, 5, 900]))
            for sign in (1, -1)
        }
        for sign, values in values_by_sign.items():
            remaining_matches = Counter(values_by_sign[-sign])
            for position, value in enumerate(values, 1):
                rows.append(
                    {
                        "comparison": comparison,
                        "sign": sign,
                        "place": position,
                        "value": value,
                    }
                )
                remaining_matches[value] -= 1
                expected |= (
                    {(comparison, sign, position, value)}
                    if remaining_matches[value] < 0
                    else set()
                )
    unmatched_df = differences.find_unmatched_rows(
        create_local_df(
            spark, rows, "comparison INT, sign INT, place BIGINT, value STRING"
        )
    )
    assert sorted(map(tuple, unmatched_df.collect())) == sorted(expected)


def test_keeps_only_rows_from_differing_leaves(spark):
    old_df = spark.range(100_000).selectExpr(
        "0 AS comparison", "-1 AS sign", "id + 1 AS place", "string(id) AS value"
    )
    new_df = old_df.selectExpr(
        "comparison", "1", "100001 - place", "IF(place % 25000 = 0, 'corrected', value)"
    )
    filtered_df = differences.filter_to_differing_leaves(old_df.union(new_df))
    assert (
        8 <= filtered_df.count() < 200
        and "Exchange hashpartitioning" not in get_executed_plan(filtered_df)
    )
