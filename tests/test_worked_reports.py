"""Tests for cleaned tables and their reports, using small synthetic inputs and hand-calculated expected results."""

import hashlib
from datetime import date
from functools import partial
from math import nan

from terrapanel.plans import acquire, analyze, engineer, explore, quality, standardize
from tests.support import EMPTY_SOURCE_TABLES, BASE_VIOLENCE_ROW, read_output_table

ALERT = {"id": 1, "iso3": "AAA", "from_date": "2020-01-15"}
BASE_FORECAST_ROW = {"isoab": "AAA", "year": 2020, "month": 1}
BASE_HEALTH_ROW = {
    "locationcode": "AAA",
    "location": "Avalon",
    "year": "2020",
    "indicatorcode": "HS.Life",
    "numericvalue": "1",
}
FIRST_RUN = date(2024, 1, 1)
SECOND_RUN = date(2024, 2, 1)
MONTHS = range(1, 13)


def with_empty_sources(**tables: list[dict]) -> dict:
    return EMPTY_SOURCE_TABLES | tables


def make_landed_rows(*files: tuple[date, str, str | None]) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "snapshot_date": snapshot_date,
            "file_name": name,
            "content": content,
        }
        for file_id, (snapshot_date, name, content) in enumerate(files)
    ]


def test_alert_types_are_trimmed_and_unknown_types_count_as_other(run):
    rows = [
        ALERT | {"event_type": event_type}
        for event_type in ("EQ", " eq\xa0", "TS", None)
    ] + [ALERT | {"id": None}]
    columns = "gdacs_eq_count gdacs_fl_count gdacs_other_count"
    assert run(analyze.disaster_counts_by_type, columns, disaster_alerts=rows) == {
        (2, 0, 2)
    }


def test_excluded_health_rows_are_counted_under_first_matching_reason(run):
    invalid_fields = [
        {"locationcode": " ", "location": None},
        {"location": None, "numericvalue": None},
        {"numericvalue": "NA"},
    ]
    rows = [
        BASE_HEALTH_ROW | override
        for override in (*invalid_fields, {"numericvalue": "<5"}, {})
    ]
    columns = "rejected_rows no_key_rows missing_value_rows not_numeric_rows used_rows unused_rate countries_with_value"
    assert run(quality.health_missing_values, columns, health_statistics=rows) == {
        (1, 1, 1, 1, 1, 0.8, 1)
    }


def test_indicator_with_multiple_population_groups_is_disaggregated_for_all_countries(
    run,
):
    beds_row = BASE_HEALTH_ROW | {"indicatorcode": "beds", "disaggregation": "Urban"}
    null_value_row = beds_row | {"disaggregation": "Rural", "numericvalue": None}
    rows = [
        BASE_HEALTH_ROW,
        BASE_HEALTH_ROW | {"locationcode": "BBB", "disaggregation": "Urban"},
        beds_row,
        null_value_row,
    ]
    assert run(
        analyze.health_by_disaggregation, "iso3 feature", health_statistics=rows
    ) == {
        ("AAA", "whs_hs_life__missing"),
        ("BBB", "whs_hs_life__urban"),
        ("AAA", "whs_beds"),
    }


def test_selected_indicators_always_have_columns_and_unselected_add_no_rows(run):
    rows = [
        BASE_HEALTH_ROW,
        BASE_HEALTH_ROW | {"locationcode": "BBB", "indicatorcode": "other"},
    ]
    wide_rows = run(
        analyze.selected_health_indicators_wide,
        "iso3 month whs_hs_life whs_hs_beds",
        health_statistics=rows,
    )
    assert wide_rows == {("AAA", month, 1, None) for month in MONTHS}


def test_missing_labels_normalize_to_one_label(run):
    rows = [
        {"indicatorid": label}
        for label in ("a.b", "A B", "a.b", "alone", "NA", None, "?")
    ]
    tables = {"risk_indicators": rows, "health_statistics": []}
    collisions = run(
        quality.indicator_label_collisions,
        "clean_label label_count raw_labels row_count",
        **tables,
    )
    assert collisions == {("a_b", 2, "A B|a.b", 3), ("missing", 2, "?", 3)}


def test_only_known_codes_are_suggested_for_malformed_codes(run):
    alerts = [
        ALERT | {"iso3": code} for code in ("AAA", " aaa", " aaa", "AAA\n", "A1", "ZZZ")
    ]
    tables = with_empty_sources(disaster_alerts=alerts, post_lookup=[{"iso3": "AAA"}])
    assert run(
        quality.country_code_findings, "iso3 finding row_count suggested_iso3", **tables
    ) == {
        (" aaa", "format", 2, "AAA"),
        ("AAA\n", "format", 1, "AAA"),
        ("A1", "format", 1, None),
        ("ZZZ", "unknown", 1, None),
    }


def test_code_recovery_breaks_ties_by_smallest_code(run):
    alerts = [
        {"iso3": code, "country": "Avalon"} for code in ("BBB", "BBB", "aaa ", "AAA")
    ]
    tables = with_empty_sources(
        disaster_alerts=alerts,
        risk_index=[{"wri_country": name} for name in (" AVALON", "Erewhon", " ")],
    )
    assert run(
        quality.recover_rejected_codes,
        "name_key candidates suggested_iso3 vote_share",
        **tables,
    ) == {
        ("avalon", 2, "AAA", 0.5),
        ("erewhon", 0, None, None),
        (None, 0, None, None),
    }


def test_entity_resolution_links_codes_by_name_without_treating_names_as_codes(run):
    edges = [
        ("bbb", "Avalon"),
        ("AAA", " AVALON"),
        ("BBB", "Isle"),
        ("CCC", "AAA"),
        ("DDD", " "),
    ]
    tables = with_empty_sources(
        disaster_alerts=[{"iso3": code, "country": name} for code, name in edges]
    )
    assert run(
        quality.resolve_country_identities, "kind label territory code_count", **tables
    ) == {
        *(("code", code, "AAA", 2) for code in ("AAA", "BBB")),
        *(("name", name, "AAA", 2) for name in ("avalon", "isle")),
        ("code", "CCC", "CCC", 1),
        ("name", "aaa", "CCC", 1),
    }


def test_null_country_name_counts_as_distinct_variant(run):
    alerts = [
        ALERT | {"country": "avalon"},
        ALERT | {"country": "Avalon"},
        ALERT | {"from_date": "2020-02-01"},
    ]
    tables = with_empty_sources(
        disaster_alerts=alerts, conflict_forecasts=[BASE_FORECAST_ROW]
    )
    conflicts = run(
        quality.country_name_conflicts,
        "month spellings country_names has_null_name sources",
        **tables,
    )
    assert conflicts == {(1, 3, "Avalon|avalon", True, 2)}


def test_coverage_counts_each_month_once_across_country_name_variants(run):
    overrides = [
        {"year": 2019, "month": 10},
        {},
        {"name": "Avalon"},
        {"year": 2024, "month": None},
    ]
    tables = with_empty_sources(
        conflict_forecasts=[BASE_FORECAST_ROW | override for override in overrides]
    )
    coverage = run(
        explore.country_temporal_coverage,
        "first_month last_month expected_months coverage_ratio",
        **tables,
    )
    assert coverage == {(date(2019, 10, 1), date(2020, 1, 1), 4, 0.5)}


def test_source_overlap_shares_sum_to_one_per_year(run):
    forecasts = [
        BASE_FORECAST_ROW | override
        for override in ({}, {}, {"month": 2}, {"month": 3}, {"isoab": "BBB"})
    ]
    tables = with_empty_sources(conflict_forecasts=forecasts, disaster_alerts=[ALERT])
    assert run(
        explore.source_overlap_patterns,
        "sources key_count countries key_share",
        **tables,
    ) == {
        ("conflict_forecasts|disaster_alerts", 1, 1, 0.25),
        ("conflict_forecasts", 3, 2, 0.75),
    }


def test_cumulative_decrease_compares_with_last_non_null_month(run):
    totals = {1: "10", 2: None, 4: "7", 5: "7", 6: "8"}
    rows = [
        {
            "country_code": "AAA",
            "date_reported": f"2021-0{month}-01",
            "cumulative_cases": total,
        }
        for month, total in totals.items()
    ]
    decreases = run(
        quality.cumulative_decreases,
        "measure month previous_month decrease",
        epidemic_daily=rows,
    )
    assert decreases == {("cases", 4, date(2021, 1, 1), 3)}


def test_workbook_rows_with_invalid_code_or_month_are_retained(run):
    rows = [
        BASE_VIOLENCE_ROW,
        BASE_VIOLENCE_ROW | {"sheet_name": "Non-HRP", "month": "13"},
        BASE_VIOLENCE_ROW | {"sheet_name": "HRP", "iso3": ""},
    ]
    assert run(
        standardize.standardize_conflict_workbooks,
        "hrp_status iso3 country_month",
        conflict_events=rows,
    ) == {
        ("hrp", "AAA", date(2020, 1, 1)),
        ("non_hrp", "AAA", None),
        (None, None, date(2020, 1, 1)),
    }


def test_reconciliation_counts_each_conflict_event_in_exactly_one_category(run):
    overrides = [
        {"events": 5},
        {"events": -1},
        {"events": 20, "month": "13"},
        {"events": 300, "month": "", "iso3": " "},
    ]
    columns = (
        "input_events rejected_events undated_events dated_events dated_rows dated_keys"
    )
    rows = [BASE_VIOLENCE_ROW | override for override in overrides]
    assert run(analyze.reconcile_conflict_totals, columns, conflict_events=rows) == {
        (324, 300, 20, 4, 2, 1)
    }


def test_monthly_conflict_sources_are_written_to_side_table(run, out_dir):
    protest_row = BASE_VIOLENCE_ROW | {
        "workbook": "demonstration_events",
        "sheet_name": "Non_HRP",
        "admin2_pcode": "NA",
    }
    rows = [BASE_VIOLENCE_ROW | {"admin2_pcode": "D1"}] * 2 + [protest_row]
    job = partial(analyze.conflict_source_counts, output_dir=out_dir)
    counts = run(
        job, "source_datasets district_count row_count hrp_rows", conflict_events=rows
    )
    assert counts == {("demonstration_events|political_violence", 1, 3, 2)}
    assert read_output_table(out_dir, "side_tables/conflict_sources")[
        "source_dataset_count"
    ].to_pylist() == [2]


def test_each_geography_rollup_level_sums_to_world_total(run):
    overrides = [
        {"admin1_pcode": "P1", "events": 1},
        {"month": "13", "events": 2},
        {"iso3": "BBB", "events": 4},
    ]
    lookup = [
        {"iso3": "AAA", "region": region} for region in ("West", "East", " ", " ")
    ]
    tables = {
        "conflict_events": [BASE_VIOLENCE_ROW | override for override in overrides],
        "post_lookup": lookup,
    }
    assert run(
        analyze.conflict_geography_rollup,
        "level region iso3 admin1_pcode events",
        **tables,
    ) == {
        ("world", None, None, None, 7),
        ("region", "East", None, None, 3),
        ("region", "unknown", None, None, 4),
        ("country", "East", "AAA", None, 3),
        ("country", "unknown", "BBB", None, 4),
        ("province", "East", "AAA", "P1", 1),
        ("province", "East", "AAA", None, 2),
        ("province", "unknown", "BBB", None, 4),
    }


def test_post_deduplication_takes_all_fields_from_one_record(run):
    records = [
        ("Évian", "BBB", "North"),
        ("ÉVIAN ", "BBB", "North"),
        ("évian", "AAA", "East"),
        ("Évian", " ", "East"),
    ]
    tied_records = [("Evian", "AAA", "NA"), ("Evian", "AAA", "West")]
    rows = [
        {"post": post, "iso3": code, "region": region}
        for post, code, region in records + tied_records
    ]
    assert run(
        standardize.dedupe_post_lookup,
        "post_key iso3 region listed_rows conflicting",
        post_lookup=rows,
    ) == {
        ("évian", "BBB", "North", 3, True),
        ("evian", "AAA", "West", 2, False),
    }


def test_forward_fill_crosses_year_boundary(run):
    rows = [
        BASE_FORECAST_ROW | {"year": 2019, "month": 11, "main_mean": 1.0},
        BASE_FORECAST_ROW | {"month": 2, "main_mean": 9.0},
    ]
    filled = run(
        engineer.dense_panel_forward_fill,
        "month value age_months is_filled",
        **with_empty_sources(conflict_forecasts=rows),
    )
    assert filled == {
        (11, 1, 0, False),
        (12, 1, 1, True),
        (1, 1, 2, True),
        (2, 9, 0, False),
    }


def test_ties_share_percentile_and_single_value_has_null_z_score(run):
    observations = [
        ("AAA", 1, 1.0),
        ("BBB", 1, 1.0),
        ("CCC", 1, 5.0),
        ("DDD", 1, 5.0 + 1e-12),
        ("EEE", 2, 3.0),
    ]
    rows = [
        BASE_FORECAST_ROW | {"isoab": code, "month": month, "main_mean": value}
        for code, month, value in observations
    ]
    assert run(
        engineer.scale_features,
        "iso3 z_score percentile",
        **with_empty_sources(conflict_forecasts=rows),
    ) == {
        ("AAA", -1, 0.25),
        ("BBB", -1, 0.25),
        ("CCC", 1, 0.75),
        ("DDD", 1, 0.75),
        ("EEE", None, 0.5),
    }


def test_feature_drift_compares_only_consecutive_years(run):
    values_by_year = {2019: [1.0, 2.0], 2020: [2.0, 3.0, 3.0, 4.0], 2022: [9.0]}
    rows = [
        BASE_FORECAST_ROW | {"year": year, "month": month, "main_mean": value}
        for year, values in values_by_year.items()
        for month, value in enumerate(values, start=1)
    ]
    columns = "year mean_value previous_mean ks_distance"
    assert run(
        explore.feature_drift_by_year,
        columns,
        **with_empty_sources(conflict_forecasts=rows),
    ) == {(2020, 3, 1.5, 0.75)}


def test_checksums_hash_bytes_and_distinguish_empty_from_null_content(run):
    rows = make_landed_rows(
        (FIRST_RUN, "a.csv", "é"), (FIRST_RUN, "b.csv", ""), (FIRST_RUN, "c.csv", None)
    )
    assert run(
        acquire.file_checksums, "path byte_count content_sha256", landed_files=rows
    ) == {
        ("2024-01-01/a.csv", 2, hashlib.sha256(b"\xc3\xa9").hexdigest()),
        ("2024-01-01/b.csv", 0, hashlib.sha256(b"").hexdigest()),
        ("2024-01-01/c.csv", None, None),
    }


def test_registered_files_are_expected_in_every_snapshot(run):
    files = make_landed_rows(
        (FIRST_RUN, "a.csv", "x\n1"),
        (FIRST_RUN, "b.csv", 'x\n"open'),
        (SECOND_RUN, "A.csv", None),
    )
    names = ("a.csv", "a.csv", "b.csv")
    registry = [
        {"source_id": str(index), "expected_filename": name}
        for index, name in enumerate(names)
    ]
    tables = {"landed_files": files, "source_registry": registry}
    assert run(
        acquire.snapshot_completeness, "snapshot_date file_name status", **tables
    ) == {
        (FIRST_RUN, "a.csv", "complete"),
        (FIRST_RUN, "b.csv", "unreadable"),
        (SECOND_RUN, "a.csv", "missing"),
        (SECOND_RUN, "b.csv", "missing"),
        (SECOND_RUN, "A.csv", "unregistered"),
    }
