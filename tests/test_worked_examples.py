"""Edge-case tests for each job, using small inputs and hand-calculated expected results."""

import json
from datetime import date, datetime
from functools import partial

from terrapanel.plans import (
    acquire,
    analyze,
    assemble,
    convert,
    explore,
    quality,
    revise,
    standardize,
)
from tests.support import EMPTY_SOURCE_TABLES, BASE_VIOLENCE_ROW, read_output_report


def test_confirming_missing_value_as_zero_requires_previous_calendar_day(run):
    totals = {1: "10", 2: "10", 3: "12", 5: "12"}
    rows = [
        {
            "country_code": "AAA",
            "date_reported": f"2021-01-0{day}",
            "cumulative_cases": total,
            "new_deaths": "0",
        }
        for day, total in totals.items()
    ]
    columns = "measure confirmed_days contradicted_days undecided_days"
    assert run(quality.confirm_missing_daily_as_zero, columns, epidemic_daily=rows) == {
        ("cases", 1, 1, 2)
    }


def test_overlapping_disasters_count_each_day_once(run):
    intervals = [
        (1, "2020-01-30", "2020-03-01"),
        (2, "2020-02-10", "2020-02-01"),
        (None, "2020-03-05", "2020-03-06"),
    ]
    rows = [
        {"iso3": "AAA", "id": alert_id, "from_date": start, "to_date": end}
        for alert_id, start, end in intervals * 2
    ]
    monthly_counts = run(
        analyze.disaster_active_days,
        "month active_days active_alerts peak_alerts",
        disaster_alerts=rows,
    )
    assert monthly_counts == {(1, 2, 1, 1), (2, 29, 2, 2), (3, 3, 1, 1)}


def test_spike_must_exceed_three_times_six_month_baseline(run):
    histories = {
        "spike": [4] * 6 + [13],
        "on the line": [4] * 6 + [12],
        "too short": [1] * 5 + [99],
    }
    rows = [
        BASE_VIOLENCE_ROW
        | {"admin2_pcode": district, "month": str(month), "events": events}
        for district, history in histories.items()
        for month, events in enumerate(history, start=1)
    ]
    spikes = run(
        analyze.district_conflict_spikes,
        "admin2_pcode month baseline_mean",
        conflict_events=rows,
    )
    assert spikes == {("spike", 7, 4)}


def test_hotspot_fatality_share_is_relative_to_all_districts(run):
    rows = [
        BASE_VIOLENCE_ROW | {"admin2_pcode": f"D{index}", "fatalities": 1}
        for index in range(8)
    ]
    hotspots = run(
        analyze.conflict_hotspots,
        "position admin2_pcode fatality_share",
        conflict_events=rows,
    )
    assert hotspots == {(index + 1, f"D{index}", 0.125) for index in range(5)}


def test_as_of_totals_exclude_revisions_until_their_arrival_month(run):
    revisions = {
        datetime(2020, 3, 1): 10,
        datetime(2020, 7, 31, 23, 59): 7,
        datetime(2021, 2, 1): 8,
    }
    rows = [
        BASE_VIOLENCE_ROW | {"retrieved_at_utc": retrieved_at, "events": events}
        for retrieved_at, events in revisions.items()
    ]
    as_of_totals = run(
        revise.conflict_totals_as_known,
        "months_after events final_events",
        conflict_events=rows,
    )
    assert as_of_totals == {(1, 0, 8), (3, 10, 8), (6, 7, 8), (12, 7, 8)}


def test_source_country_code_takes_precedence_over_post_lookup(run, out_dir):
    lookup = [{"post": "Port Évian", "iso3": "BBB"}] * 2 + [
        {"post": "port évian ", "iso3": "AAA"}
    ]
    alerts = [
        {"id": 1, "post": "PORT ÉVIAN"},
        {"id": 2, "post": "Port Évian", "iso3": "CCC"},
        {"id": 3, "iso3": " "},
    ]
    tables = {"disaster_alerts": alerts, "post_lookup": lookup}
    job = partial(standardize.standardize_country_by_post, output_dir=out_dir)
    assert run(job, "id iso3 resolved_by", **tables) == {
        (1, "BBB", "post"),
        (2, "CCC", "source"),
        (3, None, "none"),
    }
    report = read_output_report(out_dir, "reports/post_resolution")
    assert {row["resolved_by"]: row["row_count"] for row in report} == {
        "post": "1",
        "source": "1",
        "none": "1",
    }


def test_schema_drift_skips_unreadable_versions_and_change_detection_compares_bytes(
    run,
):
    # Synthetic versions of one file; the second is intentionally corrupt.
    versions = ["Code,Old\n", '"open', "New, CODE\n", "New, CODE\r\n"]
    rows = [
        {
            "file_id": day,
            "snapshot_date": date(2025, 1, day),
            "file_name": "feed.csv",
            "content": content,
        }
        for day, content in enumerate(versions, start=1)
    ]
    assert run(
        acquire.detect_schema_drift,
        "file_id column_name change previous_snapshot",
        landed_files=rows,
    ) == {
        (3, "new", "added", date(2025, 1, 1)),
        (3, "old", "removed", date(2025, 1, 1)),
    }
    changes = run(
        acquire.detect_changed_artifacts, "snapshot_date change", landed_files=rows
    )
    assert changes == {(date(2025, 1, day), "changed") for day in (2, 3, 4)}


def test_resource_selection_prefers_direct_url_then_name_then_format(run, out_dir):
    resources = [
        {"id": "pdf", "format": "PDF"},
        {"id": "any", "url": "u/all.CSV"},
        {"id": "own", "name": "A+B.csv 2"},
    ]
    payload = json.dumps({"result": {"resources": resources}})
    sources = {
        "direct": ("u/d", "a+b.csv", payload),
        "named": ("", "a+b.csv", payload),
        "other": (None, "", payload),
    }
    rows = [
        {
            "source_id": source_id,
            "direct_url": url,
            "expected_filename": filename,
            "catalog_response": response,
        }
        for source_id, (url, filename, response) in (
            sources | {"cut": (None, "a+b.csv", payload[:-1])}
        ).items()
    ]
    job = partial(acquire.choose_catalog_resource, output_dir=out_dir)
    assert run(job, "source_id chosen_by url resource_id", source_registry=rows) == {
        ("direct", "direct", "u/d", None),
        ("named", "name", None, "own"),
        ("other", "format", "u/all.CSV", "any"),
        ("cut", "none", None, None),
    }
    assert [
        row["source_id"]
        for row in read_output_report(out_dir, "reports/unresolved_sources")
    ] == ["cut"]


def test_silver_layout_orders_provenance_then_known_then_remaining_columns(run):
    content = "Note,Events, ISO ,From Date\nx,1,AAA,2021-03-05\n"
    sheet = {
        "file_id": 1,
        "snapshot_date": date(2025, 1, 6),
        "file_name": "b.xlsx",
        "sheet_name": "S",
    }
    columns = "position column_name origin from_header"
    layout = run(
        convert.silver_column_layout,
        columns,
        landed_files=[sheet | {"content": content}],
    )
    assert [row[1:] for row in sorted(layout)] == [
        *(
            (name, "provenance", None)
            for name in (
                "source_dataset",
                "source_file",
                "source_sheet_name",
                "hrp_status",
            )
        ),
        ("iso3", "alias", " ISO "),
        ("year", "date", "From Date"),
        ("month", "date", "From Date"),
        ("month_name", "derived", None),
        ("country_month", "derived", None),
        ("events", "header", "Events"),
        ("note", "header", "Note"),
        ("iso", "header", " ISO "),
        ("from_date", "header", "From Date"),
    ]


def test_canonical_panel_averages_raw_rows_across_country_variants(run):
    variants = [
        ("AAA", "Avalon", 1.0),
        ("AAA", "Avalon", 1.0),
        (" aaa", None, 7.0),
        ("OLD", "Avalon", 9.0),
    ]
    alerts = [
        {
            "iso3": code,
            "country": name,
            "severity_value": severity,
            "from_date": "2020-01-01",
        }
        for code, name, severity in variants
    ]
    lookup = [
        {"iso3": "AAA", "country": name}
        for name in ("Isle of Avalon", "Avalonia", " ", " ")
    ]
    tables = EMPTY_SOURCE_TABLES | {"disaster_alerts": alerts, "post_lookup": lookup}
    panel = run(
        assemble.canonical_country_panel, "feature iso3 country value", **tables
    )
    assert {row[1:] for row in panel if "mean" in row[0]} == {
        ("AAA", "Avalonia", 3),
        ("OLD", "OLD", 9),
    }


def test_violations_are_counted_per_declared_rule(run, out_dir):
    tables = EMPTY_SOURCE_TABLES | {
        "conflict_events": [
            BASE_VIOLENCE_ROW | {"events": -1, "fatalities": -1},
            BASE_VIOLENCE_ROW | {"country": "Avalon"},
        ],
        "disaster_alerts": [{"iso3": "AAA", "from_date": "2020-01-01"}],
        "epidemic_daily": [
            {"country_code": "AAA", "date_reported": day, "cumulative_cases": total}
            for day, total in (("2020-01-31", "9"), ("2020-02-01", "8"))
        ],
        "risk_indicators": [
            {"iso3": "AAA", "indicatorid": label} for label in ("HAZ", "haz")
        ],
        "health_statistics": [
            {"numericvalue": value} for value in ("<5", "<5", "NA", "5")
        ],
    }
    checks = run(
        partial(quality.declared_rule_checks, output_dir=out_dir),
        "source check_name violations",
        **tables,
    )
    assert {check for check in checks if check[2]} == {
        ("political_violence", "one_row_per_iso3_month", 1),
        ("political_violence", "nonnegative", 1),
        ("disaster_alerts", "positive_count", 1),
        ("epidemic_daily", "cumulative_monotone", 1),
        ("risk_indicators", "distinct_labels", 1),
        ("health_statistics", "numeric_values", 2),
    }
    passed_flags = sorted(
        row["passed"] for row in read_output_report(out_dir, "reports/rule_checks")
    )
    assert passed_flags == ["false"] * 6 + ["true"] * 11


def test_forecast_backtest_sums_fatalities_across_country_name_variants(run):
    actuals = [
        BASE_VIOLENCE_ROW | {"fatalities": 20},
        BASE_VIOLENCE_ROW | {"fatalities": 5, "country": "A"},
        BASE_VIOLENCE_ROW | {"iso3": "BBB"},
    ]
    forecasts = [
        {
            "isoab": code,
            "year": 2020,
            "month": month,
            "main_mean": mean,
            "main_dich": probability,
        }
        for code, month, mean, probability in [
            ("AAA", 1, 18, 0.5),
            ("BBB", 1, 1, 0),
            ("CCC", 1, 9, 1),
            ("AAA", 2, 1, 1),
        ]
    ]
    columns = "month forecast_rows scored_rows mean_forecast mean_actual mae rmse brier"
    assert run(
        analyze.forecast_backtest,
        columns,
        conflict_events=actuals,
        conflict_forecasts=forecasts,
    ) == {
        (1, 3, 2, 9.5, 12.5, 4, 5, 0.125),
        (2, 1, 0, None, None, None, None, None),
    }


def test_lag_uses_calendar_months_not_row_offsets(run):
    monthly_counts = {1: (1, 9), 2: (2, 10), 3: (3, 20), 4: (7, 30), 7: (0, 30)}
    rows = [
        BASE_VIOLENCE_ROW
        | {"month": str(month), "events": events, "fatalities": fatalities}
        for month, (events, fatalities) in monthly_counts.items()
    ]
    columns = "feature lag_months pair_count correlation"
    correlations = run(
        explore.lagged_correlations,
        columns,
        **EMPTY_SOURCE_TABLES | {"conflict_events": rows},
    )
    assert {row[1:] for row in correlations if row[0].endswith("events")} == {
        (1, 3, 1),
        (3, 2, None),
        (6, 1, None),
    }


def test_assembly_report_counts_join_fanout_from_duplicate_keys(run, out_dir):
    tables = EMPTY_SOURCE_TABLES | {
        "conflict_events": [
            BASE_VIOLENCE_ROW,
            BASE_VIOLENCE_ROW,
            BASE_VIOLENCE_ROW | {"year": 2021},
        ],
        "conflict_forecasts": [{"isoab": "AAA", "year": 2020, "month": 1}] * 3,
        "risk_index": [{"iso3_code": "AAA", "year": 2020}] * 2,
    }
    columns = "source input_rows feature_columns duplicate_key_rows assembled_rows assembled_duplicate_key_rows"
    report = run(
        partial(assemble.assembly_report, output_dir=out_dir), columns, **tables
    )
    assert {row for row in report if row[1]} == {
        ("political_violence", 2, 2, 0, 29, 16),
        ("conflict_forecasts", 3, 3, 2, 29, 16),
        ("risk_index", 24, 13, 12, 29, 16),
    }
    assert [
        row["gate_passed"]
        for row in read_output_report(out_dir, assemble.ASSEMBLY_REPORT)
    ] == ["false"] * 9
