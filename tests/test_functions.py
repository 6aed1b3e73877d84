"""Tests for value parsing, naming helpers and CSV parsing."""

import csv
import io
from datetime import date

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from terrapanel.errors import NameCollisionError
from terrapanel.frames import create_local_df
from terrapanel.functions import names, reading, text
from terrapanel.functions.aggregates import percent
from terrapanel.functions.quoting import literal
from terrapanel.operators.landed import explode_records, open_blocks


def assert_parses_to(spark, parser, expected: dict) -> None:
    """Assert that each input parses as expected. Repartitioning prevents constant folding, so generated code runs."""
    input_df = create_local_df(
        spark, ({"text": value} for value in expected), "text STRING"
    ).repartition(1)
    assert dict(input_df.selectExpr("text", parser("text")).collect()) == expected


def parse_csv_blocks(spark, *contents):
    rows = (
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents)
    )
    return open_blocks(
        create_local_df(spark, rows, "file_id INT, content STRING").repartition(1)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_numbers(spark, with_settings, ansi):
    with_settings({"spark.sql.ansi.enabled": ansi})
    valid = {
        "7": 7,
        "-.5": -0.5,
        "7.": 7,
        "+1e3": 1000,
        "\xa012\t": 12,
        "1E-2": 0.01,
        "0" * 30 + "1": 1,
    }
    invalid = [
        "1,204",
        "12d",
        "1f",
        "<5",
        "١٢",
        "1e999",
        "9" * 400,
        "inf",
        "NaN",
        "0x1",
        ".",
        "1e",
        "1 2",
        "",
        None,
    ]
    assert_parses_to(spark, reading.read_number, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_dates_in_utc(spark, with_settings, ansi):
    with_settings({"spark.sql.ansi.enabled": ansi})
    valid = [
        *[
            "2021-03-05",
            " 2021/03/05\n",
            "3/5/2021",
            "03/05/2021",
            "2021-03-05 23:59:59",
            "2021-03-05T00:00:00Z",
        ],
        *[
            "2021-03-04T23:00:00-05:00",
            "2021-03-06 00:30:00+05:30",
            "Mon, 05 Mar 2021 14:00:00 GMT",
        ],
    ]
    invalid = [
        *[
            "2021-02-30",
            "2021-3-5",
            "2021-03/05",
            "13/1/2021",
            "3/5/21",
            "2021",
            "0000-01-01",
            "2021-03-05T24:00:00",
        ],
        *[
            "2021-03-05 14:00",
            "2021-03-05T14:00:00.5",
            "0001-01-01T00:00:00+01:00",
            "Fri, 05 Mrz 2021 14:00:00 GMT",
        ],
    ]
    assert_parses_to(
        spark,
        reading.read_date,
        dict.fromkeys(valid, date(2021, 3, 5)) | dict.fromkeys(invalid),
    )


def test_parses_years(spark):
    valid = {"2021": 2021, " 2021.0 ": 2021, "2.021e3": 2021, "1": 1, "9999": 9999}
    invalid = ["0", "0000", "10000", "2020.5", "2017-2021", "1e99"]
    assert_parses_to(spark, reading.read_year, valid | dict.fromkeys(invalid))


def test_parses_months_and_detects_format(spark):
    expected = {
        "03": (3, "number"),
        "7.0": (7, "number"),
        "6/1/2024": (6, "date"),
        " mar ": (3, "name"),
        "SEPT": (9, "name"),
        "May": (5, "name"),
        "decade": (12, "prefix"),
        "13": (None, "none"),
        "2.5": (None, "none"),
        "n/a": (None, "missing"),
        None: (None, "missing"),
    }
    assert_parses_to(
        spark,
        lambda value: f"struct({reading.read_month(value)}, {reading.detect_month_format(value)})",
        expected,
    )


def test_parses_integers_without_precision_loss(spark):
    expected = {str(2**62 + 1): 2**62 + 1, "7.0": 7, "7.5": None, str(2**63): None}
    assert_parses_to(spark, lambda value: reading.parse_as(value, "bigint"), expected)


def test_whitespace_matches_unicode_definition():
    assert text.WHITESPACE == "".join(
        regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x10000))))
    )


def test_is_missing_matches_exactly_and_is_blank_includes_whitespace(spark):
    expected = {
        "NA": (True, True),
        "NA ": (False, False),
        "\xa0\t": (False, True),
        "\u200b": (False, False),
    }
    assert_parses_to(
        spark,
        lambda value: f"struct({text.is_missing(value)}, {text.is_blank(value)})",
        expected,
    )


def test_percent_rounds_half_to_even(spark):
    percentages = spark.sql(
        f"SELECT {percent('1', '128')}, {percent('3', '128')}, {percent('0', '0')}"
    ).first()
    assert tuple(percentages) == (0.7812, 2.3438, None)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(), min_size=30, max_size=60))
def test_value_slugs_match_column_name_slugs(spark, labels):
    assert_parses_to(
        spark,
        text.slug,
        {label: names.slug_name(label) for label in [*labels, "CAP.Réseau", "\u212a"]},
    )


def test_sql_literal_quoting_round_trips(spark):
    value = "it's a \\' \n back\\slash"
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


def test_derives_prefixes_and_table_names():
    assert (
        names.derive_source_prefix("clean_who_covid_country_month.csv") == "who_covid"
    )
    assert names.ensure_prefix("gdacs", "gdacs_event_count") == "gdacs_event_count"
    assert (
        names.ensure_prefix("demonstration_events", "events")
        == "demonstration_events_events"
    )
    assert names.table_name("../../*.csv") == "source"


@given(st.text(min_size=1), st.text())
def test_ensure_prefix_is_idempotent(prefix, column):
    assert names.ensure_prefix(
        prefix, names.ensure_prefix(prefix, column)
    ) == names.ensure_prefix(prefix, column)


def test_name_collision_error_reports_both_columns():
    with pytest.raises(NameCollisionError, match="'Year', 'YEAR '"):
        names.require_unique_names(
            [("Year", "year"), ("YEAR ", "YEAR"), ("Month", "month")]
        )


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.lists(
            st.lists(st.text('a,"\r\n \\é', max_size=4), min_size=3, max_size=3),
            min_size=2,
            max_size=5,
        ),
        min_size=20,
        max_size=30,
    )
)
def test_csv_writer_output_round_trips(spark, tables):
    buffers = [io.StringIO() for _ in tables]
    for buffer, table in zip(buffers, tables, strict=True):
        csv.writer(buffer).writerows(table)
    records_df = explode_records(
        parse_csv_blocks(spark, *(buffer.getvalue() for buffer in buffers)),
        "file_id",
        "header",
    )
    assert sorted(map(tuple, records_df.collect())) == [
        (file_id, table[0], row_number, table[row_number])
        for file_id, table in enumerate(tables)
        for row_number in range(1, len(table))
    ]


def test_rejects_malformed_csv(spark):
    # Synthetic inputs, most of them intentionally malformed.
    expected = {
        "\ufeff\n\na,b\r\n\r\n1\n": "ok",
        'a\n5" nail': "ok",
        'a\n"open': "error",
        'a\n"closed" ': "error",
        "a\n1,": "error",
        "\ufeff": "error",
        None: "error",
        "version https://git-lfs.example/spec/v1\n": "lfs_pointer",
    }
    assert [
        row.read_status
        for row in parse_csv_blocks(spark, *expected).orderBy("file_id").collect()
    ] == list(expected.values())


def test_large_files_and_fields_do_not_overflow_stack(spark):
    many_records = "a,b\n" + '1,"x"\n' * 200_000
    long_field = 'a\n"' + 'x""\n' * 200_000 + '"'
    assert dict(
        parse_csv_blocks(spark, many_records, long_field)
        .select("file_id", "row_count")
        .collect()
    ) == {0: 200_000, 1: 1}
