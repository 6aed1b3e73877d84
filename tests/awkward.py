"""Small input tables in which nearly every row is an edge case.

All values are synthetic test data, including the deliberately corrupted files and catalog responses. They are sampled
from small pools, so key collisions, duplicate rows and ties occur far more often than in real data.
"""

import json
import math
import random
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from terrapanel.catalog import SOURCES
from tests.support import write_table

CODES = (
    ["AAA"] * 8
    + ["BBB"] * 4
    + ["CCC", "DDDD", "aaa", " AAA", "BBB\xa0", "A1", "NA", "NA ", "", " ", "\t", None]
)
NAMES = (
    ["Avalon"] * 8
    + ["Brigadoon"] * 3
    + [" avalon\u3000", "ÉREWHON", "Érewhon", "\U0001f30d", "\uffee"]
)
NAMES += ["N/A", " ", None]
YEARS = [2020] * 5 + [2021] * 5 + [2023, 2024, 0, -5, 10000, None]
MONTHS = [
    *[
        "January",
        "February",
        "March",
        "April",
        "May",
        "June",
        "July",
        "August",
        "October",
        "November",
    ]
    * 2,
    *[
        " mar ",
        "03",
        "3.0",
        "+4",
        "1e1",
        "SEPT",
        "decade",
        "3/15/2021",
        "2021-01-31T23:30:00-01:00",
        "\xa0Dec.",
    ],
    *["13", "0", "2.5", "1d", "août", "ma", "n/a", "", None],
]
DAYS = [
    f"2020-{month:02}-{day:02}" for month in (1, 2, 4, 12) for day in (1, 2, 3, 28, 29)
] + ["2020-01-31"]
DATES = [
    *DAYS,
    *[
        "2021/01/01",
        "1/2/2021",
        "01/03/2021",
        " 2021-01-04\n",
        "2021-01-05 23:59:59",
        "2021-01-06T00:00:00Z",
    ],
    *[
        "2020-12-31T23:00:00-05:00",
        "2021-01-01 00:30:00+05:30",
        "Mon, 05 Mar 2021 14:00:00 GMT",
        "2023-06-30",
    ],
    *[
        "2021-02-30",
        "13/1/2021",
        "2021-1-5",
        "2021-01-05T24:00:00",
        "Fri, 31 Feb 2021 14:00:00 GMT",
        "2021",
    ],
    *["NA", None],
]
NUMBERS = [
    "0",
    "7",
    "7",
    "12",
    " 12 ",
    "-3",
    "2.5",
    "-.5",
    "1e3",
    "7.",
    "1,204",
    "12d",
    "<5",
    "١٢",
    "1e999",
    "inf",
]
NUMBERS += ["NaN", "", "", "", " ", None]
COUNTS = [0, 0, 1, 1, 2, 3, 30, -2, None]
DOUBLES = [
    0.0,
    0.1,
    0.2,
    1.5,
    1.5,
    2.75,
    40.0,
    -3.25,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
RETRIEVAL_TIMESTAMPS = [
    datetime(2020, 3, 31, 23, 59, 59, 999999),
    datetime(2020, 4, 1),
    datetime(2021, 1, 1),
    datetime(2021, 9, 26, 2, 30),
    datetime(2023, 1, 1),
    datetime(2025, 5, 5, 5, 5, 5, 5),
]
POSTS = [
    "Port Évian",
    "PORT ÉVIAN ",
    "Port  Évian",
    "Outpost",
    "outpost",
    "Unlisted",
    "NA",
    " ",
    None,
]
SCORES = ["w", "e", "v", "s", "c", "a", "e_01", "e_02", "s_01", "s_02", "c_01", "a_01"]

HEADERS = [
    ["Country", "ISO3", "Month", "Year", "Events"],
    [" iso3 ", "Year ", "month", "date", "Month Name", '"Price, ""local"""'],
    ["Date_reported", "Country_code", "Name", "Location", "Décès"],
    ["CountryName", "Iso", "GNAYear", "to_date", "from_date", "Fatalities", "Admin1"],
    ["location", "month_number", "target_year", "Event_Date", "NA", ""],
    ["month", "from_date"],
    ["Remark"],
]
CONFLICTING_HEADERS = [["iso3", "year", "YEAR", "month"], ["country", "Source File"]]
FIELDS = [
    "AAA",
    "2020",
    "2021",
    "3",
    "03",
    "NA",
    "",
    " ",
    "true",
    "1.5",
    "2021-03-05",
    'x"y',
    '"a,""b""\r\n\nc"',
    '""',
]
FIELDS += ["lone\rreturn", '"2020"', "9" * 400, "back\\"]
ROUTES = [
    *SOURCES,
    *["political_violence"] * 4,
    "grain_prices",
    "index_codebook",
    "RISK_INDEX",
    "unruled",
    "NA",
    " ",
]
MALFORMED_CONTENTS = [
    None,
    "",
    "\ufeff",
    "\n\r\n",
    "version https://git-lfs.example/spec/v1\noid sha256:00\nsize 1\n",
    'a,b\n1,"open\n',
    'a,b\n"closed"late,2\n',
    "a,b\n1,2,\n",
]


def _rows(rng: random.Random, count: int, **pools: Sequence) -> list[dict]:
    rows = [
        {column: rng.choice(pool) for column, pool in pools.items()}
        for _ in range(count)
    ]
    return rows + rows[: count // 10]


def _content(rng: random.Random) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(MALFORMED_CONTENTS)
    header = rng.choice(CONFLICTING_HEADERS if rng.random() < 0.08 else HEADERS)
    pools = [rng.sample(FIELDS, 2) for _ in header]
    widths = [
        rng.choice([len(header)] * 4 + [1, 0]) for _ in range(rng.choice([0, 1, 8, 32]))
    ]
    lines = [header] + [
        [rng.choice(pool) for pool in pools[:width]] for width in widths
    ]
    line_ending = rng.choice(["\n", "\r\n"])
    prefix = rng.choice(["", "", "\ufeff", line_ending])
    suffix = rng.choice([line_ending, ""])
    return prefix + line_ending.join(map(",".join, lines)) + suffix


def _generate_landed_files(rng: random.Random, file_names: Sequence[str]) -> list[dict]:
    sheets = ["HRP_1", "Non-HRP ", "hrp", " Licensing", "é"]
    rows = [
        {"snapshot_date": snapshot, "file_name": name, "sheet_name": sheet}
        for snapshot in (date(2025, 1, 6), date(2025, 3, 3), date(2025, 2, 3))
        for name in file_names
        for sheet in (rng.sample(sheets, 3) if name.endswith(".xlsx") else [None])
        if rng.random() < 0.85
    ]
    return [
        row
        | {
            "file_id": 2**40 + index,
            "retrieved_at_utc": rng.choice(RETRIEVAL_TIMESTAMPS),
            "content": _content(rng),
        }
        for index, row in enumerate(rows)
    ]


def _generate_catalog_response(rng: random.Random, file_name: str) -> str | None:
    resources = [
        {"id": "by-name", "name": f"The {file_name.upper()} table", "url": None},
        {
            "id": "by-url",
            "url": f"https://files.example/{file_name}?v=2",
            "format": "PDF",
        },
        {"id": 7, "name": "", "url": "https://files.example/other", "format": "XLSX"},
        {"name": "Other", "url": "https://files.example/other.CSV"},
        {
            "id": "padded",
            "name": "Notes",
            "url": "https://files.example/notes.csv\n",
            "format": " csv",
        },
        {},
        None,
        "no resource",
    ]
    body = json.dumps(
        {
            "success": True,
            "result": {"resources": rng.sample(resources, rng.randrange(5))},
        }
    )
    return rng.choice(
        [body] * 9
        + [body[:-1], body + " ok", "<html>", '{"success": false}', "[]", "", None]
    )


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write all input tables to the folder, and return its path."""
    rng = random.Random(seed)
    file_names = [f"Feed {index}.csv" for index in range(14)] + [
        f"book.{index}.xlsx" for index in range(8)
    ]
    file_names += [
        "feed-1.csv",
        "vars-meta.csv",
        "run_manifest.xlsx",
        "é.csv",
        "LOUD.CSV",
        "notes.txt",
        "bare",
    ]
    expected_names = file_names[2:] + ["Feed 3.csv", "never landed.csv", ""]
    conflict_columns = {
        "admin1": ["North", "NA", None],
        "admin2": ["Shire", "", None],
        "admin1_pcode": ["P1", "P2", "null", None],
        "admin2_pcode": [f"D{index}" for index in range(7)] + [" ", "n/a", None],
        "sheet_name": [
            "HRP_1",
            "-hrp 3",
            "Non-HRP ",
            "HRP",
            "hrp_",
            "non hrp 2",
            "Other",
        ],
        "workbook": [
            *["political_violence"] * 3,
            "civilian_targeting",
            "demonstration_events",
            "Not/listed=1",
        ],
        "events": COUNTS * 2 + [400],
        "fatalities": COUNTS,
        "retrieved_at_utc": RETRIEVAL_TIMESTAMPS,
    }
    forecasts = _rows(
        rng,
        200,
        name=NAMES,
        isoab=CODES,
        year=YEARS[:-1],
        month=range(14),
        main_mean=DOUBLES,
        main_dich=DOUBLES,
    )
    tables = {
        "conflict_events": _rows(
            rng,
            3000,
            iso3=CODES,
            country=NAMES,
            month=MONTHS,
            year=YEARS,
            **conflict_columns,
        ),
        "epidemic_daily": _rows(
            rng,
            400,
            date_reported=DATES,
            country_code=CODES,
            country=NAMES,
            retrieved_at_utc=RETRIEVAL_TIMESTAMPS,
            **dict.fromkeys(
                ["new_cases", "cumulative_cases", "new_deaths", "cumulative_deaths"],
                NUMBERS,
            ),
        ),
        "disaster_alerts": _rows(
            rng,
            300,
            id=[*range(-3, 30), 2**62 + 1, None, None],
            iso3=CODES,
            country=NAMES,
            post=POSTS,
            event_type=["EQ", " fl ", "tc", "WF", "DR", "VO", "storm", "NA", None],
            severity_value=DOUBLES,
            from_date=DATES,
            to_date=DATES,
            summary=[' a "b", \\ c\r\nd\re\n ', "#", "\\", '"', None],
            retrieved_at_utc=RETRIEVAL_TIMESTAMPS,
        ),
        "conflict_forecasts": [
            row | {"country_id": index, "month_id": 1}
            for index, row in enumerate(forecasts)
        ],
        "risk_indicators": _rows(
            rng,
            200,
            iso3=CODES,
            countryname=NAMES,
            gnayear=YEARS,
            indicatorid=[
                "HAZ",
                "haz",
                " HAZ.",
                "CAP.Réseau",
                "risk.1",
                "\u212a",
                "--",
                "NA",
                "missing",
                None,
            ],
            indicatorscore=DOUBLES,
        ),
        "health_statistics": _rows(
            rng,
            400,
            indicatorcode=[
                "HS_LIFE",
                "hs life",
                "HS.VAC-1",
                "HS_OTHER",
                "filled",
                "?",
                "",
                None,
            ],
            location=NAMES,
            locationcode=CODES,
            year=[
                "2020",
                "2020",
                "2021",
                " 2021 ",
                "2021.0",
                "2.02e3",
                "2017-2021",
                "2020.5",
                "0",
                "10000",
                None,
            ],
            disaggregation=["Town", "town ", "Countryside", "NA", None],
            numericvalue=NUMBERS,
        ),
        "risk_index": _rows(
            rng,
            40,
            wri_country=NAMES,
            iso3_code=CODES,
            year=YEARS,
            **dict.fromkeys(SCORES, DOUBLES),
        ),
        "post_lookup": _rows(
            rng,
            40,
            post=POSTS[:5] + POSTS[6:],
            mission=["M", "NA", None],
            country=NAMES,
            iso3=CODES,
            region=NAMES[7:],
        ),
        "index_codebook": _rows(
            rng,
            20,
            sheet_name=["Index", "Annex"],
            code=["W", "w ", "E.01", "x_9", None],
            label=["Risk", "risk", None],
            unit=["points", None],
        ),
        "cleaning_rules": [
            *(
                {
                    "source_name": name,
                    "source_role": "feature",
                    "output_name": f"../{name}*.csv",
                }
                for name in SOURCES
            ),
            {
                "source_name": "grain_prices",
                "source_role": "feature",
                "output_name": "clean_grain_prices.csv",
            },
            {
                "source_name": "index_codebook",
                "source_role": "metadata",
                "output_name": "about_the_index.csv",
            },
        ],
        "landed_files": _generate_landed_files(rng, file_names),
        "source_registry": [
            {
                "source_id": f"source_{index}",
                "direct_url": rng.choice(
                    [None, None, None, "", "https://files.example/direct"]
                ),
                "expected_filename": name,
                "file_type": "csv",
                "source_family": "family",
                "catalog_response": _generate_catalog_response(rng, name),
            }
            for index, name in enumerate(expected_names)
        ],
        "source_routes": [
            {"file_name": name, "source_name": rng.choice(ROUTES)}
            for name in [*file_names[2:], "x"]
        ],
    }
    for table, rows in tables.items():
        write_table(folder, table, rows)
    return str(folder)
