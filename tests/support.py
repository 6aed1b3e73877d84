"""Writing small input tables, and comparing results."""

import csv
import math
from collections.abc import Iterable, Mapping
from dataclasses import asdict
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from terrapanel import plain_sql
from terrapanel.catalog import DEFAULT_RULES, SOURCE_TABLES
from terrapanel.sources.tables import SCHEMAS

ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

BASE_VIOLENCE_ROW = {
    "workbook": "political_violence",
    "sheet_name": "HRP_1",
    "iso3": "AAA",
    "year": 2020,
    "month": "January",
}
EMPTY_SOURCE_TABLES = dict.fromkeys(SOURCE_TABLES, ())
RUN_DATES = [date(2025, 1, 6) + timedelta(weeks=week) for week in range(20)]


class SimulatedCrash(Exception):
    """Stands in for a crash in the middle of a job."""


def list_data_files(folder: Path | str) -> list[Path]:
    """The files with rows anywhere below a folder."""
    return sorted(Path(folder).rglob("part-*"))


def read_output_table(folder: Path | str, name: str) -> pa.Table:
    """A table that a job wrote, as another tool reads it."""
    return pq.read_table(Path(folder, name))


def read_output_report(folder: Path | str, name: str) -> list[dict[str, str]]:
    """A CSV report that a job wrote, as another tool reads it."""
    rows = []
    for path in list_data_files(Path(folder, name)):
        with path.open(encoding="utf-8", newline="") as lines:
            rows += csv.DictReader(lines)
    return rows


def write_table(
    folder: Path | str, table: str, rows: Iterable[Mapping], part: str | None = None
) -> str:
    """Write rows under the table's declared schema, with null for what they leave out, and return the folder.

    With ``part``, the table is a folder and the rows are one more file in it.
    """
    columns = (column.split() for column in SCHEMAS[table].split(","))
    schema = pa.schema((name, ARROW_TYPES[data_type]) for name, data_type in columns)
    path = Path(folder) / f"{table}.parquet"
    path = path / f"{part}.parquet" if part else path
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(folder)


def write_download_runs(
    folder: Path, *runs: Iterable[tuple[str, str | None, str | None, str | None]]
) -> str:
    """Download runs of ``(file_name, sheet_name, source_name, content)``, with their routes and the usual rules."""
    files = [
        (snapshot, *file) for snapshot, run in zip(RUN_DATES, runs) for file in run
    ]
    rows = (
        {
            "file_id": number,
            "snapshot_date": snapshot,
            "file_name": name,
            "sheet_name": sheet,
            "content": content,
        }
        for number, (snapshot, name, sheet, _, content) in enumerate(files)
    )
    routes = {name: source for _, name, _, source, _ in files}
    write_table(
        folder,
        "source_routes",
        ({"file_name": name, "source_name": to} for name, to in routes.items()),
    )
    write_table(folder, "cleaning_rules", map(asdict, DEFAULT_RULES))
    return write_table(folder, "landed_files", rows)


def write_files(folder: Path, contents: Mapping[str, str | bytes]) -> str:
    """Write files byte for byte at paths within a folder, and return the folder."""
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def export_landed_files(input_dir: str, folder: Path) -> str:
    """Write each landed content to a file named by its id."""
    landed = pq.read_table(f"{input_dir}/landed_files.parquet").to_pylist()
    return write_files(
        folder, {f"{row['file_id']}.csv": row["content"] or "" for row in landed}
    )


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def run_sql(statement: str, input_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(query: str, input_dir: str) -> list[dict]:
    """The rows of a query that may select from the jobs' plain SQL."""
    return run_sql(plain_sql.complete(query), input_dir).to_pylist()


def _as_table(rows: DataFrame | pa.Table) -> pa.Table:
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def _sorted_rows(table: pa.Table, inexact: list[bool]) -> list[tuple]:
    """Sorted by the exact columns first, so that the last digits of a double cannot change the order."""

    def order(row: tuple) -> list:
        exact = [value for value, skip in zip(row, inexact, strict=True) if not skip]
        rounded = [
            value and float(f"{value:.7g}")
            for value, keep in zip(row, inexact, strict=True)
            if keep
        ]
        return [(value is None, value) for value in exact + rounded]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True), key=order
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """The same columns of the same types, and the same rows as often, in any order."""
    actual, expected = _as_table(actual), _as_table(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    inexact = [pa.types.is_floating(field.type) for field in actual.schema]
    for got, wanted in zip(
        _sorted_rows(actual, inexact), _sorted_rows(expected, inexact), strict=False
    ):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert actual.num_rows == expected.num_rows
