"""Roll up event-level and daily rows to country-month grain.

Measures are defined once here and shared by batch cleaning, incremental refresh and streaming.
"""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from terrapanel.catalog import KEY, get_table_sources
from terrapanel.functions.aggregates import total
from terrapanel.functions.quoting import to_columns, sql_literals
from terrapanel.functions.reading import read_number


@dataclass(frozen=True)
class Measure:
    """A feature column, defined as an aggregate of an expression over a country-month's Silver rows."""

    name: str
    kind: Literal["sum", "max", "mean"]
    value: str
    is_optional: bool = False
    """Whether ``value`` is an optional source column. If the column is absent, the feature is omitted."""

    @property
    def aggregate(self) -> str:
        """The SQL aggregate expression. With no input values, sum returns 0, while max and mean return null."""
        return total(self.value) if self.kind == "sum" else f"{self.kind}({self.value})"


MEASURES = {
    "conflict_events": (
        Measure("events", "sum", "events", is_optional=True),
        Measure("fatalities", "sum", "fatalities", is_optional=True),
    ),
    "epidemic_daily": (
        Measure("covid_new_cases", "sum", read_number("new_cases")),
        Measure("covid_new_deaths", "sum", read_number("new_deaths")),
        Measure("covid_cumulative_cases", "max", read_number("cumulative_cases")),
        Measure("covid_cumulative_deaths", "max", read_number("cumulative_deaths")),
    ),
    "disaster_alerts": (
        Measure("gdacs_event_count", "sum", "IF(id IS NULL, 0, 1)"),
        Measure("gdacs_max_severity_value", "max", "severity_value"),
        Measure("gdacs_mean_severity_value", "mean", "severity_value"),
    ),
}


def get_measures(table: str, columns: Collection[str]) -> list[Measure]:
    """Return the table's measures, excluding optional ones whose source column is missing."""
    return [
        measure
        for measure in MEASURES[table]
        if measure.value in columns or not measure.is_optional
    ]


def roll_up(table: str, rows: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Aggregate the table's measures by source and key. Nulls in key columns are grouped like any other value.

    A measure is null for sources that do not report it. Partial aggregation means each task shuffles only one row
    per country-month, regardless of skew between countries.
    """
    aggregates = []
    for measure in get_measures(table, rows.columns):
        non_reporting_sources = [
            source.name
            for source in get_table_sources(table)
            if measure.name in source.unreported
        ]
        agg_expr = (
            f"IF(source IN ({sql_literals(non_reporting_sources)}), NULL, {measure.aggregate})"
            if non_reporting_sources
            else measure.aggregate
        )
        aggregates.append(f"{agg_expr} AS {measure.name}")
    rows = rows.withColumnRenamed("source_dataset", "source")
    aggregates = to_columns(*aggregates, *extra_aggregates)
    return (
        rows.groupBy("source", *KEY).agg(*aggregates)
        if aggregates
        else rows.select("source", *KEY).distinct()
    )
