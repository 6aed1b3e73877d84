"""Cleaning: from Silver rows to one table per source at the grain of country, year and month."""

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame

from terrapanel.catalog import ANNUAL_KEY, ID_COLUMNS, KEY, Source, get_table_sources
from terrapanel.frames import get_numeric_columns, union_all
from terrapanel.functions.quoting import literal, quoted
from terrapanel.functions.text import is_missing
from terrapanel.operators.indicators import (
    IS_VALID_CELL,
    health_groups,
    risk_indicator_groups,
)
from terrapanel.operators.reshape import (
    expand_annual_to_monthly,
    collect_feature_names,
    widen,
)
from terrapanel.operators.rollups import roll_up
from terrapanel.operators.silver import filter_accepted_rows, rejected
from terrapanel.sources.folders import materialize, materialize_with_metrics

FORECAST_FIELDS = ("main_mean", "main_dich", "main_mean_ln")
INDEX_PREFIX = "wri_"


def select_forecasts(rows: DataFrame) -> DataFrame:
    """The forecasts as they are, with prefixed fields and whichever of the publisher's ids the table has."""
    ids = [column for column in ID_COLUMNS if column in rows.columns]
    fields = [
        f"{field} AS views_{field}"
        for field in FORECAST_FIELDS
        if field in rows.columns
    ]
    return rows.selectExpr("source_dataset AS source", *KEY, *ids, *fields)


def get_index_score_columns(silver: DataFrame) -> list[str]:
    """The scores of the risk index: every numeric column outside the key."""
    return get_numeric_columns(silver, excluding=KEY)


def select_index_scores(rows: DataFrame) -> DataFrame:
    """The annual scores under prefixed names. Repeated country-years stay, for validation to report."""
    scores = (
        f"{quoted(score)} AS {INDEX_PREFIX}{score}"
        for score in get_index_score_columns(rows)
    )
    return rows.selectExpr("source_dataset AS source", *ANNUAL_KEY, *scores)


@dataclass(frozen=True)
class CleaningHandler:
    """How one raw table is cleaned: from its accepted Silver rows to rows in a shape that :class:`Cleaned` knows.

    One that ``aggregates`` takes further aggregates, and every row goes into one of its groups. If these are long,
    those that lack a part of the key or the value are no cells and are dropped afterwards.
    """

    transform: Callable[..., DataFrame]
    aggregates: bool = True


HANDLERS = {
    "conflict_events": CleaningHandler(partial(roll_up, "conflict_events")),
    "epidemic_daily": CleaningHandler(partial(roll_up, "epidemic_daily")),
    "disaster_alerts": CleaningHandler(partial(roll_up, "disaster_alerts")),
    "conflict_forecasts": CleaningHandler(select_forecasts, aggregates=False),
    "risk_indicators": CleaningHandler(risk_indicator_groups),
    "health_statistics": CleaningHandler(health_groups),
    "risk_index": CleaningHandler(select_index_scores, aggregates=False),
}


@dataclass(frozen=True)
class Cleaned:
    """The cleaned rows of the sources that share a raw table, kept in their most compact shape.

    ``rows`` has a ``source`` column and the key. Annual rows have no ``month``. They can also be long, with
    ``feature`` and ``value`` instead of a column per feature. Each view pivots or repeats only as much as it has to.
    """

    sources: tuple[Source, ...]
    rows: DataFrame
    keys_may_repeat: bool = True

    @classmethod
    def of_table(
        cls, source: Source, table: DataFrame, keys_may_repeat: bool = True
    ) -> "Cleaned":
        """Wrap what :meth:`table` gave, for example after it was stored."""
        return cls(
            (source,),
            table.selectExpr(f"{literal(source.name)} AS source", "*"),
            keys_may_repeat,
        )

    @property
    def is_annual(self) -> bool:
        return "month" not in self.rows.columns

    @property
    def is_long(self) -> bool:
        return "feature" in self.rows.columns

    @cached_property
    def pivoted(self) -> "Cleaned":
        """The same with a column per feature. For long rows, this runs a job to find the feature names."""
        if not self.is_long:
            return self
        return replace(
            self,
            rows=widen(
                self.rows, ("source", *ANNUAL_KEY), collect_feature_names(self.rows)
            ),
        )

    @cached_property
    def without_indicators(self) -> "Cleaned":
        """The same rows with only the columns that do not depend on the data, for reports that need no pivot."""
        return (
            replace(self, rows=self.rows.select("source", *ANNUAL_KEY).distinct())
            if self.is_long
            else self
        )

    @cached_property
    def indicator_count(self) -> int:
        """The number of columns that :attr:`without_indicators` leaves out. For long rows, this runs a job."""
        return self.rows.select("feature").distinct().count() if self.is_long else 0

    @cached_property
    def wide(self) -> DataFrame:
        """Monthly rows with a column per feature."""
        return (
            expand_annual_to_monthly(self.pivoted.rows)
            if self.is_annual
            else self.pivoted.rows
        )

    def materialized(self) -> "Cleaned":
        """The same with the rows computed once, for a caller that reads them several times."""
        return replace(self, rows=materialize(self.rows))

    def columns(self, source: Source) -> list[str]:
        """The columns of one source's cleaned table."""
        return [
            column
            for column in self.wide.columns
            if column not in ("source", *source.unreported)
        ]

    def feature_columns(self, source: Source) -> dict[str, str]:
        """The columns that one source adds to the feature table, each with the name it gets there."""
        columns = (
            column for column in self.columns(source) if column not in KEY + ID_COLUMNS
        )
        return {column: source.feature_name(column) for column in columns}

    def feature_count(self, source: Source) -> int:
        """The number of :meth:`feature_columns`, however many there are."""
        return (
            len(self.without_indicators.feature_columns(source)) + self.indicator_count
        )

    def table(self, source: Source) -> DataFrame:
        """One source's cleaned table."""
        return self.wide.filter(f"source = {literal(source.name)}").selectExpr(
            *map(quoted, self.columns(source))
        )

    def keys(self) -> DataFrame:
        """``source`` and the key of every row of the cleaned tables, repeats included."""
        if not self.is_annual:
            return self.rows.selectExpr("source", *KEY)
        years = self.rows.selectExpr("source", *ANNUAL_KEY)
        return expand_annual_to_monthly(
            years.distinct() if self.is_long else years
        ).selectExpr("source", *KEY)


def clean(table: str, silver: DataFrame) -> Cleaned:
    """Clean all sources of one Silver table in a single pass. Rows without a country code are left out."""
    return _to_cleaned(table, HANDLERS[table].transform(filter_accepted_rows(silver)))


def clean_and_count(table: str, silver: DataFrame) -> tuple[Cleaned, dict[str, int]]:
    """:func:`clean` for a table that aggregates, stored, and each source's accepted rows from the same pass."""
    names = [source.name for source in get_table_sources(table)]
    totals = (f"sum(IF(source = {literal(name)}, _raw_rows, 0))" for name in names)
    groups, counts = materialize_with_metrics(
        HANDLERS[table].transform(
            filter_accepted_rows(silver), "count(*) AS _raw_rows"
        ),
        *totals,
    )
    return _to_cleaned(table, groups.drop("_raw_rows")), {
        name: count or 0 for name, count in zip(names, counts)
    }


def _to_cleaned(table: str, rows: DataFrame) -> Cleaned:
    cells = rows.filter(IS_VALID_CELL) if "feature" in rows.columns else rows
    return Cleaned(
        get_table_sources(table), cells, keys_may_repeat=not HANDLERS[table].aggregates
    )


def union_source_keys(cleaned: Iterable[Cleaned]) -> DataFrame:
    """:meth:`Cleaned.keys` of all sources."""
    return union_all(part.keys() for part in cleaned)


def get_rejected_rows(silver_tables: Iterable[DataFrame]) -> DataFrame:
    """The rows that cleaning leaves out, with ``source``, ``reason`` and all columns of all the tables.

    A column that has different types in different tables becomes text.
    """
    tables = list(map(rejected, silver_tables))
    types = Counter(
        name for name, _ in {column for table in tables for column in table.dtypes}
    )
    as_text = {
        name: f"string({quoted(name)}) AS {quoted(name)}"
        for name, count in types.items()
        if count > 1
    }
    aligned = (
        table.selectExpr(*(as_text.get(name, quoted(name)) for name in table.columns))
        for table in tables
    )
    reason = f"IF({is_missing('raw_code')}, 'missing', 'white_space') AS reason"
    return (
        union_all(aligned)
        .drop("source", "reason")
        .selectExpr("source_dataset AS source", reason, "*")
    )
