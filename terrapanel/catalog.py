"""Definitions of the panel's data sources and their common join key."""

from dataclasses import dataclass

from terrapanel.functions.names import ensure_prefix, derive_source_prefix

KEY_TYPES = {"iso3": "string", "country": "string", "year": "int", "month": "int"}
KEY = tuple(KEY_TYPES)
ANNUAL_KEY = KEY[:3]

# Publisher-assigned identifiers: kept in the cleaned tables for lineage, never used as features.
ID_COLUMNS = ("country_id", "month_id")

# A month with at least this many deaths from political violence counts as deadly.
DEADLY_MONTH_MIN_FATALITIES = 25
FATALITIES_FEATURE = "political_violence_fatalities"


@dataclass(frozen=True)
class Source:
    """A published dataset. Several sources can share a raw table, as the three conflict workbooks do."""

    name: str
    table: str
    output_name: str
    unreported: tuple[str, ...] = ()
    """Columns of the shared table that this source does not publish."""

    @property
    def prefix(self) -> str:
        """The prefix of this source's columns in the feature table."""
        return derive_source_prefix(self.output_name)

    def feature_name(self, column: str) -> str:
        """Return the name of a cleaned column in the feature table."""
        return ensure_prefix(self.prefix, column)


@dataclass(frozen=True)
class CleaningRule:
    """A row of the rule table: a source to process and the name of its cleaned table."""

    source_name: str
    output_name: str
    source_role: str = "feature"


# Listed in feature table column order.
SOURCES = {
    source.name: source
    for source in (
        Source("civilian_targeting", "conflict_events", "clean_civilian_targeting"),
        Source(
            "demonstration_events",
            "conflict_events",
            "clean_demonstration_events",
            unreported=("fatalities",),
        ),
        Source("disaster_alerts", "disaster_alerts", "clean_gdacs"),
        Source("risk_indicators", "risk_indicators", "clean_inform_risk"),
        Source("political_violence", "conflict_events", "clean_political_violence"),
        Source(
            "conflict_forecasts", "conflict_forecasts", "clean_views_conflict_forecasts"
        ),
        Source("epidemic_daily", "epidemic_daily", "clean_who_covid"),
        Source("health_statistics", "health_statistics", "clean_whs2026"),
        Source("risk_index", "risk_index", "clean_worldriskindex"),
    )
}

SOURCE_TABLES = tuple(dict.fromkeys(source.table for source in SOURCES.values()))
DEFAULT_RULES = tuple(
    CleaningRule(source.name, source.output_name) for source in SOURCES.values()
)


def get_table_sources(table: str) -> tuple[Source, ...]:
    """Return the sources stored in a raw table."""
    return tuple(source for source in SOURCES.values() if source.table == table)
