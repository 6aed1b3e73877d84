"""Write, validate and load cleaned tables.

Under an output folder, tables go to ``clean/<source>/<output name>`` and rows without a country code to ``rejects``.
The status file in ``clean`` records every rule's result from the last run, so readers never load a stale table.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame

from terrapanel.catalog import SOURCE_TABLES, SOURCES, CleaningRule
from terrapanel.errors import IncompleteOutputError, MissingInputError
from terrapanel.frames import create_local_df, write_with_metrics
from terrapanel.functions.names import table_name
from terrapanel.functions.quoting import literal
from terrapanel.operators.cleaning import (
    HANDLERS,
    Cleaned,
    clean,
    clean_and_count,
    get_rejected_rows,
)
from terrapanel.operators.keys import KeyCheck, check_keys
from terrapanel.session import try_run_concurrently, run_concurrently, map_concurrently
from terrapanel.sources.folders import Folder

CLEAN_FOLDER = "clean"
REJECTS_TABLE = "rejects"
VALIDATION_REPORT_PATH = "reports/cleaning_validation"

_REPORT_SCHEMA = """
    source_name STRING, output_name STRING, status STRING, input_rows BIGINT, output_rows BIGINT, rejected_rows BIGINT,
    output_bytes BIGINT, duplicate_key_rows BIGINT, key_unique BOOLEAN, gate_passed BOOLEAN,
    missing_key_columns STRING, error STRING"""
_EMPTY_SILVER_SCHEMA = "source_dataset STRING, raw_code STRING, iso3 STRING, country STRING, year INT, month INT"


@dataclass(frozen=True)
class RuleResult:
    """The result of one cleaning rule, written as a row of the validation report."""

    source_name: str
    output_name: str
    status: str
    input_rows: int | None = None
    output_rows: int | None = None
    rejected_rows: int | None = None
    output_bytes: int | None = None
    duplicate_key_rows: int | None = None
    key_unique: bool | None = None
    missing_key_columns: str | None = None
    error: str | None = None

    @property
    def passed(self) -> bool:
        """Whether the rule passed the quality gate. A table whose key cannot be checked fails."""
        return bool(self.key_unique) if self.status == "ok" else self.status != "error"

    @property
    def has_table(self) -> bool:
        """Whether a table was written. A source without rows overwrites any previous output with an empty table."""
        return self.status in ("ok", "missing_source")


@dataclass(frozen=True)
class CleaningRun:
    """Output of :func:`clean_and_write_sources`. ``rows`` maps raw tables to their stored :class:`Cleaned` rows."""

    outcomes: list[RuleResult]
    rows: dict[str, DataFrame]
    report: DataFrame
    rejects: DataFrame

    @property
    def failing_sources(self) -> list[str]:
        return [result.source_name for result in self.outcomes if not result.passed]


def clean_and_write_sources(
    out: Folder,
    load_silver: Callable[[str], DataFrame],
    rules: Sequence[CleaningRule],
    input_fingerprints: Mapping[str, str],
    by_source: bool = False,
) -> CleaningRun:
    """Clean and write the sources in ``rules`` concurrently. A failed source is reported without stopping the others.

    ``load_silver`` returns the Silver rows of a raw table, or of a single source if ``by_source`` is set.
    ``input_fingerprints`` are stored with the result.
    """
    results, rules_by_input = _route_rules(rules, by_source)
    silver, load_errors = try_run_concurrently(
        out.spark, {name: partial(load_silver, name) for name in rules_by_input}
    )
    tasks = {
        name: partial(_write_cleaned_table, out, silver[name], rules_by_input[name])
        for name in silver
    }

    with (out / CLEAN_FOLDER).publishing() as metadata:
        completed, write_errors = try_run_concurrently(
            out.spark,
            tasks | {REJECTS_TABLE: partial(store_rejects, out, silver.values())},
        )
        rejects_df, rejected_counts = completed.pop(REJECTS_TABLE, (None, None))
        if write_errors.pop(REJECTS_TABLE, None):
            # All sources share one rejects table, so one unreadable source fails the write. Retry without failed ones.
            rejects_df, rejected_counts = store_rejects(
                out, (silver[name] for name in completed)
            )
        for _, checks in completed.values():
            for rule, (accepted_count, check) in checks.items():
                results[rule] = _build_rule_result(
                    out, rule, accepted_count, rejected_counts[rule.source_name], check
                )
        for name, error in (load_errors | write_errors).items():
            for rule in rules_by_input[name]:
                results[rule] = RuleResult(
                    rule.source_name, rule.output_name, "error", error=str(error)
                )

        ordered_results = [results[rule] for rule in rules]
        report_df = _write_validation_report(out, ordered_results)
        metadata.update(
            inputs=dict(input_fingerprints),
            outcomes=[asdict(result) for result in ordered_results],
        )
    return CleaningRun(
        ordered_results,
        {name: df for name, (df, _) in completed.items()},
        report_df,
        rejects_df,
    )


def _route_rules(
    rules: Sequence[CleaningRule], by_source: bool
) -> tuple[dict[CleaningRule, RuleResult], dict[str, list[CleaningRule]]]:
    """Return the results of skipped rules, and the remaining rules grouped by input."""
    skipped_results = {}
    rules_by_input = defaultdict(list)
    for rule in rules:
        if rule.source_role == "metadata":
            skipped_results[rule] = RuleResult(
                rule.source_name, rule.output_name, "metadata_skipped"
            )
        elif rule.source_name not in SOURCES:
            skipped_results[rule] = RuleResult(
                rule.source_name, rule.output_name, "missing_handler"
            )
        else:
            rules_by_input[
                rule.source_name if by_source else SOURCES[rule.source_name].table
            ].append(rule)
    return skipped_results, rules_by_input


def _location(out: Folder, source_name: str, output_name: str) -> Folder:
    return out / CLEAN_FOLDER / source_name / table_name(output_name)


def _write_cleaned_table(
    out: Folder, silver: DataFrame, rules: Sequence[CleaningRule]
) -> tuple[DataFrame, dict[CleaningRule, tuple[int, KeyCheck]]]:
    """Write a raw table's sources in one scan. Return the cleaned rows and each rule's accepted count and key check."""
    table = SOURCES[rules[0].source_name].table
    # Materialize aggregated rows: they may feed several tables, or be read once for column names and again for values.
    is_aggregated = HANDLERS[table].aggregates
    cleaned, accepted_counts = (
        clean_and_count(table, silver) if is_aggregated else (clean(table, silver), {})
    )

    def write_source(rule: CleaningRule) -> DataFrame:
        return _location(out, rule.source_name, rule.output_name).write_table(
            cleaned.table(SOURCES[rule.source_name])
        )

    written_dfs = run_concurrently(
        out.spark, {rule.source_name: partial(write_source, rule) for rule in rules}
    )
    cleaned_df = cleaned.rows
    checks = check_keys(written_dfs)
    for name in () if is_aggregated else written_dfs:
        cleaned_df = Cleaned.of_table(SOURCES[name], written_dfs[name]).rows
        accepted_counts[name] = checks[name].rows // (12 if cleaned.is_annual else 1)
    return cleaned_df, {
        rule: (accepted_counts[rule.source_name], checks[rule.source_name])
        for rule in rules
    }


def _build_rule_result(
    out: Folder,
    rule: CleaningRule,
    accepted_count: int,
    rejected_count: int,
    check: KeyCheck,
) -> RuleResult:
    if not accepted_count and not rejected_count:
        return RuleResult(rule.source_name, rule.output_name, "missing_source")
    return RuleResult(
        rule.source_name,
        rule.output_name,
        "ok",
        input_rows=accepted_count + rejected_count,
        output_rows=check.rows,
        rejected_rows=rejected_count,
        output_bytes=_location(out, rule.source_name, rule.output_name).byte_count(),
        duplicate_key_rows=check.duplicate_key_rows,
        key_unique=check.key_unique,
        missing_key_columns=";".join(check.missing_key_columns),
    )


def _write_validation_report(out: Folder, results: Sequence[RuleResult]) -> DataFrame:
    gate_status = {"gate_passed": all(result.passed for result in results)}
    report_df = create_local_df(
        out.spark, (asdict(result) | gate_status for result in results), _REPORT_SCHEMA
    )
    return (out / VALIDATION_REPORT_PATH).write_csv(report_df.coalesce(1))


def store_rejects(
    out: Folder, silver: Iterable[DataFrame]
) -> tuple[DataFrame, dict[str, int]]:
    """Write all Silver tables' rejected rows as one table, even if empty. Return it with row counts per source."""
    tables = list(silver) or [create_local_df(out.spark, [], _EMPTY_SILVER_SCHEMA)]
    count_exprs = (f"count_if(source = {literal(name)})" for name in SOURCES)
    rejects_df, counts = write_with_metrics(
        (out / REJECTS_TABLE).write_table, get_rejected_rows(tables), *count_exprs
    )
    return rejects_df, {
        name: count or 0 for name, count in zip(SOURCES, counts, strict=True)
    }


def has_cleaned_output(out: Folder) -> bool:
    """Return whether a cleaning run has ever written to the folder."""
    return (out / CLEAN_FOLDER).was_published_to()


def is_up_to_date(out: Folder, input_fingerprints: Mapping[str, str]) -> bool:
    """Return whether every source has a published table built from inputs with these fingerprints."""
    metadata = (out / CLEAN_FOLDER).published()
    if metadata is None or metadata["inputs"] != input_fingerprints:
        return False
    return {
        fields["source_name"]
        for fields in metadata["outcomes"]
        if RuleResult(**fields).has_table
    } == SOURCES.keys()


def require_successful_cleaning(out: Folder) -> list[RuleResult]:
    """Return the last run's results. Raise if the run was interrupted or any source could not be cleaned."""
    results = [
        RuleResult(**fields)
        for fields in (out / CLEAN_FOLDER).require_published()["outcomes"]
    ]
    errors = [
        f"{result.source_name}: {result.error}"
        for result in results
        if result.status == "error"
    ]
    if errors:
        raise IncompleteOutputError(
            "\n".join(["Some sources could not be cleaned.", *errors])
        )
    return results


def load_last_cleaned_tables(
    out: Folder, tables: Sequence[str] = SOURCE_TABLES
) -> list[Cleaned]:
    """Load the last run's cleaned tables for the sources in the given raw tables, in catalog order."""
    source_names = {name for name, source in SOURCES.items() if source.table in tables}
    cleaned = load_cleaned_from_results(
        out,
        (
            result
            for result in require_successful_cleaning(out)
            if result.source_name in source_names
        ),
    )
    if not cleaned:
        raise MissingInputError(
            f"The rule table names no source of {', '.join(tables)}"
        )
    return cleaned


def load_cleaned_from_results(
    out: Folder, results: Iterable[RuleResult]
) -> list[Cleaned]:
    """Load the cleaned table for each result that has one, in catalog order."""
    results_by_source = {
        result.source_name: result for result in results if result.has_table
    }

    def load_source(name: str) -> Cleaned:
        df = _location(out, name, results_by_source[name].output_name).read_table()
        return Cleaned.of_table(
            SOURCES[name], df, keys_may_repeat=not results_by_source[name].passed
        )

    return list(
        map_concurrently(
            out.spark,
            load_source,
            (name for name in SOURCES if name in results_by_source),
        ).values()
    )
