"""Resolve download URLs, build manifests of landed files and detect changes between download runs.

File content is reduced to hashes, headers or statuses during the scan, so only narrow rows are shuffled.
"""

from pyspark.sql import DataFrame

from terrapanel.frames import with_pushdown_barrier
from terrapanel.functions.quoting import to_columns, sql_literals
from terrapanel.functions.text import slug
from terrapanel.operators.landed import (
    BYTE_COUNT,
    CONTENT_HASH,
    open_files,
    list_snapshot_dates,
)

ARTIFACT_KEY = ("file_name", "sheet_name")


def resolve_download_urls(registry: DataFrame) -> DataFrame:
    """Add each source's download ``url``, selection rule (``chosen_by``), and catalog resource ID and name.

    Prefers a direct URL, then the first resource containing the expected file name, then the first CSV or XLSX resource.
    """
    # Wrapping the response in brackets makes trailing text a JSON syntax error. Resources are parsed individually so
    # that a malformed entry does not invalidate the others.
    resources_expr = """IF(
        json_array_length(concat('[', catalog_response, ']')) = 1,
        transform(
            from_json(
                catalog_response, 'result STRUCT<resources: ARRAY<STRING>>', map('allowSingleQuotes', 'false')
            ).result.resources,
            entry -> from_json(entry, 'id STRING, name STRING, url STRING, format STRING')
        ),
        NULL
    )"""
    matches_filename = "wanted <> '' AND (contains(lower(entry.name), wanted) OR contains(lower(entry.url), wanted))"
    is_tabular = r"lower(entry.format) IN ('xlsx', 'csv') OR lower(entry.url) RLIKE r'\.(xlsx|csv)\z'"
    parsed_registry = registry.selectExpr(
        "*",
        "lower(expected_filename) AS wanted",
        f"IF(direct_url <> '', NULL, {resources_expr}) AS resources",
    )
    candidates = with_pushdown_barrier(
        parsed_registry,
        f"get(filter(resources, entry -> {matches_filename}), 0) AS by_name",
        f"get(filter(resources, entry -> {is_tabular}), 0) AS by_format",
    )
    chosen_by_expr = """CASE
        WHEN direct_url <> '' THEN 'direct' WHEN by_name IS NOT NULL THEN 'name'
        WHEN by_format IS NOT NULL THEN 'format' ELSE 'none'
    END"""
    return candidates.selectExpr(
        *registry.columns,
        f"{chosen_by_expr} AS chosen_by",
        "IF(direct_url <> '', direct_url, coalesce(by_name, by_format).url) AS url",
        "coalesce(by_name, by_format).id AS resource_id",
        "coalesce(by_name, by_format).name AS resource_name",
    )


def fingerprint_files(landed_files: DataFrame) -> DataFrame:
    """Add each file's path in the landing area and replace its content with its size and SHA-256 hash."""
    return landed_files.selectExpr(
        "* EXCEPT (content, file_name)",
        "concat_ws('/', string(snapshot_date), file_name, sheet_name) AS path",
        "file_name AS filename",
        f"{BYTE_COUNT} AS byte_count",
        f"{CONTENT_HASH} AS content_sha256",
    )


def source_manifest(resolved_sources: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return one row per source and landed file version, for sources with a URL from :func:`resolve_download_urls`."""
    sources = resolved_sources.filter("chosen_by <> 'none'").withColumnRenamed(
        "expected_filename", "filename"
    )
    return sources.join(fingerprint_files(landed_files), "filename").selectExpr(
        "source_id",
        "file_id",
        "snapshot_date",
        "source_family",
        "filename",
        "sheet_name",
        "file_type",
        "url AS canonical_source_url",
        "retrieved_at_utc",
        "byte_count",
        "content_sha256",
        "resource_id",
        "resource_name",
    )


def failed_sources(resolved_sources: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return the sources missing from :func:`source_manifest`, with the failure reason."""
    landed_filenames = landed_files.selectExpr(
        "file_name AS expected_filename", "TRUE AS has_landed"
    ).distinct()
    reason_expr = "CASE WHEN chosen_by = 'none' THEN 'no_usable_resource' WHEN has_landed IS NULL THEN 'never_landed' END"
    return (
        resolved_sources.join(landed_filenames, "expected_filename", "left")
        .selectExpr("source_id", "expected_filename", f"{reason_expr} AS reason")
        .filter("reason IS NOT NULL")
    )


def _snapshot_dates_literal(landed_files: DataFrame) -> str:
    """Return the snapshot dates as a SQL array literal, oldest first."""
    return f"CAST(array({sql_literals(day.isoformat() for day in list_snapshot_dates(landed_files))}) AS ARRAY<DATE>)"


def detect_artifact_changes(landed_files: DataFrame) -> DataFrame:
    """Classify each file or sheet as added, removed, changed or unchanged in every run after the first."""
    snapshot_dates = _snapshot_dates_literal(landed_files)
    versions = landed_files.selectExpr(
        *ARTIFACT_KEY,
        f"int(array_position({snapshot_dates}, snapshot_date)) AS own_run",
        f"struct(file_id, {CONTENT_HASH} AS sha256) AS version",
    )
    change_expr = """CASE
        WHEN older IS NULL THEN 'added' WHEN newer IS NULL THEN 'removed'
        WHEN older.sha256 <=> newer.sha256 THEN 'same' ELSE 'changed'
    END"""
    # Emit each version as "new" for its own run and "old" for the next, so a groupBy can replace the self-join.
    stack_expr = "stack(2, own_run, version, NULL, own_run + 1, NULL, version) AS (run, new, old)"
    return (
        versions.selectExpr(*ARTIFACT_KEY, stack_expr)
        .filter(f"run BETWEEN 2 AND size({snapshot_dates})")
        .groupBy("run", *ARTIFACT_KEY)
        .agg(*to_columns("max(new) AS newer", "max(old) AS older"))
        .selectExpr(
            f"element_at({snapshot_dates}, run) AS snapshot_date",
            *ARTIFACT_KEY,
            f"element_at({snapshot_dates}, run - 1) AS previous_snapshot",
            f"{change_expr} AS change",
            "older.sha256 AS previous_sha256",
            "newer.sha256 AS content_sha256",
        )
    )


def schema_drift(landed_files: DataFrame) -> DataFrame:
    """Detect columns added or removed between consecutive readable versions of a file or sheet, comparing by slug.

    Each window partition holds one header per download run.
    """
    version_window = (
        f"OVER (PARTITION BY {', '.join(ARTIFACT_KEY)} ORDER BY snapshot_date, file_id)"
    )
    diff_expr = "stack(2, 'added', array_except(slugs, earlier), 'removed', array_except(earlier, slugs))"
    return (
        open_files(landed_files)
        .filter("read_status = 'ok'")
        .selectExpr(
            "file_id",
            *ARTIFACT_KEY,
            "snapshot_date",
            f"transform(header, name -> {slug('name')}) AS slugs",
        )
        .selectExpr(
            "*",
            f"lag(snapshot_date) {version_window} AS previous_snapshot",
            f"lag(slugs) {version_window} AS earlier",
        )
        .selectExpr("*", f"{diff_expr} AS (change, names)")
        .selectExpr(
            "file_id",
            "explode(names) AS column_name",
            *ARTIFACT_KEY,
            "snapshot_date",
            "previous_snapshot",
            "change",
        )
    )


def check_completeness(registry: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Check that every registered file landed and is readable in each run, and flag unregistered files."""
    expected_files = registry.selectExpr(
        f"explode({_snapshot_dates_literal(landed_files)}) AS snapshot_date",
        "expected_filename AS file_name",
        "TRUE AS registered",
    )
    actual_files = open_files(landed_files).selectExpr(
        "snapshot_date", "file_name", "read_status"
    )
    aggregates = to_columns(
        "count(read_status) AS landed_rows",
        "count_if(read_status <> 'ok') AS unreadable_rows",
        "count(registered) AS registrations",
    )
    status_expr = """CASE
        WHEN landed_rows = 0 THEN 'missing' WHEN registrations = 0 THEN 'unregistered'
        WHEN unreadable_rows > 0 THEN 'unreadable' ELSE 'complete'
    END"""
    return (
        actual_files.unionByName(expected_files, allowMissingColumns=True)
        .groupBy("snapshot_date", "file_name")
        .agg(*aggregates)
        .selectExpr("* EXCEPT (registrations)", f"{status_expr} AS status")
    )


def build_arrival_manifest(landed_files: DataFrame) -> DataFrame:
    """Summarize each landed row with its read status, record count, size and content hash."""
    return open_files(landed_files).selectExpr(
        "* EXCEPT (content, header, records)", f"{CONTENT_HASH} AS content_sha256"
    )


def to_register_entries(manifest: DataFrame) -> DataFrame:
    """Convert :func:`build_arrival_manifest` rows to the input and output schema of :func:`combine_entries`."""
    return manifest.selectExpr(
        *ARTIFACT_KEY,
        "1L AS versions",
        "bigint(read_status <> 'ok') AS unreadable_versions",
        "snapshot_date AS latest_snapshot",
        "IF(read_status = 'ok', struct(snapshot_date, file_id, row_count, content_sha256), NULL) AS current",
    )


def combine_entries(entries: DataFrame) -> DataFrame:
    """Merge entries per artifact. ``current`` is the latest readable version by snapshot date, not arrival order."""
    aggregates = to_columns(
        "sum(versions) AS versions",
        "sum(unreadable_versions) AS unreadable_versions",
        "max(latest_snapshot) AS latest_snapshot",
        "max(current) AS current",
    )
    return entries.groupBy(*ARTIFACT_KEY).agg(*aggregates)
