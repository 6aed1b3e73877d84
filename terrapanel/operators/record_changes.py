"""Record-level change detection between consecutive readable versions of a landed file."""

from pyspark.sql import DataFrame

from terrapanel.functions.text import present, slug
from terrapanel.operators.acquisition import ARTIFACT_KEY
from terrapanel.operators.differences import find_unmatched_rows
from terrapanel.operators.landed import (
    CONTENT_HASH,
    explode_records,
    open_blocks,
    open_files,
)
from terrapanel.sources.folders import materialize


def find_changed_records(landed_df: DataFrame) -> DataFrame:
    """Return one row per record ``added`` or ``removed`` in a version, with its record number and compared values.

    Only columns whose header slug appears in both versions are compared, in slug order. All missing values are treated
    as equal. Field parsing is skipped for versions whose content is unchanged.
    """
    version_pairs_df = materialize(_find_changed_versions(landed_df))

    def build_stack_args(file_id_col: str, sign: int, slugs_col: str) -> str:
        return f"{file_id_col}, {sign}, transform(compared, name -> int(array_position({slugs_col}, name)) - 1)"

    stack_expr = f"stack(2, {build_stack_args('file_id', 1, 'slugs')}, {build_stack_args('previous_file_id', -1, 'previous_slugs')})"
    versions_df = version_pairs_df.selectExpr(
        "file_id AS comparison", f"{stack_expr} AS (file_id, sign, places)"
    )
    blocks_df = open_blocks(
        landed_df.select("file_id", "content").join(versions_df, "file_id")
    )
    values_expr = f"to_json(transform(places, place -> coalesce({present('get(fields, place)')}, ''))) AS value"
    records_df = explode_records(blocks_df, "comparison", "sign", "places")
    unmatched_df = find_unmatched_rows(
        records_df.selectExpr(
            "comparison", "sign", "record_number AS place", values_expr
        )
    )
    return unmatched_df.join(
        version_pairs_df, unmatched_df.comparison == version_pairs_df.file_id
    ).selectExpr(
        "file_id",
        "previous_file_id",
        *ARTIFACT_KEY,
        "IF(sign > 0, 'added', 'removed') AS change",
        "place AS record_number",
        "array_join(from_json(value, 'ARRAY<STRING>'), '|') AS field_values",
    )


def _find_changed_versions(landed_df: DataFrame) -> DataFrame:
    """Return readable versions that differ from the previous one. Each window has one row per download run."""
    version_window = (
        f"OVER (PARTITION BY {', '.join(ARTIFACT_KEY)} ORDER BY snapshot_date, file_id)"
    )
    metadata_exprs = (
        f"transform(header, name -> {slug('name')}) AS slugs",
        f"{CONTENT_HASH} AS hash",
    )
    return (
        open_files(landed_df)
        .filter("read_status = 'ok'")
        .selectExpr("file_id", *ARTIFACT_KEY, "snapshot_date", *metadata_exprs)
        .selectExpr(
            "*",
            *(
                f"lag({name}) {version_window} AS previous_{name}"
                for name in ("file_id", "slugs", "hash")
            ),
        )
        .filter("hash <> previous_hash")
        .selectExpr(
            "* EXCEPT (hash, previous_hash)",
            "sort_array(array_intersect(slugs, previous_slugs)) AS compared",
        )
    )
