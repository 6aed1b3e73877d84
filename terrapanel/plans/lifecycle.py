"""Run the end-to-end pipeline, from raw source tables to export, in resumable stages."""

import logging
import uuid
import warnings
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from terrapanel.catalog import ANNUAL_KEY, SOURCE_TABLES
from terrapanel.cleaned_store import (
    CLEAN_FOLDER,
    REJECTS_TABLE,
    VALIDATION_REPORT_PATH,
    require_successful_cleaning,
    clean_and_write_sources,
    load_last_cleaned_tables,
)
from terrapanel.errors import QualityGateWarning
from terrapanel.frames import create_local_df, union_all
from terrapanel.inputs import get_input_fingerprints, load_rules
from terrapanel.operators import correlation, coverage, profiling
from terrapanel.operators.cells import monthly_cells_of, drop_carried_months
from terrapanel.operators.cleaning import union_source_keys
from terrapanel.operators.silver import filter_known_sources
from terrapanel.plans import assemble, engineer, explore, inventory, standardize
from terrapanel.session import run_concurrently
from terrapanel.sources.folders import Folder, fingerprint, prepare_output_folder
from terrapanel.sources.sizing import repartition_by_size

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageResult:
    """A stage's stored outputs, keyed by equivalent job name, and the sources that failed its quality gate, if it has one."""

    outputs: dict[str, DataFrame]
    failing_sources: list[str] | None = None


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: a callable taking the output and input folders, and the relative output paths it writes."""

    name: str
    run: Callable[[Folder, str], StageResult]
    writes: tuple[str, ...]


def _standardize(out: Folder, input_dir: str) -> StageResult:
    tasks = {
        table: partial(standardize.store_silver, out, input_dir, table)
        for table in SOURCE_TABLES
    }
    silver = run_concurrently(out.spark, tasks)
    flat = union_all(
        silver[table].select("source_dataset") for table in standardize.FLAT_TABLES
    )
    return StageResult(
        {
            "standardize_conflict_workbooks": silver["conflict_events"],
            "standardize_flat_sources": flat,
        }
    )


def _inventory(out: Folder, input_dir: str) -> StageResult:
    return StageResult(
        {
            "profile_source_columns": inventory.profile_source_columns(
                out.spark, input_dir, out.path
            )
        }
    )


def _clean(out: Folder, input_dir: str) -> StageResult:
    def read_silver(table: str) -> DataFrame:
        return filter_known_sources(
            table, (out / standardize.SILVER_FOLDER / table).read_table()
        )

    fingerprints = get_input_fingerprints(out.spark, input_dir, SOURCE_TABLES)
    result = clean_and_write_sources(
        out, read_silver, load_rules(out.spark, input_dir), fingerprints
    )
    # Duplicate keys are only reported, but a cleaning failure must fail the stage so that the next run retries it.
    require_successful_cleaning(out)
    return StageResult(
        {"clean_all_sources": result.report, "cleaning_reject_rows": result.rejects},
        result.failing_sources,
    )


def _assemble(out: Folder, _: str) -> StageResult:
    cleaned = load_last_cleaned_tables(out)
    tasks = {
        "wide": lambda: assemble.store_wide(out, cleaned),
        "long": lambda: assemble.store_long(
            out, union_all(map(monthly_cells_of, cleaned))
        ),
    }
    stored = run_concurrently(out.spark, tasks)
    wide, duplicate_key_sources = stored["wide"]
    return StageResult(
        {"assemble_feature_table": wide, "feature_table_long": stored["long"]},
        duplicate_key_sources,
    )


def _explore(out: Folder, _: str) -> StageResult:
    cleaned = load_last_cleaned_tables(out)
    cells = drop_carried_months((out / assemble.LONG_TABLE).read_table(), cleaned)
    tasks = {
        "missingness_report": lambda: (out / explore.MISSINGNESS_REPORT).write_csv(
            profiling.compute_missingness(cleaned)
        ),
        "source_coverage_summary": lambda: (out / explore.COVERAGE_REPORT).write_csv(
            coverage.summarize_sources(cleaned)
        ),
        "country_temporal_coverage": lambda: (
            out / explore.TEMPORAL_COVERAGE_TABLE
        ).write_table(coverage.temporal_coverage(union_source_keys(cleaned))),
        # Repartition: one split of the long table can hold tens of millions of rows, too many for one task to aggregate.
        "numeric_correlations": lambda: (out / explore.CORRELATION_REPORT).write_csv(
            correlation.compute_pairwise_correlations(
                repartition_by_size(cells, *ANNUAL_KEY)
            )
        ),
    }
    return StageResult(run_concurrently(out.spark, tasks))


def _engineer(out: Folder, _: str) -> StageResult:
    cells = drop_carried_months(
        (out / assemble.LONG_TABLE).read_table(), load_last_cleaned_tables(out)
    )
    return StageResult(
        {"engineer_features": engineer.write_engineered_features(out, cells)}
    )


def _export(out: Folder, _: str) -> StageResult:
    return StageResult({"export_feature_files": engineer.export_engineered(out)})


STAGES = (
    Stage("standardize", _standardize, (standardize.SILVER_FOLDER,)),
    Stage("inventory", _inventory, (inventory.PROFILE_REPORT,)),
    Stage("clean", _clean, (CLEAN_FOLDER, REJECTS_TABLE, VALIDATION_REPORT_PATH)),
    Stage(
        "assemble",
        _assemble,
        (
            assemble.WIDE_TABLE,
            assemble.LONG_TABLE,
            assemble.ASSEMBLY_REPORT,
            assemble.COLUMN_CATALOG,
        ),
    ),
    Stage(
        "explore",
        _explore,
        (
            explore.MISSINGNESS_REPORT,
            explore.COVERAGE_REPORT,
            explore.TEMPORAL_COVERAGE_TABLE,
            explore.CORRELATION_REPORT,
        ),
    ),
    Stage(
        "engineer", _engineer, (engineer.ENGINEERED_TABLE, engineer.FEATURE_MANIFEST)
    ),
    Stage("export", _export, (engineer.EXPORT_FOLDER,)),
)


def _fingerprint_stage_outputs(out: Folder, stage: Stage) -> str:
    return fingerprint(*(out / path for path in stage.writes))


def _ensure_stage(
    out: Folder, input_dir: str, stage: Stage, upstream_version: object
) -> dict:
    """Run the stage unless it is complete and its upstream version and output files are unchanged. Return its metadata."""
    checkpoint = out / "stages" / stage.name
    metadata = checkpoint.published()
    if (
        metadata
        and metadata["basis"] == upstream_version
        and metadata["files"] == _fingerprint_stage_outputs(out, stage)
    ):
        log.info("Stage %s is already finished", stage.name)
        return metadata
    log.info("Running stage %s", stage.name)
    with checkpoint.publishing() as metadata:
        result = stage.run(out, input_dir)
        metadata["output_rows"] = run_concurrently(
            out.spark, {name: df.count for name, df in result.outputs.items()}
        )
        if result.failing_sources is not None:
            metadata["gate"] = {
                "passed": not result.failing_sources,
                "failing_sources": result.failing_sources,
            }
        metadata.update(
            basis=upstream_version,
            attempt=uuid.uuid4().hex,
            files=_fingerprint_stage_outputs(out, stage),
        )
    return metadata


def run_all_stages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize, profile, clean, assemble, explore, engineer and export; return the row count of each output.

    Each stage reads upstream outputs and writes a checkpoint with its quality gate result to ``stages``. A rerun with
    the same ``output_dir`` skips completed stages. If inputs changed or outputs are corrupted, it restarts from the
    first affected stage. Gate failures are non-blocking and emit a single :class:`QualityGateWarning` at the end.
    """
    upstream_version = get_input_fingerprints(
        spark, input_dir, (*SOURCE_TABLES, "cleaning_rules")
    )
    out = prepare_output_folder(spark, output_dir)
    outputs, failed_gates = [], []
    for stage_number, stage in enumerate(STAGES, start=1):
        metadata = _ensure_stage(out, input_dir, stage, upstream_version)
        upstream_version = metadata["attempt"]
        for output, row_count in metadata["output_rows"].items():
            outputs.append(
                {
                    "stage_number": stage_number,
                    "stage": stage.name,
                    "output": output,
                    "output_rows": row_count,
                }
            )
        if "gate" in metadata and not metadata["gate"]["passed"]:
            failed_gates.append(
                f"{stage.name} ({', '.join(metadata['gate']['failing_sources'])})"
            )
    if failed_gates:
        warnings.warn(
            QualityGateWarning(
                f"Keys repeat in these stages: {', '.join(failed_gates)}"
            ),
            stacklevel=2,
        )
    return create_local_df(
        spark,
        outputs,
        "stage_number INT, stage STRING, output STRING, output_rows BIGINT",
    )
