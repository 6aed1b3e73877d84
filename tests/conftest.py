import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from terrapanel.cli import jobs
from terrapanel.operators import landed
from terrapanel.session import build_session
from terrapanel.sources import csv_files
from tests.awkward import write_edge_case_tables
from tests.support import SimulatedCrash, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Thousands of tiny tasks run fastest with a small young generation and small memory pages.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # Dynamic overwrite is common on clusters and must not leave stale partitions from a previous run.
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def job_result(request, spark):
    """Yield a result lookup for tests parametrized by ``name`` (job) and ``tables`` (input directory fixture).

    Query planning dominates runtime on small tables, so the module's selected cases start early and run concurrently.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    input_dirs = {
        case["tables"]: request.getfixturevalue(case["tables"]) for case in cases
    }
    all_jobs = jobs()

    def run_job(name: str, tables: str):
        return all_jobs[name](spark, input_dirs[tables]).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    futures = {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    yield lambda name, tables: futures[name, tables].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on tables passed as keyword arguments and return the selected columns as a set of tuples."""

    def run_job(job, columns: str, **tables) -> set[tuple]:
        for table, rows in tables.items():
            write_table(tmp_path, table, rows)
        rows = job(spark, str(tmp_path)).select(*columns.split()).collect()
        assert len(set(rows)) == len(rows)
        return set(map(tuple, rows))

    return run_job


@pytest.fixture
def out_dir(tmp_path) -> str:
    """Return an output path with characters that need URL escaping and that Spark readers treat as a glob."""
    return str(tmp_path / "out [put]")


@pytest.fixture
def with_settings(spark):
    """Override Spark SQL settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Force real CSV files to be read in splits of ``split_bytes`` bytes and blocks of two records."""

    def configure(split_bytes: int) -> None:
        monkeypatch.setattr(csv_files, "SPLIT_BYTES", split_bytes)
        monkeypatch.setattr(landed, "RECORDS_PER_BLOCK", 2)

    return configure


@pytest.fixture
def stop_once(monkeypatch):
    """Patch a function to raise :class:`SimulatedCrash` on the first call whose positional arguments satisfy ``when``.

    The exception is raised before the original function runs, or just after it returns if ``after`` is true.
    """

    def inject_crash(
        owner: object, name: str, when=lambda *_: True, after: bool = False
    ) -> None:
        original = getattr(owner, name)

        def crash_once(*args, **kwargs):
            if when(*args):
                monkeypatch.setattr(owner, name, original)
                if after:
                    original(*args, **kwargs)
                raise SimulatedCrash(name)
            return original(*args, **kwargs)

        monkeypatch.setattr(owner, name, crash_once)

    return inject_crash
