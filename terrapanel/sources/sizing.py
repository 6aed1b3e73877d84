"""Choose partition counts from the size of a DataFrame's input files."""

import math
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame

from terrapanel.sources.folders import Folder

# During a sort or aggregation, rows take about 30 times their Parquet size in memory.
STORED_BYTES_PER_TASK = 4 << 20

# If a folder has more input files than this, get the size of the whole folder in a single request.
_SMALL_FILE_COUNT = 16


def estimate_scan_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the DataFrame's input files without reading any data. May overestimate."""
    files_by_folder = defaultdict(list)
    for path in map(unquote, rows.inputFiles()):
        files_by_folder[path.rpartition("/")[0]].append(path)
    paths = (
        path
        for folder, files in files_by_folder.items()
        for path in (files if len(files) <= _SMALL_FILE_COUNT else [folder])
    )
    return sum(Folder(rows.sparkSession, path).byte_count() for path in paths)


def repartition_by_size(rows: DataFrame, *key: str, weight: int = 1) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the input size to keep partitions small.

    Adaptive query execution (AQE) uses compressed shuffle sizes and never exceeds the session's shuffle partition
    count, so it only decides when the input is too small to occupy all cores. ``weight`` is a multiplier for workloads
    that need several times the usual memory.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    task_waves = math.ceil(
        weight * estimate_scan_bytes(rows) / (STORED_BYTES_PER_TASK * num_cores)
    )
    return (
        rows.repartition(task_waves * num_cores, *key)
        if task_waves > 1
        else rows.repartition(*key)
    )
