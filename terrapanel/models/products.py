"""Executor-side step of a linear fit: compute a partial Gram matrix (sums of pairwise products) per group."""

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "horizon BIGINT, period BIGINT, products ARRAY<DOUBLE>"


def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate ``(horizon, period, values)`` rows into one flattened Gram matrix per group in the partition."""
    gram_matrices = defaultdict(float)
    for batch in batches:
        values = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
        keys, group_ids = np.unique(
            np.column_stack([batch["horizon"], batch["period"]]),
            axis=0,
            return_inverse=True,
        )
        for group_id, key in enumerate(keys.tolist()):
            group_values = values[group_ids == group_id]
            gram_matrices[*key] += group_values.T @ group_values
    for (horizon, period), matrix in gram_matrices.items():
        yield pa.record_batch(
            {"horizon": [horizon], "period": [period], "products": [matrix.ravel()]}
        )
