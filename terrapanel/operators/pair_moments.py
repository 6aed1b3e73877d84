"""Executor-side step of the correlation matrix: compute the moments of every feature pair over a batch of rows."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sums of centred products and squares, means, and value bounds, over the keys where both features are present.
SCHEMA = """
    feature_a STRING, feature_b STRING, pair_count BIGINT, products DOUBLE,
    squares_a DOUBLE, mean_a DOUBLE, low_a DOUBLE, high_a DOUBLE,
    squares_b DOUBLE, mean_b DOUBLE, low_b DOUBLE, high_b DOUBLE"""

# A variance is numerically stable if centring retains this share of the sum of squares and it exceeds rounding error.
_MIN_STABLE_SHARE = 1e-4
_MIN_STABLE_VARIANCE = 1e-16
# Keys per matrix multiplication, kept small so that temporary arrays fit in the CPU cache.
_KEYS_PER_BLOCK = 256
# Element budget for each dense matrix, so that more features mean fewer rows per chunk rather than more memory.
MAX_MATRIX_VALUES = 1 << 23


def _to_feature_matrix(country_years: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted feature names and a dense feature by country-month matrix, with NaN for missing values."""
    cells = country_years.flatten()
    encoded = cells.field("feature").dictionary_encode()
    feature_names, rank = np.unique(
        encoded.dictionary.to_numpy(zero_copy_only=False), return_inverse=True
    )
    feature_idx = rank[encoded.indices.to_numpy()]
    row_idx = country_years.value_parent_indices().to_numpy()
    months = cells.field("month").fill_null(0).to_numpy()
    values = cells.field("value").to_numpy()
    is_annual = months == 0
    matrix = np.full((len(feature_names), len(country_years), 12), np.nan)
    matrix[feature_idx[is_annual], row_idx[is_annual]] = values[is_annual, np.newaxis]
    matrix[feature_idx[~is_annual], row_idx[~is_annual], months[~is_annual] - 1] = (
        values[~is_annual]
    )
    return feature_names, matrix.reshape(len(feature_names), -1)


def _compute_pair_sums(values: np.ndarray) -> np.ndarray:
    """Compute pairwise counts, sums, squares and products. Entry ``[a, b]`` covers feature a where b is not NaN."""
    is_present = ~np.isnan(values)
    zero_filled = np.where(is_present, values, 0)
    mask = is_present.astype(float)
    return np.stack(
        [
            mask @ mask.T,
            zero_filled @ mask.T,
            zero_filled**2 @ mask.T,
            zero_filled @ zero_filled.T,
        ]
    )


def _build_pair_batch(feature_names: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    is_present = ~np.isnan(values)
    feature_means = values.mean(axis=1, keepdims=True, where=is_present)
    blocks = (
        values[:, start : start + _KEYS_PER_BLOCK] - feature_means
        for start in range(0, values.shape[1], _KEYS_PER_BLOCK)
    )
    counts, sums, raw_squares, raw_products = sum(map(_compute_pair_sums, blocks))
    shifts = sums / np.maximum(counts, 1)
    means = feature_means + shifts
    squares = raw_squares - sums * shifts
    products = raw_products - sums * shifts.T

    # A stable variance implies a non-constant feature, so exact bounds are not needed. Recompute the few other pairs.
    low = np.full_like(counts, -np.inf)
    high = np.full_like(counts, np.inf)
    is_unstable = (counts > 0) & (
        squares <= _MIN_STABLE_SHARE * raw_squares + _MIN_STABLE_VARIANCE * counts
    )
    for a, b in np.argwhere(is_unstable | is_unstable.T):
        values_a, values_b = values[np.ix_([a, b], is_present[a] & is_present[b])]
        means[a, b], low[a, b], high[a, b] = (
            values_a.mean(),
            values_a.min(),
            values_a.max(),
        )
        centred_a = values_a - values_a.mean()
        squares[a, b], products[a, b] = centred_a @ centred_a, centred_a @ (
            values_b - values_b.mean()
        )

    a, b = np.nonzero(np.triu(counts))
    columns = {
        "feature_a": feature_names[a],
        "feature_b": feature_names[b],
        "pair_count": counts[a, b].astype(np.int64),
    }
    columns["products"] = products[a, b]
    for side, indices in (("a", (a, b)), ("b", (b, a))):
        for statistic, matrix in (
            ("squares", squares),
            ("mean", means),
            ("low", low),
            ("high", high),
        ):
            columns[f"{statistic}_{side}"] = matrix[indices]
    return pa.RecordBatch.from_pydict(columns)


def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk of a batch's country-year ``cells`` to one row per feature pair, including self-pairs."""
    for batch in batches:
        cells = batch.column("cells")
        num_features = len(cells.flatten().field("feature").unique())
        rows_per_chunk = MAX_MATRIX_VALUES // (12 * max(num_features, 1)) + 1
        for start in range(0, len(cells), rows_per_chunk):
            yield _build_pair_batch(
                *_to_feature_matrix(cells.slice(start, rows_per_chunk))
            )
