"""Helpers for running NumPy code on blocks of whole texts, keeping task memory independent of partition size."""

import ctypes
import sys
import typing
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to just under two blocks, unless the session already sets a limit.

    With Spark's default, copies of a batch use hundreds of MB of off-heap memory per task. The setting must stay in
    place until the caller executes the plan; it does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BLOCK_BYTES * 15 // 8)


def release_memory() -> None:
    """Release freed memory to the OS. Spark reuses workers, so each allocator would otherwise retain its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``BLOCK_BYTES``. A text over the limit gets its own block."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = BLOCK_BYTES + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, side="right")))
        yield texts[start:stop]
        start = stop


def make_block_udf(
    make_processor: Callable[[], Callable[[pa.Array], pa.Array]], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over a non-null string or binary column.

    Each task calls ``make_processor`` once and applies the returned function to every block.
    """

    # Spark infers the UDF type from these type hints and only recognizes the ones from ``typing``.
    def process_batches(
        batches: typing.Iterator[pa.Array],
    ) -> typing.Iterator[pa.Array]:
        release_memory()
        process_block = make_processor()
        for batch in batches:
            yield from map(process_block, blocks(batch))
        del process_block
        release_memory()

    configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, result_type)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets (each value's start, plus the final end)."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the parts between each pair of consecutive offsets into one binary value."""
    data, part_offsets = flatten_bytes(parts)
    return to_binary_array(data, part_offsets[offsets])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent value for each element of a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace. Return the flattened words and each text's offset."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    parts = word_lists.flatten()
    is_word = pc.binary_length(parts).to_numpy() > 0
    offsets = np.append(0, np.cumsum(is_word))[word_lists.offsets.to_numpy()]
    return parts.filter(is_word).dictionary_encode(), offsets
