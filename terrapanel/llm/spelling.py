"""Measure how typical a text's spelling is for its corpus, using hashed byte trigram counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from terrapanel.llm.blocks import (
    blocks,
    flatten_bytes,
    configure_arrow_batch_size,
    release_memory,
)
from terrapanel.llm.expressions import sanitize_text

BIN_BITS = 17
# Surprisal is capped for trigrams with a relative frequency below 2 ** -MAX_SURPRISAL_BITS.
MAX_SURPRISAL_BITS = 20

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def hash_trigrams(data: np.ndarray) -> np.ndarray:
    """Return the hash bin of the trigram starting at each byte except the last two."""
    packed = (
        data[:-2].astype(np.uint32) << 16 | data[1:-1].astype(np.uint16) << 8 | data[2:]
    )
    return packed * _HASH_MULTIPLIER >> 32 - BIN_BITS


def compute_trigram_surprisal(documents: DataFrame) -> np.ndarray:
    """Return each bin's surprisal, normalized to [0, 1], from trigram counts over the full text of all documents."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        counts = np.zeros(1 << BIN_BITS, np.int64)
        for data, offsets in (
            flatten_bytes(block) for batch in batches for block in blocks(batch[0])
        ):
            within_text = np.ones(len(data) + 2, bool)
            within_text[offsets] = within_text[offsets + 1] = False
            counts += np.bincount(
                hash_trigrams(data)[within_text[2:-2]], minlength=len(counts)
            )
        yield pa.record_batch(
            {"bin": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    configure_arrow_batch_size(documents.sparkSession)
    bin_counts = documents.select(sanitize_text().alias("text")).mapInArrow(
        count_trigrams, "bin BIGINT, count BIGINT"
    )
    bins, counts = (
        column.to_numpy()
        for column in bin_counts.groupBy("bin").sum("count").toArrow().columns
    )
    surprisal = np.ones(1 << BIN_BITS, np.float32)
    surprisal[bins] = np.minimum(np.log2(counts.sum() / counts) / MAX_SURPRISAL_BITS, 1)
    return surprisal
