"""Order each text's shingles by document frequency, counted over the distinct texts of the whole corpus.

One row per shingle would be several times the size of the texts, and even packed sets are twice as large. The texts
themselves are therefore shuffled into *shards*, once. Each shard sends its distinct shingles and their counts to
buckets as packed arrays. Each bucket sums the counts and returns the shingles that occur in multiple texts, and the
shard then sorts its sets. As the corpus grows, shards and buckets increase in number rather than in size.

Shingles are counted by *key*, the leading bits of their hash. Rare key collisions slightly overestimate a frequency.
The error is the same in every text, so there is still a single total order, which is all that prefix filtering needs.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.llm.blocks import (
    to_binary_array,
    blocks,
    flatten_bytes,
    offsets_to_parent_indices,
)
from terrapanel.llm.expressions import sanitize_text
from terrapanel.llm.minhash import SimilarityConfig
from terrapanel.llm.skew import SaltedGroups, broadcast_if_small
from terrapanel.sources.folders import materialize

# Target bytes of text per shard. A bucket holds the shingles of about the same amount of text.
SHARD_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 64
# A key is its bucket id followed by 32 low bits. Only the low bits are packed into ``keys``.
_COUNTS_SCHEMA = "bucket BIGINT, shard BIGINT, keys BINARY, holders BINARY"


class RarityOrderedSets(NamedTuple):
    """A shard's text digests and set sizes, plus a flattened array of each text's shared shingles, rarest first."""

    digests: pa.Array
    sizes: np.ndarray
    shingles: np.ndarray
    holders: np.ndarray
    offsets: np.ndarray


class DistinctTexts:
    """The distinct texts of a set of documents, keyed by ``digest``.

    ``copies`` groups document ids by digest, and the materialized ``summary`` holds each text's smallest ``doc_id``.
    """

    def __init__(self, documents: DataFrame):
        texts = documents.select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
        )
        self._texts = texts.withColumn(
            "digest", F.expr("unhex(left(sha2(text, 256), 32))")
        )
        sizes = self._texts.selectExpr(
            "doc_id", "digest", f"octet_length(text) + {_ROW_OVERHEAD_BYTES}L AS bytes"
        )
        self.copies = SaltedGroups(materialize(sizes), "digest", spread_by="doc_id")
        is_hot = f"sum(bytes) - max(bytes) > {SHARD_BYTES}"
        aggs = (
            "min(doc_id) AS doc_id",
            f"{is_hot} AS is_hot",
            f"IF({is_hot}, max(bytes), sum(bytes)) AS dealt_bytes",
        )
        self.summary = materialize(self.copies.summarize(*aggs))

    def map_ordered_sets(
        self,
        similarity: SimilarityConfig,
        map_func: Callable[[RarityOrderedSets], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``map_func`` to each shard's :class:`RarityOrderedSets`. Each distinct text appears exactly once."""
        num_shards = (
            self.summary.agg(F.sum("dealt_bytes")).first()[0] or 0
        ) // SHARD_BYTES + 1
        dropped_bits = np.uint64(32 - min(num_shards.bit_length() - 1, 31))

        def count_shingles(shard: pa.Table) -> pa.Table:
            _, shingles, _ = _shingle_shard(shard, similarity)
            return _partition_by_bucket(
                shard["shard"][0], (shingles >> dropped_bits).view(np.int64)
            )

        def sort_and_map(shard: pa.Table, totals: pa.Table) -> pa.Table:
            digests, shingles, sizes = _shingle_shard(shard, similarity)
            doc_freqs = _lookup_document_frequencies(
                (shingles >> dropped_bits).view(np.int64), totals
            )
            shared = np.flatnonzero(doc_freqs > 1)
            offsets = shared.searchsorted(np.append(0, np.cumsum(sizes)))
            # The sort is stable and each set is already sorted, so frequency ties stay in hash order.
            order = shared[
                np.argsort(
                    offsets_to_parent_indices(offsets) << 32 | doc_freqs[shared],
                    kind="stable",
                )
            ]
            return map_func(
                RarityOrderedSets(
                    digests, sizes, shingles[order], doc_freqs[order], offsets
                )
            )

        # Both stages reuse the same shuffle of the texts.
        shards = (
            self._without_hot_copies()
            .withColumn("shard", F.pmod(F.xxhash64("digest"), num_shards))
            .groupBy("shard")
        )
        totals = (
            shards.applyInArrow(count_shingles, _COUNTS_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(_sum_bucket_counts, _COUNTS_SCHEMA)
        )
        return shards.cogroup(totals.groupBy("shard")).applyInArrow(
            sort_and_map, schema
        )

    def _without_hot_copies(self) -> DataFrame:
        """Deduplicate hot texts map-side so they cannot overfill a shard. Other duplicates are dropped in the shard."""
        texts = self._texts.drop("doc_id")
        hot_keys = broadcast_if_small(self.summary.filter("is_hot").select("digest"))
        return texts.join(hot_keys, "digest", "left_anti").union(
            texts.join(hot_keys, "digest", "left_semi").distinct()
        )


def _shingle_shard(
    shard: pa.Table, similarity: SimilarityConfig
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the digests, concatenated shingle sets and set sizes of a shard's distinct texts."""
    digests = shard["digest"].unique()
    texts = shard["text"].take(pc.index_in(digests, shard["digest"])).combine_chunks()
    shingle_sets = [
        shingles
        for block in blocks(texts)
        for shingles in similarity.shingle_sets(block)
    ]
    return (
        digests,
        np.concatenate(shingle_sets),
        np.array([len(shingles) for shingles in shingle_sets], np.int64),
    )


def _pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(values, offsets * values.itemsize)


def _unpack_arrays(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _partition_by_bucket(shard: pa.Scalar, keys: np.ndarray) -> pa.Table:
    keys, counts = np.unique(keys, return_counts=True)
    offsets = np.append(np.flatnonzero(np.diff(keys >> 32, prepend=-1)), len(keys))
    id_columns = {
        "bucket": keys[offsets[:-1]] >> 32,
        "shard": pa.repeat(shard, len(offsets) - 1),
    }
    packed = {
        "keys": _pack_arrays(keys.astype(np.uint32), offsets),
        "holders": _pack_arrays(counts.astype(np.uint32), offsets),
    }
    return pa.table(id_columns | packed)


def _sum_bucket_counts(requests: pa.Table) -> pa.Table:
    """Replace a bucket's per-shard counts with corpus totals, dropping keys that occur only once."""
    keys, offsets = _unpack_arrays(requests["keys"].combine_chunks(), np.uint32)
    counts, _ = _unpack_arrays(requests["holders"].combine_chunks(), np.uint32)
    key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.minimum(
        np.bincount(key_indices, counts), np.iinfo(np.uint32).max
    ).astype(np.uint32)[key_indices]
    shared = np.flatnonzero(totals > 1)
    offsets = shared.searchsorted(offsets)
    packed = {
        "keys": _pack_arrays(keys[shared], offsets),
        "holders": _pack_arrays(totals[shared], offsets),
    }
    return pa.table(
        {"bucket": requests["bucket"], "shard": requests["shard"], **packed}
    ).filter(np.diff(offsets) > 0)


def _lookup_document_frequencies(
    keys: np.ndarray, bucket_totals: pa.Table
) -> np.ndarray:
    """Return each key's document frequency, defaulting to 1 for keys missing from ``bucket_totals``."""
    low_bits, offsets = _unpack_arrays(
        bucket_totals["keys"].combine_chunks(), np.uint32
    )
    doc_freqs, _ = _unpack_arrays(bucket_totals["holders"].combine_chunks(), np.uint32)
    shared_keys = (
        np.repeat(bucket_totals["bucket"].to_numpy(), np.diff(offsets)) << 32 | low_bits
    )
    return np.append(doc_freqs, 1)[
        pc.index_in(keys, pa.array(shared_keys)).fill_null(-1).to_numpy()
    ]
