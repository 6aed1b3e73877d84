"""Block-compressed posting lists for one shard of documents.

Documents in a shard are numbered by ascending length, so the first document in a block is the shortest. Its length
and the block's maximum term frequency give an upper bound on every score in the block, for any corpus statistics.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from terrapanel.llm.blocks import (
    to_binary_array,
    blocks,
    flatten_bytes,
    offsets_to_parent_indices,
    split_words,
)

BLOCK_POSTINGS = 64
# Block metadata that a search can read without decompressing the block.
BLOCK_HEADER_DTYPE = np.dtype(
    [("first", "<i4"), ("last", "<i4"), ("top_frequency", "<i4"), ("bytes", "<i2")]
)

# Per-document overhead counted towards the shard size, in addition to the text.
_DOCUMENT_OVERHEAD_BYTES = 32
# Maps every non-alphanumeric ASCII character to a space.
_TERM_BYTE_TABLE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


class TermCounts(NamedTuple):
    """Document ``ids`` and ``lengths``, with sparse ``(document, term, frequency)`` counts over a ``vocabulary``."""

    ids: pa.Array
    lengths: np.ndarray
    vocabulary: pa.Array
    document: np.ndarray
    term: np.ndarray
    frequency: np.ndarray


def count_terms(ids: pa.Array, texts: pa.Array) -> TermCounts:
    """Count terms per document. Terms are runs of alphanumeric or non-ASCII characters, with A to Z lowercased."""
    data, offsets = flatten_bytes(texts)
    terms, offsets = split_words(
        to_binary_array(_TERM_BYTE_TABLE[data], offsets).view(pa.string())
    )
    pairs, frequency = np.unique(
        offsets_to_parent_indices(offsets) << 32 | terms.indices.to_numpy(),
        return_counts=True,
    )
    columns = (
        values.astype(np.int32)
        for values in (pairs >> 32, pairs & 0xFFFFFFFF, frequency)
    )
    return TermCounts(ids, np.diff(offsets), terms.dictionary, *columns)


def iter_shard_term_counts(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[TermCounts]]:
    """Yield term counts for ``(id, text)`` batches, grouped into shards of roughly ``shard_bytes`` of text."""
    pending, pending_bytes = [], 0
    for ids, texts in (batch.columns for batch in batches):
        for block in blocks(texts):
            pending.append(
                count_terms(ids[: len(block)].take(np.arange(len(block))), block)
            )
            ids = ids[len(block) :]
            pending_bytes = (
                pending_bytes + block.nbytes + _DOCUMENT_OVERHEAD_BYTES * len(block)
            )
            if pending_bytes >= shard_bytes:
                yield pending
                pending, pending_bytes = [], 0
    if pending:
        yield pending


def build_inverted_index(counts: list[TermCounts]) -> tuple[pa.Table, pa.Table]:
    """Build a shard's single ``(doc_ids, lengths)`` row and its ``(term, holders, headers, postings)`` table."""
    lengths = np.concatenate([part.lengths for part in counts])
    length_order = np.argsort(lengths, kind="stable")
    doc_maps = np.split(
        np.argsort(length_order), np.cumsum([len(part.lengths) for part in counts])
    )
    vocabulary = pa.concat_arrays(
        [part.vocabulary for part in counts]
    ).dictionary_encode()
    term_maps = np.split(
        vocabulary.indices.to_numpy().astype(int),
        np.cumsum([len(part.vocabulary) for part in counts]),
    )

    parts_with_maps = zip(counts, term_maps, doc_maps)
    keys = np.concatenate(
        [
            term_map[part.term] << 32 | doc_map[part.document]
            for part, term_map, doc_map in parts_with_maps
        ]
    )
    order = np.argsort(keys)
    keys = keys[order]
    frequency = np.concatenate([part.frequency for part in counts])[order]
    posting_lists = _compress_posting_lists(
        np.bincount(keys >> 32), (keys & 0xFFFFFFFF).astype(np.int32), frequency
    )

    columns = {
        "doc_ids": pa.concat_arrays([part.ids for part in counts]),
        "lengths": pa.array(lengths, pa.int32()),
    }
    documents = {
        name: pa.ListArray.from_arrays([0, len(col)], col.take(length_order))
        for name, col in columns.items()
    }
    return pa.table(documents), pa.table(
        {"term": vocabulary.dictionary, **posting_lists}
    )


def compute_block_offsets(holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return list offsets (in blocks) and block offsets (in postings) for concatenated lists of lengths ``holders``."""
    list_offsets = np.append(0, np.cumsum(-(-holders // BLOCK_POSTINGS)))
    list_ids = offsets_to_parent_indices(list_offsets)
    starts = (np.cumsum(holders) - holders)[list_ids] + (
        np.arange(len(list_ids)) - list_offsets[list_ids]
    ) * BLOCK_POSTINGS
    return list_offsets, np.append(starts, holders.sum())


def decompress(
    data: np.ndarray, first_documents: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode whole blocks into documents and term frequencies, given each block's first document and posting count."""
    offsets = np.append(0, np.flatnonzero(data < 0x80) + 1)
    shifts = 7 * (np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets)))
    values = np.add.reduceat((data & 0x7F).astype(np.int64) << shifts, offsets[:-1])
    cumulative_gaps = np.cumsum(values[::2])
    return (
        cumulative_gaps
        + np.repeat(first_documents - cumulative_gaps[np.cumsum(sizes) - sizes], sizes),
        values[1::2],
    )


def _compress_posting_lists(
    holders: np.ndarray, document: np.ndarray, frequency: np.ndarray
) -> dict[str, pa.Array]:
    """Encode each posting as two varints: the delta from the previous document in its block, and the term frequency."""
    list_offsets, block_offsets = compute_block_offsets(holders)
    starts = block_offsets[:-1]
    gaps = np.diff(document, prepend=np.int32(0))
    gaps[starts] = 0
    data, value_offsets = _encode_varints(np.column_stack([gaps, frequency]).ravel())
    byte_offsets = value_offsets[2 * block_offsets]

    headers = np.empty(len(starts), BLOCK_HEADER_DTYPE)
    headers["first"], headers["last"] = (
        document[starts],
        document[block_offsets[1:] - 1],
    )
    headers["top_frequency"], headers["bytes"] = np.maximum.reduceat(
        frequency, starts
    ), np.diff(byte_offsets)
    return {
        "holders": pa.array(holders, pa.int32()),
        "headers": to_binary_array(
            headers.view(np.uint8), list_offsets * BLOCK_HEADER_DTYPE.itemsize
        ),
        "postings": to_binary_array(data, byte_offsets[list_offsets]),
    }


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as unsigned LEB128 varints, and return the bytes and each value's byte offset."""
    widths = sum(
        (values >> bits > 0 for bits in (7, 14, 21, 28)), np.ones(len(values), np.int8)
    )
    offsets = np.append(np.int32(0), np.cumsum(widths, dtype=np.int32))
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values & 0x7F | has_more.astype(np.uint8) << 7
        values, positions = values[has_more] >> 7, positions[has_more] + 1
    return data, offsets
