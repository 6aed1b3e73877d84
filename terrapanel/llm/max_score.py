"""Top-k retrieval within a shard using Block-Max MaxScore (Turtle and Flood, 1995; Chakrabarti et al., ICDE 2011)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from terrapanel.llm.blocks import flatten_bytes, offsets_to_parent_indices
from terrapanel.llm.postings import (
    BLOCK_HEADER_DTYPE,
    compute_block_offsets,
    decompress,
)

# Documents are scanned in windows that grow by this factor. The score threshold is raised between windows.
_WINDOW_GROWTH_FACTOR = 4
# Limit on documents per window times query terms, so longer queries use smaller windows instead of more memory.
WINDOW_CELLS = 1 << 21


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, for safe bounds and exact ties. ``k1`` is rounded to tenths and ``b`` to hundredths."""

    k1: float = 1.2
    b: float = 0.75

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 1:
            raise ValueError("k1 must not be negative, and b must be between 0 and 1")

    def damping(
        self, lengths: np.ndarray, corpus_documents: int, corpus_terms: int
    ) -> np.ndarray:
        """Return ``1000 * k1 * (1 - b + b * length / mean length)`` per document, which is non-decreasing in length."""
        b_percent = round(100 * self.b)
        relative_lengths = (
            lengths.astype(object) * (b_percent * corpus_documents) // corpus_terms
        )
        return round(10 * self.k1) * (
            100 - b_percent + relative_lengths.astype(np.int64)
        )


def _impact_score(frequency: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
    """Return the unweighted score of a term in a document, in millionths."""
    frequency = frequency.astype(np.int64)
    return 1_000_000_000 * frequency // (1000 * frequency + length_norms)


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    sizes = stops - starts
    return np.arange(sizes.sum()) + np.repeat(stops - np.cumsum(sizes), sizes)


class PostingLists:
    """Reader for a shard's ``(holders, headers, postings)`` rows. Blocks are decompressed lazily and cached."""

    def __init__(self, table: pa.Table, length_norms: np.ndarray):
        self._damping = length_norms
        self._data, _ = flatten_bytes(table["postings"].combine_chunks())
        headers = flatten_bytes(table["headers"].combine_chunks())[0].view(
            BLOCK_HEADER_DTYPE
        )
        self._list_offsets, self._block_offsets = compute_block_offsets(
            table["holders"].to_numpy().astype(np.int64)
        )
        self._byte_offsets = np.append(0, np.cumsum(headers["bytes"], dtype=np.int64))
        self._firsts = headers["first"].astype(np.int64)
        # Pack the list id and document id into one key, so a single binary search finds the blocks of many lists.
        self._owners = offsets_to_parent_indices(self._list_offsets)
        self._first_keys = np.append(
            self._owners << 32 | self._firsts, np.iinfo(np.int64).max
        )
        self._last_keys = self._owners << 32 | headers["last"]

        self.block_maxima = np.append(
            _impact_score(headers["top_frequency"], length_norms[self._firsts]), 0
        )
        self.list_maxima = np.maximum.reduceat(
            self.block_maxima, self._list_offsets[:-1]
        )
        self.is_decompressed = np.zeros(len(headers), bool)
        self._documents, self._impacts = np.empty(
            (2, self._block_offsets[-1]), np.int32
        )

    def blocks_between(self, list_ids: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return the blocks of the given lists that overlap the document range ``[start, stop)``."""
        keys = list_ids << 32
        return _concat_ranges(
            self._last_keys.searchsorted(keys | start),
            self._first_keys.searchsorted(keys | stop),
        )

    def blocks_at(self, list_ids: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Return the block covering each (list, document) pair, or -1 (block maximum 0). Reads only headers."""
        keys = list_ids[:, None] << 32 | documents
        blocks = self._last_keys.searchsorted(keys)
        return np.where(self._first_keys[blocks] <= keys, blocks, -1)

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the list id, document and impact score of every posting in ``blocks``, which must be distinct."""
        if len(uncached := blocks[~self.is_decompressed[blocks]]):
            starts = self._block_offsets[uncached]
            stops = self._block_offsets[uncached + 1]
            data = self._data[
                _concat_ranges(
                    self._byte_offsets[uncached], self._byte_offsets[uncached + 1]
                )
            ]
            documents, frequencies = decompress(
                data, self._firsts[uncached], stops - starts
            )
            indices = _concat_ranges(starts, stops)
            self._documents[indices], self._impacts[indices] = documents, _impact_score(
                frequencies, self._damping[documents]
            )
            self.is_decompressed[uncached] = True
        starts = self._block_offsets[blocks]
        stops = self._block_offsets[blocks + 1]
        indices = _concat_ranges(starts, stops)
        return (
            np.repeat(self._owners[blocks], stops - starts),
            self._documents[indices],
            self._impacts[indices],
        )


def search_top_k(
    postings: PostingLists,
    weights: np.ndarray,
    query: np.ndarray,
    tie_order: np.ndarray,
    wanted: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``wanted`` documents with a positive score, and their scores, for the list ids in ``query``.

    Once ``wanted`` results are collected, their lowest score becomes the threshold. The lowest-scoring lists whose
    upper bounds sum to less than the threshold are *non-essential*: no document can qualify on those alone, so only
    the remaining lists generate candidates. Scores equal to the threshold stay eligible; ``tie_order`` breaks ties.
    """
    upper_bounds = weights[query] * postings.list_maxima[query]
    sorted_lists = query[np.argsort(upper_bounds)]
    cumulative_bounds = np.cumsum(np.sort(upper_bounds))
    top_documents = scores = np.empty(0, np.int64)
    start, stop = 0, _WINDOW_GROWTH_FACTOR * wanted
    while start < len(tie_order):
        stop = min(stop, len(tie_order), start + 1 + WINDOW_CELLS // len(query))
        threshold = scores[-1] if len(top_documents) == wanted else 1
        non_essential, essential = np.split(
            sorted_lists, [cumulative_bounds.searchsorted(threshold)]
        )
        candidates = _score_essential_lists(postings, weights, essential, start, stop)
        hits, hit_scores = _score_non_essential_lists(
            postings, weights, non_essential[::-1], *candidates, threshold
        )

        top_documents = np.append(top_documents, hits)
        scores = np.append(scores, hit_scores)
        top_indices = np.lexsort((tie_order[top_documents], -scores))[:wanted]
        top_documents = top_documents[top_indices]
        scores = scores[top_indices]
        start, stop = stop, _WINDOW_GROWTH_FACTOR * stop
    return top_documents, scores


def _score_essential_lists(
    postings: PostingLists,
    weights: np.ndarray,
    essential: np.ndarray,
    start: int,
    stop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window's documents with a nonzero score in the essential lists, and those partial scores."""
    list_ids, documents, impacts = postings.read(
        postings.blocks_between(essential, start, stop)
    )
    in_window = (start <= documents) & (documents < stop)
    scores = np.zeros(stop - start, np.int64)
    np.add.at(
        scores, documents[in_window] - start, (weights[list_ids] * impacts)[in_window]
    )
    indices = np.flatnonzero(scores)
    return indices + start, scores[indices]


def _score_non_essential_lists(
    postings: PostingLists,
    weights: np.ndarray,
    non_essential: np.ndarray,
    candidates: np.ndarray,
    scores: np.ndarray,
    threshold: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidates that meet the threshold, with their full scores.

    Each candidate starts from an upper bound that adds its block maximum in every non-essential list. The bounds are
    replaced with exact scores one list at a time, decompressing only blocks with a candidate that can still qualify.
    """
    blocks = postings.blocks_at(non_essential, candidates)
    upper_bounds = weights[non_essential, None] * postings.block_maxima[blocks]
    scores = scores + upper_bounds.sum(axis=0)
    active = np.flatnonzero(scores >= threshold)
    for row in np.flatnonzero(upper_bounds[:, active].any(axis=1)):
        weight = weights[non_essential[row]]
        list_blocks = blocks[row]
        bounds = upper_bounds[row]
        if len(pending := active[bounds[active] > 0]):
            _, documents, impacts = postings.read(np.unique(list_blocks[pending]))
            indices = documents.searchsorted(candidates[pending])
            scores[pending] += (
                weight * impacts[indices] * (documents[indices] == candidates[pending])
                - bounds[pending]
            )
            active = active[scores[active] >= threshold]
    return candidates[active], scores[active]
