"""Word shingling, circulant MinHash signatures (Li and Li, ICML 2022), and exact Jaccard similarity."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from terrapanel.llm.blocks import offsets_to_parent_indices, split_words

UNIVERSE_BITS = 22
SKETCH_TYPE = "STRUCT<n_shingles: BIGINT, set_digest: BINARY, bands: ARRAY<BIGINT>>"

_SHINGLE_BATCH_SIZE = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Texts match if their ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    A signature has up to ``coordinates`` values. The band length is the largest that keeps the false negative rate at
    or below ``miss_rate`` for pairs exactly at the threshold. The rate is much lower for more similar pairs.
    """

    threshold: float = 0.8
    width: int = 5
    coordinates: int = 256
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1 or not self.band_length:
            raise ValueError(
                "The threshold must be above 0, at most 1, and high enough for this many coordinates"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    @property
    def band_length(self) -> int:
        def false_negative_rate(length: int) -> float:
            return (1 - self.threshold**length) ** (self.coordinates // length)

        return max(
            (
                n
                for n in range(1, self.coordinates + 1)
                if false_negative_rate(n) <= self.miss_rate
            ),
            default=0,
        )

    def holds(
        self,
        intersection_size: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair meets the Jaccard threshold, given its intersection size and set sizes."""
        numerator, denominator = self.ratio
        return denominator * intersection_size >= numerator * (
            left_size + right_size - intersection_size
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. Fewer than ``width`` words form one shingle."""
        words, offsets = split_words(texts)
        vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.indices.to_numpy()
        ]

        word_counts = np.diff(offsets)
        shingle_offsets = np.append(
            0, np.cumsum(np.maximum(word_counts - self.width + 1, word_counts > 0))
        )
        text_ids = offsets_to_parent_indices(shingle_offsets)
        starts = np.arange(len(text_ids)) + (offsets - shingle_offsets)[text_ids]
        ends = offsets[1:][text_ids]
        shingles = word_hashes[starts]
        for step in range(1, self.width):
            extended = _combine_hashes(
                shingles, word_hashes.take(starts + step, mode="clip")
            )
            shingles = np.where(starts + step < ends, extended, shingles)
        return [
            _deduplicate_sorted(text_shingles)
            for text_shingles in np.split(shingles, shingle_offsets[1:-1])
        ]


class CirculantMinHash:
    """MinHash with two permutations: one permutes the universe, and the other is circularly shifted per coordinate.

    An element's ranks under all shifts are contiguous, so a signature is the elementwise minimum of table slices.
    """

    def __init__(self, similarity: SimilarityConfig):
        self._similarity = similarity
        self._band_length = similarity.band_length
        self._coordinates = (
            similarity.coordinates // self._band_length * self._band_length
        )
        rng = np.random.RandomState(similarity.seed)
        universe = np.arange(1 << UNIVERSE_BITS, dtype=np.uint32)
        self.initial = rng.permutation(universe)
        self.shifted = rng.permutation(universe)
        wrapped = np.append(self.shifted, self.shifted[: self._coordinates - 1])
        self._ranks = sliding_window_view(wrapped, self._coordinates)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return ``min(shifted[initial[element] + k])`` per coordinate ``k``; an element is a hash's leading bits."""
        indices = self.initial[shingles >> np.uint64(64 - UNIVERSE_BITS)]
        minima = np.full(self._coordinates, 1 << UNIVERSE_BITS, np.uint32)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                self._ranks[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=minima,
            )
        return minima

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the size and 128-bit digest of each text's shingle set, and one hash per signature band."""
        sets = self._similarity.shingle_sets(texts)
        bands = np.stack([self.signature(shingles) for shingles in sets]).reshape(
            len(sets), -1, self._band_length
        )
        band_hashes = np.arange(1, bands.shape[1] + 1, dtype=np.uint64)
        for position in range(self._band_length):
            band_hashes = _combine_hashes(band_hashes, bands[:, :, position])
        fields = {
            "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
            "set_digest": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            "bands": to_hash_list_array(band_hashes),
        }
        return pa.record_batch(fields).to_struct_array()


def to_hash_list_array(hash_arrays: Sequence[np.ndarray]) -> pa.Array:
    """Convert arrays of hashes to an ``ARRAY<BIGINT>`` column."""
    offsets = np.append(0, np.cumsum([len(hashes) for hashes in hash_arrays])).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(hash_arrays).view(np.int64))


def _combine_hashes(prefix_hash: np.ndarray, next_value: np.ndarray) -> np.ndarray:
    """Return the hash of a sequence after appending ``next_value``."""
    mixed = prefix_hash * _HASH_MULTIPLIER
    return (mixed ^ mixed >> np.uint64(29)) + next_value


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])
