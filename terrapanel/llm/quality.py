"""Text quality classifier based on Bradley-Terry ranking.

A text's *strength* is a linear function of its format and spelling features. One text is preferred over another with
probability ``sigmoid(difference of their strengths)``. Pairwise preferences do not determine an intercept, so the
acceptance threshold is calibrated afterwards, at a quantile of the strengths over the whole corpus.

Labels rarely cover obvious junk, so training adds implicit preferences: a preferred text also ranks above *synthetic
negatives*, which are preferred texts with randomized letters, runs of a single letter, and the empty text.
"""

import math
import zlib
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapanel.functions.quoting import to_columns
from terrapanel.llm.blocks import (
    make_block_udf,
    flatten_bytes,
    offsets_to_parent_indices,
    release_memory,
    split_words,
)
from terrapanel.llm.expressions import sanitize_text
from terrapanel.llm.spelling import hash_trigrams, compute_trigram_surprisal
from terrapanel.sources.folders import materialize

MAX_EXAMPLES = 10_000
MAX_PREFERENCES = 40_000
MIN_PAIRS_PER_DOCUMENT = 4
L2_PENALTY = 1e-6

# Strengths are counted in fixed-width bins. Out-of-range values are clipped to the outermost bins.
_HISTOGRAM_BIN_WIDTH = 1 / 32
_HISTOGRAM_RANGE = 256
_NEWTON_STEPS = 50
_PAIR_BATCH_SIZE = 1024
# Shorter texts can still look plausible after their letters are randomized.
_MIN_SYNTHETIC_NEGATIVE_LETTERS = 200

# Byte classes, numbered from 1. Lowercase letters and non-ASCII bytes are class 0.
_BYTE_CLASSES = (
    ascii_uppercase,
    digits,
    " \t",
    "\r\n",
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_COUNT = len(_BYTE_CLASSES) + 1
FEATURE_COUNT = _BYTE_CLASS_COUNT * _BYTE_CLASS_COUNT + 9


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Linear model over :func:`extract_text_features`, with corpus trigram surprisal and an acceptance threshold."""

    weights: tuple[float, ...]
    surprise: np.ndarray
    decoy_strengths: np.ndarray
    threshold: float = 0.0

    def strength(self, text: Column | str = "text") -> Column:
        """Return the Bradley-Terry strength. It depends only on the text and is finite even for null or empty text."""
        weights = np.array(self.weights)
        surprisal = self.surprise

        def compute_strengths(block: pa.Array) -> pa.Array:
            return pa.array(
                (extract_text_features(block, surprisal) * weights).sum(axis=1)
            )

        return make_block_udf(lambda: compute_strengths, "DOUBLE")(sanitize_text(text))

    def score(self, documents: DataFrame, threshold_score: float = 0.5) -> DataFrame:
        """Add or replace a ``score`` column from 0 to 1. A text at the threshold scores ``threshold_score``."""
        log_odds = (
            self.strength()
            - self.threshold
            + math.log(threshold_score / (1 - threshold_score))
        )
        return documents.withColumn("score", 1 / (1 + F.exp(-log_odds)))

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return the rows at or above the threshold, with all columns. Identical texts are kept or dropped together."""
        return documents.filter(self.strength() >= self.threshold)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a ranking model on preferences derived from ``(doc_id, quality)`` labels, then calibrate its threshold.

    Weights are fitted on at most ``max_examples`` documents per class; calibration uses all documents and labels.
    Quality 1 is good and 0 is bad. Other values, labels for unknown or null ids, and conflicting labels are ignored.
    If either class is missing, all texts tie and are accepted, unless all labels are bad.
    """
    valid_labels = labels.filter("quality IN (0, 1)").select("doc_id", "quality")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    matched_labels = materialize(
        consistent_labels.join(
            documents.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    )
    model = fit_ranking(
        documents,
        preferences_from_labels(matched_labels, max_examples),
        MIN_PAIRS_PER_DOCUMENT * max_examples,
    )
    release_memory()
    return calibrate_threshold(model, documents, matched_labels, reject_share)


def preferences_from_labels(
    labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Build ``(winner_id, loser_id)`` pairs from at most ``max_examples`` documents per class, sampled by hash.

    Every sampled document appears in at least ``MIN_PAIRS_PER_DOCUMENT`` pairs.
    """

    def sample_ids(quality: int) -> np.ndarray:
        doc_ids = labels.filter(F.col("quality") == quality).select(
            F.col("doc_id").cast("bigint")
        )
        return (
            doc_ids.orderBy(F.xxhash64("doc_id"))
            .limit(max_examples)
            .toArrow()[0]
            .to_numpy()
        )

    positives = sample_ids(1)
    negatives = sample_ids(0)
    n_pairs = (
        MIN_PAIRS_PER_DOCUMENT * max(len(positives), len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    losers = np.random.RandomState(0).permutation(np.resize(negatives, n_pairs))
    return labels.sparkSession.createDataFrame(
        pa.table({"winner_id": np.resize(positives, n_pairs), "loser_id": losers})
    )


def fit_ranking(
    documents: DataFrame, preferences: DataFrame, max_preferences: int = MAX_PREFERENCES
) -> QualityModel:
    """Minimize the logistic loss on the feature differences of ``(winner_id, loser_id)`` pairs.

    Uses at most ``max_preferences`` pairs, sampled by hash, and also pairs each winner with a synthetic negative.
    Pairs with an unknown or null id are ignored.
    """
    pairs = preferences.select("winner_id", "loser_id").dropna()
    sample = (
        pairs.orderBy(F.xxhash64("winner_id", "loser_id"))
        .limit(max_preferences)
        .toArrow()
    )
    winners, losers = (column.to_numpy() for column in sample.columns)
    sampled_ids = documents.sparkSession.createDataFrame(
        pa.table({"doc_id": np.union1d(winners, losers)})
    )

    surprisal = compute_trigram_surprisal(documents)

    def extract_paired_features(block: pa.Array) -> pa.Array:
        return pa.array(
            list(
                np.hstack(
                    [
                        extract_text_features(block, surprisal),
                        extract_text_features(_randomize_letters(block), surprisal),
                    ]
                )
            )
        )

    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    )
    featurized = examples.select(
        "doc_id",
        make_block_udf(lambda: extract_paired_features, "ARRAY<FLOAT>")(
            sanitize_text()
        ).alias("both"),
    )
    feature_table = (
        featurized.groupBy("doc_id").agg(F.min("both")).toArrow().sort_by("doc_id")
    )
    ids = feature_table[0].to_numpy()
    paired_features = (
        feature_table[1]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 2, FEATURE_COUNT)
    )

    is_matched = np.isin(winners, ids) & np.isin(losers, ids)
    winners = np.searchsorted(ids, winners[is_matched])
    losers = np.searchsorted(ids, losers[is_matched])
    # Rows of ``features`` alternate between each text and its randomized copy, followed by the single-letter runs.
    letter_runs = pa.array(
        [letter * length for letter in ascii_lowercase for length in (0, 300, 3_000)]
    )
    features = np.vstack(
        [
            paired_features.reshape(-1, FEATURE_COUNT),
            extract_text_features(letter_runs, surprisal),
        ],
        dtype=np.float32,
    )
    unique_winners = np.unique(winners)
    synthetic_rows = 2 * np.roll(unique_winners, 1) + 1
    synthetic_rows[::2] = 2 * len(ids) + np.arange(len(synthetic_rows[::2])) % len(
        letter_runs
    )
    differences = features[2 * np.append(winners, unique_winners)]
    differences -= features[np.append(2 * losers, synthetic_rows)]
    weights = fit_bradley_terry(differences)
    return QualityModel(
        tuple(weights.tolist()), surprisal, features[synthetic_rows] @ weights
    )


def _randomize_letters(texts: pa.Array) -> pa.Array:
    """Randomize the letters a to z, seeded by the text so retries agree. Texts with too few of them become empty."""

    def randomize(text: bytes) -> bytes:
        data = np.frombuffer(text, np.uint8).copy()
        positions = np.flatnonzero((data >= ord("a")) & (data <= ord("z")))
        data[positions] = np.random.default_rng(zlib.crc32(text)).integers(
            ord("a"), ord("z") + 1, len(positions)
        )
        return (
            data.tobytes() if len(positions) >= _MIN_SYNTHETIC_NEGATIVE_LETTERS else b""
        )

    return pa.array(map(randomize, texts.cast(pa.binary()).to_pylist()), pa.string())


def fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Minimize the mean of ``-log sigmoid(difference . weights)`` plus an L2 penalty, using Newton's method."""
    weights = np.zeros(differences.shape[1])
    n_pairs = max(len(differences), 1)
    batches = np.array_split(differences, n_pairs // _PAIR_BATCH_SIZE + 1)

    def loss(candidate: np.ndarray) -> float:
        total_log_loss = sum(
            np.logaddexp(0, -(batch @ candidate)).sum() for batch in batches
        )
        return total_log_loss / n_pairs + L2_PENALTY / 2 * (candidate @ candidate)

    for _ in range(_NEWTON_STEPS):
        gradient = L2_PENALTY * weights
        hessian = L2_PENALTY * np.eye(len(weights))
        for batch in batches:
            error_prob = np.exp(-np.logaddexp(0, batch @ weights))
            gradient -= error_prob @ batch / n_pairs
            hessian += (batch.T * (error_prob * (1 - error_prob))) @ batch / n_pairs
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-14:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def calibrate_threshold(
    model: QualityModel,
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
) -> QualityModel:
    """Return the model with its threshold set to the ``reject_share`` quantile of all document strengths.

    The quantile comes from an exact histogram, so it falls between two bins and never splits equal strengths.
    If ``reject_share`` is None, the threshold that misclassifies the fewest ``labels`` is used. Ties are broken by the
    fewest accepted synthetic negatives, then by the widest margin. ``labels`` must have one row per ``doc_id``.
    """
    strength_bin = F.floor(
        F.greatest(
            F.least(model.strength(), F.lit(_HISTOGRAM_RANGE)), F.lit(-_HISTOGRAM_RANGE)
        )
        / _HISTOGRAM_BIN_WIDTH
    ).alias("step")
    counts_by_id = (
        documents.select("doc_id", strength_bin).groupBy("doc_id", "step").count()
    )
    labelled = counts_by_id.join(labels.select("doc_id", "quality"), "doc_id", "left")
    aggregates = to_columns(
        "sum(count)", "count_if(quality = 1)", "count_if(quality = 0)"
    )
    histogram = labelled.groupBy("step").agg(*aggregates).collect()
    if not histogram:
        return model
    synthetic_bins = np.floor(
        np.clip(model.decoy_strengths, -_HISTOGRAM_RANGE, _HISTOGRAM_RANGE)
        / _HISTOGRAM_BIN_WIDTH
    )
    entries = np.array(
        [(*row, 0) for row in histogram]
        + [(bin_id, 0, 0, 0, 1) for bin_id in synthetic_bins]
    )
    bins, bin_indices = np.unique(entries[:, 0], return_inverse=True)
    doc_counts, positives, negatives, synthetic_counts = (
        np.bincount(bin_indices, counts) for counts in entries.T[1:]
    )

    lower = np.append(bins[0] - 2, bins + 1) * _HISTOGRAM_BIN_WIDTH
    upper = np.append(bins, bins[-1] + 3) * _HISTOGRAM_BIN_WIDTH
    rejected, error_delta, rejected_synthetic = (
        np.append(0, np.cumsum(values))
        for values in (doc_counts, positives - negatives, synthetic_counts)
    )
    if reject_share is None:
        cutoff_index = (
            np.lexsort((lower - upper, -rejected_synthetic, error_delta))[0]
            if negatives.any()
            else 0
        )
    else:
        cutoff_index = np.abs(rejected / doc_counts.sum() - reject_share).argmin()
    return replace(
        model, threshold=float(lower[cutoff_index] + upper[cutoff_index]) / 2
    )


def extract_text_features(texts: pa.Array, surprisal: np.ndarray) -> np.ndarray:
    """Return one feature vector per text: byte-class bigram frequencies, mean and mean squared trigram ``surprisal``,
    the rate of consecutive repeated bytes, normalized length, an empty-text flag, and word repetition rates.

    All features are between 0 and 1. They are smoothed towards zero for short texts, which provide little evidence.
    """
    data, offsets = flatten_bytes(texts)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_BYTE_CLASSES, 1):
        class_lookup[list(characters.encode())] = class_id
    classes = class_lookup[data]
    trigram_surprisal = surprisal[hash_trigrams(data)]
    is_repeat = data[1:] == data[:-1]
    bigrams = classes[:-1] * np.uint8(_BYTE_CLASS_COUNT) + classes[1:]

    bigram_counts, spelling_stats = [], []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        bigram_slice = slice(start, max(start, end - 1))
        text_surprisal = trigram_surprisal[start : max(start, end - 2)].astype(float)
        bigram_counts.append(
            np.bincount(bigrams[bigram_slice], minlength=_BYTE_CLASS_COUNT**2)
        )
        spelling_stats.append(
            (
                text_surprisal.sum(),
                np.square(text_surprisal).sum(),
                np.count_nonzero(is_repeat[bigram_slice]),
            )
        )
    lengths = np.diff(offsets)[:, None]
    normalized = [
        np.sqrt(bigram_counts / (lengths + 100)),
        spelling_stats / (lengths + 100),
        lengths / (lengths + 100),
    ]
    return np.column_stack(
        [*normalized, lengths == 0, *_compute_repetition_features(texts)]
    )


def _compute_repetition_features(texts: pa.Array) -> list[np.ndarray]:
    """Return the rates of consecutive repeated words, duplicate words, duplicate bigrams and the most frequent word."""
    encoded, offsets = split_words(texts)
    vocab_size = max(len(encoded.dictionary), 1)
    text_ids = offsets_to_parent_indices(offsets)
    word_ids = encoded.indices.to_numpy()
    word_keys = text_ids * vocab_size + word_ids
    bigram_keys = (word_keys[:-1] * vocab_size + word_ids[1:])[
        text_ids[:-1] == text_ids[1:]
    ]

    def count_repeats(keys: np.ndarray, keys_per_text: int) -> np.ndarray:
        return np.bincount(
            keys[1:][keys[1:] == keys[:-1]] // keys_per_text, minlength=len(texts)
        )

    unique_keys, frequencies = np.unique(word_keys, return_counts=True)
    max_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequency, unique_keys // vocab_size, frequencies)
    duplicate_counts = np.bincount(
        unique_keys // vocab_size, frequencies - 1, len(texts)
    )
    counts = (
        count_repeats(word_keys, vocab_size),
        duplicate_counts,
        count_repeats(np.sort(bigram_keys), vocab_size**2),
        max_frequency,
    )
    return [count / (np.diff(offsets) + 10) for count in counts]
