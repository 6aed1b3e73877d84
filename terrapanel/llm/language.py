"""Language identification using prediction by partial matching (Cleary and Witten, 1984; Moffat's method C, 1990).

Each language is modeled as a tree of byte contexts with next-byte counts. The counts are frozen after training, and a
text is assigned to the language that encodes it in the fewest bits.

A *gram* is a byte n-gram packed into an integer, with the current byte in the lowest 8 bits and its context above.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapanel.frames import collect_bounded, create_local_df
from terrapanel.llm.blocks import (
    blocks,
    make_block_udf,
    flatten_bytes,
    configure_arrow_batch_size,
    release_memory,
)
from terrapanel.llm.expressions import sanitize_text
from terrapanel.sources.folders import ScratchFolder, materialize, get_shared_folder
from terrapanel.sources.storage import resolve_filesystem

UNDETERMINED_LANGUAGE = "und"
ORDER = 3
MAX_NGRAMS = 1_000_000
MAX_LANGUAGES = 2_000
GRAMS_AT_ONCE = 2 << 20
EVIDENCE_BYTES = 32
PREDICTION_TYPE = "STRUCT<lang: STRING, confidence: DOUBLE, bits_per_byte: DOUBLE>"

_MAX_PENDING_COUNTS = 1_000_000
_START_PADDING_BYTE = (
    0xFF  # Pads the context at the start of a text; never occurs in valid UTF-8.
)


class LanguageModel:
    """Frozen ``(lang, order, gram, count)`` statistics, with one loader per group of languages, ordered by name.

    A single group stays cached for the lifetime of a task. Multiple groups are loaded in turn for every block of
    texts, which is slower but gives the same code lengths.
    """

    def __init__(self, groups: Sequence[Callable[[], pa.Table]]):
        self.groups = groups

    def predict(self, text: Column | str = "text") -> Column:
        """Predict the language of a full text as a struct of ``lang``, ``confidence`` and ``bits_per_byte``.

        The confidence is the lower of two posterior probabilities with equal priors: among the trained languages, and
        against a baseline of 8 bits per byte. A long text is scaled to ``EVIDENCE_BYTES`` bytes at its mean cost, so
        that length alone does not turn a small margin into high confidence.

        Ties are broken by language name. Null texts, texts without letters, and all texts if the model is empty
        return ``und``, with confidence 0 and 8 bits per byte.
        """
        groups = self.groups
        return make_block_udf(
            lambda: _LanguageClassifier(groups).predict, PREDICTION_TYPE
        )(sanitize_text(text))

    def keep(
        self,
        documents: DataFrame,
        languages: Collection[str] | None = None,
        min_confidence: float = 0.5,
        max_bits_per_byte: float = 8.0,
    ) -> DataFrame:
        """Filter to rows confidently classified as one of ``languages`` (default: any trained language).

        All columns are preserved. A text that even its best language cannot compress is rejected. By default, an
        empty model only rejects texts without letters.
        """
        if not self.groups and languages is None:
            return documents.filter(F.col("text").rlike(r"\p{L}"))
        prediction = self.predict()
        is_target_language = (
            prediction.lang != UNDETERMINED_LANGUAGE
            if languages is None
            else prediction.lang.isin(*languages)
        )
        meets_thresholds = (prediction.confidence >= min_confidence) & (
            prediction.bits_per_byte < max_bits_per_byte
        )
        return documents.filter(is_target_language & meets_thresholds)


def train_language_model(
    documents: DataFrame, order: int = ORDER, max_grams: int = MAX_NGRAMS
) -> LanguageModel:
    """Train on contexts of up to ``order`` bytes from every full ``text`` with a letter and a non-null ``lang``.

    Duplicate rows are each counted, and no counts are pruned. ``max_grams`` does not affect results: it limits how
    many counts a task loads at a time, although a language is always loaded in full.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be between 0 and 6")
    configure_arrow_batch_size(documents.sparkSession)
    counts = materialize(
        documents.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
        .filter("lang IS NOT NULL")
        .mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "lang STRING, gram BIGINT, count BIGINT",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(order))))
        .groupBy(
            "lang",
            "order",
            F.expr("gram & (shiftleft(1L, 8 * (`order` + 1)) - 1)").alias("gram"),
        )
        .agg(F.sum("count").alias("count"))
    )
    return LanguageModel(_build_group_loaders(counts, max_grams))


def iter_context_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram at every byte of the concatenated texts, in chunks, with the text offsets within each chunk.

    Chunk size is bounded regardless of text length. Contexts span chunk boundaries, so chunking changes no n-grams.
    """
    data, offsets = _normalize_texts(texts)
    for start in range(0, len(data), GRAMS_AT_ONCE):
        context_start = max(start - order, 0)
        stop = min(start + GRAMS_AT_ONCE, len(data))
        text_starts = (
            offsets[(context_start <= offsets) & (offsets < stop)] - context_start
        )
        grams = data[context_start:stop].astype(np.int64)
        context_bytes = data[context_start:stop]
        for lag in range(1, order + 1):
            context_bytes = np.roll(context_bytes, 1)
            context_bytes[text_starts] = _START_PADDING_BYTE
            grams |= context_bytes.astype(np.int64) << 8 * lag
        yield grams[start - context_start :], np.clip(offsets, start, stop) - start


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the normalized texts and each text's offset.

    Texts are lowercased, and each run of non-letter ASCII is collapsed to one space, or removed at the start of a
    text, so that case, numbers and markup do not affect the prediction.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    is_separator = (data < ord("a")) | ((data > ord("z")) & (data < 0x80))
    drop_mask = is_separator & np.roll(is_separator, 1)
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    drop_mask[text_starts] = is_separator[text_starts]
    offsets = offsets - np.searchsorted(np.flatnonzero(drop_mask), offsets)
    return np.where(is_separator, np.uint8(ord(" ")), data)[~drop_mask], offsets


class ContextTree:
    """The context tree for one language, stored level by level as sorted arrays."""

    def __init__(self, counts: pa.Table):
        counts = counts.sort_by("gram")
        orders, grams, frequencies = (
            counts[name].to_numpy() for name in ("order", "gram", "count")
        )
        self.order = int(orders.max())
        self._levels: list[_Level] = []
        for order in range(self.order + 1):
            backoff_level = self._levels[-1] if order else None
            self._levels.append(
                _Level(
                    grams[orders == order], frequencies[orders == order], backoff_level
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte given its context.

        Encoding starts at the longest known context. If the byte was never seen there, an escape is encoded, weighted
        by the context's number of distinct successors. The next shorter context then excludes those successors. After
        the empty context, all unseen bytes are equally likely.
        """
        bits = np.zeros(len(grams))
        excluded_counts = np.zeros(len(grams))
        is_pending = np.ones(len(grams), bool)
        for level in reversed(self._levels):
            context_indices, is_known_context = _search_sorted(
                level.contexts, (grams & level.mask) >> 8
            )
            gram_indices, is_known_gram = _search_sorted(
                level.grams, grams & level.mask
            )
            encode_mask = is_pending & is_known_context
            weight = np.where(
                is_known_gram,
                level.counts[gram_indices],
                level.followers[context_indices],
            )
            total = (
                level.totals[context_indices]
                - excluded_counts
                + level.followers[context_indices]
            )
            bits[encode_mask] += np.log2(total[encode_mask] / weight[encode_mask])
            excluded_counts = np.where(
                is_known_context, level.weight_in_shorter[context_indices], 0
            )
            is_pending &= ~is_known_gram
        return bits + is_pending * np.log2(256 - len(self._levels[0].grams))


class _Level:
    """The n-grams of one order, with each context's total, number of distinct successors and their backoff counts."""

    def __init__(
        self, grams: np.ndarray, counts: np.ndarray, backoff_level: "_Level | None"
    ):
        self.grams, self.counts = grams, counts
        self.mask = backoff_level.mask << 8 | 0xFF if backoff_level else 0xFF
        self.contexts, starts, self.followers = np.unique(
            grams >> 8, return_index=True, return_counts=True
        )
        self.totals = np.add.reduceat(counts, starts)
        backoff_counts = (
            backoff_level.counts[
                np.searchsorted(backoff_level.grams, grams & backoff_level.mask)
            ]
            if backoff_level
            else counts
        )
        self.weight_in_shorter = np.add.reduceat(backoff_counts, starts)


class _LanguageClassifier:
    def __init__(self, groups: Sequence[Callable[[], pa.Table]]):
        self._groups = groups
        self._trees_of = lru_cache(maxsize=1)(_load_context_trees)

    def predict(self, texts: pa.Array) -> pa.Array:
        bits_by_language = {}
        byte_counts = np.zeros(len(texts))
        for group in self._groups:
            group_bits, byte_counts = _compute_code_lengths(
                self._trees_of(group), texts
            )
            bits_by_language |= group_bits

        bits = np.array([*bits_by_language.values()] or [byte_counts])
        is_classifiable = _has_letter(texts) & bool(bits_by_language)
        labels = pa.array([*bits_by_language, UNDETERMINED_LANGUAGE])
        fields = {
            "lang": labels.take(
                np.where(is_classifiable, bits.argmin(0), len(bits_by_language))
            ),
            "confidence": np.where(
                is_classifiable, _compute_confidence(bits, byte_counts), 0
            ),
            "bits_per_byte": np.where(
                is_classifiable, bits.min(0) / np.maximum(byte_counts, 1), 8
            ),
        }
        return pa.record_batch(fields).to_struct_array()


def _compute_confidence(bits: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    weight = EVIDENCE_BYTES / np.maximum(byte_counts, EVIDENCE_BYTES)
    min_bits = bits.min(0)
    posterior_vs_languages = 1 / np.exp2(weight * (min_bits - bits)).sum(0)
    posterior_vs_baseline = np.exp2(
        -np.logaddexp2(0, weight * (min_bits - 8 * byte_counts))
    )
    return np.minimum(posterior_vs_languages, posterior_vs_baseline)


def _load_context_trees(load: Callable[[], pa.Table]) -> dict[str, ContextTree]:
    counts = load()
    languages = sorted(counts["lang"].unique().to_pylist())
    return {
        language: ContextTree(counts.filter(pc.equal(counts["lang"], language)))
        for language in languages
    }


def _compute_code_lengths(
    trees: Mapping[str, ContextTree], texts: pa.Array
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return each text's code length in bits per language, and its normalized length in bytes."""
    bits = {language: np.zeros(len(texts)) for language in trees}
    byte_counts = np.zeros(len(texts))
    for grams, offsets in iter_context_ngrams(
        texts, max(tree.order for tree in trees.values())
    ):
        encoded = pa.array(grams).dictionary_encode()
        in_chunk = np.diff(offsets) > 0
        distinct_grams = encoded.dictionary.to_numpy()
        gram_indices = encoded.indices.to_numpy().astype(np.intp)
        byte_counts += np.diff(offsets)
        for language, tree in trees.items():
            bits[language][in_chunk] += np.add.reduceat(
                tree.code_lengths(distinct_grams)[gram_indices], offsets[:-1][in_chunk]
            )
    return bits, byte_counts


def _search_sorted(
    sorted_values: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return indices, sorted_values[indices] == wanted


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's highest-order n-grams, flushing partial aggregates whenever the buffer exceeds its limit."""
    pending_counts: list[pa.Table] = []

    def flush_counts() -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(pending_counts)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        pending_counts.clear()
        return (
            totals.rename_columns({"count_sum": "count"})
            .select(["lang", "gram", "count"])
            .to_batches()
        )

    release_memory()
    for batch in batches:
        batch = batch.filter(_has_letter(batch["text"]))
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in (
                chunk
                for block in blocks(texts)
                for chunk, _ in iter_context_ngrams(block, order)
            ):
                grams, counts = pc.value_counts(pa.array(chunk)).flatten()
                pending_counts.append(
                    pa.table(
                        {
                            "lang": pa.repeat(language, len(grams)),
                            "gram": grams,
                            "count": counts,
                        }
                    )
                )
                if sum(map(len, pending_counts)) > _MAX_PENDING_COUNTS:
                    yield from flush_counts()
    if pending_counts:
        yield from flush_counts()


def _build_group_loaders(
    counts: DataFrame, max_grams: int
) -> list[Callable[[], pa.Table]]:
    """Build count loaders: broadcast up to ``max_grams`` rows, or write groups of whole languages for tasks to read."""
    language_sizes = sorted(
        collect_bounded(counts.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    if sum(size for _, size in language_sizes) <= max_grams:
        broadcast_counts = counts.sparkSession.sparkContext.broadcast(counts.toArrow())
        return [lambda: broadcast_counts.value] if language_sizes else []

    assignments, group, remaining_capacity = [], -1, 0
    for language, size in language_sizes:
        group, remaining_capacity = (
            (group, remaining_capacity - size)
            if size <= remaining_capacity
            else (group + 1, max_grams - size)
        )
        assignments.append({"lang": language, "group": group})
    folder = ScratchFolder(get_shared_folder(counts.sparkSession), "languages")
    folder.hold(
        counts.join(
            create_local_df(counts.sparkSession, assignments, "lang STRING, group INT"),
            "lang",
        ),
        ["group"],
    )
    return [
        partial(_read_counts, (folder / f"group={group_id}").uri())
        for group_id in range(group + 1)
    ]


def _read_counts(uri: str) -> pa.Table:
    file_system, path = resolve_filesystem(uri)
    return pq.read_table(path, filesystem=file_system)
