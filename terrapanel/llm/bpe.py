"""Byte-level BPE encoding and decoding, with text split at boundaries that no merge can cross.

Every merge produces a vocabulary token. If two bytes are never adjacent in any token, no merge can join them, so the
text can be split between them and each side encoded independently. Combined with the pre-tokenizer's word boundaries,
this yields short fragments, most of them duplicates. Each block's fragments are deduplicated and encoded in a
vectorized batch, and their token ids are then concatenated.
"""

import json
import os
import re
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from terrapanel.errors import MissingInputError, SchemaMismatchError
from terrapanel.llm.blocks import (
    to_binary_array,
    make_block_udf,
    concat_by_offsets,
    flatten_bytes,
    release_memory,
)
from terrapanel.llm.expressions import sanitize_text
from terrapanel.sources.folders import Folder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4
MAX_LOOKUP_FRAGMENT_LENGTH = 32

_ROUND_TRIP_TYPE = "STRUCT<ids: BINARY, decoded: STRING>"

# A byte-level vocabulary maps printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_TO_CODEPOINT = {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES))
}

# English contraction suffixes (after the apostrophe) that the pre-tokenizer treats as separate words.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_UNKNOWN, _LETTER, _NUMBER, _SYMBOL, _SPACE = range(5)


class BytePairCodec:
    """Column functions for BPE encoding and decoding that match the ``tokenizers`` library for a given tokenizer file.

    ``path`` is a local path or cluster storage URI of a byte-level BPE file, and defaults to ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR``. The tokenizer is broadcast to the executors. Token ids are packed into one binary value of
    little-endian unsigned 32-bit integers, which a training data loader can memory-map directly.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        rules = _Rules.of(_read_tokenizer_config(spark, path))
        self._rules = spark.sparkContext.broadcast(tuple(rules))
        self._tokens = spark.sparkContext.broadcast(rules.tokens)
        # Parsing the file uses far more memory than the resulting rules need.
        release_memory()

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length into packed token ids. Null or empty text produces no ids.

        Special tokens are not added, but any that appear literally in the text are encoded as their ids.
        """
        rules = self._rules
        return make_block_udf(
            lambda: _FragmentEncoder(_Rules(*rules.value)).encode, "BINARY"
        )(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids into text, including special tokens. Null decodes to an empty string.

        Out-of-vocabulary ids are skipped, and incomplete UTF-8 sequences are replaced with U+FFFD.
        """
        tokens = self._tokens
        decoded_bytes = make_block_udf(
            lambda: partial(_decode_ids, tokens.value), "BINARY"
        )(F.coalesce(ids, F.lit(b"")))
        return sanitize_text(decoded_bytes.cast("string"))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text into a struct of ``ids`` and ``decoded``, using one Python worker instead of two."""
        rules, tokens = self._rules, self._tokens

        def encode_and_decode(encoder: _FragmentEncoder, block: pa.Array) -> pa.Array:
            ids = encoder.encode(block)
            fields = {
                "ids": ids,
                "decoded": _decode_ids(tokens.value, ids).cast(pa.string()),
            }
            return pa.record_batch(fields).to_struct_array()

        round_trip_udf = make_block_udf(
            lambda: partial(encode_and_decode, _FragmentEncoder(_Rules(*rules.value))),
            _ROUND_TRIP_TYPE,
        )
        return round_trip_udf(sanitize_text(text))


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a packed value."""
    return (F.octet_length(ids) / ID_BYTES).cast("bigint")


def _read_tokenizer_config(spark: SparkSession, path: str | None) -> dict:
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise MissingInputError(
                f"Pass a tokenizer file, or name the folder of {DEFAULT_TOKENIZER} in TOKENIZER_DIR"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    folder, filename = os.path.split(
        path if "://" in path else f"file://{os.path.abspath(path)}"
    )
    config = Folder(spark, folder).read_note(filename)
    if config is None:
        raise MissingInputError(f"{path} is not a tokenizer file")
    _validate_tokenizer_config(config)
    return config


def _validate_tokenizer_config(config: dict) -> None:
    """Reject options for which fragment-based encoding would not match the ``tokenizers`` library."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer.get("add_prefix_space")
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise SchemaMismatchError(
            "Only plain byte-level BPE without a normalizer or a prefix space is supported"
        )


def _build_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build an array of token bytes indexed by id, with a trailing empty entry for unknown ids."""
    code_point_to_byte = {
        code_point: byte for byte, code_point in _BYTE_TO_CODEPOINT.items()
    }
    added_tokens = {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    base_tokens = {
        token_id: token
        for token, token_id in tokenizer.get_vocab().items()
        if token_id not in added_tokens
    }
    tokens = {
        token_id: token.translate(code_point_to_byte).encode("latin-1")
        for token_id, token in base_tokens.items()
    } | added_tokens
    return pa.array(
        [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)], pa.binary()
    )


def _decode_ids(tokens: pa.Array, packed_ids: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(packed_ids)
    if (offsets % ID_BYTES).any():
        raise ValueError(f"Packed ids must have {ID_BYTES} bytes each")
    return concat_by_offsets(
        tokens.take(np.minimum(data.view("<u4"), len(tokens) - 1)), offsets // ID_BYTES
    )


def _pack_byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _find_mergeable_pairs(tokens: pa.Array) -> np.ndarray:
    """Return a boolean mask over all 65,536 byte pairs, marking those that occur within a token."""
    data, offsets = flatten_bytes(tokens)
    is_mergeable = np.zeros(1 << 16, bool)
    is_mergeable[_pack_byte_pairs(data)[~np.isin(np.arange(1, len(data)), offsets)]] = (
        True
    )
    return is_mergeable


def _pack_id_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class _Rules(NamedTuple):
    """Lookup tables for a tokenizer. ``merges`` holds one (left id, right id, merged id) row per rank."""

    definition: str
    tokens: pa.Array
    joinable: np.ndarray
    byte_ids: np.ndarray
    merges: np.ndarray

    @classmethod
    def of(cls, config: dict) -> "_Rules":
        config_json = json.dumps(config)
        vocab = config["model"]["vocab"]
        tokens = _build_token_bytes(Tokenizer.from_str(config_json))
        byte_ids = [
            vocab[chr(byte).translate(_BYTE_TO_CODEPOINT)] for byte in range(256)
        ]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            config_json,
            tokens,
            _find_mergeable_pairs(tokens),
            np.array(byte_ids, "<u4"),
            np.array(merges, "<u4"),
        )


class _CharacterClassifier:
    """Classifies characters as letters, numbers, symbols or whitespace.

    Each character's class is probed from the pre-tokenizer once and cached, which avoids Unicode version mismatches.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._known = np.full(0x110000, _UNKNOWN, np.uint8)
        self._learn(np.arange(0x80))

    def _learn(self, code_points: np.ndarray) -> None:
        probes = (("a", _LETTER), ("1", _NUMBER), ("!", _SYMBOL))
        for code_point in code_points.tolist():
            matches = (
                char_class
                for probe, char_class in probes
                if len(self._words(probe + chr(code_point))) == 1
            )
            self._known[code_point] = next(matches, _SPACE)

    def of(self, data: np.ndarray) -> np.ndarray:
        """Return the character class for each byte of UTF-8 data."""
        char_classes = self._known[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn(np.unique(code_points[self._known[code_points] == _UNKNOWN]))
        char_classes[non_ascii] = self._known[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return char_classes


def _find_word_starts(
    data: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of the byte-level pre-tokenizer's word starts. ``is_boundary`` delimits independent segments.

    A word is a run of one character class. If a word follows whitespace, the last whitespace character is split off,
    and becomes part of that word if it is a plain space. An apostrophe that starts a word forms a contraction when a
    known suffix follows.
    """
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1:-1]
    )
    is_start[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation_byte := (data[last_spaces] & 0xC0) == 0x80).any():
        last_spaces -= is_continuation_byte
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


class _FragmentEncoder:
    """Fragment-based BPE encoder, created once per task."""

    def __init__(self, rules: _Rules):
        tokenizer = Tokenizer.from_str(rules.definition)
        added_vocab = {
            token.content.encode(): token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._rules = rules
        self._model = tokenizer.model
        self._kinds = _CharacterClassifier(tokenizer)
        self._ranks = pd.Index(_pack_id_pairs(rules.merges[:, 0], rules.merges[:, 1]))
        self._added = re.compile(
            b"|".join(map(re.escape, sorted(added_vocab, key=len, reverse=True)))
            or b"(?!)"
        )
        self._added_tokens = pa.array(added_vocab, pa.binary())
        self._added_ids = np.array(list(added_vocab.values()), "<u4")

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        fragment_offsets = self._cuts(data, offsets)
        fragments = to_binary_array(data, fragment_offsets).dictionary_encode()
        return concat_by_offsets(
            self._merged(fragments.dictionary).take(fragments.indices),
            np.searchsorted(fragment_offsets, offsets),
        )

    def _merged(self, fragments: pa.Array) -> pa.Array:
        """Return the packed token ids of each fragment, starting from one id per byte and merging in place."""
        data, offsets = flatten_bytes(fragments)
        ids = self._rules.byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        added_indices = (
            pc.index_in(fragments, self._added_tokens).fill_null(-1).to_numpy()
        )
        ids[starts[added_indices >= 0]], counts[added_indices >= 0] = (
            self._added_ids[added_indices[added_indices >= 0]],
            1,
        )

        long_indices = np.flatnonzero(counts > MAX_LOOKUP_FRAGMENT_LENGTH)
        self._merge_side_by_side(ids, starts, counts)
        # Use the library for long fragments: the vectorized merge is quadratic in length, but its merge queue is not.
        for index in long_indices.tolist():
            tokens = self._model.tokenize(
                fragments[index].as_py().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
            ids[starts[index] :][: len(tokens)], counts[index] = [
                token.id for token in tokens
            ], len(tokens)
        in_use = np.arange(len(ids)) < np.repeat(starts + counts, np.diff(offsets))
        return to_binary_array(ids[in_use], ID_BYTES * np.append(0, np.cumsum(counts)))

    def _merge_side_by_side(
        self, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Apply vectorized BPE merges, updating ``ids`` and ``counts`` in place.

        Fragments of equal width form a matrix in which each row merges its leftmost lowest-ranked pair. Merged rows
        are one id shorter and are processed with the fragments of the next width. Rows with no merge left are done.
        """
        rows = np.zeros(0, int)
        matrix = np.zeros((0, MAX_LOOKUP_FRAGMENT_LENGTH), ids.dtype)
        for width in range(MAX_LOOKUP_FRAGMENT_LENGTH, 1, -1):
            new_rows = np.flatnonzero(counts == width)
            columns = np.arange(width)
            rows = np.append(rows, new_rows)
            matrix = np.vstack([matrix, ids[starts[new_rows, None] + columns]])
            ranks = self._ranks.get_indexer(
                _pack_id_pairs(matrix[:, :-1], matrix[:, 1:]).ravel()
            ).reshape(-1, width - 1)
            merge_positions = ranks.view(np.uintp).argmin(
                axis=1
            )  # Viewed as unsigned, -1 (no rank) sorts last.
            best_ranks = ranks[np.arange(len(rows)), merge_positions]
            done = best_ranks < 0
            ids[starts[rows[done], None] + columns], counts[rows[done]] = (
                matrix[done],
                width,
            )
            matrix = np.where(
                columns[:-1] < merge_positions[:, None], matrix[:, :-1], matrix[:, 1:]
            )
            matrix[np.arange(len(rows)), merge_positions] = self._rules.merges[
                best_ranks, 2
            ]
            rows, matrix = rows[~done], matrix[~done]
        ids[starts[rows]], counts[rows] = matrix[:, 0], 1

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets of all fragments. An added token is a single fragment and acts as a word boundary."""
        bounds = offsets.tolist()
        added_spans = [
            match.span()
            for text_span in zip(bounds, bounds[1:])
            for match in self._added.finditer(data, *text_span)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[np.array(added_spans, int)] = True

        split_mask = _find_word_starts(data, self._kinds.of(data), is_boundary)
        split_mask[1:-1] |= ~self._rules.joinable[_pack_byte_pairs(data)]
        for start, end in added_spans:
            split_mask[start + 1 : end] = False
        return np.flatnonzero(split_mask)
