"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003), as Spark SQL expressions."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapanel.llm.expressions import let, sanitize_text

# Matches words of up to 24 characters in space-delimited scripts (below U+0E00), and single characters otherwise.
WORD_PATTERN = r"[\x{21}-\x{DFF}]{1,24}|\S"
CHARACTER_PATTERN = r"\S"

# A SQL array accumulator is copied on every append, so the rolling hash is computed in short, independent runs.
_RUN = 16


@dataclass(frozen=True)
class Winnowing:
    """Hashes each n-gram of ``gram`` tokens and selects the minimum of each sliding window of ``window`` hashes.

    Tokens are the matches of the regular expression ``unit`` in the lowercased text, so case and spacing are ignored.
    Two texts that share :attr:`guarantee` consecutive tokens always share a selected hash from that span, and a match
    of fewer than ``gram`` tokens is never reported. About ``2 / (window + 1)`` of the hashes are selected.
    """

    gram: int = 3
    window: int = 6
    unit: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 1 <= self.gram < 64 or self.window < 1:
            raise ValueError("A gram has 1 to 63 units, and a window at least one hash")

    @property
    def guarantee(self) -> int:
        return self.gram + self.window - 1

    def fingerprint(self, text: Column | str) -> Column:
        """Return the selected ``(hash, position)`` pairs of a text, ordered by position (a zero-based token offset).

        Ties within a window go to the rightmost hash. A text shorter than an n-gram or a window yields one pair, and a
        null text or one without tokens yields none. Runs in time linear in the text length.
        """
        return let(self.gram_hashes(text), self._window_minima)

    def gram_hashes(self, text: Column | str) -> Column:
        """Return the rolling hash of each n-gram: a cyclic polynomial over the 64-bit hashes of its tokens."""
        tokens = F.regexp_extract_all(F.lower(sanitize_text(text)), F.lit(self.unit), 0)

        def pad_hashes(hashes: Column) -> Column:
            padded = F.concat(
                hashes,
                F.array_repeat(F.lit(0).cast("bigint"), self.gram - F.size(hashes)),
            )
            return F.when(F.size(hashes).between(1, self.gram - 1), padded).otherwise(
                hashes
            )

        return let(
            let(F.transform(tokens, lambda token: F.xxhash64(token)), pad_hashes),
            self._rolled,
        )

    def _rolled(self, hashes: Column) -> Column:
        num_grams = F.size(hashes) - self.gram + 1

        def append_next_hash(acc: Column, start: Column) -> Column:
            outgoing = _rotate_left(hashes[start - 1], self.gram)
            incoming = hashes[start + (self.gram - 1)]
            return F.array_append(
                acc, _xor(_rotate_left(F.element_at(acc, -1), 1), outgoing, incoming)
            )

        def hash_run(start: Column) -> Column:
            initial = _xor(
                *(
                    _rotate_left(hashes[start + i], self.gram - 1 - i)
                    for i in range(self.gram)
                )
            )
            return F.aggregate(
                _range(start + 1, F.least(start + _RUN, num_grams)),
                F.array(initial),
                append_next_hash,
            )

        return F.flatten(F.transform(_range(F.lit(0), num_grams, _RUN), hash_run))

    def _window_minima(self, hashes: Column) -> Column:
        def expand_windows(argmins: Column, span: int) -> Column:
            """Extend the argmin of every ``span`` hashes to that of every full window by repeated doubling."""
            if span == self.window:
                return select_hashes(argmins)
            step = min(span, self.window - span)

            def merge_argmins(left: Column, start: Column) -> Column:
                return F.when(
                    hashes[F.get(argmins, start + step)] <= hashes[left],
                    argmins[start + step],
                ).otherwise(left)

            return let(
                F.transform(argmins, merge_argmins),
                lambda merged: expand_windows(merged, span + step),
            )

        def select_hashes(argmins: Column) -> Column:
            def is_new_minimum(position: Column, start: Column) -> Column:
                is_full_window = start <= F.size(hashes) - self.window
                return (start == 0) | (
                    (position != F.get(argmins, start - 1)) & is_full_window
                )

            positions = F.filter(argmins, is_new_minimum)
            return F.transform(
                positions,
                lambda pos: F.struct(hashes[pos].alias("hash"), pos.alias("position")),
            )

        return let(
            _range(F.lit(0), F.size(hashes)), lambda indices: expand_windows(indices, 1)
        )


def fingerprint_documents(
    documents: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text``. Keeps duplicate rows and does not shuffle."""
    return documents.withColumn("fingerprint", winnowing.fingerprint("text"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    intersection = F.array_intersect(left["hash"], right["hash"])
    union = F.array_union(left["hash"], right["hash"])
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``HASH@position`` entries (hexadecimal hash, decimal position)."""
    entries = F.transform(
        fingerprint,
        lambda pair: F.concat_ws("@", F.hex(pair["hash"]), pair["position"]),
    )
    return F.array_join(entries, " ")


def _range(start: Column, stop: Column, step: int = 1) -> Column:
    """Build an array like Python's ``range``; plain ``sequence`` would count down instead of being empty."""
    return F.when(start < stop, F.sequence(start, stop - 1, F.lit(step))).otherwise(
        F.array()
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )


def _xor(*values: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseXOR(right), values)
