"""Pure-Python reference for shingling and connected components, using all-pairs Jaccard similarity."""

import re
from fractions import Fraction
from itertools import combinations


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(
    texts: list[str], threshold: str, width: int = 5
) -> list[int]:
    """Label each text with the lowest index in its connected component. Shingle sets are stored as integer bitsets."""
    bit_positions: dict[tuple, int] = {}
    bitsets = [
        sum(
            1 << bit_positions.setdefault(shingle, len(bit_positions))
            for shingle in shingles(text, width)
        )
        for text in texts
    ]
    labels, (numerator, denominator) = (
        list(range(len(texts))),
        Fraction(threshold).as_integer_ratio(),
    )
    for (i, left), (j, right) in combinations(enumerate(bitsets), 2):
        if (
            left
            and denominator * (left & right).bit_count()
            >= numerator * (left | right).bit_count()
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
