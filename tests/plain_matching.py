"""Pure-Python reference implementations of edit distance and brute-force fuzzy matching of posts."""

from collections import Counter
from collections.abc import Iterable

from tests.support import fetch_sql_rows


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_matches(raw_posts: Iterable[str], input_dir: str) -> set[tuple]:
    """Return the expected matches against the post lookup in ``input_dir``, with a maximum edit distance of 2."""
    lookup = {
        row["post_key"]: row
        for row in fetch_sql_rows("FROM dedupe_post_lookup", input_dir)
    }
    matches = set()
    for raw_post, row_count in Counter(raw_posts).items():
        candidates = sorted(
            (distance, post_key)
            for post_key in lookup
            if (distance := edit_distance(raw_post, post_key)) <= 2
        )
        distance, post_key = candidates[0] if candidates else (None, None)
        is_ambiguous = len(candidates) > 1 and candidates[1][0] == distance
        location = {} if is_ambiguous else lookup.get(post_key, {})
        matches.add(
            (
                raw_post,
                row_count,
                len(candidates),
                post_key,
                distance,
                is_ambiguous,
                location.get("iso3"),
                location.get("country"),
            )
        )
    return matches
