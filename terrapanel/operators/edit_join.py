"""Exact edit-distance join for strings. An edit inserts, deletes or replaces one code point.

Each string gets *signatures* such that any matching pair must share at least one. An equi-join on the signatures
generates the candidate pairs, and their distance is computed as part of that join.

- An edit changes at most ``q`` of a string's q-grams. With the q-grams ordered rarest first, two strings within ``k``
  edits therefore share one of their first ``q * k + 1``, at nearly the same position (Xiao, Wang and Lin, VLDB 2008).
- Short strings have too few q-grams for prefix filtering, and those are too common. However, two strings within ``k``
  edits become equal after at most ``k`` deletions from each, and a short string has few such deletion variants
  (Mor and Fraenkel, 1982).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.frames import join_null_safe
from terrapanel.sources.folders import materialize

GRAM_LENGTH = 3
MAX_EDITS = 3


def edit_distance_join(
    typed_df: DataFrame, known_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return ``(typed, known, distance)`` for all pairs within ``max_edits`` across two single-column DataFrames.

    Input strings are deduplicated, and nulls never match.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"Choose between 0 and {MAX_EDITS} edits")
    combined_df = (
        typed_df.toDF("text")
        .selectExpr("*", "TRUE AS is_typed")
        .union(known_df.selectExpr("*", "FALSE"))
    )
    texts_df = materialize(
        combined_df.dropna().distinct().selectExpr("*", "length(text) AS length")
    )
    distance = F.expr(f"levenshtein(typed, known, {max_edits})")
    return (
        generate_candidate_pairs(texts_df, max_edits)
        .withColumn("distance", distance)
        .filter("distance >= 0")
        .distinct()
    )


def generate_candidate_pairs(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Return one ``(typed, known)`` pair per shared signature, given ``(text, is_typed, length)`` rows."""
    max_short_length = GRAM_LENGTH * (max_edits + 2)
    variants_df = _hash_deletion_variants(
        texts_df.filter(f"length <= {max_short_length + max_edits}"), max_edits
    )
    variant_pairs_df = _select_join_side(variants_df, "typed", "variant").join(
        _select_join_side(variants_df, "known", "variant"), "variant"
    )

    grams_df = materialize(
        _select_rarest_grams(
            texts_df.filter(f"length > {max_short_length}"), GRAM_LENGTH * max_edits + 1
        )
    )
    probe_df = _select_join_side(
        grams_df,
        "typed",
        "gram",
        "place",
        f"explode(sequence(length - {max_edits}, length + {max_edits})) AS length",
    )
    index_df = _select_join_side(
        grams_df, "known", "gram", "place AS known_place", "length"
    )
    gram_pairs_df = probe_df.join(index_df, ["gram", "length"]).filter(
        f"abs(place - known_place) <= {max_edits}"
    )
    return variant_pairs_df.select("typed", "known").union(
        gram_pairs_df.select("typed", "known")
    )


def _select_join_side(signatures_df: DataFrame, side: str, *columns: str) -> DataFrame:
    return signatures_df.filter(F.col("is_typed") == (side == "typed")).selectExpr(
        f"text AS {side}", *columns
    )


def _hash_deletion_variants(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Hash every variant of each string with up to ``max_edits`` deletions. Deleting at the last index is a no-op."""
    deletions_expr = (
        "transform(sequence(0, length(one)), n -> left(one, n) || substr(one, n + 2))"
    )
    variants_expr = "array(text)"
    for _ in range(max_edits):
        variants_expr = f"array_distinct(flatten(transform({variants_expr}, one -> {deletions_expr})))"
    return texts_df.selectExpr(
        "*",
        f"explode_outer(transform({variants_expr}, one -> xxhash64(one))) AS variant",
    )


def _select_rarest_grams(texts_df: DataFrame, num_grams: int) -> DataFrame:
    """Return each string's ``num_grams`` rarest q-grams and their ``place``. Ranking keys on a digest, not the text."""
    hashed_df = texts_df.selectExpr("*", "unhex(sha2(text, 256)) AS digest")
    gram_lambda = (
        f"place -> struct(substr(text, place, {GRAM_LENGTH}) AS gram, place AS place)"
    )
    grams_expr = (
        f"inline(transform(sequence(1, length - {GRAM_LENGTH - 1}), {gram_lambda}))"
    )
    grams_df = hashed_df.selectExpr("digest", "is_typed", grams_expr)
    rank_expr = "row_number() OVER (PARTITION BY digest, is_typed ORDER BY count, gram, place) AS rank"
    ranked_df = join_null_safe(
        grams_df, grams_df.groupBy("gram").count(), ["gram"]
    ).selectExpr("*", rank_expr)
    return hashed_df.join(
        ranked_df.filter(f"rank <= {num_grams}"), ["digest", "is_typed"]
    ).select(*texts_df.columns, "gram", "place")
