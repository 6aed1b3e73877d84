"""Country codes and names: post lookup, code validation and entity resolution for territories.

``mentions`` are Silver rows from any source, projected to ``source``, ``iso3`` and ``country``. They are pre-aggregated
by distinct spelling before any normalization or join, which reduces skew from frequently reported countries.
"""

from pyspark.sql import DataFrame

from terrapanel.frames import join_null_safe
from terrapanel.functions.aggregates import most_frequent, nulls_last_sort_fields
from terrapanel.functions.quoting import to_columns
from terrapanel.functions.text import (
    normalize_country_code,
    is_blank,
    name_key,
    present,
)
from terrapanel.operators.components import smallest_connected
from terrapanel.operators.edit_join import edit_distance_join
from terrapanel.sources.folders import materialize

_LOCATION_COLUMNS = ("iso3", "country", "mission", "region")


def deduplicate_post_lookup(lookup: DataFrame) -> DataFrame:
    """Return one row per post, with its most frequent combination of code, country, mission and region."""
    valid_rows = lookup.filter(
        f"NOT {is_blank('post')} AND NOT {is_blank('iso3')}"
    ).selectExpr(
        f"{name_key('post')} AS post_key",
        *(f"{present(column)} AS {column}" for column in _LOCATION_COLUMNS),
    )
    aggregates = to_columns(
        f"min(struct(-count, {nulls_last_sort_fields(*_LOCATION_COLUMNS)})) AS place",
        "sum(count) AS listed_rows",
        "min(iso3) <> max(iso3) AS conflicting",
    )
    return (
        valid_rows.groupBy("post_key", *_LOCATION_COLUMNS)
        .count()
        .groupBy("post_key")
        .agg(*aggregates)
        .selectExpr(
            "post_key",
            *(f"place.{column}" for column in _LOCATION_COLUMNS),
            "listed_rows",
            "conflicting",
        )
    )


def fill_country_from_post(silver: DataFrame, posts: DataFrame) -> DataFrame:
    """Enrich each row with its post's mission and region, and with the post's country if the row has no code.

    ``posts`` is the output of :func:`deduplicate_post_lookup`, so the join cannot duplicate rows. Materialize it first
    so that Spark can broadcast it if it is small enough, or otherwise split a skewed post's rows across tasks.
    """
    posts = posts.selectExpr(
        "post_key", "iso3 AS post_iso3", "country AS post_country", "mission", "region"
    )
    resolved_by = f"""CASE
        WHEN NOT {is_blank("raw_code")} THEN 'source' WHEN post_iso3 IS NOT NULL THEN 'post' ELSE 'none'
    END"""
    overrides = {
        "iso3": "IF(resolved_by = 'source', iso3, post_iso3) AS iso3",
        "country": "IF(resolved_by = 'post', post_country, country) AS country",
    }
    return (
        silver.selectExpr("*", f"{name_key('post')} AS post_key")
        .join(posts, "post_key", "left")
        .selectExpr("*", f"{resolved_by} AS resolved_by")
        .selectExpr(
            *(overrides.get(column, column) for column in silver.columns),
            "mission",
            "region",
            "resolved_by",
        )
    )


def fuzzy_match_posts(
    alerts: DataFrame, posts: DataFrame, max_distance: int
) -> DataFrame:
    """Match each distinct ``typed_post`` to the closest post within ``max_distance`` edits, and add its country.

    ``posts`` should be materialized. Ties return the first post by name, flagged ``ambiguous`` and with a null country.
    """
    alerts_by_post = alerts.filter("typed_post IS NOT NULL").groupBy("typed_post")
    post_counts = materialize(alerts_by_post.agg(*to_columns("count(*) AS alert_rows")))
    counts_by_distance = ", ".join(
        f"count_if(distance = {distance})" for distance in range(max_distance + 1)
    )
    aggregates = to_columns(
        "count(*) AS candidates",
        "min(struct(distance, known)).known AS post_key",
        "min(distance) AS distance",
        f"array({counts_by_distance})[min(distance)] > 1 AS ambiguous",
    )
    candidates = edit_distance_join(
        post_counts.select("typed_post"), posts.select("post_key"), max_distance
    )
    country_exprs = (
        f"IF(ambiguous, NULL, {name}) AS {name}" for name in ("iso3", "country")
    )
    matches = (
        candidates.groupBy(*to_columns("typed AS typed_post"))
        .agg(*aggregates)
        .join(posts, "post_key")
        .selectExpr(
            "typed_post",
            "candidates",
            "post_key",
            "distance",
            "ambiguous",
            *country_exprs,
        )
    )
    return post_counts.join(matches, "typed_post", "left").fillna(
        {"candidates": 0, "ambiguous": False}
    )


def get_most_frequent_value(lookup: DataFrame, column: str) -> DataFrame:
    """Return the most frequent non-blank value of ``column`` for each country code in the post lookup."""
    return (
        lookup.filter(f"NOT {is_blank('iso3')} AND NOT {is_blank(column)}")
        .groupBy("iso3", column)
        .count()
        .groupBy("iso3")
        .agg(*to_columns(f"{most_frequent(column, 'count')} AS {column}"))
    )


def normalize_country_keys(silver: DataFrame) -> DataFrame:
    """Trim and uppercase the country code and also use it as the name, so that spelling variants share a key."""
    normalized = silver.selectExpr(
        "* EXCEPT (iso3, country, raw_code)",
        f"{normalize_country_code('raw_code')} AS raw_code",
    )
    return normalized.selectExpr(
        "*", f"{present('raw_code')} AS iso3", "raw_code AS country"
    )


def with_canonical_names(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace ``country`` with the code's most frequent name in the post lookup, falling back to the code itself."""
    joined = df.drop("country").join(
        materialize(get_most_frequent_value(lookup, "country")), "iso3", "left"
    )
    return joined.selectExpr("* EXCEPT (country)", "coalesce(country, iso3) AS country")


def find_invalid_codes(mentions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Find each source's non-blank codes that are malformed or missing from the post lookup, and suggest a fix."""
    known_codes = (
        lookup.filter(f"NOT {is_blank('iso3')}")
        .selectExpr("iso3 AS repaired", "iso3 AS suggested_iso3")
        .distinct()
    )
    finding = r"CASE WHEN iso3 NOT RLIKE r'\A[A-Z]{3,}\z' THEN 'format' WHEN suggested_iso3 IS NULL THEN 'unknown' END"
    return (
        mentions.filter(f"NOT {is_blank('iso3')}")
        .groupBy("source", "iso3")
        .count()
        .selectExpr("*", f"{normalize_country_code('iso3')} AS repaired")
        .join(known_codes, "repaired", "left")
        .selectExpr(
            "source",
            "iso3",
            f"{finding} AS finding",
            "count AS row_count",
            "suggested_iso3",
        )
        .filter("finding IS NOT NULL")
    )


def _normalize_mentions(mentions: DataFrame) -> DataFrame:
    mention_counts = mentions.groupBy("source", "iso3", "country").count()
    return materialize(
        mention_counts.selectExpr(
            "source",
            f"{normalize_country_code('iso3')} AS code",
            f"{name_key('country')} AS name_key",
            "count",
        )
    )


def suggest_codes(mentions: DataFrame) -> DataFrame:
    """Suggest missing codes per source and name, using the most frequent code for that name across all sources."""
    mention_counts = _normalize_mentions(mentions)
    aggregates = to_columns(
        "count(*) AS candidates",
        f"{most_frequent('code', 'votes')} AS suggested_iso3",
        "max(votes) / sum(votes) AS vote_share",
    )
    suggestions = (
        mention_counts.filter("code IS NOT NULL AND name_key IS NOT NULL")
        .groupBy("name_key", "code")
        .agg(*to_columns("sum(count) AS votes"))
        .groupBy("name_key")
        .agg(*aggregates)
    )
    candidate_count = "int(coalesce(candidates, 0)) AS candidates"
    return (
        mention_counts.filter("code IS NULL")
        .groupBy("source", "name_key")
        .agg(*to_columns("sum(count) AS rejected_rows"))
        .join(suggestions, "name_key", "left")
        .selectExpr(
            "source",
            "name_key",
            "rejected_rows",
            candidate_count,
            "suggested_iso3",
            "vote_share",
        )
    )


def resolve_territories(mentions: DataFrame) -> DataFrame:
    """Group co-occurring codes and names into connected components, each labeled with its smallest code.

    Names are first collapsed into edges between their codes. Most names have one code, so few edges remain to traverse.
    """
    edges = _normalize_mentions(mentions).filter(
        "code IS NOT NULL AND name_key IS NOT NULL"
    )
    names = edges.groupBy("name_key").agg(*to_columns("min(code) AS node"))
    roots = smallest_connected(
        join_null_safe(edges, names, ["name_key"]).selectExpr("code AS a", "node AS b")
    )
    codes = edges.selectExpr(
        "'code' AS kind", "code AS label", "code AS node"
    ).distinct()
    members = materialize(
        codes.union(names.selectExpr("'name' AS kind", "name_key AS label", "node"))
        .join(roots, "node", "left")
        .selectExpr("kind", "label", "coalesce(root, node) AS territory")
    )
    component_sizes = members.groupBy("territory").agg(
        *to_columns(
            "count_if(kind = 'code') AS code_count",
            "count_if(kind = 'name') AS name_count",
        )
    )
    return join_null_safe(members, component_sizes, ["territory"])
