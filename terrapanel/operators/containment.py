"""Infer each column's semantic type from the fraction of its values contained in a known domain.

An inverted index maps each value to all domains that contain it, so every column is tested against every domain in a
single join, regardless of the number of files and columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from terrapanel.frames import join_null_safe, with_pushdown_barrier
from terrapanel.functions.quoting import to_columns, sql_literals, quoted
from terrapanel.functions.text import name_key, trim
from terrapanel.operators.landed import explode_records
from terrapanel.sources.folders import materialize

# In priority order, to break ties between domains that match the same number of values.
LOOKUP_DOMAINS = ("iso3", "country", "post", "mission", "region")

_COLUMN_KEY = ("file_id", "position", "column_name")


def build_value_index(df: DataFrame, domains: Sequence[str]) -> DataFrame:
    """Map each trimmed, lowercased ``value`` to a ``domains`` bitmask of the columns (up to 63) that contain it."""
    values = df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, domains))})) AS (domain, text)"
    )
    normalized = values.selectExpr("domain", f"{name_key('text')} AS value").filter(
        "value IS NOT NULL"
    )
    return normalized.groupBy("value").agg(
        *to_columns("bit_or(shiftleft(1L, domain)) AS domains")
    )


def get_distinct_column_values(blocks: DataFrame) -> DataFrame:
    """Return the distinct trimmed, lowercased values in each column of the opened files.

    Blank values and columns without any values produce a null.
    """
    records = explode_records(
        blocks.filter("read_status = 'ok'"), "file_id", "header", outer=True
    )
    fields = records.selectExpr(
        "file_id", "fields", "posexplode(header) AS (place, name)"
    )
    output_exprs = (
        "place + 1 AS position",
        f"{trim('name')} AS column_name",
        f"{name_key('text')} AS value",
    )
    return (
        with_pushdown_barrier(fields, "get(fields, place) AS text")
        .selectExpr("file_id", *output_exprs)
        .distinct()
    )


def infer_column_roles(
    values: DataFrame, lookup: DataFrame, domains: Sequence[str], min_share: float
) -> DataFrame:
    """Return each column's best-matching ``domain`` and the ``share`` of its values found in that domain.

    ``values`` is the output of :func:`get_distinct_column_values`. Per file and domain, one of the columns above
    ``min_share`` is marked ``chosen``: the highest share wins, with ties broken by match count, then by position.
    """
    index = materialize(build_value_index(lookup, domains))
    match_counts = ", ".join(
        f"count_if(getbit(domains, {bit}) = 1)" for bit in range(len(domains))
    )
    best_domain = f"element_at(array({sql_literals(domains)}), int(array_position(contained, array_max(contained))))"
    rank = "row_number() OVER (PARTITION BY file_id, domain ORDER BY share DESC, matched_values DESC, position)"
    return (
        join_null_safe(values, index, ["value"], "left")
        .groupBy(*_COLUMN_KEY)
        .agg(
            *to_columns(
                "count(value) AS distinct_values", f"array({match_counts}) AS contained"
            )
        )
        .selectExpr(
            "* EXCEPT (contained)",
            f"IF(array_max(contained) > 0, {best_domain}, NULL) AS domain",
            "array_max(contained) AS matched_values",
            "try_divide(array_max(contained), distinct_values) AS share",
        )
        .selectExpr(
            "*",
            f"matched_values > 0 AND share > {min_share!r}D AND {rank} = 1 AS chosen",
        )
    )
