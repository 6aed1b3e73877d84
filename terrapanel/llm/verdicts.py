"""Apply deduplication verdicts to the source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapanel.llm.skew import broadcast_if_small
from terrapanel.sources.folders import materialize


def row_identity_columns() -> list[Column]:
    """Return ``doc_id`` and ``text_hash``, a composite key that works even if an id is null or shared across texts."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def join_on_row_identity(
    documents: DataFrame, lookup: DataFrame, how: str
) -> DataFrame:
    """Join to a materialized lookup on :func:`row_identity_columns`. Broadcast it if small to avoid shuffling texts."""
    lookup = broadcast_if_small(lookup)
    condition = documents["doc_id"].eqNullSafe(lookup["doc_id"]) & (
        F.xxhash64(documents["text"]) == lookup["text_hash"]
    )
    return documents.join(lookup, condition, how)


def filter_kept_documents(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the documents marked ``kept``, with all their columns, deduplicated by id and text."""
    verdict_counts = verdicts.groupBy("doc_id", "text_hash", "kept").count()
    flagged_keys = materialize(
        verdict_counts.filter("NOT kept OR count > 1").drop("count")
    )
    unique = join_on_row_identity(documents, flagged_keys, "left_anti")
    duplicate_keys = flagged_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique
    return unique.union(
        join_on_row_identity(documents, duplicate_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
