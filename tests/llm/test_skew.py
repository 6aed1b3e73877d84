"""Tests for the skew helpers that distribute hot keys across tasks."""

from pyspark.sql import functions as F

from terrapanel.llm import skew
from tests.llm.corpora import get_executed_plan


def max_partition_rows(df) -> int:
    return max(row[1] for row in df.groupBy(F.spark_partition_id()).count().collect())


def test_salted_aggregate_join_spreads_hot_key_across_partitions(spark, with_settings):
    with_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    groups = skew.SaltedGroups(
        spark.range(9_000).selectExpr("id", "IF(id < 8000, 0, id) AS key"),
        "key",
        spread_by="id",
    )
    joined_df = groups.attach(groups.summarize("count(*) AS size"))
    assert dict(joined_df.groupBy("size").count().collect()) == {8_000: 8_000, 1: 1_000}
    assert max_partition_rows(joined_df) < 2_500


def test_row_numbers_are_contiguous_and_hot_key_is_spread_across_partitions(
    spark, with_settings
):
    with_settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(9_000).selectExpr("id", "IF(id < 8000, 7, int(id % 3)) AS kind")
    group_col = F.col("kind")
    counts = skew.count_by_group(df, group_col)
    ranked_df = df.withColumn(
        "rank", skew.row_number_within_group(df, group_col, counts, "id")
    )
    assert sorted(ranked_df.select("kind", "rank").collect()) == [
        (k, n) for k in (0, 1, 2, 7) for n in range(counts[k])
    ]
    assert max_partition_rows(ranked_df.filter("rank >= 0")) < 2_500


def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, with_settings, monkeypatch
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1_000)
    for length, expected in ((10, True), (200, False)):
        lookup_df = spark.range(10).selectExpr("id", f"repeat('x', {length}) AS note")
        assert (
            "Broadcast"
            in get_executed_plan(
                spark.range(10).join(skew.broadcast_if_small(lookup_df), "id")
            )
        ) == expected
