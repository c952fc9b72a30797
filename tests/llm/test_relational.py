"""Tests for the shared join and running total helpers."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id

from stockpot.llm.relational import skew_join, broadcast_if_small, with_running_total
from tests.settings import setting


@pytest.mark.parametrize(("max_bytes", "hinted"), [(24, True), (23, False)])
def test_broadcasts_only_tables_within_size_limit(spark, max_bytes, hinted):
    df = broadcast_if_small(spark.range(3), max_bytes)
    assert ("broadcast" in df._jdf.queryExecution().analyzed().toString()) == hinted


def test_salts_skewed_key_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2990, 0, id) AS team")
    teams_df = skewed_df.selectExpr("team", "team * 2 AS twice").distinct()
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        salted_df = skew_join(skewed_df, teams_df, "team", "id", max_bytes=0)
        partition_sizes = salted_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 1500
    assert sorted(salted_df.collect()) == sorted(
        skew_join(skewed_df, teams_df, "team", "id").collect()
    )


@pytest.mark.parametrize("max_bytes", [0, 1000])
def test_left_join_keeps_unmatched_rows_exactly_once(spark, max_bytes):
    left_df = spark.range(300).selectExpr("id", "id % 3 AS team")
    teams_df = spark.range(2).selectExpr("id AS team", "id + 10 AS code")
    joined_df = skew_join(left_df, teams_df, "team", "id", max_bytes, "left").select(
        "id", "code"
    )
    assert sorted(map(tuple, joined_df.collect())) == [
        (n, (10, 11, None)[n % 3]) for n in range(300)
    ]


def test_running_total_spans_ranges_and_stops_at_limit(spark):
    totals_df = with_running_total(
        spark.range(100).repartition(5),
        "total",
        col("id"),
        ranges=floor(col("id") / 7),
        order=["id"],
        until=1275,
    )
    assert dict(totals_df.collect()) == dict(enumerate(accumulate(range(51))))
