"""Tests for lookup joins on skewed data."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators.joins import join_lookup, prefilter_by_keys

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_COUNT = 60_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows are identical and another third have a null join key."""
    join_key = F.expr(
        "CASE id % 3 WHEN 0 THEN '7' WHEN 1 THEN NULL ELSE string(id % 1100) END"
    )
    return spark.range(0, ROW_COUNT, numPartitions=48).select(
        F.lit("x").alias("payload"), join_key.alias("key")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(1000).selectExpr("string(id) AS key", "id * 2 AS found")


@pytest.mark.parametrize("threshold", ["-1", "1k", "10MB"])
def test_join_lookup_matches_left_join(configure, facts, lookup, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    actual_df = join_lookup(facts, lookup, "key")
    expected_df = facts.join(lookup, "key", "left").select("payload", "key", "found")
    assert actual_df.columns == expected_df.columns
    assert actual_df.count() == ROW_COUNT and actual_df.exceptAll(expected_df).isEmpty()


def test_hot_key_is_distributed_across_partitions(configure, facts, lookup):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    partition_counts_df = (
        join_lookup(facts, lookup, "key").groupBy(F.spark_partition_id()).count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < ROW_COUNT / 8


@pytest.mark.parametrize(("threshold", "is_shuffled"), [("1k", True), ("1m", False)])
def test_lookup_is_broadcast_only_within_threshold(
    configure, facts, lookup, capsys, threshold, is_shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    join_lookup(facts, lookup, "key").explain()
    assert ("hashpartitioning(key" in capsys.readouterr().out) == is_shuffled


@pytest.mark.parametrize(
    ("threshold", "kept"), [("1m", "key = '7' OR key IS NULL"), ("-1", "true")]
)
def test_prefilter_preserves_all_matching_rows(
    spark, configure, facts, threshold, kept
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    keys_df = spark.sql("VALUES ('7'), (NULL) AS wanted(key)")
    assert (
        prefilter_by_keys(facts, keys_df, "key").count() == facts.filter(kept).count()
    )
