"""Test the physical plan properties that determine whether the reports scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    nullif,
    spark_partition_id,
    when,
    xxhash64,
)
from dialtide.jobs.layout import lay_out_by_day
from dialtide.operators import joins
from dialtide.operators.ranking import top_per_key
from dialtide.sources.tables import read_table
from dialtide.streaming.calls import stream_session_state

ROW_COUNT = 300_000


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def as_if_large(conf):
    """Disable auto-broadcast joins and lower the AQE skew thresholds so small tables reach them."""
    conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on key 0, with forced skew optimization off."""
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "false")
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(ROW_COUNT, numPartitions=16)
    yield df.select(nullif(key, lit(1)).alias("key"), xxhash64("id").alias("value"))
    spark.conf.set(config_key, original_value)


@pytest.mark.parametrize(
    "join",
    [
        lambda skewed_df, counts_df: joins.lookup_join(skewed_df, counts_df, "key"),
        lambda skewed_df, counts_df: joins.semi_join(skewed_df, counts_df, "key"),
        lambda skewed_df, counts_df: joins.skew_join(counts_df, skewed_df, "key"),
        lambda skewed_df, counts_df: joins.one_to_many_left_join(
            counts_df, skewed_df, "key"
        ),
    ],
)
def test_join_splits_hot_key_across_partitions(skewed, as_if_large, join):
    joined_df = join(skewed, skewed.groupBy("key").count())
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("value")
    )
    assert (
        max(partition.rows for partition in partition_stats_df.collect())
        < ROW_COUNT / 10
    )


@pytest.mark.parametrize("keep_ties", [False, True])
def test_top_per_key_applies_partial_limit_before_shuffle(skewed, keep_ties):
    plan = get_executed_plan(
        top_per_key(skewed, ["key"], ["value"], 3, "place", keep_ties)
    )
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*WindowGroupLimit.*Partial", plan
    )
