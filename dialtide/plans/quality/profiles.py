"""Data profiling reports for the call tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    lit,
    lower,
    struct,
    trim,
    when,
)

from dialtide.functions.clock import elapsed_seconds, local_day
from dialtide.functions.numbers import as_flag, safe_ratio
from dialtide.functions.rules import queue_stage_fine
from dialtide.functions.text import json_entries, json_text
from dialtide.operators.joins import union_all
from dialtide.sources.tables import Source, read_table


def caller_info_key_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each ``caller_info`` JSON key: frequency, null count, cardinality and top value.

    Responses are pre-aggregated by JSON string, so each distinct string is parsed only once.
    """
    value = col("value")
    response_count = col("responses")
    most_frequent = F.min(when(value.isNotNull(), struct(-response_count, value)))
    return (
        read_table(spark, source, "caller_responses")
        .groupBy("caller_info")
        .agg(count_distinct("id").alias("responses"))
        .select(
            response_count,
            explode_outer(json_entries("caller_info")).alias("info_key", "value"),
        )
        .filter(col("info_key").isNotNull())
        .groupBy("info_key", "value")
        .agg(F.sum(response_count).alias("responses"))
        .groupBy("info_key")
        .agg(
            F.sum(response_count).alias("responses"),
            F.sum(when(value.isNull(), response_count).otherwise(0)).alias(
                "null_values"
            ),
            count(value).alias("distinct_values"),
            most_frequent["value"].alias("top_value"),
        )
    )


def queue_stage_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how often the trip stage inferred from each queue name matches the recorded stage.

    The stage reports fall back to keyword matching when no stage was recorded, and keywords match
    substrings: ``north`` matches ``nor``. A low ``agreement`` indicates a misclassified queue.
    """
    recorded_stage = lower(trim(json_text("caller_info", "order_call_stage")))
    inferred_stage = queue_stage_fine("queue_name", "ivr", unknown_label="unknown")
    stage = col("stage")
    response_count = col("responses")
    return (
        read_table(spark, source, "caller_responses")
        .groupBy("queue_name", "ivr", recorded_stage.alias("stage"))
        .agg(count_distinct("id").alias("responses"))
        .withColumn("inferred_stage", inferred_stage)
        .groupBy("queue_name", "inferred_stage")
        .agg(
            F.sum(response_count).alias("responses"),
            F.sum(response_count * as_flag(stage.isNotNull())).alias("recorded"),
            F.sum(response_count * as_flag(stage == col("inferred_stage"))).alias(
                "agreeing"
            ),
        )
        .withColumn("agreement", safe_ratio("agreeing", "recorded"))
    )


def late_arrival_profile(
    spark: SparkSession, source: Source, *, late_seconds: int = 3600
) -> DataFrame:
    """Profile late-arriving rows by call table and day, to size a daily load's lookback window."""

    def read_events(table: str, event_time_col: str) -> DataFrame:
        return (
            read_table(spark, source, table)
            .filter(col(event_time_col).isNotNull())
            .select(
                lit(table).alias("source_table"),
                "id",
                col(event_time_col).alias("happened_at"),
                "created_at",
            )
        )

    events = union_all(
        read_events("caller_responses", "response_ts").distinct(),
        read_events("disposed_calls", "dialed_time"),
        read_events("abandoned_calls", "dialed_time"),
    )
    return (
        events.withColumn("day", local_day("happened_at"))
        .withColumn("delay", elapsed_seconds("happened_at", "created_at"))
        .groupBy("source_table", "day")
        .agg(
            count("*").alias("total_rows"),
            count_if(col("delay") > late_seconds).alias("late_rows"),
            count_if(local_day("created_at") > col("day")).alias("later_day_rows"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
