"""Running counts of calls and escalations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode_outer, when, window

from dialtide.functions.clock import local_day
from dialtide.functions.rules import is_escalated
from dialtide.operators.aggregates import filtered_counts
from dialtide.plans.calls.volumes import VOLUME_MEASURES
from dialtide.session import make_unique_path
from dialtide.sources.schemas import BIGINT, DATE, TEXT, TIME, columns
from dialtide.sources.stored import KeyedTable
from dialtide.streaming.runtime import (
    BATCH_BYTES,
    increment_counts,
    deduplicate_stream,
    stream_to_table,
    read_stream,
)

DAILY_VOLUME_SCHEMA = columns(day=DATE, **dict.fromkeys(VOLUME_MEASURES, BIGINT))
ESCALATION_WINDOWS_SCHEMA = columns(
    day=DATE,
    window_start=TIME,
    issue_v2=TEXT,
    total_count=BIGINT,
    escalate_count=BIGINT,
)


def stream_daily_call_volume(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Maintain exact distinct counts of driver and customer sessions per local day.

    The state store tracks the sessions already counted per measure, so a batch only adds new ones.
    """
    table = KeyedTable(
        spark,
        target or make_unique_path(spark, "daily-volume"),
        DAILY_VOLUME_SCHEMA,
        ["day"],
    )
    caller_type = col("caller_type")
    matching_measures = array(
        *(
            when(caller_type.isin(*types), name)
            for name, types in VOLUME_MEASURES.items()
        )
    )
    session_events_df = (
        read_stream(spark, source, "caller_responses", batch_bytes)
        .filter(col("response_ts").isNotNull())
        .select(
            local_day("response_ts").alias("day"),
            "customer_crt_id",
            explode_outer(array_compact(matching_measures)).alias("measure"),
        )
    )
    has_session_id = col("customer_crt_id").isNotNull()
    count_filters = {
        name: has_session_id & (col("measure") == name) for name in VOLUME_MEASURES
    }

    def process_batch(batch_df: DataFrame, _load_id: int) -> None:
        increment_counts(
            table,
            batch_df.groupBy("day").agg(*filtered_counts(count_filters)),
            list(count_filters),
        )

    stream_to_table(table, deduplicate_stream(session_events_df), process_batch)
    return table.read()


def stream_escalation_windows(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Count ticket entries and escalations per issue in 1-hour windows sliding every 15 minutes.

    A spike in one issue is usually the first sign of an outage. ``window_start`` is in UTC.
    """
    path = target or make_unique_path(spark, "escalation-windows")
    table = KeyedTable(
        spark, path, ESCALATION_WINDOWS_SCHEMA, ["day", "window_start", "issue_v2"]
    )
    details_df = read_stream(spark, source, "sf_case_cc_details", batch_bytes).select(
        "id", "created_at", "issue_v2", is_escalated().alias("escalated")
    )
    count_filters = {"total_count": True, "escalate_count": col("escalated")}

    def process_batch(batch_df: DataFrame, _load_id: int) -> None:
        increments_df = (
            batch_df.groupBy(window("created_at", "1 hour", "15 minutes"), "issue_v2")
            .agg(*filtered_counts(count_filters))
            .withColumn("window_start", col("window.start"))
            .withColumn("day", local_day("window_start"))
        )
        increment_counts(table, increments_df, list(count_filters))

    stream_to_table(table, deduplicate_stream(details_df), process_batch)
    return table.read().drop("day")
