"""Streaming jobs that maintain tables of call responses, call sessions and driver call episodes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    struct,
)

from dialtide.functions import rules
from dialtide.functions.clock import time_bucket_index
from dialtide.operators.intervals import sessionize
from dialtide.operators.joins import semi_join, skew_join
from dialtide.operators.key_filters import Ranges
from dialtide.plans.calls.cohort import with_region_and_vehicle
from dialtide.session import cached, make_unique_path
from dialtide.settings import DRIVER_CALLER
from dialtide.sources.schemas import BIGINT, BOOLEAN, TEXT, TIME, columns
from dialtide.sources.stored import KeyedTable, StoredTable
from dialtide.sources.tables import read_table, union_legs
from dialtide.streaming.runtime import (
    BATCH_BYTES,
    deduplicate_stream,
    append_idempotently,
    stream_to_table,
    read_stream,
    filter_by_key_ranges,
)

ENRICHED_RESPONSES_SCHEMA = columns(
    id=BIGINT,
    customer_crt_id=TEXT,
    response_ts=TIME,
    geo_region_id=BIGINT,
    vehicle_id=BIGINT,
    is_test_driver=BOOLEAN,
)
EPISODES_SCHEMA = columns(
    driver_id=BIGINT,
    started_at=TIME,
    ended_at=TIME,
    responses=BIGINT,
    sessions=BIGINT,
    first_slot=BIGINT,
    last_slot=BIGINT,
)
# Including the time buckets in the key lets the file scan skip episodes a batch cannot affect.
EPISODE_KEY = ["driver_id", "first_slot", "last_slot"]

EPISODE_GAP = timedelta(minutes=30)


def stream_enriched_responses(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append deduplicated call responses enriched with region, vehicle and a test driver flag.

    Order and driver lookups reflect those tables at the time the response first arrives.
    """
    table = StoredTable(spark, target or make_unique_path(spark, "enriched-responses"))
    responses = read_stream(spark, source, "caller_responses", batch_bytes).select(
        "id", "customer_crt_id", "response_ts", "order_id", "driver_id"
    )

    def process_batch(batch_df: DataFrame, _load_number: int) -> None:
        drivers = read_table(spark, source, "drivers").withColumnRenamed(
            "id", "driver_id"
        )
        order_id_filter = Ranges.of(batch_df, "order_id").contain("id")
        orders = read_table(spark, source, "delivery_orders").filter(order_id_filter)
        enriched = with_region_and_vehicle(batch_df, orders, drivers)
        flagged = enriched.withColumn("is_test_driver", rules.is_test_driver())
        table.append(flagged.select(*ENRICHED_RESPONSES_SCHEMA.names))

    stream_to_table(table, deduplicate_stream(responses), process_batch)
    return table.read(ENRICHED_RESPONSES_SCHEMA)


def stream_session_state(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain one row per call session with its leg count, handle time and latest disposition.

    Ties on ``created_at`` are broken in favor of handled legs, then the highest ``id``.
    """
    legs = union_legs(
        read_stream(spark, source, "disposed_calls", batch_bytes),
        read_stream(spark, source, "abandoned_calls", batch_bytes),
    )
    is_handled = (col("origin") == "disposed").alias("handled")
    last_leg = F.max(
        struct("created_at", is_handled, "id", "origin", "system_disposition")
    )
    sessions = (
        legs.filter(col("customer_crt_id").isNotNull())
        .groupBy("customer_crt_id")
        .agg(
            count("*").alias("legs"),
            F.sum(rules.known_handle_ms()).alias("handle_ms"),
            last_leg["origin"].alias("last_origin"),
            last_leg["system_disposition"].alias("last_disposition"),
            last_leg["created_at"].alias("last_created_at"),
        )
    )
    path = target or make_unique_path(spark, "session-state")
    table = KeyedTable(spark, path, sessions.schema, ["customer_crt_id"])
    stream_to_table(
        table, sessions, lambda batch_df, _load_number: table.merge(batch_df)
    )
    return table.read()


def _merge_episodes(
    table: KeyedTable, responses: DataFrame, response_counts: DataFrame
) -> None:
    """Merge new responses into the stored episodes, recomputing only the affected episodes."""
    new_intervals = responses.groupBy("driver_id", "slot").agg(
        F.min("response_ts").alias("started_at"),
        F.max("response_ts").alias("ended_at"),
        lit(True).alias("is_new"),
    )
    overlap_filter = Ranges.of(responses, "slot", margin=1).overlap(
        "first_slot", "last_slot"
    )
    existing_episodes = semi_join(
        table.read().filter(overlap_filter), new_intervals, "driver_id"
    )
    intervals = new_intervals.unionByName(
        existing_episodes.withColumn("is_new", lit(False)), allowMissingColumns=True
    )
    episode_window = Window.partitionBy("driver_id", "run")
    affected_intervals = (
        sessionize(
            intervals, ["driver_id"], "started_at", "ended_at", EPISODE_GAP, "run"
        )
        .withColumn("touched", bool_or("is_new").over(episode_window))
        .withColumn("run_start", F.min("started_at").over(episode_window))
        .filter("touched")
    )
    with cached(affected_intervals):
        buckets = (
            affected_intervals.groupBy(
                "driver_id", col("run_start").alias("started_at")
            )
            .agg(F.max("ended_at").alias("ended_at"))
            .withColumn("first_slot", time_bucket_index("started_at", EPISODE_GAP))
            .withColumn("last_slot", time_bucket_index("ended_at", EPISODE_GAP))
            .withColumn("slot", explode(sequence("first_slot", "last_slot")))
        )
        episodes = (
            skew_join(
                filter_by_key_ranges(response_counts, buckets, "slot"),
                buckets,
                ["driver_id", "slot"],
            )
            .groupBy(*EPISODE_KEY, "started_at", "ended_at")
            .agg(
                F.sum("responses").alias("responses"),
                count_distinct("customer_crt_id").alias("sessions"),
            )
        )
        superseded = affected_intervals.filter(~col("is_new")).join(
            buckets, EPISODE_KEY, "left_anti"
        )
        table.merge(episodes, deletes=superseded)


def stream_driver_episodes(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sessionize each driver's calls into episodes separated by more than 30 minutes of inactivity.

    Responses in the same 30-minute bucket (``slot``) always share an episode. They are stored as
    counts per bucket and call session, and only whole buckets are sorted, regardless of a driver's
    call volume. A late-arriving response may extend an episode or merge two episodes.
    """
    path = target or make_unique_path(spark, "driver-episodes")
    table = KeyedTable(spark, path, EPISODES_SCHEMA, EPISODE_KEY)
    history_table = StoredTable(spark, f"{path}/history")
    responses = (
        read_stream(spark, source, "caller_responses", batch_bytes)
        .filter(col("caller_type") == DRIVER_CALLER)
        .dropna(subset=["driver_id", "response_ts"])
        .select("id", "driver_id", "response_ts", "customer_crt_id")
    )

    def process_batch(batch_df: DataFrame, load_number: int) -> None:
        batch_df = batch_df.withColumn(
            "slot", time_bucket_index("response_ts", EPISODE_GAP)
        )
        response_counts = batch_df.groupBy("driver_id", "slot", "customer_crt_id").agg(
            count("*").alias("responses")
        )
        _merge_episodes(
            table,
            batch_df,
            append_idempotently(
                history_table, response_counts.sortWithinPartitions("slot"), load_number
            ),
        )

    stream_to_table(table, deduplicate_stream(responses), process_batch)
    return table.read().drop("first_slot", "last_slot")
