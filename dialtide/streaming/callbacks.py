"""Streaming jobs that track callbacks from out-of-order requests, links and call legs.

A stream-stream join without a watermark would keep both sides in executor state indefinitely and
send each hot key to a single task. These jobs instead store history in Parquet and read only the
key ranges that a micro-batch can affect.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from dialtide.functions.clock import elapsed_seconds, time_bucket_index
from dialtide.functions.numbers import holds
from dialtide.functions.rules import is_connected
from dialtide.operators.joins import semi_join, lookup_join, skew_join
from dialtide.plans.callbacks.retries import extract_leg_references
from dialtide.session import cached, make_unique_path
from dialtide.sources.schemas import BIGINT, TEXT, columns
from dialtide.sources.stored import KeyedTable, StoredTable
from dialtide.sources.tables import union_legs
from dialtide.streaming.runtime import (
    BATCH_BYTES,
    append_idempotently,
    stream_to_table,
    read_stream,
    filter_by_key_ranges,
)

CALLBACK_PROGRESS_SCHEMA = columns(
    id=BIGINT, dials=BIGINT, state=TEXT, connect_seconds=BIGINT
)

# Maximum delay between an abandoned call and a callback request that covers it.
CALLBACK_GRACE_PERIOD = timedelta(minutes=10)

_LEG_KEY = ["origin", "leg_id"]


def _union_streams(**streams: DataFrame) -> DataFrame:
    """Union streams, tagging each row with its stream's name in the ``kind`` column."""
    tagged = (stream.withColumn("kind", lit(kind)) for kind, stream in streams.items())
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def _filter_by_kind(events: DataFrame, kind: str, *column_names: str) -> DataFrame:
    return events.filter(col("kind") == kind).select(*column_names)


def _compute_callback_progress(request_ids: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the callback state of each request in ``request_ids`` that has already arrived."""
    pruned_history = filter_by_key_ranges(history, request_ids, "id")
    requests = semi_join(
        _filter_by_kind(pruned_history, "request", "id", "created_at"),
        request_ids,
        "id",
    )
    links = semi_join(
        _filter_by_kind(pruned_history, "link", "id", *_LEG_KEY), request_ids, "id"
    )
    legs = _filter_by_kind(history, "leg", *_LEG_KEY, "connected", "dialed_time")
    dial_stats = (
        skew_join(
            links.distinct(), filter_by_key_ranges(legs, links, "leg_id"), _LEG_KEY
        )
        .groupBy("id")
        .agg(
            count("*").alias("dials"),
            bool_or("connected").alias("connected"),
            F.min(when(col("connected"), col("dialed_time"))).alias("connected_at"),
        )
    )
    state = when(col("connected"), "connected").when(col("dials") > 0, "dialed")
    return requests.join(dial_stats, "id", "left").select(
        "id",
        coalesce("dials", lit(0)).alias("dials"),
        state.otherwise("waiting").alias("state"),
        elapsed_seconds("created_at", "connected_at").alias("connect_seconds"),
    )


def stream_callback_progress(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track each callback request from ``waiting`` through ``dialed`` to ``connected``.

    Each micro-batch upserts its new requests and any requests affected by its links or legs.
    """
    path = target or make_unique_path(spark, "callback-progress")
    table = KeyedTable(spark, path, CALLBACK_PROGRESS_SCHEMA, ["id"])
    history_table = StoredTable(spark, f"{path}/history", partition_by=["kind"])

    def read_source(name: str) -> DataFrame:
        return read_stream(spark, source, name, batch_bytes)

    events = _union_streams(
        request=read_source("outbound_request_logs").select("id", "created_at"),
        link=extract_leg_references(read_source("outbound_call_dispositions")),
        leg=union_legs(
            read_source("disposed_calls"), read_source("abandoned_calls")
        ).select(
            "origin",
            col("id").alias("leg_id"),
            is_connected().alias("connected"),
            "dialed_time",
        ),
    )

    def process_batch(batch_df: DataFrame, load_number: int) -> None:
        history = append_idempotently(history_table, batch_df, load_number)
        new_legs = _filter_by_kind(batch_df, "leg", *_LEG_KEY)
        links = filter_by_key_ranges(
            _filter_by_kind(history, "link", "id", *_LEG_KEY), new_legs, "leg_id"
        )
        matched_links = semi_join(links, new_legs, _LEG_KEY)
        with cached(
            batch_df.select("id").union(matched_links.select("id")).distinct()
        ) as request_ids:
            table.merge(_compute_callback_progress(request_ids, history))

    stream_to_table(table, events, process_batch)
    return table.read()


def _flag_covered_calls(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """Add a ``covered`` flag for calls followed by a same-session request within the grace period.

    Each ``slot`` is a time bucket one grace period long. A call is covered if the last request in
    its bucket is at or after the call, or the first request in the next bucket is within the grace
    period. Each call is therefore compared with two timestamps instead of with every request.
    """
    created_at = col("created_at")
    bucket = col("slot")
    request_bounds = (
        requests.withColumn("asked_from", explode(array(bucket, bucket - 1)))
        .groupBy("customer_crt_id", "asked_from")
        .agg(
            F.max(when(bucket == col("asked_from"), created_at)).alias("last_in_slot"),
            F.min(when(bucket > col("asked_from"), created_at)).alias("first_in_next"),
        )
        .withColumnRenamed("asked_from", "slot")
    )
    dialed_time = col("dialed_time")
    is_covered = (col("last_in_slot") >= dialed_time) | (
        col("first_in_next") <= dialed_time + lit(CALLBACK_GRACE_PERIOD)
    )
    joined = lookup_join(
        calls, request_bounds, ["customer_crt_id", "slot"], spread_by="id"
    )
    return joined.withColumn("covered", holds(is_covered))


def stream_abandoned_without_callback(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain a table of abandoned inbound calls with no callback request in the next ten minutes.

    Unmatched calls are inserted on arrival and deleted if a matching request arrives late.
    """
    calls = (
        read_stream(spark, source, "abandoned_calls", batch_bytes)
        .filter((col("call_type") == "inbound") & col("dialed_time").isNotNull())
        .select("id", "customer_crt_id", "phone", "dialed_time")
        .withColumn("slot", time_bucket_index("dialed_time", CALLBACK_GRACE_PERIOD))
    )
    requests = (
        read_stream(spark, source, "outbound_request_logs", batch_bytes)
        .filter(col("source_id").isNotNull())
        .select(col("source_id").alias("customer_crt_id"), "created_at")
        .withColumn("slot", time_bucket_index("created_at", CALLBACK_GRACE_PERIOD))
    )
    path = target or make_unique_path(spark, "uncovered-calls")
    table = KeyedTable(spark, path, calls.schema, ["slot", "id"])
    history_table = StoredTable(spark, f"{path}/history")

    def process_batch(batch_df: DataFrame, load_number: int) -> None:
        new_calls = _filter_by_kind(batch_df, "call", *calls.columns)
        new_requests = _filter_by_kind(batch_df, "request", *requests.columns)
        history = append_idempotently(history_table, new_requests, load_number)
        candidate_requests = filter_by_key_ranges(history, new_calls, "slot", margin=1)
        existing_calls = filter_by_key_ranges(
            table.read(), new_requests, "slot", margin=1
        )
        table.merge(
            upserts=_flag_covered_calls(new_calls, candidate_requests).filter(
                ~col("covered")
            ),
            deletes=_flag_covered_calls(existing_calls, new_requests).filter("covered"),
        )

    stream_to_table(table, _union_streams(call=calls, request=requests), process_batch)
    return table.read().drop("slot")
