"""Reports on retry effectiveness and chains of follow-up callbacks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    when,
)

from dialtide.functions import rules
from dialtide.functions.clock import local_week
from dialtide.functions.numbers import safe_ratio
from dialtide.operators.graphs import trace_roots
from dialtide.operators.history import with_point_in_time_aggregates
from dialtide.operators.intervals import explode_range
from dialtide.operators.joins import semi_join, skew_join
from dialtide.session import materialize
from dialtide.sources.tables import Source, read_legs, read_table


def extract_leg_references(links: DataFrame) -> DataFrame:
    """Select each link's request ``id`` and the ``origin`` and ``leg_id`` of the referenced leg."""
    return links.select(
        col("outbound_request_log_id").alias("id"),
        col("disposition_type").alias("origin"),
        col("disposition_id").alias("leg_id"),
    )


def linked_dials(spark: SparkSession, source: Source) -> DataFrame:
    """Join each request ``id`` to its linked legs on source table (``origin``) and ``leg_id``."""
    links = extract_leg_references(
        read_table(spark, source, "outbound_call_dispositions")
    ).distinct()
    legs = read_legs(spark, source).withColumnRenamed("id", "leg_id")
    return skew_join(links, legs, ["origin", "leg_id"])


def callback_retry_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Count the requests dialed and connected at each attempt number, per week.

    Shows where retries hit diminishing returns. Dials with the same timestamp count as one attempt,
    and attempts after the first connection are excluded. To avoid ranking, each request is reduced
    to its last attempt number, and the output is derived from the request counts per number.
    """
    attempts = (
        linked_dials(spark, source)
        .dropna(subset=["dialed_time"])
        .groupBy("id", "dialed_time")
        .agg(bool_or(rules.is_connected()).alias("connects"))
    )
    first_connections = attempts.groupBy("id").agg(
        F.min(when(col("connects"), col("dialed_time"))).alias("connected_at")
    )
    request_outcomes = (
        skew_join(attempts, first_connections, "id")
        .filter(col("dialed_time") <= coalesce("connected_at", "dialed_time"))
        .groupBy("id")
        .agg(count("*").alias("last"), bool_or("connects").alias("connects"))
    )
    last_attempt_counts = (
        read_table(spark, source, "outbound_request_logs")
        .filter(rules.is_unique_request())
        .join(request_outcomes, "id")
        .groupBy(local_week("created_at").alias("week"), "last")
        .agg(count("*").alias("stopped"), count_if("connects").alias("connections"))
    )

    week_window = Window.partitionBy("week")
    attempt_ranges = last_attempt_counts.withColumns(
        {
            "first": lag("last", 1, 0).over(week_window.orderBy("last")) + 1,
            "reached": F.sum("stopped").over(week_window.orderBy(desc("last"))),
            "earlier": F.sum("connections").over(week_window.orderBy("last"))
            - col("connections"),
            "started": F.sum("stopped").over(week_window),
        }
    )
    connected_count = when(col("attempt") == col("last"), col("connections")).otherwise(
        0
    )
    return explode_range(attempt_ranges, col("first"), col("last"), "attempt").select(
        "week",
        col("attempt").cast("int"),
        "reached",
        connected_count.alias("connected"),
        safe_ratio(connected_count, "reached").alias("connect_rate"),
        safe_ratio(col("earlier") + connected_count, "started").alias(
            "cumulative_rate"
        ),
    )


def callback_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace requests made during a callback to the root request of their chain.

    A request's parent is the smallest id among the earlier requests that have a dial in its
    originating call. A request without a parent is its own root, at depth 0.
    """
    requests = read_table(spark, source, "outbound_request_logs").select(
        "id", "source_id", "created_at"
    )
    dials = linked_dials(spark, source).select(
        "id", col("customer_crt_id").alias("source_id")
    )
    originating_dials = semi_join(dials, requests, "source_id")
    parent_candidates = materialize(
        skew_join(
            originating_dials, requests.drop("source_id"), "id"
        ).withColumnRenamed("id", "parent_id")
    )
    follow_ups = semi_join(requests, parent_candidates, "source_id")
    parents = materialize(
        with_point_in_time_aggregates(
            follow_ups,
            parent_candidates,
            "source_id",
            "created_at",
            {"parent_id": F.min},
        )
        .select("id", "parent_id")
        .dropna()
    )
    return requests.join(parents.join(trace_roots(parents), "id"), "id", "left").select(
        "id",
        "parent_id",
        coalesce("root_id", "id").alias("root_id"),
        coalesce("depth", lit(0)).cast("int").alias("depth"),
    )
