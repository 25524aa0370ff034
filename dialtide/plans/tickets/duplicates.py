"""Detection of tickets that duplicate an open ticket and inflate ticket counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from dialtide.functions.clock import (
    MICROSECOND,
    SECOND,
    epoch_micros,
    from_epoch,
    to_micros,
)
from dialtide.functions.numbers import floor_div
from dialtide.operators.history import with_point_in_time_aggregates
from dialtide.operators.joins import semi_join, skew_join
from dialtide.plans.tickets.issues import read_case_issues
from dialtide.session import materialize
from dialtide.sources.tables import Source, read_table

# Sentinel close time for open tickets, in epoch microseconds (about 70,000 years in the future).
_NEVER_CLOSED_SENTINEL = 1 << 61


def duplicate_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Return tickets created while an earlier ticket for the same order and issue was open.

    ``original_id`` is the earliest such ticket. To avoid a pairwise self-join, each ticket is
    compared only with the earliest-created ticket that closes after it opens. It is a duplicate
    if and only if that ticket precedes it, ordered by creation time and then id.
    """
    order_numbers = read_table(spark, source, "delivery_orders").select(
        col("order_id").alias("crn")
    )
    cases = semi_join(read_table(spark, source, "sf_cases"), order_numbers, "crn")
    ticket_issues = materialize(
        skew_join(read_case_issues(spark, source), cases, "id").select(
            struct("crn", "issue").alias("topic"),
            struct("created_at", "id").alias("ticket"),
            coalesce(
                "closed_at", from_epoch(lit(_NEVER_CLOSED_SENTINEL), MICROSECOND)
            ).alias("closed_at"),
        )
    )
    open_events = ticket_issues.select(
        "topic", "ticket", col("ticket.created_at").alias("at")
    )
    close_events = ticket_issues.toDF("topic", "original", "at")
    gap_micros = epoch_micros("at") - epoch_micros("original.created_at")
    return (
        with_point_in_time_aggregates(
            open_events, close_events, "topic", "at", {"original": F.min}, ahead=True
        )
        .filter(col("original") < col("ticket"))
        .groupBy("ticket.id", "topic.crn", "at")
        .agg(F.min("original").alias("original"))
        .select(
            "id",
            "crn",
            col("original.id").alias("original_id"),
            floor_div(gap_micros, to_micros(SECOND)).alias("gap_seconds"),
        )
    )
