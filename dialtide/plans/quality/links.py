"""Referential integrity checks for null, orphaned and ambiguous foreign keys."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from dialtide.functions.periods import Period
from dialtide.operators.joins import skew_join, union_all
from dialtide.settings import CALLBACK_CAMPAIGN, MONTH_END, MONTH_START
from dialtide.sources.tables import Source, read_legs, read_table


class ForeignKey(NamedTuple):
    """A column that references the ``key`` column of one of the ``targets`` tables."""

    table: str
    column: str
    targets: tuple[str, ...]
    key: str = "id"


FOREIGN_KEYS = (
    ForeignKey("caller_responses", "order_id", ("delivery_orders",)),
    ForeignKey("caller_responses", "driver_id", ("drivers",)),
    ForeignKey("delivery_orders", "driver_id", ("drivers",)),
    ForeignKey("delivery_orders", "vehicle_id", ("vehicles",)),
    ForeignKey("delivery_orders", "geo_region_id", ("geo_regions",)),
    ForeignKey("delivery_orders", "cancel_reason_id", ("cancel_reasons",)),
    ForeignKey(
        "outbound_request_logs", "source_id", ("caller_responses",), "customer_crt_id"
    ),
    ForeignKey(
        "outbound_call_dispositions",
        "outbound_request_log_id",
        ("outbound_request_logs",),
    ),
    ForeignKey(
        "outbound_call_dispositions",
        "disposition_id",
        ("disposed_calls", "abandoned_calls"),
    ),
    ForeignKey("sf_case_cc_details", "case_cc_id", ("sf_cases",)),
    ForeignKey("sf_cases", "crn", ("delivery_orders",), "order_id"),
)


def _audit_foreign_key(
    spark: SparkSession, source: Source, fk: ForeignKey
) -> DataFrame:
    """Return one row of total, null and orphan counts for a foreign key.

    Both sides of the join have one row per key, which avoids skew.
    """
    value = col("value")
    child_key_counts = (
        read_table(spark, source, fk.table)
        .groupBy(col(fk.column).alias("value"))
        .count()
    )
    parent_keys = union_all(
        *(read_table(spark, source, table).select(fk.key) for table in fk.targets)
    ).select(col(fk.key).alias("value"), lit(True).alias("known"))
    if fk.key != "id" or len(fk.targets) > 1:
        parent_keys = parent_keys.distinct()
    is_orphan = value.isNotNull() & col("known").isNull()
    return (
        child_key_counts.join(parent_keys, "value", "left")
        .agg(
            lit(fk.table).alias("source_table"),
            lit(fk.column).alias("source_column"),
            F.sum("count").alias("total_rows"),
            F.sum(when(value.isNull(), col("count"))).alias("null_rows"),
            F.sum(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
        .fillna(0)
    )


def link_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned rows for each foreign key in the source tables."""
    return union_all(*(_audit_foreign_key(spark, source, fk) for fk in FOREIGN_KEYS))


def sessions_without_legs(
    spark: SparkSession,
    source: Source,
    *,
    start: date = MONTH_START,
    end: date = MONTH_END,
) -> DataFrame:
    """Return sessions in the period that have no call leg on any date.

    These sessions are missing from the handle time reports.
    """
    sessions_with_legs = read_legs(spark, source).select("customer_crt_id").distinct()
    return (
        read_table(spark, source, "caller_responses", Period(start, end, closed=True))
        .filter(col("customer_crt_id").isNotNull())
        .groupBy("customer_crt_id")
        .agg(
            count_distinct("id").alias("responses"),
            F.min("created_at").alias("first_created_at"),
        )
        .join(sessions_with_legs, "customer_crt_id", "left_anti")
    )


def ambiguous_dial_links(
    spark: SparkSession, source: Source, *, campaign: str = CALLBACK_CAMPAIGN
) -> DataFrame:
    """Return callback links whose leg id matches both a disposed and an abandoned call.

    If both legs belong to the campaign, the callback report counts a dial that was never made.
    """

    def read_leg_outcomes(leg_type: str) -> DataFrame:
        return read_table(spark, source, f"{leg_type}_calls").select(
            col("id").alias("disposition_id"),
            col("system_disposition").alias(f"{leg_type}_outcome"),
            col("campaign_id").eqNullSafe(campaign).alias(f"{leg_type}_in_campaign"),
        )

    ambiguous_legs = read_leg_outcomes("disposed").join(
        read_leg_outcomes("abandoned"), "disposition_id"
    )
    both_in_campaign = col("disposed_in_campaign") & col("abandoned_in_campaign")
    links = (
        read_table(spark, source, "outbound_call_dispositions")
        .groupBy(col("outbound_request_log_id").alias("request_id"), "disposition_id")
        .agg(count("*").alias("link_rows"))
    )
    return skew_join(links, ambiguous_legs, "disposition_id").select(
        *links.columns,
        "disposed_outcome",
        "abandoned_outcome",
        both_in_campaign.alias("both_in_campaign"),
    )
