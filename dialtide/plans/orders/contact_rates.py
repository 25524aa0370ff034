"""Reports on order contact rates and support costs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    when,
)

from dialtide.functions import rules
from dialtide.functions.clock import local_week
from dialtide.functions.numbers import safe_ratio
from dialtide.functions.periods import trailing_weeks
from dialtide.functions.text import json_text
from dialtide.operators.joins import anti_join, lookup_join, skew_join
from dialtide.plans.orders.selections import read_finished_orders, read_order_responses
from dialtide.session import materialize
from dialtide.settings import AS_OF, DEFAULT_MARKET, NO_MENU, Market
from dialtide.sources.tables import Source, read_table


def _compute_contact_rates(
    spark: SparkSession, source: Source, orders: DataFrame, market: Market
) -> DataFrame:
    """Compute the share of ``orders`` with each call type, per week and order outcome.

    Each ``avg_`` column averages over orders with at least one call of that type, but counts all
    sessions of those orders, regardless of call type.
    """
    keys = ["order_week", "status"]
    outcome = rules.cancel_attribution(
        "status", "cancel_reason_id", market.platform_cancel_reasons
    )
    week = local_week("picked_up_at", market.utc_offset)
    orders = orders.select("id", week.alias("order_week"), outcome.alias("status"))

    is_non_ivr = col("ivr") == NO_MENU
    is_inbound = col("channel") == "inbound"
    is_outbound = col("channel") == "outbound"
    call_types = {
        "": lit(True),
        "inbound_": is_inbound,
        "outbound_": is_outbound,
        "non_ivr_": is_non_ivr,
        "non_ivr_inbound_": is_non_ivr & is_inbound,
        "non_ivr_outbound_": is_non_ivr & is_outbound,
    }
    call_metrics = (
        read_order_responses(
            spark, source, "customer_crt_id", "ivr", "caller_info", about=orders
        )
        .filter(col("customer_crt_id").isNotNull())
        .withColumn("channel", json_text("caller_info", "channel"))
        .groupBy("id")
        .agg(
            count_distinct("customer_crt_id").alias("sessions"),
            *(bool_or(cond).alias(f"{name}calls") for name, cond in call_types.items()),
        )
    )
    averages = [
        avg(when(col(f"{name}calls"), col("sessions"))).alias(f"avg_{name}enquires")
        for name in call_types
    ]
    contact_rates = [
        safe_ratio(count_if(f"{name}calls"), count("*")).alias(
            f"perc_orders_with_{name}calls"
        )
        for name in call_types
    ]
    return (
        orders.join(call_metrics, "id", "left")
        .groupBy(*keys)
        .agg(
            count("*").alias("total_orders"),
            count_if("calls").alias("orders_with_calls"),
            count_if("non_ivr_calls").alias("orders_with_non_ivr_calls"),
            *averages,
            *contact_rates,
        )
    )


def weekly_contact_rate(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    weeks: int = 10,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Compute contact rates per week and order outcome, broken down by channel and IVR usage."""
    orders = read_finished_orders(
        spark, source, trailing_weeks(as_of, weeks, market.utc_offset)
    )
    return _compute_contact_rates(spark, source, orders, market)


def weekly_contact_rate_excl_test(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    weeks: int = 1,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Compute weekly contact rates, excluding orders from drivers on the test account list.

    Only ``on_test_list`` is checked; drivers flagged as test accounts but not listed are included.
    """
    listed_test_drivers = (
        read_table(spark, source, "drivers")
        .filter("on_test_list")
        .select(col("id").alias("driver_id"))
    )
    orders = read_finished_orders(
        spark, source, trailing_weeks(as_of, weeks, market.utc_offset)
    )
    non_test_orders = anti_join(
        orders, listed_test_drivers, "driver_id", spread_by="id"
    )
    return _compute_contact_rates(spark, source, materialize(non_test_orders), market)


def contact_rate_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute contact rates by week, region and vehicle class, including all subtotals.

    ``level`` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for week, 2 for region
    and 1 for vehicle class. Nearly all sessions fall in a single cube cell, so their counts are
    additive. Only sessions that span cells keep their ID for a distinct count at each level.
    """
    keys = ["order_week", "geo_region_id", "vehicle_name"]
    orders = read_finished_orders(spark, source).select(
        "id",
        local_week("picked_up_at").alias("order_week"),
        "geo_region_id",
        rules.vehicle_class("vehicle_id").alias("vehicle_name"),
    )
    calls = read_order_responses(spark, source, "customer_crt_id").dropna().distinct()
    orders_with_calls = calls.select("id", lit(True).alias("called")).distinct()
    order_counts = (
        orders.join(orders_with_calls, "id", "left")
        .groupBy(*keys)
        .agg(count("*").alias("orders"), count("called").alias("called"))
    )
    spans_cells = count("*").over(Window.partitionBy("customer_crt_id")) > 1
    session_counts = (
        skew_join(calls, orders, "id")
        .select(*keys, "customer_crt_id")
        .distinct()
        .withColumn("shared_session", when(spans_cells, col("customer_crt_id")))
        .groupBy(*keys, "shared_session")
        .agg(count_if(col("shared_session").isNull()).alias("own_sessions"))
    )
    sessions = coalesce(F.sum("own_sessions"), lit(0)) + count_distinct(
        "shared_session"
    )
    measures = {
        "total_orders": F.sum("orders"),
        "orders_with_calls": F.sum("called"),
        "contact_rate": safe_ratio(F.sum("called"), F.sum("orders")),
        "sessions": sessions,
    }
    return (
        order_counts.unionByName(session_counts, allowMissingColumns=True)
        .cube(*keys)
        .agg(
            grouping_id().cast("int").alias("level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("level", *keys, *measures)
    )


def _support_metrics_per_session(spark: SparkSession, source: Source) -> DataFrame:
    legs = read_table(spark, source, "disposed_calls").select(
        "customer_crt_id", rules.known_handle_ms().alias("handle_ms")
    )
    requests = read_table(spark, source, "outbound_request_logs").select(
        col("source_id").alias("customer_crt_id"), lit(1).alias("request")
    )
    return (
        legs.unionByName(requests, allowMissingColumns=True)
        .groupBy("customer_crt_id")
        .agg(
            F.sum("handle_ms").alias("handle_ms"),
            count("request").alias("callback_requests"),
        )
    )


def _tickets_per_order_number(spark: SparkSession, source: Source) -> DataFrame:
    escalated_tickets = (
        read_table(spark, source, "sf_case_cc_details")
        .filter(rules.is_escalated())
        .select(col("case_cc_id").alias("id"), lit(True).alias("escalated"))
        .distinct()
    )
    return (
        read_table(spark, source, "sf_cases")
        .join(escalated_tickets, "id", "left")
        .groupBy(col("crn").alias("order_id"))
        .agg(count("*").alias("tickets"), count("escalated").alias("escalated_tickets"))
    )


def order_support_footprint(spark: SparkSession, source: Source) -> DataFrame:
    """Compute support metrics per order: call sessions, handle time, callback requests and tickets.

    A session or order number shared by several orders is attributed in full to each of them.
    """
    sessions = (
        read_order_responses(spark, source, "customer_crt_id").dropna().distinct()
    )
    call_metrics = (
        lookup_join(
            sessions, _support_metrics_per_session(spark, source), "customer_crt_id"
        )
        .groupBy("id")
        .agg(
            count("*").alias("sessions"),
            F.sum("handle_ms").alias("handle_ms"),
            F.sum("callback_requests").alias("callback_requests"),
        )
    )
    orders = read_table(spark, source, "delivery_orders")
    return (
        lookup_join(
            orders, _tickets_per_order_number(spark, source), "order_id", spread_by="id"
        )
        .join(call_metrics, "id", "left")
        .select(
            "id",
            "sessions",
            "handle_ms",
            "callback_requests",
            "tickets",
            "escalated_tickets",
        )
        .fillna(0)
    )
