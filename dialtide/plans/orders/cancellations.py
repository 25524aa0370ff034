"""Reports on cancelled orders, cancellation reasons and related calls."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from dialtide.functions.clock import local_week
from dialtide.functions.numbers import rounded_ratio
from dialtide.functions.periods import trailing_weeks
from dialtide.functions.rules import cancel_attribution
from dialtide.operators.intervals import repeat_rows
from dialtide.operators.joins import skew_join
from dialtide.operators.key_filters import build_key_prefilter
from dialtide.operators.ranking import latest_per_key
from dialtide.plans.orders.selections import read_finished_orders, read_order_responses
from dialtide.session import materialize_as_table
from dialtide.settings import AS_OF, STATUS_CANCELLED, DEFAULT_MARKET, Market
from dialtide.sources.tables import Source, read_legs, read_table


def driverless_orders(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    weeks: int = 1,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Return finished orders with no assigned driver, with one row per call response.

    Orders without responses appear once. The reason ID and name are null for platform
    cancellation reasons.
    """
    offset = market.utc_offset
    platform_reasons = market.platform_cancel_reasons
    reasons = (
        read_table(spark, source, "cancel_reasons")
        .filter(~col("id").isin(*platform_reasons))
        .select(col("id").alias("reason_id"), "name")
    )
    orders = read_finished_orders(
        spark, source, trailing_weeks(as_of, weeks, offset)
    ).filter(col("driver_id").isNull())
    enriched = orders.join(
        reasons, col("cancel_reason_id") == col("reason_id"), "left"
    ).select(
        local_week("picked_up_at", offset).alias("order_week"),
        cancel_attribution("status", "cancel_reason_id", platform_reasons).alias(
            "status"
        ),
        "id",
        "name",
        "reason_id",
    )
    response_counts = (
        read_order_responses(spark, source, about=orders).groupBy("id").count()
    )
    orders_with_counts = enriched.join(response_counts, "id", "left")
    return repeat_rows(orders_with_counts, coalesce("count", lit(1))).select(
        *enriched.columns
    )


def calls_per_cancelled_order(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, weeks: int = 4
) -> DataFrame:
    """Compute calls per cancelled order, grouped by week and cancellation reason name.

    A call is the latest leg of a session linked to the order. ``total_orders`` counts only orders
    that someone called about, so the ratio is null for a reason with no calls.
    """
    keys = ["name", "order_week"]
    reasons = read_table(spark, source, "cancel_reasons").select(
        col("id").alias("cancel_reason_id"), "name"
    )
    cancelled = read_finished_orders(
        spark, source, trailing_weeks(as_of, weeks)
    ).filter(col("status") == STATUS_CANCELLED)
    orders = cancelled.join(reasons, "cancel_reason_id", "left").select(
        "id", "name", local_week("picked_up_at").alias("order_week")
    )
    responses = read_order_responses(
        spark, source, "customer_crt_id", about=cancelled
    ).distinct()
    contacts = materialize_as_table(skew_join(responses, orders, "id"), "contacts")
    orders_with_calls = contacts.select("id", lit(True).alias("called")).distinct()
    order_rows = orders.join(orders_with_calls, "id", "left").select(*keys, "called")

    sessions = contacts.drop("id").distinct()
    legs = read_legs(spark, source).transform(
        build_key_prefilter(contacts, "customer_crt_id")
    )
    latest_legs = latest_per_key(legs, ["customer_crt_id"], "created_at").select(
        "customer_crt_id", col("id").alias("leg_id")
    )
    call_rows = (
        skew_join(sessions, latest_legs, "customer_crt_id")
        .select(*keys, "leg_id")
        .distinct()
    )
    return (
        order_rows.unionByName(call_rows, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count("called").alias("total_orders"), count("leg_id").alias("total_calls")
        )
        .withColumn("call_per_orders", rounded_ratio("total_calls", "total_orders"))
    )
