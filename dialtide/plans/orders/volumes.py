"""Volume reports for recently completed and cancelled orders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dialtide.functions.clock import local_day
from dialtide.functions.periods import trailing_days
from dialtide.operators.aggregates import distinct_counts
from dialtide.plans.orders.selections import read_finished_orders
from dialtide.settings import AS_OF, STATUS_CANCELLED, STATUS_COMPLETED
from dialtide.sources.tables import Source, read_table


def _read_recent_orders(
    spark: SparkSession, source: Source, as_of: date, days: int
) -> DataFrame:
    return (
        read_finished_orders(spark, source, trailing_days(as_of, days))
        .filter(col("deleted_at").isNull())
        .withColumn("day", local_day("picked_up_at"))
    )


def _count_distinct_order_numbers(
    orders: DataFrame,
    group_keys: Sequence[str],
    total_col: str,
    completed_col: str,
    cancelled_col: str,
) -> DataFrame:
    """Count distinct order numbers per group, in total and by status.

    A rebooked order keeps its number, so it can count as both completed and cancelled.
    """
    status = col("status")
    count_filters = {
        total_col: True,
        completed_col: status == STATUS_COMPLETED,
        cancelled_col: status == STATUS_CANCELLED,
    }
    return distinct_counts(orders, group_keys, "order_id", count_filters)


def orders_by_day(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, days: int = 5
) -> DataFrame:
    """Count completed and cancelled orders by local pickup day over the trailing ``days``."""
    orders = _read_recent_orders(spark, source, as_of, days)
    return _count_distinct_order_numbers(
        orders, ["day"], "total_orders", "completed_orders", "cancelled_orders"
    )


def orders_by_day_region(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, days: int = 5
) -> DataFrame:
    """Count completed and cancelled orders by day and known region over the trailing ``days``."""
    regions = read_table(spark, source, "geo_regions").toDF("reg", "gname")
    orders = _read_recent_orders(spark, source, as_of, days).join(
        regions, col("geo_region_id") == col("reg")
    )
    return _count_distinct_order_numbers(
        orders,
        ["day", "reg", "gname"],
        "total_order",
        "completed_order",
        "cancelled_order",
    )


def orders_by_vehicle(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, days: int = 5
) -> DataFrame:
    """Count completed and cancelled orders by vehicle name over the trailing ``days``.

    Vehicles that share a name are grouped together.
    """
    vehicles = read_table(spark, source, "vehicles").toDF("vehicle_id", "vname")
    orders = _read_recent_orders(spark, source, as_of, days).join(
        vehicles, "vehicle_id"
    )
    return _count_distinct_order_numbers(
        orders, ["vname"], "total_count", "completed_order", "cancelled_order"
    )


def order_preview(spark: SparkSession, source: Source, *, count: int = 10) -> DataFrame:
    """Return the ``count`` orders with the lowest ids as a deterministic preview."""
    return (
        read_table(spark, source, "delivery_orders")
        .select(
            col("id").alias("order_id"), "geo_region_id", "vehicle_id", "pickup_time"
        )
        .orderBy("order_id")
        .limit(count)
    )
