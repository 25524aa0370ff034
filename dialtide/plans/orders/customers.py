"""Customer reports derived from completed orders."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, datediff, first, lit

from dialtide.functions.clock import local_week
from dialtide.functions.numbers import safe_ratio
from dialtide.functions.periods import epoch_midnight
from dialtide.plans.orders.selections import (
    read_completed_orders,
    read_order_responses,
    get_completed_orders_table,
)
from dialtide.settings import TWO_WHEELER_VEHICLE_ID
from dialtide.sources.tables import Source


def non_two_wheeler_customers(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = date(2023, 2, 28),
    stored: str | None = None,
) -> DataFrame:
    """Return customers with a completed non-two-wheeler order by the end of the ``cutoff`` month.

    If ``stored`` is set, orders are read from the table the refresh job maintains at that path.
    """
    if stored is None:
        next_month = (cutoff.replace(day=1) + timedelta(days=31)).replace(day=1)
        within_cutoff = col("pickup_time") < epoch_midnight(next_month)
        orders = read_completed_orders(spark, source).filter(within_cutoff)
    else:
        within_cutoff = col("month_start_date") <= cutoff
        orders = get_completed_orders_table(spark, stored).read().filter(within_cutoff)
    is_non_two_wheeler = col("order_id").isNotNull() & (
        col("vehicle_id") != TWO_WHEELER_VEHICLE_ID
    )
    return orders.filter(is_non_two_wheeler).select("customer_id").distinct()


def customer_retention_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly cohort retention, split by whether a first-week order had a support call.

    Orders are aggregated to one row per customer and week before applying window functions.
    """
    orders_with_calls = (
        read_order_responses(spark, source).withColumn("called", lit(True)).distinct()
    )
    active_weeks = (
        read_completed_orders(spark, source)
        .filter(col("customer_id").isNotNull())
        .join(orders_with_calls, "id", "left")
        .groupBy("customer_id", local_week("picked_up_at").alias("week"))
        .agg((count("called") > 0).alias("called"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("week")
    cohort_window = Window.partitionBy("cohort_week", "needed_support").orderBy(
        "weeks_since"
    )
    return (
        active_weeks.withColumn("cohort_week", first("week").over(customer_window))
        .withColumn("needed_support", first("called").over(customer_window))
        .withColumn("weeks_since", (datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "needed_support", "weeks_since")
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .withColumn("retention", safe_ratio("active_customers", "cohort_size"))
    )
