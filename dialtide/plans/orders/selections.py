"""Shared readers and filters for the order reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dialtide.functions.clock import from_epoch, local_month
from dialtide.functions.periods import Period
from dialtide.operators.key_filters import build_key_prefilter
from dialtide.settings import STATUS_CANCELLED, STATUS_COMPLETED, STANDARD_ORDER_TYPE
from dialtide.sources.schemas import BIGINT, DATE, INT, TEXT, columns
from dialtide.sources.stored import KeyedTable
from dialtide.sources.tables import Source, read_table

COMPLETED_ORDERS_SCHEMA = columns(
    id=BIGINT,
    customer_id=BIGINT,
    order_id=TEXT,
    vehicle_id=BIGINT,
    month_start_date=DATE,
    load_no=INT,
)


def read_finished_orders(
    spark: SparkSession, source: Source, period: Period | None = None
) -> DataFrame:
    """Read completed or cancelled standard orders, adding ``picked_up_at`` as a UTC timestamp.

    Includes soft-deleted orders and excludes orders with a null pickup time.
    """
    pickup_time = col("pickup_time")
    return (
        read_table(spark, source, "delivery_orders")
        .filter(
            (col("order_type") == STANDARD_ORDER_TYPE)
            & col("status").isin(STATUS_COMPLETED, STATUS_CANCELLED)
        )
        .filter(
            period.contains_epoch(pickup_time) if period else pickup_time.isNotNull()
        )
        .withColumn("picked_up_at", from_epoch(pickup_time))
    )


def read_completed_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Read completed, non-deleted standard orders, adding the local pickup month."""
    return (
        read_finished_orders(spark, source)
        .filter((col("status") == STATUS_COMPLETED) & col("deleted_at").isNull())
        .withColumn("month_start_date", local_month("picked_up_at"))
    )


def get_completed_orders_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the completed orders table maintained by the refresh job, partitioned by month."""
    return KeyedTable(
        spark, path, COMPLETED_ORDERS_SCHEMA, ["id"], ["month_start_date"]
    )


def read_order_responses(
    spark: SparkSession, source: Source, *columns: str, about: DataFrame | None = None
) -> DataFrame:
    """Read caller responses linked to an order, selecting the order's ``id`` and ``columns``.

    If ``about`` is given, its order ids prefilter the scan. The filter is approximate, so a few
    responses for other orders may remain.
    """
    responses = (
        read_table(spark, source, "caller_responses")
        .select(col("order_id").alias("id"), *columns)
        .filter(col("id").isNotNull())
    )
    return (
        responses
        if about is None
        else responses.transform(build_key_prefilter(about, "id"))
    )
