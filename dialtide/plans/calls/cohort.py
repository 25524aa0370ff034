"""Reports that identify calls from test accounts so they can be excluded from production metrics.

The *cohort* is every driver who is flagged as a test account or is on the analysts' test list.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from dialtide.functions import rules
from dialtide.functions.numbers import holds
from dialtide.functions.text import json_text
from dialtide.operators.aggregates import filtered_counts
from dialtide.operators.joins import lookup_join_with_fallback, lookup_join, skew_join
from dialtide.operators.key_filters import build_key_prefilter, prefilter_lookup_table
from dialtide.settings import NO_MENU, TWO_WHEELER_VEHICLE_ID
from dialtide.sources.tables import Source, read_table

REGION_VEHICLE_COLUMNS = ("geo_region_id", "vehicle_id")


def _read_test_drivers(spark: SparkSession, source: Source) -> DataFrame:
    return (
        read_table(spark, source, "drivers")
        .filter(rules.is_test_driver())
        .withColumnRenamed("id", "driver_id")
    )


def _read_cohort_rows(
    spark: SparkSession, source: Source, table: str, *columns: Column | str
) -> DataFrame:
    """Read the distinct values of ``columns`` in ``table`` for each test driver."""
    cohort = _read_test_drivers(spark, source).select("driver_id")
    df = read_table(spark, source, table).transform(
        build_key_prefilter(cohort, "driver_id")
    )
    return skew_join(
        df.select("driver_id", *columns).distinct(), cohort, "driver_id", "left_semi"
    )


def with_region_and_vehicle(
    responses: DataFrame, orders: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Add region and vehicle from each response's order, or from its driver if no order matches."""
    orders = orders.select(col("id").alias("order_id"), *REGION_VEHICLE_COLUMNS)
    return lookup_join_with_fallback(
        responses, orders, "order_id", drivers, "driver_id", spread_by="id"
    )


def _count_by_stage(
    spark: SparkSession, source: Source, unknown_label: str
) -> DataFrame:
    stage = coalesce(
        json_text("caller_info", "order_call_stage"),
        rules.queue_stage_fine("queue_name", "ivr", unknown_label),
    )
    responses = _read_cohort_rows(
        spark, source, "caller_responses", "id", "order_id", stage.alias("vicinity")
    )
    orders = read_table(spark, source, "delivery_orders").select(
        "id", *REGION_VEHICLE_COLUMNS
    )
    responses, orders = prefilter_lookup_table(responses, "order_id", orders)
    return (
        with_region_and_vehicle(
            responses,
            orders,
            _read_test_drivers(spark, source).select(
                "driver_id", *REGION_VEHICLE_COLUMNS
            ),
        )
        .groupBy(*REGION_VEHICLE_COLUMNS, "vicinity")
        .agg(count("*").alias("total_calls"))
    )


def cohort_calls_by_stage(spark: SparkSession, source: Source) -> DataFrame:
    """Count test driver calls per region, vehicle and trip stage.

    Uses the stage recorded with the call, falling back to one derived from its queue and IVR menu.
    """
    return _count_by_stage(spark, source, unknown_label="unknown_vicinity")


def cohort_calls_by_stage_merged(spark: SparkSession, source: Source) -> DataFrame:
    """Count test driver calls per region, vehicle and trip stage, merging all unknown queues."""
    return _count_by_stage(spark, source, unknown_label="unknown")


def build_equality_filter(**column_values: int | None) -> Column:
    """Build a predicate requiring each column to equal its value, skipping ``None`` values."""
    predicate = lit(True)
    for column, value in column_values.items():
        if value is not None:
            predicate &= col(column) == value
    return predicate


def _sum_total_calls(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("total_calls").alias("total_calls"))


def cohort_stage_totals(
    spark: SparkSession,
    source: Source,
    *,
    region: int | None = None,
    vehicle: int | None = None,
) -> DataFrame:
    """Count test driver calls per trip stage, optionally filtered by region and vehicle."""
    predicate = build_equality_filter(geo_region_id=region, vehicle_id=vehicle)
    return _sum_total_calls(
        cohort_calls_by_stage(spark, source).filter(predicate), ["vicinity"]
    )


def cohort_calls_stage_filtered(
    spark: SparkSession,
    source: Source,
    *,
    region: int | None = 1,
    vehicle: int | None = TWO_WHEELER_VEHICLE_ID,
) -> DataFrame:
    """Count test driver calls per trip stage for each combination of the two dashboard filters.

    Computes all four filter combinations of :func:`cohort_stage_totals` in one pass over the calls.
    """
    filters = {
        "none": build_equality_filter(),
        "region": build_equality_filter(geo_region_id=region),
        "vehicle": build_equality_filter(vehicle_id=vehicle),
        "both": build_equality_filter(geo_region_id=region, vehicle_id=vehicle),
    }
    matched = array_compact(
        array(*(when(cond, name) for name, cond in filters.items()))
    )
    counts = cohort_calls_by_stage(spark, source).withColumn(
        "filters", explode(matched)
    )
    return _sum_total_calls(counts, ["filters", "vicinity"])


def cohort_calls_ivr_split(spark: SparkSession, source: Source) -> DataFrame:
    """Count test drivers' IVR and non-IVR calls under every region and vehicle they have served.

    Each call has one driver, so per-driver counts are additive. Calls are pre-aggregated before the
    join to each driver's distinct regions and vehicles, avoiding a many-to-many join with orders.
    """
    measures = {
        "total_calls": True,
        "total_ivr_calls": col("ivr") != NO_MENU,
        "total_non_ivr_calls": col("ivr") == NO_MENU,
    }
    call_counts = (
        _read_cohort_rows(spark, source, "caller_responses", "id", "queue_name", "ivr")
        .groupBy(
            "driver_id", rules.queue_stage_coarse("queue_name").alias("vicinity_state")
        )
        .agg(*filtered_counts(measures))
    )
    region_vehicles = _read_cohort_rows(
        spark, source, "delivery_orders", *REGION_VEHICLE_COLUMNS
    )
    drivers = (
        _read_test_drivers(spark, source)
        .select("driver_id")
        .join(region_vehicles, "driver_id", "left")
    )
    default_stage = rules.queue_stage_coarse(lit(None))
    return (
        lookup_join(drivers, call_counts, "driver_id")
        .groupBy(
            col("geo_region_id").alias("geo_id"),
            col("vehicle_id").alias("veh_id"),
            coalesce("vicinity_state", default_stage).alias("vicinity_state"),
        )
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in measures))
    )


def cohort_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each test driver's order and call counts, and how the account was identified."""
    order_counts = (
        read_table(spark, source, "delivery_orders")
        .groupBy("driver_id")
        .agg(count("*").alias("total_orders"))
    )
    call_metrics = (
        _read_cohort_rows(spark, source, "caller_responses", "id", "response_ts")
        .groupBy("driver_id")
        .agg(
            count("*").alias("total_calls"), F.max("response_ts").alias("last_call_at")
        )
    )
    is_flagged = holds("is_test")
    is_listed = col("on_test_list")
    return (
        _read_test_drivers(spark, source)
        .join(order_counts, "driver_id", "left")
        .join(call_metrics, "driver_id", "left")
        .fillna(0, ["total_orders", "total_calls"])
        .select(
            col("driver_id").alias("id"),
            when(~is_flagged, "list")
            .when(is_listed, "both")
            .otherwise("flag")
            .alias("known_by"),
            "vehicle_id",
            "geo_region_id",
            "total_orders",
            "total_calls",
            "last_call_at",
        )
    )
