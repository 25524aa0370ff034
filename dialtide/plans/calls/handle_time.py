"""Reports on agent call handle time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    percentile_approx,
    when,
)

from dialtide.functions import rules
from dialtide.functions.clock import (
    MICROSECOND,
    epoch_micros,
    local_day,
    local_month,
    local_week,
    to_local,
)
from dialtide.functions.numbers import WIDE_INTEGER, floor_div, rounded_ratio
from dialtide.functions.periods import Period
from dialtide.operators.aggregates import filtered_counts
from dialtide.operators.intervals import hourly_concurrency
from dialtide.operators.joins import lookup_join, skew_join
from dialtide.operators.key_filters import prefilter_lookup_table
from dialtide.settings import MONTH_END, MONTH_START, TWO_WHEELER_VEHICLE_ID
from dialtide.sources.tables import Source, read_legs, read_table

MICROS_PER_MILLI = MILLIS_PER_SECOND = 1000

_CALLER_ID_COLUMNS = ("order_id", "driver_id", "customer_id")


def _handle_ms() -> Column:
    """Return talk time plus hold time in milliseconds, or null if either is null."""
    return col("talk_time") + col("hold_time")


def _caller_segments() -> dict[str, Column]:
    """Return a predicate for each of the cost report's overlapping segments.

    In segment names, ``or`` means order-related and ``nor`` means not order-related.
    """
    has_order, has_driver, has_customer = (
        col(name).isNotNull() for name in _CALLER_ID_COLUMNS
    )
    return {
        "total_inbound": lit(True),
        "or": has_order,
        "or_two_wheeler": col("order_vehicle") == TWO_WHEELER_VEHICLE_ID,
        "or_trucks": col("order_vehicle") != TWO_WHEELER_VEHICLE_ID,
        "nor": ~has_order,
        "nor_partner": ~has_order & has_driver,
        "nor_partner_two_wheeler": ~has_order
        & (col("driver_vehicle") == TWO_WHEELER_VEHICLE_ID),
        "nor_partner_trucks": ~has_order
        & (col("driver_vehicle") != TWO_WHEELER_VEHICLE_ID),
        "nor_customer": ~has_order & has_customer,
        "unknown": ~has_order & ~has_driver & ~has_customer,
    }


def _read_vehicle_lookups(spark: SparkSession, source: Source) -> list[DataFrame]:
    """Read the order-to-vehicle and driver-to-vehicle lookup tables."""
    tables = ("delivery_orders", "drivers")
    return [
        read_table(spark, source, table).select("id", "vehicle_id") for table in tables
    ]


def _aggregate_handle_times(
    responses: DataFrame,
    legs: DataFrame,
    orders: DataFrame,
    drivers: DataFrame,
    *keys: str,
) -> DataFrame:
    """Compute each segment's session count and average handle time in seconds, grouped by ``keys``.

    A session's handle time is weighted by its number of responses in the segment. Both sides are
    pre-aggregated to one row per session and multiplied, avoiding a many-to-many join between
    responses and legs.
    """
    segments = _caller_segments()
    session_keys = [*keys, "customer_crt_id"]
    responses = responses.groupBy(*session_keys, *_CALLER_ID_COLUMNS).count()
    for lookup, role in ((orders, "order"), (drivers, "driver")):
        vehicles = lookup.withColumnsRenamed(
            {"id": f"{role}_id", "vehicle_id": f"{role}_vehicle"}
        )
        responses = lookup_join(
            responses, vehicles, f"{role}_id", spread_by="customer_crt_id"
        )
    weights = responses.groupBy(*session_keys).agg(
        *(
            F.sum(when(cond, col("count"))).alias(name)
            for name, cond in segments.items()
        )
    )
    handle_times = legs.groupBy(*session_keys).agg(
        F.sum(_handle_ms()).cast(WIDE_INTEGER).alias("handle_ms")
    )

    measures = []
    for name in segments:
        session_count = count(name)
        total_ms = F.sum(col("handle_ms") * col(name))
        measures.append(session_count.alias(f"{name}_calls"))
        measures.append(
            rounded_ratio(total_ms, session_count * MILLIS_PER_SECOND).alias(
                f"{name}_calls_aht"
            )
        )
    return weights.join(handle_times, session_keys).groupBy(*keys).agg(*measures)


def handle_time_by_segment(
    spark: SparkSession,
    source: Source,
    *,
    start: date = MONTH_START,
    end: date = MONTH_END,
) -> DataFrame:
    """Return a single-row cost report of sessions and average handle seconds per caller segment."""
    period = Period(start, end, closed=True)
    responses = read_table(spark, source, "caller_responses", period)
    orders, drivers = _read_vehicle_lookups(spark, source)
    responses, orders = prefilter_lookup_table(
        responses.select("customer_crt_id", *_CALLER_ID_COLUMNS), "order_id", orders
    )
    return _aggregate_handle_times(
        responses, read_legs(spark, source, period), orders, drivers
    )


def handle_time_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly session counts and average handle seconds for the ten caller segments.

    As in the single-month report, the end bound is inclusive: a row created exactly on a month
    boundary also counts toward the previous month.
    """
    previous_microsecond = col("created_at") - lit(MICROSECOND)
    month = explode(
        array_distinct(
            array(local_month("created_at"), local_month(previous_microsecond))
        )
    )
    responses = read_table(spark, source, "caller_responses").withColumn("month", month)
    legs = read_legs(spark, source).withColumn("month", month)
    return _aggregate_handle_times(
        responses, legs, *_read_vehicle_lookups(spark, source), "month"
    )


def agent_daily_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each agent's daily leg counts, average handle time and rank by connected legs.

    Ranks are derived from a daily histogram of connected leg counts to avoid sorting all agents.
    """
    is_connected = rules.is_connected()
    daily_metrics = (
        read_table(spark, source, "disposed_calls")
        .filter(col("user_id").isNotNull())
        .groupBy(local_day("created_at").alias("day"), "user_id")
        .agg(
            *filtered_counts({"legs": True, "connected_legs": is_connected}),
            (avg(when(is_connected, _handle_ms())) / MILLIS_PER_SECOND).alias(
                "avg_handle_seconds"
            ),
        )
    )
    rank_window = Window.partitionBy("day").orderBy(desc("connected_legs"))
    higher_ranked_count = F.sum("count").over(rank_window) - col("count")
    ranks = (
        daily_metrics.groupBy("day", "connected_legs")
        .count()
        .withColumn("day_rank", (higher_ranked_count + 1).cast("int"))
    )
    return skew_join(daily_metrics, ranks, ["day", "connected_legs"]).select(
        *daily_metrics.columns, "day_rank"
    )


def peak_concurrent_calls(spark: SparkSession, source: Source) -> DataFrame:
    """Compute peak concurrent agent calls and total busy time per local hour, for staffing."""
    start = epoch_micros(to_local("dialed_time"))
    end = start + rules.known_handle_ms() * MICROS_PER_MILLI
    return hourly_concurrency(
        read_table(spark, source, "disposed_calls"), start, end
    ).select(
        "hour_start",
        col("peak").alias("peak_calls"),
        floor_div("busy_micros", MICROS_PER_MILLI).alias("busy_ms"),
    )


def approx_handle_time_quantiles(
    spark: SparkSession, source: Source, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate p50, p90 and p99 handle time of connected legs per week and campaign.

    Uses mergeable sketches. Each estimate is an observed value with a rank error of at most
    ``legs / accuracy``.
    """
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    estimates = percentile_approx(_handle_ms(), list(quantiles.values()), accuracy)
    return (
        read_table(spark, source, "disposed_calls")
        .filter(rules.is_connected() & _handle_ms().isNotNull())
        .groupBy(local_week("created_at").alias("week"), "campaign_id")
        .agg(
            count("*").alias("legs"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
