"""Callback reports that cover all requests.

The published tables exclude requests whose call has no city or vehicle, and count a connection
only if the first dial connected. These reports measure the impact of those exclusions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from dialtide.functions import rules
from dialtide.functions.numbers import safe_ratio
from dialtide.operators.joins import lookup_join
from dialtide.operators.percentiles import group_percentiles
from dialtide.plans.callbacks.facts import (
    CallbackFacts,
    OriginatingCalls,
    callback_requests,
    dials_with_link_counts,
)
from dialtide.plans.callbacks.summaries import funnel
from dialtide.settings import AS_OF, CALLBACK_CAMPAIGN, CALLBACK_START
from dialtide.sources.tables import Source

WAIT_PERCENTS = (50, 90, 99)


def callback_funnel_all_requests(
    spark: SparkSession,
    source: Source,
    *,
    start: date = CALLBACK_START,
    as_of: date = AS_OF,
    campaign: str = CALLBACK_CAMPAIGN,
) -> DataFrame:
    """Build the callback funnel over all requests, with nulls for missing call dimensions."""
    return funnel(
        CallbackFacts.read(spark, source, start, as_of, campaign), keep_incomplete=True
    )


def callback_funnel_reconciliation(
    spark: SparkSession,
    source: Source,
    *,
    start: date = CALLBACK_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Count the requests included in and excluded from the funnel, by day and exclusion reason."""
    requests = callback_requests(spark, source, start=start, as_of=as_of)
    has_city = col("city").isNotNull()
    has_vehicle = col("vehicle_id").isNotNull()
    inclusion_status = (
        when(bool_or(has_city & has_vehicle), "counted")
        .when(bool_or(has_city), "no_vehicle")
        .otherwise("no_city")
    )
    contexts = OriginatingCalls(spark, source, requests).contexts()
    call_statuses = contexts.groupBy("source_id").agg(inclusion_status.alias("fate"))
    daily_total = F.sum("requests").over(Window.partitionBy("date"))
    return (
        lookup_join(requests, call_statuses, "source_id", spread_by="id")
        .groupBy("date", coalesce("fate", lit("no_context")).alias("fate"))
        .agg(count("*").alias("requests"))
        .withColumn("share", safe_ratio("requests", daily_total))
    )


def _wait_percentiles(
    requests: DataFrame, dials: DataFrame, count_col: str
) -> DataFrame:
    """Compute percentiles of the wait in seconds from each unique request to its first dial."""
    keys = ["date", "vicinity"]
    first_dials = dials.groupBy("id").agg(F.min("dialed_epoch_ts").alias("first_dial"))
    wait_times = (
        requests.filter(rules.is_unique_request())
        .join(first_dials, "id", "left")
        .withColumn("wait", col("first_dial") - col("epoch_requested_time"))
    )
    return group_percentiles(wait_times, keys, "wait", WAIT_PERCENTS).select(
        *keys,
        col("rows").alias("requests"),
        col("values").alias(count_col),
        *(col(f"p{percent}").alias(f"p{percent}_wait") for percent in WAIT_PERCENTS),
    )


def callback_service_levels(
    spark: SparkSession,
    source: Source,
    *,
    start: date = CALLBACK_START,
    as_of: date = AS_OF,
    campaign: str = CALLBACK_CAMPAIGN,
) -> DataFrame:
    """Compute exact percentiles of the time to first dial, per day and trip stage."""
    requests = callback_requests(spark, source, start=start, as_of=as_of)
    dials = dials_with_link_counts(spark, source, requests, start, campaign)
    return _wait_percentiles(requests, dials, "dialed")


def callback_time_to_connect(
    spark: SparkSession,
    source: Source,
    *,
    start: date = CALLBACK_START,
    as_of: date = AS_OF,
    campaign: str = CALLBACK_CAMPAIGN,
) -> DataFrame:
    """Compute exact percentiles of the time to first connection, including any retries."""
    requests = callback_requests(spark, source, start=start, as_of=as_of)
    dials = dials_with_link_counts(spark, source, requests, start, campaign)
    return _wait_percentiles(requests, dials.filter(rules.is_connected()), "connected")
