"""Reports on call volume, abandonment rates and volume spikes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    get,
    hour,
    lit,
    sort_array,
    unix_date,
)

from dialtide.functions.clock import local_day, local_hour
from dialtide.functions.numbers import safe_ratio
from dialtide.functions.periods import trailing_days
from dialtide.functions.text import json_text
from dialtide.operators.aggregates import distinct_counts, filtered_counts
from dialtide.operators.ranking import top_per_key
from dialtide.settings import (
    AS_OF,
    CUSTOMER_CALLER,
    DRIVER_CALLER,
    DEFAULT_MARKET,
    Market,
)
from dialtide.sources.tables import Source, read_legs, read_table

# Caller types included in each daily count.
VOLUME_MEASURES = {
    "total_calls": (DRIVER_CALLER, CUSTOMER_CALLER),
    "partner_calls": (DRIVER_CALLER,),
    "customer_calls": (CUSTOMER_CALLER,),
}

BASELINE_DAYS = 7


def read_timestamped_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Read caller responses with a non-null session ID and timestamp."""
    return read_table(spark, source, "caller_responses").filter(
        col("customer_crt_id").isNotNull() & col("response_ts").isNotNull()
    )


def daily_call_volume(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    days: int = 5,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Count daily driver (partner) and customer call sessions over the trailing ``days`` days."""
    period = trailing_days(as_of, days, offset=market.utc_offset)
    responses = read_table(
        spark, source, "caller_responses", period, by="response_ts"
    ).withColumn("day", local_day("response_ts", market.utc_offset))
    filters = {
        name: col("caller_type").isin(*types) for name, types in VOLUME_MEASURES.items()
    }
    return distinct_counts(responses, ["day"], "customer_crt_id", filters)


def queue_hourly_abandonment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute answered and abandoned session counts and abandonment rate per queue and local hour.

    Each session is attributed to the queue and hour of its first response.
    """
    first_responses = top_per_key(
        read_timestamped_responses(spark, source),
        ["customer_crt_id"],
        ["response_ts", "id"],
        1,
        "place",
    )
    outcomes = (
        read_legs(spark, source)
        .groupBy("customer_crt_id")
        .agg(bool_or(col("origin") == "disposed").alias("reached_agent"))
    )
    answered = col("reached_agent")
    return (
        first_responses.join(outcomes, "customer_crt_id", "left")
        .groupBy(local_hour("response_ts").alias("hour_start"), "queue_name")
        .agg(
            *filtered_counts(
                {"sessions": True, "answered": answered, "abandoned": ~answered}
            )
        )
        .withColumn(
            "abandon_rate", safe_ratio("abandoned", col("answered") + col("abandoned"))
        )
    )


def call_volume_spikes(
    spark: SparkSession, source: Source, *, min_sessions: int = 10, factor: float = 3.0
) -> DataFrame:
    """Flag spikes in each city's hourly sessions against the previous week's same-hour median.

    Hours without calls have no row but count as zero. Since zeros would sort last, the median is
    read at the middle index of a full week's counts in descending order, and is zero if that index
    is out of bounds.
    """
    baseline_window = (
        Window.partitionBy("city", hour("hour_start"))
        .orderBy(unix_date(col("hour_start").cast("date")))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    counts_desc = sort_array(collect_list("sessions").over(baseline_window), asc=False)
    sessions = col("sessions")
    return (
        read_timestamped_responses(spark, source)
        .groupBy(
            json_text("caller_info", "user_city").alias("city"),
            local_hour("response_ts").alias("hour_start"),
        )
        .agg(count_distinct("customer_crt_id").alias("sessions"))
        .withColumn("baseline", coalesce(get(counts_desc, BASELINE_DAYS // 2), lit(0)))
        .withColumn(
            "is_spike",
            (sessions >= min_sessions) & (sessions > col("baseline") * factor),
        )
    )
