"""Forecast hourly call session volume one week ahead."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    pmod,
    try_divide,
    when,
)

from dialtide.functions.clock import (
    EPOCH,
    HOUR,
    from_epoch,
    time_bucket_index,
    to_local,
)
from dialtide.functions.numbers import floor_div, safe_ratio
from dialtide.operators.aggregates import grand_total
from dialtide.plans.calls.volumes import read_timestamped_responses
from dialtide.session import materialize
from dialtide.settings import TRAINING_END
from dialtide.sources.tables import Source

DAY_HOURS, WEEK_HOURS = 24, 168


def _with_calendar_features(df: DataFrame) -> DataFrame:
    """Derive week, weekday and hour of day from ``hour``, an offset from the forecast start."""
    return df.withColumns(
        {
            "week": floor_div("hour", WEEK_HOURS),
            "weekday": floor_div(pmod("hour", lit(WEEK_HOURS)), DAY_HOURS),
            "clock_hour": pmod("hour", lit(DAY_HOURS)),
        }
    )


def _seasonal_shares(history: DataFrame, period_col: str) -> DataFrame:
    weighted = history.withColumn("sessions", col("sessions") * col("weight"))
    share = safe_ratio("sessions", grand_total(weighted, "sessions"))
    return (
        weighted.groupBy(period_col)
        .agg(F.sum("sessions").alias("sessions"))
        .select(period_col, share.alias(f"{period_col}_share"))
    )


def _forecast_weekly_total(history: DataFrame) -> Column:
    """Extrapolate weekly totals to week 0 by weighted linear regression, falling back to the mean.

    Weeks with a missing day, such as a partial first week, are excluded to avoid biasing the trend.
    """
    weeks = history.groupBy("week", "weight").agg(
        F.sum("sessions").alias("total"), count_distinct("weekday").alias("days")
    )
    week = col("week")
    total = col("total")
    is_complete = col("days") == WEEK_HOURS // DAY_HOURS
    weight = when(is_complete, col("weight"))

    def mean(value: Column) -> Column:
        return try_divide(F.sum(weight * value), F.sum(weight))

    variance = mean(week * week) - mean(week) * mean(week)
    slope = try_divide(mean(week * total) - mean(week) * mean(total), variance)
    intercept = when(count_if(is_complete) > 1, mean(total) - slope * mean(week))
    return weeks.agg(coalesce(intercept, mean(total), avg(total))).scalar()


def call_volume_forecast(
    spark: SparkSession,
    source: Source,
    *,
    start: date = TRAINING_END,
    half_life: float = 8.0,
) -> DataFrame:
    """Return forecast and actual session counts for each local hour in the week from ``start``.

    The weekly total is extrapolated from the trend of all earlier weeks, then allocated using their
    day-of-week and hour-of-day shares. This pooling smooths out noise in individual hours. Weights
    decay exponentially with age, halving every ``half_life`` weeks.
    """
    origin = (datetime.combine(start, time()) - EPOCH) // HOUR
    hourly = materialize(
        read_timestamped_responses(spark, source)
        .groupBy("customer_crt_id")
        .agg(F.min("response_ts").alias("began_at"))
        .groupBy((time_bucket_index(to_local("began_at"), HOUR) - origin).alias("hour"))
        .agg(count("*").alias("sessions"))
    )
    weight = F.pow(2.0, col("week") / half_life)
    history = _with_calendar_features(hourly.filter(col("hour") < 0)).withColumn(
        "weight", weight
    )
    forecast = (
        _forecast_weekly_total(history) * col("weekday_share") * col("clock_hour_share")
    )
    return (
        _with_calendar_features(spark.range(WEEK_HOURS).toDF("hour"))
        .join(hourly, "hour", "left")
        .join(_seasonal_shares(history, "weekday"), "weekday", "left")
        .join(_seasonal_shares(history, "clock_hour"), "clock_hour", "left")
        .select(
            from_epoch(col("hour") + origin, HOUR).alias("hour_start"),
            coalesce("sessions", lit(0)).alias("actual_sessions"),
            greatest(F.round(forecast, 6), lit(0.0)).alias("forecast_sessions"),
        )
    )
