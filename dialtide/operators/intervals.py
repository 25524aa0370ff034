"""Operators on integer ranges and time intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from dialtide.functions.clock import HOUR, MINUTE, from_epoch, to_micros
from dialtide.functions.numbers import as_flag, floor_div
from dialtide.session import get_shuffle_partitions

RANGE_CHUNK = 1 << 20


def explode_range(
    df: DataFrame,
    first: Column,
    last: Column,
    output_col: str,
    chunk: int = RANGE_CHUNK,
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    Long ranges are split into chunks and repartitioned so no single task generates all the rows.
    """
    chunk_start = col("_start")
    return (
        df.filter(first <= last)
        .withColumn("_start", explode(sequence(first, last, lit(chunk))))
        .repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn(
            output_col,
            explode(sequence(chunk_start, least(chunk_start + (chunk - 1), last))),
        )
        .drop("_start")
    )


def repeat_rows(df: DataFrame, repeat_count: Column) -> DataFrame:
    """Expand each row into ``repeat_count`` copies."""
    return explode_range(df, lit(1), repeat_count, "_copy").drop("_copy")


def hourly_concurrency(intervals: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return ``hour_start``, ``peak`` concurrency and ``busy_micros`` for each active clock hour.

    ``start`` (inclusive) and ``end`` (exclusive) are epoch microseconds. Intervals are split at
    hour boundaries so hours can be processed independently. A sweep line finds the maximum net
    increase within each minute, which is then added to the concurrency at the start of that minute.
    """
    hour_micros = to_micros(HOUR)
    clipped_start = greatest("_start", col("hour") * hour_micros)
    clipped_end = least("_end", (col("hour") + 1) * hour_micros)
    boundary_events = array(
        struct(
            clipped_start.alias("at"),
            lit(1).alias("step"),
            (clipped_end - clipped_start).alias("busy"),
        ),
        struct(
            clipped_end.alias("at"),
            lit(-1).alias("step"),
            lit(0).cast("long").alias("busy"),
        ),
    )
    hours = sequence(
        floor_div("_start", hour_micros), floor_div(col("_end") - 1, hour_micros)
    )
    deltas = (
        intervals.select(start.alias("_start"), end.alias("_end"))
        .filter(col("_end") > col("_start"))
        .withColumn("hour", explode(hours))
        .select("hour", inline(boundary_events))
        .groupBy("hour", "at")
        .agg(F.sum("step").alias("step"), F.sum("busy").alias("busy"))
    )
    minute_stats = (
        deltas.withColumn("minute", floor_div("at", to_micros(MINUTE)))
        .withColumn(
            "rise",
            F.sum("step").over(Window.partitionBy("hour", "minute").orderBy("at")),
        )
        .groupBy("hour", "minute")
        .agg(
            F.max("rise").alias("rise"),
            F.sum("step").alias("step"),
            F.sum("busy").alias("busy"),
        )
    )
    starting_concurrency = F.sum("step").over(
        Window.partitionBy("hour").orderBy("minute")
    ) - col("step")
    return (
        minute_stats.withColumn("peak", starting_concurrency + col("rise"))
        .groupBy("hour")
        .agg(F.max("peak").alias("peak"), F.sum("busy").alias("busy_micros"))
        .select(from_epoch("hour", HOUR).alias("hour_start"), "peak", "busy_micros")
    )


def sessionize(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    output_col: str,
) -> DataFrame:
    """Number the sessions in each group, starting a new one after a gap longer than ``max_gap``.

    Each group is sorted in a single task. Pre-aggregate events to one interval per time bucket of
    length ``max_gap``, so group size is bounded by the time range rather than by event volume.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = as_flag(col(start_col) > previous_max_end + lit(max_gap))
    return intervals.withColumn(output_col, is_new_session).withColumn(
        output_col, F.sum(output_col).over(window)
    )
