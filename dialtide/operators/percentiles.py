"""Exact percentiles of integers, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from dialtide.functions.numbers import floor_div

SLICE_WIDTH = 1 << 16


def _percentile(percent: int) -> Column:
    """Interpolate a percentile from a histogram; ``reach`` is the inclusive cumulative count."""
    scaled_position = f"((`values` - 1) * {percent:d})"
    low = f"min(value) FILTER (WHERE reach > {scaled_position} DIV 100)"
    high = f"min(value) FILTER (WHERE reach > ({scaled_position} + 99) DIV 100)"
    return expr(
        f"({low} * 100 + ({high} - {low}) * ({scaled_position} % 100)) / 100 AS p{percent:d}"
    )


def _count_up_to(limit: int) -> Column:
    within_limit = when(col("value") <= limit, col("count")).otherwise(0)
    return F.sum(within_limit).alias(f"up_to_{limit}")


def _with_cumulative_counts(histogram: DataFrame) -> DataFrame:
    group_window = Window.partitionBy("group")
    return histogram.withColumns(
        {
            "values": F.sum("count").over(group_window),
            "reach": F.sum("count").over(group_window.orderBy("value")),
        }
    )


def _with_sliced_cumulative_counts(histogram: DataFrame, slice_width: int) -> DataFrame:
    histogram = histogram.withColumn(
        "slice", struct(floor_div("value", slice_width).alias("number"))
    )
    group_window = Window.partitionBy("group")
    slice_offsets = (
        histogram.groupBy("group", "slice")
        .agg(F.sum("count").alias("count"))
        .select(
            "group",
            "slice",
            (F.sum("count").over(group_window.orderBy("slice")) - col("count")).alias(
                "offset"
            ),
            F.sum("count").over(group_window).alias("values"),
        )
    )
    slice_window = Window.partitionBy("group", "slice").orderBy("value")
    return histogram.join(slice_offsets, ["group", "slice"]).withColumn(
        "reach", col("offset") + F.sum("count").over(slice_window)
    )


def group_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    weight: Column | int = 1,
    limits: Sequence[int] = (),
    slice_width: int | None = SLICE_WIDTH,
) -> DataFrame:
    """Compute exact percentiles of integer ``value_col`` per group, weighting rows by ``weight``.

    The result has the ``keys``, the number of ``rows``, the number of non-null ``values``, a count
    ``up_to_<limit>`` for each of ``limits``, and a double ``p<percent>`` for each of ``percents``.

    Each percentile is interpolated at position ``(values - 1) * percent / 100`` of the ascending
    values. Integer arithmetic is used until the final division by 100, so whole-number percentiles
    have no floating-point error.

    Spark's ``percentile`` holds a group's distinct values in one task's memory. This instead builds
    a histogram, partitions it into slices of ``slice_width`` values, and combines only the slice
    totals. Groups and slices are wrapped in structs to make the join null-safe. For low-cardinality
    values such as ranks, pass ``slice_width=None`` to skip that join.
    """
    histogram = (
        df.groupBy(
            struct(*keys).alias("group"), col(value_col).cast("long").alias("value")
        )
        .agg(F.sum(lit(weight)).alias("rows"))
        .withColumn("count", when(col("value").isNotNull(), col("rows")).otherwise(0))
    )
    cumulative = (
        _with_sliced_cumulative_counts(histogram, slice_width)
        if slice_width
        else _with_cumulative_counts(histogram)
    )
    return (
        cumulative.groupBy("group", "values")
        .agg(
            F.sum("rows").alias("rows"),
            *map(_count_up_to, limits),
            *map(_percentile, percents),
        )
        .select("group.*", "*")
        .drop("group")
    )
