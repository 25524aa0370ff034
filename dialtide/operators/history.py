"""Point-in-time joins: aggregate a key's events as of each row's timestamp."""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    bool_or,
    col,
    desc,
    desc_nulls_first,
    lit,
)

from dialtide.functions.clock import HOUR, time_bucket_index

AggregateFn = Callable[[str], Column]


def with_point_in_time_aggregates(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    measures: Mapping[str, AggregateFn],
    inclusive: bool = False,
    bucket_size: timedelta = HOUR,
    ahead: bool = False,
) -> DataFrame:
    """Add to each row the aggregates of earlier events with the same key.

    Both DataFrames have the columns ``key`` and ``time_col``. ``measures`` maps other event columns
    to ``min``, ``max`` or ``sum``; the ``max`` of a struct whose first field is the timestamp gives
    an as-of join. With ``inclusive``, events at the row's own timestamp are included. Rows with no
    earlier event, a null key or a null timestamp get nulls. With ``ahead``, the events after each
    row are aggregated instead.

    Rows are never joined to events. The two are unioned and sorted per key and time bucket, and
    each bucket starts with a single carry-forward event that aggregates all earlier buckets.
    """
    has_key_and_time = col(key).isNotNull() & col(time_col).isNotNull()
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in measures.items()]

    def with_time_bucket(frame: DataFrame) -> DataFrame:
        return frame.filter(has_key_and_time).withColumn(
            "_slice", time_bucket_index(time_col, bucket_size)
        )

    query_rows = with_time_bucket(df).withColumn("_asks", lit(True))
    event_aggs = with_time_bucket(
        events.groupBy(key, time_col).agg(*agg_exprs)
    ).withColumn("_asks", lit(False))
    timeline = query_rows.unionByName(event_aggs, allowMissingColumns=True)

    sort_order = desc_nulls_first if ahead else asc_nulls_first
    bucket_window = Window.partitionBy(key).orderBy(sort_order("_slice"))
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_forward = (
        timeline.groupBy(key, "_slice")
        .agg(bool_or("_asks").alias("_needed"), *agg_exprs)
        .withColumns(
            {
                name: agg_fn(name).over(preceding_window)
                for name, agg_fn in measures.items()
            }
        )
        .filter("_needed")
        .select(key, "_slice", *measures, lit(False).alias("_asks"))
    )
    running_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(sort_order(time_col), asc("_asks") if inclusive else desc("_asks"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    enriched = (
        timeline.unionByName(carry_forward, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in measures.items()
            }
        )
        .filter("_asks")
        .select(*df.columns, *measures)
    )
    return enriched.unionByName(df.filter(~has_key_and_time), allowMissingColumns=True)
