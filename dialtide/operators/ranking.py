"""Ranks and running totals that avoid processing an entire group in one task.

A window partitioned by group sorts each group in a single task. These operators split each group
into *slices* (contiguous ranges of the sort order), apply the window within each slice, and then
add an offset from the preceding slices. The group-level window processes only one row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_first,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from dialtide.session import materialize

_SLICE_COLUMN = "_slice"


def _with_slice(df: DataFrame, keys: Sequence[str], slice_by: Column) -> DataFrame:
    """Add a struct of the group keys and slice number, for use as a null-safe join key."""
    return df.withColumn(_SLICE_COLUMN, struct(*keys, slice_by.alias("_number")))


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*(col(_SLICE_COLUMN)[key] for key in keys))
        .orderBy(col(_SLICE_COLUMN)["_number"].asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _add_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], target_col: str, slice_agg: Column
) -> DataFrame:
    """Add the sum of ``slice_agg`` over the group's preceding slices to ``target_col``."""
    offsets = (
        sliced.groupBy(_SLICE_COLUMN)
        .agg(slice_agg.alias("_own"))
        .select(
            _SLICE_COLUMN,
            F.sum("_own").over(_preceding_slices_window(keys)).alias("_offset"),
        )
        .filter(col("_offset") != 0)
    )
    return (
        sliced.join(offsets, _SLICE_COLUMN, "left")
        .withColumn(target_col, col(target_col) + coalesce("_offset", lit(0)))
        .drop(_SLICE_COLUMN, "_offset")
    )


def slice_by_range(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign evenly sized slices by range partitioning, for values that have no natural buckets.

    Partition boundaries are sampled, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(output_col, spark_partition_id())
    )


def exclusive_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    weight_col: str,
    slice_by: Column,
    output_col: str,
) -> DataFrame:
    """Add a running total of ``weight_col`` per group, excluding the current row.

    Rows are sorted by ``order_by``, nulls last. ``order_by`` must be unique within a group, and
    ``slice_by`` must be non-decreasing in ``order_by``.
    """
    preceding_window = (
        Window.partitionBy(_SLICE_COLUMN)
        .orderBy(asc_nulls_last(order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sliced = _with_slice(df, keys, slice_by).withColumn(
        output_col, coalesce(F.sum(weight_col).over(preceding_window), lit(0))
    )
    return _add_slice_offsets(sliced, keys, output_col, F.sum(weight_col))


def dense_rank(
    df: DataFrame, keys: Sequence[str], order_by: str, slice_by: Column, output_col: str
) -> DataFrame:
    """Add the dense rank of ``order_by`` within each group. Null values get a null rank.

    ``slice_by`` must be non-decreasing in ``order_by``.
    """
    has_value = col(order_by).isNotNull()
    sliced = _with_slice(df.filter(has_value), keys, slice_by).withColumn(
        output_col,
        F.dense_rank().over(Window.partitionBy(_SLICE_COLUMN).orderBy(order_by)),
    )
    return (
        _add_slice_offsets(sliced, keys, output_col, F.max(output_col))
        .withColumn(output_col, col(output_col).cast("int"))
        .unionByName(df.filter(~has_value), allowMissingColumns=True)
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows per group, or all rows in the top ``n`` ranks with ``keep_ties``.

    Spark also applies the rank limit before the shuffle, so each task emits only its local top
    rows and skewed groups need no slicing.
    """
    rank = F.dense_rank() if keep_ties else row_number()
    ranked = df.withColumn(
        output_col, rank.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(output_col) <= n)


def latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the rows with the latest ``time_col`` in each group, including ties."""
    latest_first = [desc_nulls_first(time_col)]
    return top_per_key(df, keys, latest_first, 1, "_place", keep_ties=True).drop(
        "_place"
    )
