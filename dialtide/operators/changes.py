"""Change detection between a stored table and a new snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the ``old`` and ``new`` rows as structs for each key whose ``value_cols`` differ.

    Both DataFrames must have one row per key. ``old`` is null for an inserted key and ``new`` is
    null for a deleted key. Both key and value comparisons are null-safe.
    """

    def pack_structs(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            struct(*keys).alias("key"),
            struct(*value_cols).alias(f"{side}_values"),
            struct(*df.columns).alias(side),
        )

    return (
        pack_structs(old_df, "old")
        .join(pack_structs(new_df, "new"), "key", "full")
        .filter(~col("old_values").eqNullSafe(col("new_values")))
        .select("old", "new")
    )
