"""Joins that let adaptive query execution (AQE) split skewed partitions.

Spark splits a skewed join partition only if both inputs come directly from a shuffle, if no
downstream operator relies on the join's partitioning, and, in an outer join, only on the preserved
side. A plain join to an aggregate on the join key does not reliably meet these conditions, and
sends all rows of a hot key to one task. These joins add a *salt* column as an extra join key, which
forces a dedicated shuffle on both sides. They use no broadcast hints: Spark broadcasts a side when
runtime statistics show it is small enough.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

JoinKeys = str | Sequence[str]

_SALT_COLUMN = "_lane"


def _as_key_list(keys: JoinKeys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _any_null(keys: Sequence[str]) -> Column:
    return reduce(or_, (col(key).isNull() for key in keys))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Equi-join two DataFrames so that skewed keys can be split across tasks.

    Inner joins handle skew on either side; left, semi and anti joins only on the left. Left rows
    with a null join key never match, and are salted by the ``spread_by`` column if one is given.
    """
    keys = _as_key_list(on)
    has_null_key = _any_null(keys)
    # With non-nullable keys, a literal 0 would be constant-folded and the salt key optimized away.
    zero = F.hash(keys[0]).bitwiseAND(0)
    left_salt = when(
        has_null_key, F.hash(spread_by) if spread_by else lit(1)
    ).otherwise(zero)
    right_salt = when(has_null_key, 1).otherwise(zero)
    return (
        left.withColumn(_SALT_COLUMN, left_salt)
        .join(right.withColumn(_SALT_COLUMN, right_salt), [*keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, spread_by: str | None = None
) -> DataFrame:
    """Left join to ``lookup_df``, which should have few rows per key. Unmatched rows get nulls."""
    return skew_join(df, lookup_df, on, "left", spread_by)


def semi_join(df: DataFrame, keys_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Return rows whose join key is in ``keys_df``, which may be any size and have duplicates."""
    return skew_join(df, keys_df.select(*_as_key_list(on)).distinct(), on, "left_semi")


def anti_join(
    df: DataFrame, keys_df: DataFrame, on: JoinKeys, spread_by: str | None = None
) -> DataFrame:
    """Return rows whose join key is null or not in ``keys_df``."""
    return skew_join(
        df, keys_df.select(*_as_key_list(on)).distinct(), on, "left_anti", spread_by
    )


def one_to_many_left_join(
    parents: DataFrame, children: DataFrame, on: JoinKeys
) -> DataFrame:
    """Left join ``parents`` to ``children``, handling skew on the child side.

    Spark cannot split the right side of a left join, so this unions an inner join with the
    unmatched parents.
    """
    unmatched_parents = anti_join(parents, children, on)
    return skew_join(parents, children, on).unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def lookup_join_with_fallback(
    df: DataFrame,
    primary: DataFrame,
    primary_key: str,
    fallback: DataFrame,
    fallback_key: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Look up columns in ``primary``, using the same columns of ``fallback`` for unmatched rows.

    The fallback applies per row, not per column: a null in a matching primary row stays null.
    Columns that exist only in ``fallback`` are added as in :func:`lookup_join`.
    """
    shared_cols = [name for name in primary.columns if name != primary_key]
    primary_lookup = primary.select(primary_key, struct(*shared_cols).alias("_primary"))
    fallback_lookup = fallback.withColumn("_fallback", struct(*shared_cols)).drop(
        *shared_cols
    )
    joined = lookup_join(
        lookup_join(df, primary_lookup, primary_key, spread_by),
        fallback_lookup,
        fallback_key,
        spread_by,
    )
    resolved = coalesce("_primary", "_fallback")
    return joined.withColumns({name: resolved[name] for name in shared_cols}).drop(
        "_primary", "_fallback"
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
