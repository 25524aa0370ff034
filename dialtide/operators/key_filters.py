"""Key prefilters that drop most non-matching rows before parsing or shuffling.

A weekly report joins one week's keys to tables that hold the full history. Prefiltering those
tables keeps the shuffle proportional to that week's data. The bitmap and range filters are both
bounded in size and have no false negatives. They allow false positives, so the exact join is still
required.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from dialtide.functions.numbers import as_column
from dialtide.session import materialize

# The bitmap is sent to every task, so cap it at 16 MiB.
_MAX_BITMAP_BITS = 1 << 27
_BITS_PER_KEY = 32

_MAX_RANGES = 32
_RANGE_CELLS = 1 << 10


def _required_shift(low: int, high: int, num_buckets: int) -> int:
    """Return the right shift needed to fit the range ``low`` to ``high`` into ``num_buckets``."""
    return ((high - low) // num_buckets).bit_length()


def _bit_mask(place: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), place.bitwiseAND(63).cast("int")
    )


def might_contain(keys_df: DataFrame, key_col: str) -> Column:
    """Build a predicate matching every ``key_col`` value in ``keys_df``, with few false positives.

    Each bitmap word covers a subrange of the keys. Integer keys are indexed by value, so ids that
    increase over time can be distinguished at any cardinality. Other keys are hashed, which scales
    to tens of millions of keys. Unless every value has its own bit, each key sets three hashed bits
    in its word, as in a Bloom filter, so an outlier key does not also match adjacent values.
    """
    is_integral = isinstance(keys_df.schema[key_col].dataType, IntegralType)
    numeric_key = col(key_col).cast("long") if is_integral else xxhash64(key_col)
    keys_df = keys_df.filter(col(key_col).isNotNull())
    [(low, high, count)] = keys_df.agg(
        F.min(numeric_key), F.max(numeric_key), F.count("*")
    ).collect()
    if count == 0:
        return lit(False)

    shift = _required_shift(low, high, min(count * _BITS_PER_KEY, _MAX_BITMAP_BITS))
    in_range = numeric_key.between(low, high)
    bucket = when(in_range, shiftright(numeric_key, shift) - (low >> shift))
    word_index = shiftright(bucket, 6).cast("int")
    key_hash = xxhash64(numeric_key) if is_integral else numeric_key
    bit_positions = (
        [shiftright(key_hash, bits) for bits in (0, 6, 12)] if shift else [bucket]
    )
    mask = reduce(Column.bitwiseOR, map(_bit_mask, bit_positions))
    all_words = keys_df.sparkSession.range(
        ((high >> shift) - (low >> shift)) // 64 + 1, numPartitions=1
    )
    bitmap = (
        all_words.select(col("id").alias("word"), lit(0).alias("bits"))
        .union(keys_df.select(word_index, mask))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .filter(col("word").isNotNull())
        .agg(sort_array(collect_list(struct("word", "bits")))["bits"])
    )
    return in_range & (get(bitmap.scalar(), word_index).bitwiseAND(mask) == mask)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= conf.autoBroadcastJoinThreshold()


def build_key_prefilter(
    keys_df: DataFrame, key_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free transform that drops most rows whose ``key_col`` is not in ``keys_df``.

    Uses a broadcast semi join if the keys fit within the session's broadcast threshold. Otherwise
    uses the bitmap from :func:`might_contain`, which takes two extra passes over the keys.
    """
    keys_df = keys_df.select(key_col)
    if fits_broadcast(keys_df):
        return lambda df: df.join(broadcast(keys_df), key_col, "left_semi").select(
            *df.columns
        )
    predicate = might_contain(keys_df, key_col)
    return lambda df: df.filter(predicate)


def prefilter_lookup_table(
    df: DataFrame, foreign_key: str, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` and ``lookup_df``, the latter prefiltered on ``id`` by ``df[foreign_key]``.

    A few false positives may remain. Building the filter reads ``df`` several times, so it is
    materialized first. A lookup table within the broadcast threshold would not be shuffled anyway,
    so in that case both inputs are returned unchanged.
    """
    if fits_broadcast(lookup_df):
        return df, lookup_df
    df = materialize(df)
    return df, lookup_df.transform(
        build_key_prefilter(df.select(col(foreign_key).alias("id")), "id")
    )


@dataclass(frozen=True)
class Ranges:
    """A small set of ranges covering a set of integers, used for data skipping in file scans."""

    bounds: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, keys_df: DataFrame, key: Column | str, margin: int = 0) -> "Ranges":
        """Build covering ranges, split at the widest gaps so an outlier does not widen a range."""
        key = as_column(key).cast("long")
        low, high = keys_df.agg(F.min(key), F.max(key)).first()
        if low is None:
            return cls(())
        buckets = (
            keys_df.filter(key.isNotNull())
            .groupBy(shiftright(key, _required_shift(low, high, _RANGE_CELLS)))
            .agg(F.min(key), F.max(key))
        )
        gaps = [
            (end, start)
            for (_, _, end), (_, start, _) in pairwise(sorted(buckets.collect()))
        ]
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        )
        edges = [low, *(edge for gap in widest_gaps for edge in gap), high]
        return cls(
            tuple((a - margin, b + margin) for a, b in zip(edges[::2], edges[1::2]))
        )

    def contain(self, value: Column | str) -> Column:
        """Return whether ``value`` falls within any of the ranges."""
        return self.overlap(value, value)

    def overlap(self, first: Column | str, last: Column | str) -> Column:
        """Return whether the closed interval ``[first, last]`` overlaps any of the ranges."""
        predicates = (
            (as_column(last) >= low) & (as_column(first) <= high)
            for low, high in self.bounds
        )
        return reduce(or_, predicates, lit(False))
