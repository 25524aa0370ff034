"""Phone number statistics computed with sketches to avoid shuffling the raw numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from dialtide.functions.clock import local_day
from dialtide.functions.text import valid_phone
from dialtide.operators.aggregates import grand_total
from dialtide.sources.tables import Source, read_legs

ROLLING_DAYS = (1, 7, 28)

# 2**14 registers give a standard error of about 0.8% in 16 KB per day.
HLL_LG_CONFIG_K = 14


def _read_legs_with_valid_phones(spark: SparkSession, source: Source) -> DataFrame:
    return (
        read_legs(spark, source)
        .select(valid_phone("phone").alias("phone"), "created_at")
        .dropna(subset=["phone"])
    )


def approx_rolling_callers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct phone numbers over rolling 1-, 7- and 28-day windows ending on each day.

    Legs are scanned once to build daily HyperLogLog sketches, which are merged for longer windows.
    """
    daily_sketches = (
        _read_legs_with_valid_phones(spark, source)
        .groupBy(local_day("created_at").alias("day"))
        .agg(
            count("*").alias("legs"),
            hll_sketch_agg("phone", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    age = col("age")
    merged = {
        days: hll_union_agg(when(age < days, col("sketch"))) for days in ROLLING_DAYS
    }
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(ROLLING_DAYS) - 1)))
        )
        .groupBy(date_add("day", age).alias("day"))
        .agg(
            F.sum(when(age == 0, col("legs"))).alias("legs"),
            *(
                hll_sketch_estimate(sketch).alias(f"phones_{n}d")
                for n, sketch in merged.items()
            ),
        )
        .dropna(subset=["legs"])
    )


def approx_frequent_phones(
    spark: SparkSession, source: Source, *, share: float = 0.002
) -> DataFrame:
    """Find phone numbers with more than ``share`` of all legs, such as test lines and autodialers.

    The first pass builds a frequent-items summary with no false negatives. It holds at most
    ``2 / share`` candidates regardless of data size, so the second pass can broadcast them and
    compute exact counts.
    """
    phones = _read_legs_with_valid_phones(spark, source).select("phone")
    candidates = phones.freqItems(["phone"], share / 2).select(
        explode("phone_freqItems").alias("candidate")
    )
    counts = (
        phones.join(broadcast(candidates), col("phone") == col("candidate"), "left")
        .groupBy(col("candidate").alias("phone"))
        .agg(count("*").alias("estimated_legs"))
    )
    return (
        counts.withColumn("total_legs", grand_total(counts, "estimated_legs"))
        .filter(col("estimated_legs") > col("total_legs") * share)
        .dropna(subset=["phone"])
    )
