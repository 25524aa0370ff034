"""Allocate agent handle time to the regions and vehicle classes that incurred it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from dialtide.functions import rules
from dialtide.functions.clock import local_month
from dialtide.functions.numbers import safe_ratio
from dialtide.operators.joins import lookup_join, skew_join, union_all
from dialtide.plans.calls.handle_time import MILLIS_PER_SECOND
from dialtide.plans.orders.selections import read_completed_orders
from dialtide.session import materialize, make_unique_path
from dialtide.sources.stored import StoredTable
from dialtide.sources.tables import Source, read_table

# Cost object types a session can be charged to, in order of precedence, and their source tables.
COST_OBJECT_TABLES = {"order": "delivery_orders", "driver": "drivers"}
CHARGE_TYPES = (*COST_OBJECT_TABLES, "other")


class ReconciliationError(RuntimeError):
    """Raised when a month's allocated time differs from the total handle time of its call legs."""


def _payers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lowest-id existing order each session references, falling back to a driver."""
    responses_df = read_table(spark, source, "caller_responses")
    candidate_dfs = []
    for precedence, (charge_type, table) in enumerate(COST_OBJECT_TABLES.items()):
        references_df = responses_df.select(
            "customer_crt_id", col(f"{charge_type}_id").alias("id")
        )
        payer = struct(
            lit(precedence),
            "id",
            lit(charge_type).alias("kind"),
            "geo_region_id",
            "vehicle_id",
        )
        matched_df = skew_join(
            references_df.dropna().distinct(), read_table(spark, source, table), "id"
        )
        candidate_dfs.append(matched_df.select("customer_crt_id", payer.alias("payer")))
    return (
        union_all(*candidate_dfs)
        .groupBy("customer_crt_id")
        .agg(F.min("payer").alias("payer"))
    )


def _reconcile_charges(charges_df: DataFrame, legs: DataFrame) -> None:
    negated_charges_df = charges_df.select(
        "month", -sum(col(charge_type) for charge_type in CHARGE_TYPES)
    )
    entries_df = legs.select("month", "ms").union(negated_charges_df)
    balances_df = entries_df.groupBy("month").agg(F.sum("ms").alias("ms"))
    if mismatch := balances_df.filter(col("ms") != 0).first():
        raise ReconciliationError(
            f"The legs of {mismatch.month:%Y-%m} took {mismatch.ms} ms more than was charged."
        )


def support_cost_allocation(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Publish monthly agent seconds per completed order, by region and vehicle class.

    Each call leg is charged exactly once: to its session's order, otherwise to its driver, and
    otherwise to a null region and vehicle. If several orders or drivers match, the lowest id is
    charged. The table is overwritten only if every month's charges reconcile with its handle time.
    """
    legs = read_table(spark, source, "disposed_calls").select(
        "customer_crt_id",
        local_month("created_at").alias("month"),
        rules.known_handle_ms().alias("ms"),
    )
    sessions_df = legs.groupBy("customer_crt_id", "month").agg(F.sum("ms").alias("ms"))
    allocated_time_df = lookup_join(
        sessions_df, _payers(spark, source), "customer_crt_id"
    ).select(
        "month",
        "payer.geo_region_id",
        "payer.vehicle_id",
        coalesce("payer.kind", lit("other")).alias("kind"),
        "ms",
    )
    orders_df = read_completed_orders(spark, source).select(
        col("month_start_date").alias("month"), "geo_region_id", "vehicle_id", "id"
    )
    group_keys = ["month", "geo_region_id", "vehicle_name"]
    charges_df = materialize(
        allocated_time_df.unionByName(orders_df, allowMissingColumns=True)
        .withColumn("vehicle_name", rules.vehicle_class("vehicle_id"))
        .groupBy(*group_keys)
        .agg(
            *(
                F.sum(when(col("kind") == k, col("ms")).otherwise(0)).alias(k)
                for k in CHARGE_TYPES
            ),
            count("id").alias("completed_orders"),
        )
    )
    _reconcile_charges(charges_df, legs)

    total_seconds = (
        sum(col(charge_type) for charge_type in CHARGE_TYPES) / MILLIS_PER_SECOND
    )
    costs_df = charges_df.select(
        *group_keys,
        *(
            (col(charge_type) / MILLIS_PER_SECOND).alias(f"{charge_type}_seconds")
            for charge_type in CHARGE_TYPES
        ),
        "completed_orders",
        safe_ratio(total_seconds, "completed_orders").alias("seconds_per_order"),
    )
    return StoredTable(
        spark, target or make_unique_path(spark, "support-costs")
    ).replace(costs_df)
