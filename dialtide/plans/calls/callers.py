"""Caller reports: repeat contacts, top calling drivers, and accounts that share phone numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    desc,
    lead,
    lit,
    max_by,
    when,
)

from dialtide.functions import rules
from dialtide.functions.clock import DAY, local_day, local_week
from dialtide.functions.numbers import safe_ratio
from dialtide.functions.text import json_text, valid_phone
from dialtide.operators.graphs import connected_components, relabel
from dialtide.operators.joins import lookup_join, skew_join
from dialtide.operators.ranking import top_per_key
from dialtide.plans.calls.volumes import read_timestamped_responses
from dialtide.session import materialize
from dialtide.settings import DRIVER_CALLER
from dialtide.sources.tables import Source, read_legs, read_table


def repeat_contact_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of inbound calls repeated within 24 hours, per day and caller type.

    Every call except a caller's last of the day is necessarily followed by another within 24 hours.
    Only the last depends on the next day, so the window runs over each caller's daily aggregates
    instead of individual calls.
    """
    caller_keys = ["caller_type", "caller"]
    daily_contacts = (
        read_timestamped_responses(spark, source)
        .withColumn("caller", rules.caller_id())
        .filter(
            col("caller").isNotNull()
            & (json_text("caller_info", "channel") == "inbound")
        )
        .groupBy(*caller_keys, "customer_crt_id")
        .agg(F.min("response_ts").alias("at"))
        .groupBy(*caller_keys, "at")
        .count()
        .groupBy(*caller_keys, local_day("at").alias("day"))
        .agg(
            F.sum("count").alias("contacts"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            max_by("count", "at").alias("last_contacts"),
        )
    )
    next_call_at = lead("first_at").over(
        Window.partitionBy(*caller_keys).orderBy("day")
    )
    is_repeated = next_call_at <= col("last_at") + lit(DAY)
    return (
        daily_contacts.withColumn(
            "unrepeated", when(is_repeated, 0).otherwise(col("last_contacts"))
        )
        .groupBy("day", "caller_type")
        .agg(
            F.sum("contacts").alias("contacts"),
            F.sum(col("contacts") - col("unrepeated")).alias("repeated_contacts"),
        )
        .withColumn("repeat_rate", safe_ratio("repeated_contacts", "contacts"))
    )


def top_calling_drivers(
    spark: SparkSession, source: Source, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` non-test drivers by call sessions for each week and region."""
    drivers = (
        read_table(spark, source, "drivers")
        .filter(~rules.is_test_driver())
        .select(col("id").alias("driver_id"), "geo_region_id")
    )
    weekly_sessions = (
        read_timestamped_responses(spark, source)
        .filter(col("caller_type") == DRIVER_CALLER)
        .groupBy(local_week("response_ts").alias("week"), "driver_id")
        .agg(count_distinct("customer_crt_id").alias("sessions"))
        .join(drivers, "driver_id")
    )
    keys = ["week", "geo_region_id"]
    order_by = [desc("sessions"), "driver_id"]
    return top_per_key(weekly_sessions, keys, order_by, count, "place").select(
        *keys, "place", "driver_id", "sessions"
    )


def caller_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster driver and customer accounts that are transitively linked by phone numbers.

    The cluster ID is its minimum account ID. The graph's only nodes are phone numbers: within each
    session and each account, every number is linked to the minimum one. This gives the same
    connected components as linking all pairs, with only one edge per number.
    """
    prefix = when(col("caller_type") == DRIVER_CALLER, "driver:").otherwise("customer:")
    callers = (
        read_table(spark, source, "caller_responses")
        .select("customer_crt_id", concat(prefix, rules.caller_id()).alias("account"))
        .dropna(subset=["account"])
    )
    phones = (
        read_legs(spark, source)
        .select("customer_crt_id", valid_phone("phone").cast("long").alias("phone"))
        .dropna()
    )
    sessions = phones.groupBy("customer_crt_id").agg(
        F.min("phone").alias("lowest"), F.max("phone").alias("highest")
    )
    multi_phone_session_id = when(
        col("lowest") < col("highest"), col("customer_crt_id")
    )
    account_phones = materialize(
        lookup_join(callers, sessions, "customer_crt_id", spread_by="account")
        .select("account", "lowest", multi_phone_session_id.alias("customer_crt_id"))
        .distinct()
    )
    accounts = account_phones.groupBy("account").agg(F.min("lowest").alias("phone"))

    multi_phone_sessions = account_phones.select("customer_crt_id", "lowest").distinct()
    session_edges = skew_join(phones, multi_phone_sessions, "customer_crt_id")
    account_edges = skew_join(account_phones, accounts, "account")
    edge_columns = [col("lowest").alias("a"), col("phone").alias("b")]
    edges = session_edges.select(*edge_columns).union(
        account_edges.select(*edge_columns)
    )

    members = materialize(relabel(accounts, "phone", connected_components(edges)))
    clusters = members.groupBy("phone").agg(
        F.min("account").alias("cluster"), F.count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, "phone", spread_by="account").select(
        "account",
        coalesce("cluster", "account").alias("cluster"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
