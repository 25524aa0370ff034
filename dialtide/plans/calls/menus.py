"""Reports on phone menu (IVR) key presses in abandoned calls."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    array_remove,
    arrays_zip,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    inline,
    lit,
    split,
    struct,
    when,
)

from dialtide.functions.numbers import as_flag, holds, safe_ratio
from dialtide.functions.rules import is_connected, ivr_outcome_flags
from dialtide.functions.text import dtmf_steps, contains_keyword
from dialtide.operators.aggregates import filtered_counts
from dialtide.operators.history import with_point_in_time_aggregates
from dialtide.operators.intervals import repeat_rows
from dialtide.operators.joins import semi_join, skew_join
from dialtide.operators.ranking import slice_by_range, exclusive_running_total
from dialtide.plans.tickets.issues import PARTNER
from dialtide.session import materialize
from dialtide.settings import DRIVER_CALLER, NO_MENU
from dialtide.sources.tables import Source, read_table


def _visits(spark: SparkSession, source: Source, menu_keyword: str) -> DataFrame:
    """Count driver responses per session, order and IVR menu, for menus matching ``menu_keyword``.

    Customer menus and orders without a region are excluded.
    """
    orders = (
        read_table(spark, source, "delivery_orders")
        .filter(col("geo_region_id").isNotNull())
        .select(col("id").alias("order_id"), "geo_region_id")
    )
    visits = (
        read_table(spark, source, "caller_responses")
        .filter(col("caller_type") == DRIVER_CALLER)
        .filter(
            contains_keyword("ivr", menu_keyword) & ~contains_keyword("ivr", "customer")
        )
        .groupBy("customer_crt_id", "order_id", "ivr")
        .agg(count("*").alias("responses"))
    )
    return skew_join(visits, orders, "order_id")


def _add_call_sequence(calls: DataFrame) -> DataFrame:
    """Add each row's rank by ``call_id`` within its order, and the order's total call count.

    Each row is weighted by its ``responses`` count.
    """
    calls = materialize(calls.withColumn("call", struct("order_id", "call_id")))
    tie_counts = calls.groupBy("order_id", "call_id").agg(
        F.sum("responses").alias("tied")
    )
    partitioned = slice_by_range(
        tie_counts, ["order_id", asc_nulls_last("call_id")], "part"
    )
    running_totals = exclusive_running_total(
        partitioned, ["order_id"], "call_id", "tied", col("part"), "earlier"
    )
    attempts = col("responses") * as_flag(col("call_id").isNotNull())
    order_totals = calls.groupBy("order_id").agg(
        F.sum(attempts).alias("total_attempts")
    )
    sequence_numbers = skew_join(running_totals, order_totals, "order_id").select(
        struct("order_id", "call_id").alias("call"),
        (col("earlier") + 1).cast("int").alias("call_sequence"),
        "total_attempts",
    )
    return skew_join(calls, sequence_numbers, "call").drop("call")


def _abandoned_paths(
    spark: SparkSession, source: Source, menu_keyword: str
) -> DataFrame:
    legs = read_table(spark, source, "abandoned_calls").select(
        "customer_crt_id", "call_id", "call_list_id", "dtmf_inputs"
    )
    calls = skew_join(legs, _visits(spark, source, menu_keyword), "customer_crt_id")
    regions = read_table(spark, source, "geo_regions").withColumnRenamed(
        "id", "geo_region_id"
    )
    return (
        repeat_rows(_add_call_sequence(calls.drop("customer_crt_id")), col("responses"))
        .join(regions, "geo_region_id", "left")
        .select(
            "order_id",
            "call_sequence",
            "total_attempts",
            "call_id",
            "call_list_id",
            "dtmf_inputs",
            "ivr",
            *(step.alias(name) for name, step in dtmf_steps("dtmf_inputs").items()),
            "geo_region_id",
            "name",
        )
    )


def ivr_transit_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the DTMF inputs of driver calls abandoned in the transit menu, sequenced per order.

    The result has one row for each pair of abandoned leg and response in the same session.
    """
    return _abandoned_paths(spark, source, "transit")


def ivr_drop_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return driver calls abandoned in the drop menu, with completion and auto-resolution flags."""
    outcomes = ivr_outcome_flags(dtmf_steps("dtmf_inputs"))
    return _abandoned_paths(spark, source, "drop").withColumns(outcomes)


def ivr_drop_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize drop menu outcomes for one-time and repeat callers as percentages of all calls.

    Equivalent to aggregating :func:`ivr_drop_outcomes` into a single row, but avoids the join
    fan-out by multiplying each session's leg counts by its response counts.
    """
    dtmf_inputs = col("dtmf_inputs")
    is_complete = ivr_outcome_flags(dtmf_steps(dtmf_inputs))["complete_string"] == 1
    outcomes = {
        "": lit(True),
        "_no_input": dtmf_inputs == "",
        "_flow_complete": (dtmf_inputs != "") & is_complete,
        "_dropoff": (dtmf_inputs != "") & ~is_complete,
    }
    has_call_id = col("call_id").isNotNull()
    visits = materialize(_visits(spark, source, "drop"))
    legs = semi_join(
        read_table(spark, source, "abandoned_calls"), visits, "customer_crt_id"
    )
    leg_counts = legs.groupBy("customer_crt_id").agg(
        *filtered_counts(
            {f"calls{name}": has_call_id & cond for name, cond in outcomes.items()}
        )
    )
    calls_per_order = (
        skew_join(visits, leg_counts, "customer_crt_id")
        .groupBy("order_id")
        .agg(
            *(
                F.sum(col(f"calls{n}") * col("responses")).alias(f"calls{n}")
                for n in outcomes
            )
        )
    )

    segments = {"one_time": col("calls") == 1, "repeated": col("calls") > 1}
    repeat_visits = semi_join(
        visits, calls_per_order.filter(segments["repeated"]), "order_id"
    )
    repeat_user_count = semi_join(legs, repeat_visits, "customer_crt_id").agg(
        count_distinct("call_list_id")
    )

    def compute_percentage(segment: str, outcome: str) -> Column:
        calls = F.sum(when(segments[segment], col(f"calls{outcome}")).otherwise(0))
        return safe_ratio(calls, F.sum("calls"), 100).alias(
            f"pct_{segment}_callers{outcome}"
        )

    return (
        calls_per_order.groupBy(lit("IVR Drop").alias("order_status"))
        .agg(
            F.sum("calls").alias("total_calls"),
            *(
                compute_percentage(segment, outcome)
                for segment in segments
                for outcome in outcomes
            ),
        )
        .withColumn("total_repeat_users", repeat_user_count.scalar())
    )


def ivr_key_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between key presses in each menu, from ``START`` to ``END`` (hang-up).

    Identical key sequences are aggregated first, so each is exploded only once per menu.
    """
    menus = (
        read_table(spark, source, "caller_responses")
        .filter(col("ivr") != NO_MENU)
        .select("customer_crt_id", "ivr")
        .distinct()
    )
    legs = read_table(spark, source, "abandoned_calls").filter(
        col("dtmf_inputs").isNotNull()
    )
    key_presses = array_remove(split("dtmf_inputs", ","), "")
    transitions = arrays_zip(
        array_prepend(key_presses, "START").alias("from_key"),
        array_append(key_presses, "END").alias("to_key"),
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("ivr", "from_key"))
    return (
        skew_join(legs, menus, "customer_crt_id")
        .groupBy("ivr", "dtmf_inputs")
        .count()
        .select("ivr", "count", inline(transitions))
        .groupBy("ivr", "from_key", "to_key")
        .agg(F.sum("count").alias("transitions"))
        .withColumn("share", safe_ratio("transitions", total_outgoing))
    )


def _flag_subsequent_event(
    calls: DataFrame,
    events: DataFrame,
    join_key: str,
    flag_column: str,
    max_delay: timedelta,
) -> DataFrame:
    """Flag calls followed within ``max_delay`` (inclusive) by an event with the same join key."""
    events = events.withColumn(flag_column, col("at"))
    with_next_event = with_point_in_time_aggregates(
        calls, events, join_key, "at", {flag_column: F.min}, inclusive=True, ahead=True
    )
    return with_next_event.withColumn(
        flag_column, holds(col(flag_column) <= col("at") + lit(max_delay))
    )


def ivr_containment(
    spark: SparkSession, source: Source, *, hours: int = 24
) -> DataFrame:
    """Compute the IVR containment rate for each key path in the drop menu.

    A call is contained unless the driver reached an agent or raised a ticket about the order within
    ``hours``. A low ``containment_rate`` on an ``auto_resolved`` path means the menu is not
    actually resolving the issue.
    """
    order_numbers = read_table(spark, source, "delivery_orders").select(
        col("id").alias("order_id"), col("order_id").alias("crn")
    )
    visits = (
        _visits(spark, source, "drop").select("customer_crt_id", "order_id").distinct()
    )
    steps = dtmf_steps("dtmf_inputs")
    path_columns = {
        "first_step": steps["first_step"],
        "last_step": steps["last_step"],
        "auto_resolved": ivr_outcome_flags(steps)["auto_resolved"],
    }
    legs = (
        read_table(spark, source, "abandoned_calls")
        .filter(col("dialed_time").isNotNull())
        .withColumns(path_columns)
        .select("customer_crt_id", col("dialed_time").alias("at"), *path_columns)
    )
    calls = skew_join(
        legs, skew_join(visits, order_numbers, "order_id"), "customer_crt_id"
    )

    driver_sessions = (
        read_table(spark, source, "caller_responses")
        .filter(col("caller_type") == DRIVER_CALLER)
        .select("customer_crt_id", "order_id")
        .distinct()
    )
    agent_calls = (
        read_table(spark, source, "disposed_calls")
        .filter(is_connected())
        .select("customer_crt_id", col("dialed_time").alias("at"))
    )
    tickets = (
        read_table(spark, source, "sf_cases")
        .filter(col("raised_by") == PARTNER)
        .select("crn", col("created_at").alias("at"))
    )
    follow_ups = {
        "reached_agent": (
            skew_join(agent_calls, driver_sessions, "customer_crt_id"),
            "order_id",
        ),
        "ticketed": (tickets, "crn"),
    }
    for name, (events, join_key) in follow_ups.items():
        calls = _flag_subsequent_event(
            materialize(calls), events, join_key, name, timedelta(hours=hours)
        )

    reached_agent = col("reached_agent")
    ticketed = col("ticketed")
    conditions = {
        "calls": True,
        "reached_agent": reached_agent,
        "ticketed": ticketed,
        "contained": ~reached_agent & ~ticketed,
    }
    return (
        calls.groupBy(*path_columns)
        .agg(*filtered_counts(conditions))
        .withColumn("containment_rate", safe_ratio("contained", "calls"))
    )
