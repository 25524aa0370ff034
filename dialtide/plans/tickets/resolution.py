"""Reports on ticket resolution times, SLA compliance, backlog and preceding calls."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from dialtide import settings
from dialtide.functions.clock import (
    SECOND,
    elapsed_seconds,
    epoch_micros,
    local_day,
    local_month,
    to_micros,
)
from dialtide.functions.numbers import floor_div, safe_ratio
from dialtide.functions.periods import Period
from dialtide.functions.rules import resolution_flags
from dialtide.operators.history import with_point_in_time_aggregates
from dialtide.operators.joins import skew_join, union_all
from dialtide.operators.key_filters import build_key_prefilter
from dialtide.operators.percentiles import group_percentiles
from dialtide.operators.ranking import top_per_key
from dialtide.sources.schemas import BIGINT, DATE, INT, TEXT, columns, conform_to_schema
from dialtide.sources.tables import Source, read_table

TICKET_COUNTS_SCHEMA = columns(
    month=DATE,
    geo_region_name=TEXT,
    order_stage_v2=TEXT,
    issue_v2=TEXT,
    raised_by=TEXT,
    crn=TEXT,
    resolved_in_four_hours=INT,
    resolved_in_a_day=INT,
    resolved_in_2_day=INT,
    fcr=INT,
    tickets=BIGINT,
)

SLA_THRESHOLDS = {
    "fcr_rate": settings.FIRST_CONTACT_SECONDS,
    "four_hour_rate": settings.FOUR_HOURS_SECONDS,
    "one_day_rate": settings.ONE_DAY_SECONDS,
    "two_day_rate": settings.TWO_DAYS_SECONDS,
}


def ticket_resolution(
    spark: SparkSession,
    source: Source,
    *,
    start: date = settings.MONTH_START,
    end: date = settings.MONTH_END,
    order_source: Source | None = None,
    market: settings.Market = settings.DEFAULT_MARKET,
) -> DataFrame:
    """Count the details of the period's tickets by resolution time and join them to their orders.

    Tickets are read from ``source``, and orders from ``order_source`` (defaults to ``source``).
    ``fcr`` stands for first-contact resolution.
    """
    period = Period(start, end, closed=True, offset=market.utc_offset)
    cases = read_table(spark, source, "sf_cases", period)
    detail_counts = (
        read_table(spark, source, "sf_case_cc_details")
        .select(col("case_cc_id").alias("id"), "order_stage_v2", "issue_v2")
        .transform(build_key_prefilter(cases, "id"))
        .groupBy("id", "order_stage_v2", "issue_v2")
        .agg(count("*").alias("entries"))
    )
    resolution_seconds = elapsed_seconds("created_at", "closed_at")
    ticket_counts = (
        cases.withColumn("month", local_month("created_at", market.utc_offset))
        .withColumns(resolution_flags(resolution_seconds, market.resolution_limits))
        .join(detail_counts, "id", "left")
        .groupBy(*(name for name in TICKET_COUNTS_SCHEMA.names if name != "tickets"))
        .agg(F.sum(coalesce("entries", lit(1))).alias("tickets"))
    )
    orders = (
        read_table(spark, order_source or source, "delivery_orders")
        .withColumnsRenamed({"order_id": "crn_id", "created_at": "order_created"})
        .select("geo_region_id", "vehicle_id", "crn_id", "order_created")
        .transform(
            build_key_prefilter(cases.select(col("crn").alias("crn_id")), "crn_id")
        )
    )
    return conform_to_schema(ticket_counts, TICKET_COUNTS_SCHEMA).join(
        orders, col("crn") == col("crn_id")
    )


def ticket_sla_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly SLA rates and exact median time to close by requester type and latest issue."""
    group_keys = ["month", "raised_by", "issue_v2"]
    details = read_table(spark, source, "sf_case_cc_details")
    latest_details = top_per_key(
        details, ["case_cc_id"], [desc("created_at"), desc("id")], 1, "place"
    )
    cases = (
        read_table(spark, source, "sf_cases")
        .join(
            latest_details.select(col("case_cc_id").alias("id"), "issue_v2"),
            "id",
            "left",
        )
        .withColumn("month", local_month("created_at"))
        .withColumn("seconds", elapsed_seconds("created_at", "closed_at"))
    )
    return group_percentiles(
        cases, group_keys, "seconds", [50], limits=list(SLA_THRESHOLDS.values())
    ).select(
        *group_keys,
        col("rows").alias("tickets"),
        *(
            safe_ratio(f"up_to_{limit}", "rows").alias(name)
            for name, limit in SLA_THRESHOLDS.items()
        ),
        col("p50").alias("median_seconds"),
    )


def ticket_backlog_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily opened and closed ticket counts and the end-of-day backlog per region.

    Days with no activity are included. A ticket whose ``closed_at`` precedes its ``created_at``
    is treated as closed on the day it was opened.
    """
    region_col = "geo_region_name"
    opened_on = local_day("created_at")
    raw_closed_on = local_day("closed_at")
    closed_on = when(raw_closed_on < opened_on, opened_on).otherwise(raw_closed_on)
    interval_counts = (
        read_table(spark, source, "sf_cases")
        .groupBy(region_col, opened_on.alias("opened_on"), closed_on.alias("closed_on"))
        .count()
    )
    all_days = interval_counts.agg(
        sequence(F.min("opened_on"), F.max("opened_on"))
    ).scalar()
    date_spine = (
        interval_counts.select(region_col).distinct().withColumn("days", all_days)
    )
    backlog_changes = union_all(
        date_spine.select(
            region_col, explode("days").alias("day"), lit(0).alias("change")
        ),
        interval_counts.select(
            region_col, col("opened_on").alias("day"), col("count").alias("change")
        ),
        interval_counts.select(
            region_col, col("closed_on").alias("day"), (-col("count")).alias("change")
        ),
    )
    change = col("change")
    cumulative_window = Window.partitionBy(region_col).orderBy("day")
    return (
        backlog_changes.groupBy(region_col, "day")
        .agg(
            F.sum(greatest(change, lit(0))).alias("opened"),
            F.sum(greatest(-change, lit(0))).alias("closed"),
            bool_or(change == 0).alias("in_calendar"),
        )
        .filter("in_calendar")
        .drop("in_calendar")
        .withColumn(
            "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
    )


def ticket_preceding_call(
    spark: SparkSession, source: Source, *, hours: int = 24
) -> DataFrame:
    """Return each ticket with the latest call about its order in the preceding ``hours``, if any."""
    order_numbers = read_table(spark, source, "delivery_orders").select(
        col("id").alias("order_id"), col("order_id").alias("crn")
    )
    call_cols = ["response_ts", "id", "queue_name"]
    responses = (
        read_table(spark, source, "caller_responses")
        .select("order_id", *call_cols)
        .distinct()
    )
    calls = skew_join(responses, order_numbers, "order_id").select(
        "crn", col("response_ts").alias("at"), struct(*call_cols).alias("call")
    )
    cases = read_table(spark, source, "sf_cases").select(
        col("id").alias("case_id"), "crn", col("created_at").alias("at")
    )
    gap_micros = epoch_micros("at") - epoch_micros("call.response_ts")
    return (
        with_point_in_time_aggregates(
            cases, calls, "crn", "at", {"call": F.max}, inclusive=True
        )
        .withColumn(
            "call", when(gap_micros <= to_micros(timedelta(hours=hours)), col("call"))
        )
        .select(
            "case_id",
            col("call.id").alias("response_id"),
            "call.queue_name",
            floor_div(gap_micros, to_micros(SECOND)).alias("gap_seconds"),
        )
    )
