"""Callback requests, their dials and their originating calls."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, hour, json_tuple, lit, when

from dialtide.functions import rules
from dialtide.functions.clock import (
    HOUR,
    SECOND,
    time_bucket_index,
    time_bucket,
    to_epoch,
    to_local,
)
from dialtide.functions.numbers import as_flag
from dialtide.functions.periods import Period
from dialtide.functions.text import (
    blank_to_null,
    json_object,
    phone_suffix,
    fill_null_id,
)
from dialtide.operators.intervals import repeat_rows
from dialtide.operators.joins import (
    one_to_many_left_join,
    semi_join,
    lookup_join,
    skew_join,
)
from dialtide.operators.key_filters import (
    fits_broadcast,
    build_key_prefilter,
    prefilter_lookup_table,
)
from dialtide.operators.ranking import dense_rank
from dialtide.session import materialize, run_concurrently
from dialtide.settings import (
    AS_OF,
    CALLBACK_CAMPAIGN,
    CALLBACK_START,
    DRIVER_CALLER,
    DEFAULT_MARKET,
    Market,
)
from dialtide.sources.tables import Source, read_legs, read_table

DIMENSIONS = (
    "date",
    "city",
    "ivr",
    "vicinity",
    "call_type_modified",
    "order_status",
    "vehicle_name",
    "call_raisedby",
    "vehicle_id",
)
CONTEXT_DIMENSIONS = tuple(
    name for name in DIMENSIONS if name not in ("date", "vicinity")
)

# Order number format: a prefix followed by a fixed number of digits.
ORDER_NUMBER_PREFIX = "CRN"
ORDER_NUMBER_DIGITS = 12


@dataclass(frozen=True)
class CallbackFacts:
    """The callback facts, held as separate DataFrames that join to form the fact table.

    The grain is one row per request, dial, originating call context and DTMF sequence. The last two
    are pre-aggregated into the call's report ``segments``, where ``context_rows`` is the number of
    rows each segment represents. The summaries never compute the fully expanded join.
    """

    requests: DataFrame
    dials: DataFrame
    segments: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        source: Source,
        start: date = CALLBACK_START,
        as_of: date = AS_OF,
        campaign: str = CALLBACK_CAMPAIGN,
    ) -> "CallbackFacts":
        """Read the facts for requests made from ``start`` (inclusive) to ``as_of`` (exclusive)."""
        requests = callback_requests(spark, source, start=start, as_of=as_of)
        return cls._of(spark, source, requests, start, campaign)

    @classmethod
    def snapshot(
        cls,
        spark: SparkSession,
        source: Source,
        requests: DataFrame,
        start: date,
        campaign: str,
    ) -> "CallbackFacts":
        """Materialize the facts for ``requests`` so that summaries share one consistent read."""
        materialized_requests = materialize(requests.drop("requested_time_ist"))
        facts = cls._of(spark, source, materialized_requests, start, campaign)
        return cls(
            materialized_requests,
            *run_concurrently(spark, materialize, [facts.dials, facts.segments]),
        )

    @classmethod
    def _of(
        cls,
        spark: SparkSession,
        source: Source,
        requests: DataFrame,
        start: date,
        campaign: str,
    ) -> "CallbackFacts":
        dials = dials_with_link_counts(spark, source, requests, start, campaign).drop(
            "call_date", "phone"
        )
        calls = OriginatingCalls(spark, source, requests)
        context_counts = (
            calls.contexts().groupBy("source_id", *CONTEXT_DIMENSIONS).count()
        )
        dtmf_counts = (
            calls.key_lists().groupBy("source_id").agg(count("*").alias("key_lists"))
        )
        weight = col("count") * coalesce("key_lists", lit(1))
        segments = lookup_join(context_counts, dtmf_counts, "source_id").withColumn(
            "context_rows", weight
        )
        return cls(requests, dials, segments.drop("count", "key_lists"))

    def with_stored_dials(self) -> "CallbackFacts":
        """Return a copy with the dials materialized, since ranking reads them several times."""
        return replace(self, dials=materialize(self.dials))

    def ranked_dials(self) -> DataFrame:
        """Return the dials with ``call_rank``, the dense rank by dial time within each request."""
        hour_bucket = time_bucket_index("dialed_time_ist", HOUR)
        return dense_rank(
            self.dials, ["id"], "dialed_time_ist", hour_bucket, "call_rank"
        )

    def in_segments(self, df: DataFrame, keep_incomplete: bool = False) -> DataFrame:
        """Join each row of ``df`` to the report segments of its originating call.

        Rows with no call context, city or vehicle are dropped unless ``keep_incomplete`` is set,
        in which case the missing dimensions are null.
        """
        if keep_incomplete:
            return lookup_join(df, self.segments, "source_id", spread_by="id")
        is_complete = col("city").isNotNull() & col("vehicle_id").isNotNull()
        return skew_join(df, self.segments.filter(is_complete), "source_id")


def _read_campaign_legs(
    spark: SparkSession, source: Source, start: date, campaign: str
) -> DataFrame:
    """Read the campaign's legs from ``start``, with no end date because dials follow requests."""
    return (
        read_legs(spark, source, Period(start))
        .filter(col("campaign_id") == campaign)
        .select(
            col("id").alias("disposed_call_id"),
            "system_disposition",
            to_local("dialed_time").alias("dialed_time_ist"),
            to_local("dialed_time").cast("date").alias("call_date"),
            to_epoch("dialed_time").alias("dialed_epoch_ts"),
            phone_suffix("phone").alias("phone"),
        )
    )


def dials_with_link_counts(
    spark: SparkSession, source: Source, requests: DataFrame, start: date, campaign: str
) -> DataFrame:
    """Join the deduplicated links of ``requests`` to their legs, with link counts in ``copies``.

    The prefilter is approximate, so a few links for other requests may remain until the result is
    joined to ``requests``.
    """
    links = (
        read_table(spark, source, "outbound_call_dispositions")
        .withColumnsRenamed(
            {"outbound_request_log_id": "id", "disposition_id": "disposed_call_id"}
        )
        .transform(build_key_prefilter(requests, "id"))
        .groupBy("id", "disposed_call_id")
        .agg(count("*").alias("copies"))
    )
    legs = _read_campaign_legs(spark, source, start, campaign)
    dials = lookup_join(links, legs, "disposed_call_id", spread_by="id")
    return dials.select("id", *legs.columns, "copies")


class OriginatingCalls:
    """Reader for the calls in which ``requests`` were made.

    Unrelated calls are prefiltered at scan time, and rows are deduplicated before any shuffle.
    """

    def __init__(self, spark: SparkSession, source: Source, requests: DataFrame):
        self._spark = spark
        self._source = source
        self._calls = requests.select("source_id")
        self._narrow = build_key_prefilter(self._calls, "source_id")

    def key_lists(self) -> DataFrame:
        """Return the distinct DTMF sequences per call. May include prefilter false positives."""
        return (
            self._rows("abandoned_calls").select("source_id", "dtmf_inputs").distinct()
        )

    def contexts(self) -> DataFrame:
        """Return the context of each call, with one row per distinct response.

        Responses are deduplicated on their raw codes, so two that differ only in an unmapped code
        remain separate rows even though they get the same labels.
        """
        caller_info = json_tuple(json_object("caller_info"), "user_city", "channel")
        raw_cols = [
            "source_id",
            "order_id",
            "driver_id",
            "queue_name",
            "caller_type",
            "ivr",
        ]
        responses = self._rows("caller_responses").select(
            *raw_cols, caller_info.alias("city", "channel")
        )
        responses = responses.distinct()
        if not fits_broadcast(self._calls):
            # Drop prefilter false positives, which would pull orders of any age into the lookup.
            responses = semi_join(responses, self._calls, "source_id")
        return _label_responses(self._spark, self._source, responses)

    def _rows(self, table_name: str) -> DataFrame:
        df = read_table(self._spark, self._source, table_name)
        return self._narrow(df.withColumnRenamed("customer_crt_id", "source_id"))


def _label_responses(
    spark: SparkSession, source: Source, responses: DataFrame
) -> DataFrame:
    orders = read_table(spark, source, "delivery_orders").select(
        "id",
        col("order_id").alias("crn"),
        col("vehicle_id").alias("order_vehicle"),
        "status",
    )
    responses, orders = prefilter_lookup_table(responses, "order_id", orders)
    orders = orders.withColumnRenamed("id", "order_id")
    drivers = read_table(spark, source, "drivers").select(
        col("id").alias("driver_id"), col("vehicle_id").alias("driver_vehicle")
    )
    is_driver_without_order = col("order_id").isNull() & (
        col("caller_type") == DRIVER_CALLER
    )
    vehicle_id = when(is_driver_without_order, col("driver_vehicle")).otherwise(
        col("order_vehicle")
    )
    with_orders = lookup_join(responses, orders, "order_id", spread_by="source_id")
    return lookup_join(with_orders, drivers, "driver_id", spread_by="source_id").select(
        "source_id",
        "order_id",
        "driver_id",
        "queue_name",
        coalesce("ivr", lit("ivr_null")).alias("ivr"),
        "city",
        "channel",
        vehicle_id.alias("vehicle_id"),
        fill_null_id("crn", ORDER_NUMBER_PREFIX, ORDER_NUMBER_DIGITS).alias("crn"),
        rules.caller_label("caller_type").alias("call_raisedby"),
        rules.order_status_label("status").alias("order_status"),
        rules.order_relation("order_id").alias("call_type_modified"),
        rules.vehicle_class(vehicle_id).alias("vehicle_name"),
    )


def callback_requests(
    spark: SparkSession,
    source: Source,
    *,
    start: date = CALLBACK_START,
    as_of: date = AS_OF,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Read a period's callback requests, adding local time and trip stage (``vicinity``)."""
    local_time = to_local("created_at", market.utc_offset)
    period = Period(start, as_of, offset=market.utc_offset)
    return read_table(spark, source, "outbound_request_logs", period).select(
        "id",
        "mobile",
        "status",
        "source_id",
        time_bucket(local_time, SECOND).alias("requested_time_ist"),
        to_epoch("created_at").alias("epoch_requested_time"),
        local_time.cast("date").alias("date"),
        hour(local_time).alias("hour"),
        rules.request_stage("order_call_stage").alias("vicinity"),
    )


def callback_dials(
    spark: SparkSession,
    source: Source,
    *,
    start: date = CALLBACK_START,
    as_of: date = AS_OF,
    campaign: str = CALLBACK_CAMPAIGN,
) -> DataFrame:
    """Return the dials for a period's requests, one row per link and matching campaign leg.

    Links are joined to legs on id alone, so an id present in both leg tables matches twice.
    Unmatched links are kept, with null leg columns.
    """
    requests = callback_requests(spark, source, start=start, as_of=as_of)
    dials = dials_with_link_counts(spark, source, requests, start, campaign)
    matched_dials = skew_join(dials, requests.select("id"), "id", "left_semi")
    return repeat_rows(matched_dials, col("copies")).drop("copies")


def callback_call_context(
    spark: SparkSession,
    source: Source,
    *,
    start: date = CALLBACK_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return each originating call's city, IVR menu, caller, order, vehicle and DTMF inputs."""
    requests = callback_requests(spark, source, start=start, as_of=as_of)
    calls = OriginatingCalls(spark, source, requests)
    return one_to_many_left_join(
        materialize(calls.contexts()), calls.key_lists(), "source_id"
    ).select(
        "source_id",
        "order_id",
        "driver_id",
        "queue_name",
        "ivr",
        "city",
        "channel",
        "vehicle_id",
        "crn",
        coalesce(blank_to_null("dtmf_inputs"), lit("NoDTMFFound")).alias("dtmf_inputs"),
        "call_raisedby",
        "order_status",
        "call_type_modified",
        "vehicle_name",
    )


def callback_facts(
    spark: SparkSession,
    source: Source,
    *,
    start: date = CALLBACK_START,
    as_of: date = AS_OF,
    campaign: str = CALLBACK_CAMPAIGN,
) -> DataFrame:
    """Build the fact table: one row per request, dial and call context, with ranks and flags.

    These are the rows that the callback summaries count. Requests without dials or context are
    kept, with nulls. ``flag`` marks unique requests, ``attempted`` marks dials that rang, and
    ``connected_attempts`` is the dial's rank if it connected, otherwise 0.
    """
    facts = CallbackFacts.read(spark, source, start, as_of, campaign)
    dials = facts.with_stored_dials().ranked_dials()
    distinct_rows = facts.in_segments(
        one_to_many_left_join(facts.requests, dials, "id"), keep_incomplete=True
    )
    repeat_count = coalesce("copies", lit(1)) * coalesce("context_rows", lit(1))
    return repeat_rows(distinct_rows, repeat_count).select(
        "id",
        "mobile",
        "status",
        "source_id",
        "epoch_requested_time",
        "hour",
        *DIMENSIONS,
        "disposed_call_id",
        "system_disposition",
        "dialed_time_ist",
        "dialed_epoch_ts",
        as_flag(rules.is_unique_request()).alias("flag"),
        as_flag(rules.is_attempted()).alias("attempted"),
        "call_rank",
        when(rules.is_connected(), col("call_rank"))
        .otherwise(0)
        .alias("connected_attempts"),
    )
