"""Predict which callbacks will connect on the first dial, so that they can be prioritised."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, hour, lit, lower, trim, when

from dialtide.functions import rules
from dialtide.functions.clock import to_local
from dialtide.functions.numbers import as_flag, floor_div
from dialtide.functions.periods import midnight
from dialtide.functions.text import valid_phone
from dialtide.models.odds import (
    fit_logistic_regression,
    categorical_features,
    with_probability,
)
from dialtide.operators.history import with_point_in_time_aggregates
from dialtide.operators.joins import skew_join
from dialtide.plans.callbacks.retries import linked_dials
from dialtide.session import materialize, make_unique_path
from dialtide.settings import AS_OF, CALLBACK_CAMPAIGN, TRAINING_END
from dialtide.sources.tables import Source, read_legs, read_table


def request_examples(spark: SparkSession, source: Source) -> DataFrame:
    """Build point-in-time features (``traits``) and a ``connected`` label for each unique request.

    ``connected`` is the outcome of the first dial, or null if there was none. The features include
    the number's historical callback answer rate. A request's own dials can be timestamped before
    the request, so they are excluded from that history to prevent label leakage.
    """
    requests = (
        read_table(spark, source, "outbound_request_logs")
        .filter(rules.is_unique_request())
        .withColumn("number", valid_phone("mobile"))
    )
    is_callback = col("campaign_id") == CALLBACK_CAMPAIGN
    is_answered = rules.is_connected()
    callbacks = (
        read_legs(spark, source)
        .filter(is_callback)
        .select(
            valid_phone("phone").alias("number"),
            "created_at",
            lit(1).alias("dials"),
            as_flag(is_answered).alias("answers"),
        )
    )
    request_times = requests.select("id", "number", col("created_at").alias("asked_at"))
    in_history = (
        is_callback
        & (valid_phone("phone") == col("number"))
        & (col("created_at") < col("asked_at"))
    )
    first_dial = F.min("dialed_time")
    first_answer = F.min(when(is_answered, col("dialed_time")))
    request_dial_stats = (
        skew_join(linked_dials(spark, source), request_times, "id")
        .groupBy("id")
        .agg(
            when(first_dial.isNotNull(), as_flag(first_answer == first_dial)).alias(
                "connected"
            ),
            count_if(in_history).alias("own_dials"),
            count_if(in_history & is_answered).alias("own_answers"),
        )
    )

    dials, answers = (col(name) - col(f"own_{name}") for name in ("dials", "answers"))
    features = categorical_features(
        stage=lower(trim("order_call_stage")),
        broad_stage=rules.request_stage("order_call_stage"),
        source_type=col("source_type"),
        four_hours=floor_div(hour(to_local("created_at")), 4),
        has_number=col("number").isNotNull(),
        answer_tenths=floor(10 * (answers + 1) / (dials + 2)),
    )
    history_aggs = {"dials": F.sum, "answers": F.sum}
    return (
        with_point_in_time_aggregates(
            requests, callbacks, "number", "created_at", history_aggs
        )
        .join(request_dial_stats, "id", "left")
        .fillna(0, ["dials", "answers", "own_dials", "own_answers"])
        .select("id", "created_at", features.alias("traits"), "connected")
    )


def callback_connect_model(
    spark: SparkSession,
    source: Source,
    *,
    split: date = TRAINING_END,
    model: str | None = None,
) -> DataFrame:
    """Train a first-dial connection model on requests before ``split`` and score the rest.

    The model is saved to the path ``model`` for use by :func:`score_callbacks`.
    """
    examples = materialize(request_examples(spark, source).dropna(subset=["connected"]))
    is_training = col("created_at") < midnight(split)
    fitted = fit_logistic_regression(
        examples.filter(is_training),
        "connected",
        model or make_unique_path(spark, "connect"),
    )
    scored = with_probability(examples.filter(~is_training), fitted)
    return scored.select("id", "connected", "probability")


def score_callbacks(
    spark: SparkSession, source: Source, *, model: str, since: date = AS_OF
) -> DataFrame:
    """Score first-dial connection probability with a saved model, for requests from ``since``."""
    requests = request_examples(spark, source).filter(
        col("created_at") >= midnight(since)
    )
    return with_probability(requests, model).select("id", "probability")
