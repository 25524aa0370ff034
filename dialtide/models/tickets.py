"""Predict ticket escalation and classify comments by issue."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    log,
    lower,
    sha2,
    size,
    struct,
    transform,
    trim,
    unhex,
)

from dialtide.functions import rules
from dialtide.functions.numbers import as_flag
from dialtide.functions.periods import midnight
from dialtide.functions.text import json_text, split_delimited, extract_words
from dialtide.models.odds import (
    fit_logistic_regression,
    categorical_features,
    with_probability,
)
from dialtide.operators.joins import lookup_join, skew_join
from dialtide.session import materialize, make_unique_path
from dialtide.settings import AS_OF, COMMENT_KEY, ISSUE_SEPARATOR, TRAINING_END
from dialtide.sources.tables import Source, read_table

# Additive smoothing pseudo-count for every (word, issue) pair.
WORD_SMOOTHING = 0.01


def case_examples(spark: SparkSession, source: Source) -> DataFrame:
    """Build features (``traits``) and an ``escalated`` label for each case that has details.

    Only the earliest detail record contributes to the features.
    """
    first_detail = F.min(struct("created_at", "id", "issue_v2", "order_stage_v2"))
    details = (
        read_table(spark, source, "sf_case_cc_details")
        .groupBy("case_cc_id")
        .agg(
            first_detail["issue_v2"].alias("issue_v2"),
            first_detail["order_stage_v2"].alias("order_stage_v2"),
            F.max(as_flag(rules.is_escalated())).alias("escalated"),
        )
    )
    features = categorical_features(
        raiser=lower("raised_by"),
        case_type=col("case_type"),
        region=lower("geo_region_name"),
        order_stage=col("order_stage_v2"),
        main_issue=rules.main_issue(),
    )
    issues = split_delimited(lower(coalesce("issue_v2", lit(""))), ISSUE_SEPARATOR)
    all_issues = coalesce(transform(issues, lambda issue: trim(issue)), array())
    return (
        read_table(spark, source, "sf_cases")
        .join(details, col("id") == col("case_cc_id"))
        .select(
            "id",
            "created_at",
            array_union(features, all_issues).alias("traits"),
            "escalated",
        )
    )


def ticket_escalation_model(
    spark: SparkSession,
    source: Source,
    *,
    split: date = TRAINING_END,
    model: str | None = None
) -> DataFrame:
    """Train an escalation model on cases before ``split`` and score the rest.

    The model is saved to the path ``model`` for use by :func:`score_tickets`.
    """
    examples = materialize(case_examples(spark, source))
    is_training = col("created_at") < midnight(split)
    fitted = fit_logistic_regression(
        examples.filter(is_training),
        "escalated",
        model or make_unique_path(spark, "escalate"),
    )
    scored = with_probability(examples.filter(~is_training), fitted)
    return scored.select("id", "escalated", "probability")


def score_tickets(
    spark: SparkSession, source: Source, *, model: str, since: date = AS_OF
) -> DataFrame:
    """Score escalation probability with a saved model, for cases opened on or after ``since``."""
    cases = case_examples(spark, source).filter(col("created_at") >= midnight(since))
    return with_probability(cases, model).select("id", "probability")


def _fixed_point_log(value: Column) -> Column:
    """Return the logarithm as an integer scaled by 1e9, so that sums are order-independent."""
    return F.round(log(value) * 1e9).cast("long")


def _predict_issues(examples: DataFrame, word_sets: DataFrame) -> DataFrame:
    """Predict the most likely issue per ``wording``, among the issues that share a word with it.

    Naive Bayes is implemented with joins. A word adds to an issue's score only if it was seen under
    that issue, so the model is a sparse table of (word, issue) pairs, with no limit on the
    vocabulary size or number of issues.
    """
    word_counts = materialize(
        examples.select("issue", explode("words").alias("word"))
        .groupBy("word", "issue")
        .count()
    )
    vocab_size = word_counts.agg(count_distinct("word")).scalar()
    unseen_prob = WORD_SMOOTHING / (col("all_words") + WORD_SMOOTHING * vocab_size)
    issue_stats = (
        examples.groupBy("issue")
        .agg(count("*").alias("comments"), F.sum(size("words")).alias("all_words"))
        .filter(col("all_words") > 0)
        .withColumns(
            {
                "prior": _fixed_point_log(col("comments")),
                "unseen": _fixed_point_log(unseen_prob),
            }
        )
    )
    tokens = word_sets.select(
        "wording", size("words").alias("size"), explode("words").alias("word")
    )
    evidence = (
        skew_join(tokens, word_counts, "word")
        .groupBy("wording", "size", "issue")
        .agg(F.sum(_fixed_point_log(1 + col("count") / WORD_SMOOTHING)).alias("seen"))
    )
    score = col("prior") + col("size") * col("unseen") + col("seen")
    best_issue = F.min(struct(-score, "issue"))["issue"]
    return (
        skew_join(evidence, issue_stats, "issue")
        .groupBy("wording")
        .agg(best_issue.alias("issue"))
    )


def comment_issue_model(
    spark: SparkSession, source: Source, *, split: date = TRAINING_END
) -> DataFrame:
    """Predict the issue for comments made on or after ``split`` and for earlier unlabelled ones.

    A naive Bayes model is trained on the labelled comments before ``split``. A comment with only
    out-of-vocabulary words falls back to the most frequent issue.
    """
    comments = materialize(
        read_table(spark, source, "sf_case_cc_details")
        .select(
            "id", "created_at", rules.main_issue().alias("recorded_issue"), "extra_data"
        )
        .distinct()
        .withColumn("comment", json_text("extra_data", COMMENT_KEY))
        .drop("extra_data")
    )
    tokenised = (
        comments.filter(col("comment") != "")
        .withColumn("words", array_sort(array_distinct(extract_words("comment"))))
        .withColumn("wording", unhex(sha2(array_join("words", " "), 256)))
    )
    is_training = (col("created_at") < midnight(split)) & col(
        "recorded_issue"
    ).isNotNull()
    examples = tokenised.filter(is_training).select(
        col("recorded_issue").alias("issue"), "words"
    )
    scoring_df = tokenised.filter(~is_training)

    predictions = _predict_issues(
        examples, scoring_df.select("wording", "words").distinct()
    )
    most_frequent = (
        examples.groupBy("issue").count().agg(F.min(struct(-col("count"), "issue")))
    )
    predicted_issue = coalesce("issue", most_frequent.scalar()["issue"]).alias(
        "predicted_issue"
    )
    return lookup_join(scoring_df, predictions, "wording").select(
        "id", "recorded_issue", predicted_issue
    )
