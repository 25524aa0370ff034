"""Reports on ticket escalations and the associated agent comments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from dialtide.functions.numbers import rounded_ratio, safe_ratio
from dialtide.functions.periods import Period, trailing_days
from dialtide.functions.rules import is_escalated
from dialtide.functions.text import json_text
from dialtide.operators.aggregates import distinct_counts, grand_total
from dialtide.operators.intervals import repeat_rows
from dialtide.operators.joins import skew_join
from dialtide.operators.key_filters import build_key_prefilter
from dialtide.session import materialize, get_shuffle_partitions
from dialtide.settings import AS_OF, COMMENT_KEY
from dialtide.sources.tables import Source, read_table


def _read_recent_details(
    spark: SparkSession, source: Source, as_of: date, days: int
) -> DataFrame:
    return read_table(
        spark, source, "sf_case_cc_details", trailing_days(as_of, days, closed=True)
    )


def _count_details(details: DataFrame, *group_keys: str) -> DataFrame:
    count_filters = {"escalate_count": is_escalated(), "total_count": True}
    return distinct_counts(details, group_keys, "id", count_filters)


def escalation_share(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, days: int = 7
) -> DataFrame:
    """Compute each issue list's share of escalations over the trailing ``days``."""
    issue_counts = _count_details(
        _read_recent_details(spark, source, as_of, days), "issue_v2"
    )
    share = safe_ratio("escalate_count", grand_total(issue_counts, "escalate_count"))
    return issue_counts.select("issue_v2", "escalate_count", share.alias("share"))


def escalation_percentages(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, days: int = 7
) -> DataFrame:
    """Compute recent escalations per issue list as percentages of all escalations and details."""
    issue_counts = _count_details(
        _read_recent_details(spark, source, as_of, days), "issue_v2"
    )
    pct_numerator = col("escalate_count") * 100
    return issue_counts.select(
        "issue_v2",
        "escalate_count",
        rounded_ratio(pct_numerator, grand_total(issue_counts, "escalate_count")).alias(
            "escal_percn"
        ),
        "total_count",
        rounded_ratio(pct_numerator, grand_total(issue_counts, "total_count")).alias(
            "total_percn"
        ),
    )


def escalation_rate(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, days: int = 5
) -> DataFrame:
    """Compute the overall fraction of ticket details escalated over the trailing ``days``."""
    return _count_details(_read_recent_details(spark, source, as_of, days)).select(
        safe_ratio("escalate_count", "total_count").alias("escalation_rate")
    )


def _deduplicate_escalations(details: DataFrame) -> DataFrame:
    """Deduplicate escalated details before joining, adding the comment and a ``copies`` count."""
    comment = json_text("extra_data", COMMENT_KEY).alias("ticket_comment")
    return (
        details.filter(is_escalated())
        .groupBy("id", "case_cc_id", "issue_v2", comment)
        .agg(count("*").alias("copies"))
    )


def _get_frequent_issue_comments(
    escalations: DataFrame, id_col: str, threshold: int
) -> DataFrame:
    """Return comments on issues with over ``threshold`` distinct ``id_col`` values, sorted by issue.

    A frequent issue is a hot key by definition, so the join is salted with one bucket per shuffle
    partition. The sort key also includes the detail id and source partition id, so the sort can
    split a hot key across partitions too.
    """
    escalations, num_salt_buckets = materialize(escalations), get_shuffle_partitions(
        escalations.sparkSession
    )
    salted = escalations.withColumn("lane", pmod(xxhash64("id"), lit(num_salt_buckets)))
    frequent_issues = (
        escalations.groupBy("issue_v2")
        .agg(count_distinct(id_col).alias("units"))
        .filter(col("units") > threshold)
        .join(salted.select("issue_v2", "lane").distinct(), "issue_v2")
    )
    return (
        repeat_rows(
            salted.join(frequent_issues, ["issue_v2", "lane"], "left_semi"),
            col("copies"),
        )
        .withColumn("part", spark_partition_id())
        .orderBy("issue_v2", "id", "part")
        .select("issue_v2", "ticket_comment")
    )


def escalation_comments(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    days: int = 5,
    threshold: int = 500,
) -> DataFrame:
    """Return agent comments on issues with over ``threshold`` escalations in the trailing ``days``."""
    escalations = _deduplicate_escalations(
        _read_recent_details(spark, source, as_of, days)
    )
    return _get_frequent_issue_comments(escalations, "id", threshold)


def escalated_case_comments(
    spark: SparkSession,
    source: Source,
    *,
    start: date = date(2023, 3, 31),
    end: date = date(2023, 4, 4),
    threshold: int = 1000,
) -> DataFrame:
    """Return agent comments on issues escalated in over ``threshold`` cases opened in the period."""
    period = Period(start, end, closed=True)
    cases = read_table(spark, source, "sf_cases", period).select(
        col("id").alias("case_cc_id")
    )
    details = read_table(spark, source, "sf_case_cc_details").transform(
        build_key_prefilter(cases, "case_cc_id")
    )
    escalations = skew_join(
        _deduplicate_escalations(details), cases, "case_cc_id", "left_semi"
    )
    return _get_frequent_issue_comments(escalations, "case_cc_id", threshold)
