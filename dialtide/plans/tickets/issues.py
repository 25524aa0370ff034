"""Ticket counts by issue, requester and region, and issue co-occurrence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    lower,
    pmod,
    sequence,
    trim,
    xxhash64,
)

from dialtide.functions.text import split_delimited
from dialtide.operators.aggregates import filtered_counts
from dialtide.operators.joins import skew_join
from dialtide.session import materialize, get_shuffle_partitions
from dialtide.settings import ISSUE_SEPARATOR
from dialtide.sources.tables import Source, read_table

# Values of ``status`` and ``raised_by`` in the ticket system. "Partner" means a driver.
OPEN, CLOSED = "Open", "Closed"
CUSTOMER, PARTNER = "Customer", "Partner"

ISSUES_PER_BLOCK = 64


def _in_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def _raised_by(*requester_types: str) -> Column:
    return col("raised_by").isin(*requester_types)


def _status_counts() -> dict[str, Column]:
    return {
        "total_open_tickets": _in_status(OPEN),
        "total_closed_tickets": _in_status(CLOSED),
    }


def _explode_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each detail's issue list into one row per ``reason``, with the case ``id``."""
    return read_table(spark, source, "sf_case_cc_details").select(
        col("case_cc_id").alias("id"),
        explode(split_delimited("issue_v2", ISSUE_SEPARATOR)).alias("reason"),
    )


def _cases_by_reason(spark: SparkSession, source: Source) -> DataFrame:
    cases = read_table(spark, source, "sf_cases")
    return skew_join(_explode_reasons(spark, source).distinct(), cases, "id")


def tickets_by_issue(spark: SparkSession, source: Source) -> DataFrame:
    """Count tickets per issue by status and requester type, without normalizing the issue text."""
    count_filters = {
        "total_tickets": True,
        **_status_counts(),
        "total_partner_tickets": _raised_by(PARTNER),
        "total_customer_tickets": _raised_by(CUSTOMER),
    }
    return (
        _cases_by_reason(spark, source)
        .groupBy("reason")
        .agg(*filtered_counts(count_filters))
    )


def tickets_by_raiser_issue(spark: SparkSession, source: Source) -> DataFrame:
    """Count open and closed tickets per issue, separately for customers and drivers."""
    return (
        _cases_by_reason(spark, source)
        .filter(_raised_by(CUSTOMER, PARTNER))
        .groupBy("raised_by", "reason")
        .agg(
            *filtered_counts(
                {"total_tickets": _in_status(OPEN, CLOSED), **_status_counts()}
            )
        )
    )


def tickets_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Count customer and driver tickets per region by status and requester type.

    Only tickets with a non-empty issue list are counted.
    """
    cases_with_issue = (
        read_table(spark, source, "sf_case_cc_details")
        .filter(col("issue_v2") != "")
        .select(col("case_cc_id").alias("id"))
        .distinct()
    )
    count_filters = {
        "total_open_close_tickets": _in_status(OPEN, CLOSED),
        **_status_counts(),
        "total_tickets": True,
        "total_customer": _raised_by(CUSTOMER),
        "total_partner": _raised_by(PARTNER),
    }
    return (
        read_table(spark, source, "sf_cases")
        .filter(_raised_by(CUSTOMER, PARTNER))
        .join(cases_with_issue, "id", "left_semi")
        .groupBy(col("geo_region_name").alias("genam"))
        .agg(*filtered_counts(count_filters))
    )


def read_case_issues(spark: SparkSession, source: Source) -> DataFrame:
    """Read distinct pairs of case ``id`` and ``issue``, with issues trimmed and lowercased."""
    return (
        _explode_reasons(spark, source)
        .select("id", lower(trim("reason")).alias("issue"))
        .filter(col("issue") != "")
        .distinct()
    )


def issue_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Compute co-occurrence counts and ``lift`` (observed / expected) for pairs of ticket issues.

    Issues are trimmed and lowercased before comparison. Every pair within a case is needed, so
    cases with many issues are hashed into blocks to spread the self-join across tasks.
    """
    case_ids = read_table(spark, source, "sf_cases").select("id")
    issues = materialize(
        skew_join(read_case_issues(spark, source), case_ids, "id", "left_semi")
    )
    blocks_per_case = issues.groupBy("id").agg(
        ceil(count("*") / ISSUES_PER_BLOCK).alias("blocks")
    )
    issues_with_blocks = skew_join(issues, blocks_per_case, "id")
    num_partitions = get_shuffle_partitions(spark)

    def build_join_side(issue_alias: str, block: Column) -> DataFrame:
        join_side = issues_with_blocks.select(
            "id", col("issue").alias(issue_alias), block.alias("block")
        )
        return join_side.repartition(num_partitions, "id", "block")

    replicated_side = build_join_side(
        "issue_a", explode(sequence(lit(0), col("blocks") - 1))
    )
    salted_side = build_join_side("issue_b", pmod(xxhash64("issue"), "blocks"))
    issue_counts = issues.groupBy("issue").count()
    count_product = col("cases_a").cast("double") * col("cases_b")
    total_cases = blocks_per_case.agg(count("*")).scalar()
    return (
        replicated_side.join(salted_side, ["id", "block"])
        .filter(col("issue_a") < col("issue_b"))
        .groupBy("issue_a", "issue_b")
        .agg(count("*").alias("cases_both"))
        .join(issue_counts.toDF("issue_a", "cases_a"), "issue_a")
        .join(issue_counts.toDF("issue_b", "cases_b"), "issue_b")
        .select("issue_a", "issue_b", "cases_both", "cases_a", "cases_b")
        .withColumn(
            "lift", col("cases_both").cast("double") * total_cases / count_product
        )
    )
