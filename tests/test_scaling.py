"""Test how many rows the reports scan and shuffle with long histories or skewed data."""

import uuid
from dataclasses import dataclass
from datetime import timedelta

import pytest
from pyspark.sql.functions import array_repeat, col, concat, explode, lit, sequence
from dialtide.jobs.callback_report import callback_report_job
from dialtide.operators.key_filters import Ranges, might_contain
from dialtide.session import write_table
from dialtide.settings import AS_OF
from dialtide.sources.schemas import SCHEMAS
from dialtide.sources.tables import read_table
from dialtide.streaming.runtime import filter_by_key_ranges
from tests.support import collect_sorted_rows

NUM_COPIES = 200_000


@dataclass
class WorkloadMetrics:
    rows: list[tuple]
    read: int
    shuffled: int
    most_in_a_task: int


@pytest.fixture
def measure(spark, conf):
    """Disable auto-broadcast and return a function that runs a query and aggregates task metrics."""
    conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sc = spark.sparkContext

    def run_with_metrics(query) -> WorkloadMetrics:
        tracker = sc.statusTracker()
        job_group_id = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        rows = collect_sorted_rows(query())
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        input_counts, shuffle_counts = [], []
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
            tasks = sc._jsc.sc().statusStore().taskList(stage_id, 0, 1000)
            for metrics in (
                tasks.apply(n).taskMetrics().get() for n in range(tasks.size())
            ):
                input_counts.append(metrics.inputMetrics().recordsRead())
                shuffle_counts.append(metrics.shuffleReadMetrics().recordsRead())
        return WorkloadMetrics(
            rows, sum(input_counts), sum(shuffle_counts), max(shuffle_counts)
        )

    return run_with_metrics


def read_source_tables(spark, source):
    return {name: read_table(spark, source, name) for name in SCHEMAS}


def replicate_to_earlier_years(df, num_years):
    """Union `df` with a copy for each of the previous `num_years` years, each with its own keys."""
    year_offset, shifted_cols = col("year"), {}
    for col_name, dtype in df.dtypes:
        if dtype == "timestamp_ntz":
            shifted_cols[col_name] = (
                col(col_name) - lit(timedelta(days=365)) * year_offset
            )
        elif col_name in (
            "id",
            "order_id",
            "case_cc_id",
            "crn",
            "customer_crt_id",
            "pickup_time",
        ):
            shifted = col(col_name) - year_offset * 365 * 86_400
            shifted_cols[col_name] = (
                concat(col_name, lit("/"), year_offset)
                if dtype == "string"
                else shifted
            )
    replicated_df = df.withColumn("year", explode(sequence(lit(1), lit(num_years))))
    return df.union(replicated_df.withColumns(shifted_cols).drop("year"))


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (callback_report_job, "outbound_request_logs"),
    ],
)
def test_source_table_is_scanned_once(spark, tiny, tmp_path, measure, query, table):
    source = read_source_tables(spark, tiny)
    duplicates_df = (
        source[table]
        .limit(1)
        .withColumn("copy", explode(array_repeat(lit(1), NUM_COPIES)))
    )
    padded_df = source[table].union(duplicates_df.drop("copy")).coalesce(1)
    options = {"parquet.page.row.count.limit": 10 * NUM_COPIES}
    source[table] = write_table(padded_df, str(tmp_path / table), options)
    assert measure(lambda: query(spark, source)).read < 1.2 * NUM_COPIES


def test_single_old_key_does_not_cause_full_history_scan(spark, tmp_path, measure):
    options = {"parquet.page.row.count.limit": 1000}
    history_df = write_table(
        spark.range(NUM_COPIES, numPartitions=4), str(tmp_path / "history"), options
    )
    batch_df = spark.range(NUM_COPIES - 100, NUM_COPIES).union(spark.range(7, 8))
    metrics = measure(
        lambda: filter_by_key_ranges(history_df, batch_df, "id", margin=1)
    )
    assert metrics.rows == [
        (n,) for n in (6, 7, 8, *range(NUM_COPIES - 101, NUM_COPIES))
    ]
    assert metrics.read < NUM_COPIES / 20


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None],
        [5, 5, None],
        [-(2**63), -70, 0, 2**63 - 1],
        [n**3 for n in range(-60, 60)],
    ],
)
def test_key_filters_have_no_false_negatives(spark, keys):
    numeric_keys_df = spark.createDataFrame([(key,) for key in keys], "id long")
    expected = collect_sorted_rows(numeric_keys_df.dropna())
    assert (
        collect_sorted_rows(
            numeric_keys_df.filter(might_contain(numeric_keys_df, "id"))
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            numeric_keys_df.filter(Ranges.of(numeric_keys_df, "id").contain("id"))
        )
        == expected
    )

    string_keys_df = numeric_keys_df.select(col("id").cast("string"))
    unmatched_df = spark.range(10_000).select(concat(lit("x"), "id").alias("id"))
    assert string_keys_df.filter(might_contain(string_keys_df, "id")).count() == len(
        expected
    )
    assert unmatched_df.filter(might_contain(string_keys_df, "id")).count() < 1000


def test_outlier_key_causes_few_false_positives(spark):
    keys_df = spark.range(10**9, 10**9 + 100).union(spark.range(7, 8))
    matched_rows = collect_sorted_rows(
        spark.range(10_000).filter(might_contain(keys_df, "id"))
    )
    assert (7,) in matched_rows and len(matched_rows) < 20
