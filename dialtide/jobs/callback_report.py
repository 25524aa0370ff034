"""Publish the callback report to a warehouse and update it incrementally as data arrives."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode_outer, lit, when
from pyspark.sql.types import StructType

from dialtide.jobs.stages import job_stage
from dialtide.operators.changes import diff_by_key
from dialtide.operators.joins import anti_join, union_all
from dialtide.plans.callbacks.facts import DIMENSIONS, CallbackFacts, callback_requests
from dialtide.plans.callbacks.summaries import attempts, funnel, turnaround
from dialtide.session import cached, make_unique_path, run_concurrently
from dialtide.settings import AS_OF, CALLBACK_CAMPAIGN, CALLBACK_START
from dialtide.sources.schemas import DATE, TEXT, columns, create_empty_df
from dialtide.sources.stored import KeyedTable
from dialtide.sources.tables import Source
from dialtide.sources.warehouse import Warehouse, open_warehouse

# Warehouse table name -> (summary function, control total column).
REPORT_TABLES = {
    "funnel": (funnel, "total_requests"),
    "turnaround": (turnaround, "first_dialed_tat"),
    "attempts": (attempts, "connected_attempts"),
}

# Log of completed runs: one row per loaded day, or one with a null date if no days were loaded.
RUNS = columns(start=DATE, as_of=DATE, campaign=TEXT, date=DATE)
_DAYS = columns(date=DATE)


class TargetMismatchError(ValueError):
    """Raised before any write when the target contains data that is inconsistent with this run."""


def _read_or_empty(
    spark: SparkSession, warehouse: Warehouse, table: str, schema: StructType
) -> DataFrame:
    return (
        warehouse.read(table, schema)
        if warehouse.exists(table)
        else create_empty_df(spark, schema)
    )


def _get_loaded_days(
    spark: SparkSession, warehouse: Warehouse, campaign: str
) -> DataFrame:
    """Validate that ``campaign`` can be appended to the target and return the loaded days."""
    runs_df = _read_or_empty(spark, warehouse, "runs", RUNS)
    if (run := runs_df.first()) and run.campaign != campaign:
        raise TargetMismatchError(
            f"The target holds campaign {run.campaign!r}, not {campaign!r}."
        )
    dates_df = union_all(
        *(_read_or_empty(spark, warehouse, name, _DAYS) for name in REPORT_TABLES)
    )
    if orphan := dates_df.distinct().join(runs_df, "date", "left_anti").first():
        raise TargetMismatchError(
            f"The target holds {orphan.date}, which no finished run has loaded."
        )
    return runs_df.select("date")


def _build_run_record(
    loaded_df: DataFrame, start: date, as_of: date, campaign: str
) -> DataFrame:
    parameters = (lit(value) for value in (start, as_of, campaign))
    days_df = loaded_df.agg(collect_set("date").alias("days"))
    return days_df.select(*parameters, explode_outer("days")).toDF(*RUNS.names)


def callback_report_job(
    spark: SparkSession,
    source: Source,
    *,
    start: date = CALLBACK_START,
    as_of: date = AS_OF,
    campaign: str = CALLBACK_CAMPAIGN,
    target: str | Warehouse | None = None,
) -> DataFrame:
    """Append a period to the funnel, turnaround and attempts tables and return control totals.

    All three tables are built from one source snapshot and committed together with the run log, so
    a run that raises ``StageFailedError`` leaves the target unchanged. Days that are already loaded
    are skipped, and a target that contains another campaign is rejected.
    """
    warehouse = open_warehouse(spark, target, "callback-report")
    loaded_days_df = _get_loaded_days(spark, warehouse, campaign)
    with job_stage("read sources"):
        requests_df = callback_requests(spark, source, start=start, as_of=as_of)
        new_requests_df = anti_join(requests_df, loaded_days_df, "date")
        facts = CallbackFacts.snapshot(spark, source, new_requests_df, start, campaign)

    with warehouse.joint_load() as append:

        def publish(table: str) -> DataFrame:
            summarize, _ = REPORT_TABLES[table]
            with job_stage(f"append {table}"):
                return append(table, summarize(facts), ["date"])

        outputs = dict(
            zip(REPORT_TABLES, run_concurrently(spark, publish, list(REPORT_TABLES)))
        )
        with job_stage("record run"):
            append(
                "runs", _build_run_record(outputs["funnel"], start, as_of, campaign), []
            )

    return union_all(
        *(
            warehouse.read(table, outputs[table].schema)
            .groupBy(lit(table).alias("table_name"), "date")
            .agg(
                count("*").alias("row_count"), F.sum(control_col).alias("control_total")
            )
            for table, (_, control_col) in REPORT_TABLES.items()
        )
    )


def resume_callback_report(
    spark: SparkSession,
    source: Source,
    *,
    first_start: date = CALLBACK_START,
    as_of: date = AS_OF,
    campaign: str = CALLBACK_CAMPAIGN,
    target: str | Warehouse | None = None,
) -> DataFrame:
    """Resume loading all three callback tables after the latest successfully loaded day.

    The control totals include ``run_as_of``, the ``as_of`` of the run that loaded each day.
    """
    warehouse = open_warehouse(spark, target, "callback-report")
    start = get_resume_date(warehouse, "runs", first_start)
    totals_df = callback_report_job(
        spark, source, start=start, as_of=as_of, campaign=campaign, target=warehouse
    )
    runs_df = warehouse.read("runs", RUNS).select(
        "date", col("as_of").alias("run_as_of")
    )
    return totals_df.join(runs_df, "date").select(*totals_df.columns, "run_as_of")


def get_resume_date(warehouse: Warehouse, table: str, default: date) -> date:
    """Return the day after the latest date in ``table``; ``default`` if it is missing or empty."""
    if not warehouse.exists(table):
        return default
    max_date = warehouse.read(table, _DAYS).agg(F.max("date")).first()[0]
    return default if max_date is None else max_date + timedelta(days=1)


def load_new_funnel_days(
    spark: SparkSession,
    source: Source,
    *,
    first_start: date = CALLBACK_START,
    as_of: date = AS_OF,
    campaign: str = CALLBACK_CAMPAIGN,
    target: str | Warehouse | None = None,
) -> DataFrame:
    """Incrementally load full days into the funnel table, up to but excluding ``as_of``.

    The table's latest date is the high-water mark. Each run appends atomically, so an interrupted
    run cannot cause the next one to skip or duplicate days.
    """
    warehouse = open_warehouse(spark, target, "callback-funnel")
    start = get_resume_date(warehouse, "funnel", first_start)
    funnel_df = funnel(CallbackFacts.read(spark, source, start, as_of, campaign))
    if start < as_of or not warehouse.exists("funnel"):
        warehouse.append("funnel", funnel_df, partition_by=["date"])
    return warehouse.read("funnel", funnel_df.schema)


def upsert_turnaround(
    spark: SparkSession,
    source: Source,
    *,
    start: date = CALLBACK_START,
    as_of: date = AS_OF,
    campaign: str = CALLBACK_CAMPAIGN,
    revisit_from: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Recompute a period's turnaround rows and merge the changes caused by late-arriving data.

    Only changed rows are written. ``change`` records each row's status since the initial load:
    ``inserted``, ``updated`` or ``unchanged``. To skip finalized days, set ``revisit_from`` rather
    than a later ``start``, which would also exclude call legs stored before that date.
    """
    key_cols = [*DIMENSIONS, "id", "hour"]
    in_range = (col("date") >= (revisit_from or start)) & (col("date") < as_of)
    source_df = turnaround(
        CallbackFacts.read(spark, source, start, as_of, campaign)
    ).filter(in_range)
    baseline_df = source_df.withColumn("change", lit("unchanged"))
    path = target or make_unique_path(spark, "callback-turnaround")
    table = KeyedTable(spark, path, baseline_df.schema, key_cols, partition_by=["date"])
    if table.last_load() == 0:
        table.merge(baseline_df)
        return table.read()

    target_df = table.read().filter(in_range)
    value_cols = [name for name in source_df.columns if name not in key_cols]
    change_type = when(col("old").isNull(), "inserted").otherwise("updated")
    is_deleted = col("new").isNull()
    with cached(diff_by_key(target_df, source_df, key_cols, value_cols)) as changes_df:
        table.merge(
            upserts=changes_df.filter(~is_deleted).select(
                "new.*", change_type.alias("change")
            ),
            deletes=changes_df.filter(is_deleted).select("old.*"),
        )
    return table.read()
