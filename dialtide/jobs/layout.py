"""Partition the source tables by day so that reports can prune partitions outside their date range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, xxhash64

from dialtide.functions.clock import local_day
from dialtide.functions.numbers import WIDE_INTEGER
from dialtide.operators.joins import union_all
from dialtide.session import resolve_hadoop_path, make_unique_path
from dialtide.sources.schemas import DATE, SCHEMAS
from dialtide.sources.stored import StoredTable
from dialtide.sources.tables import (
    DATE_PARTITION_COLUMNS,
    STORED_ON,
    Source,
    read_table,
    table_path,
)

# Append-only tables: rows are never updated once written.
LOG_TABLES = (
    "caller_responses",
    "disposed_calls",
    "abandoned_calls",
    "outbound_request_logs",
    "outbound_call_dispositions",
    "sf_case_cc_details",
)


def _filter_to_changed_days(
    source_df: DataFrame, target_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter both DataFrames to the days on which their checksums differ."""
    if STORED_ON not in source_df.columns:
        return source_df, target_df
    checksum = F.sum(xxhash64(to_json(struct(*source_df.columns))).cast(WIDE_INTEGER))
    source_checksums, target_checksums = (
        set(df.groupBy(STORED_ON).agg(checksum).collect())
        for df in (source_df, target_df)
    )
    is_changed_day = col(STORED_ON).isin(
        sorted({day for day, _ in source_checksums ^ target_checksums})
    )
    return source_df.filter(is_changed_day), target_df.filter(is_changed_day)


def _append_missing_log_rows(
    source_df: DataFrame, path: str, partition_cols: list[str]
) -> DataFrame:
    """Append missing rows, including any an interrupted run skipped, as plain Parquet for streaming."""
    spark = source_df.sparkSession

    def read_target() -> DataFrame:
        return (
            spark.read.schema(source_df.schema).parquet(path).select(*source_df.columns)
        )

    fs, hadoop_path = resolve_hadoop_path(spark, path)
    missing_df = source_df
    if fs.exists(hadoop_path):
        incoming_df, existing_df = _filter_to_changed_days(source_df, read_target())
        missing_df = incoming_df.exceptAll(existing_df)
    missing_df.hint("rebalance", *partition_cols).write.mode("append").partitionBy(
        *partition_cols
    ).parquet(path)
    return read_target()


def _sync_table(source_df: DataFrame, table: StoredTable) -> DataFrame:
    """Append new rows, or overwrite the table on the first load or if an existing row has changed."""
    incoming_df, existing_df = _filter_to_changed_days(
        source_df, table.read(source_df.schema)
    )
    if table.last_load() and existing_df.exceptAll(incoming_df).isEmpty():
        table.append(incoming_df.exceptAll(existing_df))
    else:
        table.replace(source_df)
    return table.read(source_df.schema)


def lay_out_by_day(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Sync a day-partitioned copy of the source tables and return row counts per ingestion day.

    Spark does not use Parquet statistics on timestamps without a time zone, so without this layout
    a five-day report scans the full history. Responses are also partitioned by event date. Later
    runs are incremental: they compare daily checksums, then shuffle and write only the missing
    rows. Tables without a timestamp are reported with a null day.
    """
    target_dir = target or make_unique_path(spark, "source-by-day")
    counts = []
    for name, schema in SCHEMAS.items():
        partition_exprs = {
            day: local_day(time_col)
            for time_col, day in DATE_PARTITION_COLUMNS.items()
            if time_col in schema.names
        }
        source_df = read_table(spark, source, name).withColumns(partition_exprs)
        if name in LOG_TABLES:
            target_df = _append_missing_log_rows(
                source_df, table_path(target_dir, name), list(partition_exprs)
            )
        else:
            target_df = _sync_table(
                source_df,
                StoredTable(spark, f"{target_dir}/{name}", list(partition_exprs)),
            )
        day = col(STORED_ON) if partition_exprs else lit(None).cast(DATE)
        grouped_by_day = target_df.groupBy(
            lit(name).alias("source_table"), day.alias("day")
        )
        counts.append(grouped_by_day.agg(count("*").alias("total_rows")))
    return union_all(*counts)
