"""Ingest raw call and ticket records into clean tables, quarantining invalid records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from dialtide.functions.clock import local_day
from dialtide.functions.numbers import WIDE_INTEGER, holds
from dialtide.functions.text import json_entries, phone_suffix
from dialtide.operators.joins import semi_join, lookup_join
from dialtide.session import cached, materialize, make_unique_path
from dialtide.settings import CUSTOMER_CALLER, DRIVER_CALLER, UNKNOWN_CALLER
from dialtide.sources import delimited
from dialtide.sources.schemas import SCHEMAS
from dialtide.sources.stored import StoredTable
from dialtide.sources.tables import Source, read_checked, read_legs
from dialtide.sources.warehouse import Warehouse, open_warehouse

# Column in the clean response table -> JSON key in ``caller_info``.
DECODED_INFO = {
    "channel": "channel",
    "city": "user_city",
    "order_call_stage": "order_call_stage",
}


def _quarantine_reason(parsed_info: Column) -> Column:
    is_valid_type = col("caller_type").isin(
        UNKNOWN_CALLER, DRIVER_CALLER, CUSTOMER_CALLER
    )
    return (
        when(col("customer_crt_id").isNull(), "no_session")
        .when(col("response_ts").isNull(), "no_time")
        .when(col("caller_info").isNotNull() & parsed_info.isNull(), "bad_info")
        .when(~holds(is_valid_type), "bad_caller_type")
        .otherwise("ok")
    )


def _append_new_ids(
    warehouse: Warehouse, table: str, df: DataFrame, *partition_by: str
) -> DataFrame:
    if warehouse.exists(table):
        df = df.join(warehouse.read(table, df.schema).select("id"), "id", "left_anti")
    warehouse.append(table, df, partition_by)
    return warehouse.read(table, df.schema)


def land_call_responses(
    spark: SparkSession, source: Source, *, target: str | Warehouse | None = None
) -> DataFrame:
    """Deduplicate, validate and load call responses, quarantining invalid rows.

    Valid rows go to ``responses``, partitioned by day. Invalid rows go to ``quarantine`` unchanged,
    with the reason in ``verdict``. Ids already in a table are skipped, so reruns are idempotent.
    """
    warehouse = open_warehouse(spark, target, "call-responses")
    raw_df = read_checked(spark, source, "caller_responses")
    parsed_info = col("info")
    is_valid = col("verdict") == "ok"
    validated_df = (
        raw_df.distinct()
        .withColumn("info", json_entries("caller_info"))
        .select(
            *raw_df.columns,
            _quarantine_reason(parsed_info).alias("verdict"),
            local_day("response_ts").alias("day"),
            *(parsed_info[key].alias(name) for name, key in DECODED_INFO.items()),
        )
    )
    with cached(validated_df):
        clean_df = _append_new_ids(
            warehouse, "responses", validated_df.filter(is_valid).drop("verdict"), "day"
        )
        rejected_df = validated_df.filter(~is_valid).select(*raw_df.columns, "verdict")
        quarantine_df = _append_new_ids(warehouse, "quarantine", rejected_df)
    return (
        clean_df.withColumn("verdict", lit("ok"))
        .unionByName(quarantine_df, allowMissingColumns=True)
        .select("id", "verdict", "day", *DECODED_INFO)
    )


def unified_call_legs(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Write handled and abandoned call legs to one table, flagging each session's latest legs.

    The table is partitioned by day. A new leg can invalidate ``is_latest`` in any earlier
    partition, so each run overwrites the whole table.
    """
    legs_df = read_legs(spark, source)
    latest_df = legs_df.groupBy("customer_crt_id").agg(
        F.max("created_at").alias("latest_at")
    )
    result_df = lookup_join(
        legs_df, latest_df, "customer_crt_id", spread_by="id"
    ).select(
        "origin",
        "id",
        "customer_crt_id",
        "campaign_id",
        "system_disposition",
        phone_suffix("phone").alias("phone"),
        "talk_time",
        "hold_time",
        "dtmf_inputs",
        local_day("created_at").alias("day"),
        holds(col("created_at") == col("latest_at")).alias("is_latest"),
    )
    table = StoredTable(
        spark, target or make_unique_path(spark, "call-legs"), partition_by=["day"]
    )
    table.replace(result_df)
    return table.read(result_df.schema)


def _find_new_files(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the files whose digest of name and content is not yet in the ``files`` table."""
    row_hash = xxhash64(to_json(struct(*df.drop("path").columns))).cast(WIDE_INTEGER)
    fingerprint = concat_ws(":", substring_index("path", "/", -1), F.sum(row_hash))
    files_df = df.groupBy("path").agg(xxhash64(fingerprint).alias("digest"))
    if warehouse.exists("files"):
        files_df = files_df.join(
            warehouse.read("files", files_df.schema), "digest", "left_anti"
        )
    return files_df


def ingest_ticket_dump(
    spark: SparkSession, dump: str, *, target: str | Warehouse | None = None
) -> DataFrame:
    """Load ticket details from a directory of CSV files and return them with an ``accepted`` flag.

    Records that match the schema are appended to ``details``. The rest go to ``quarantine`` as raw
    strings, and their invalid fields are null in the result. Both tables are committed together
    with the file manifest, so reruns create no duplicates, even if the dump has gained files.
    """
    warehouse = open_warehouse(spark, target, "ticket-details")
    schema = SCHEMAS["sf_case_cc_details"]
    typed_cols = delimited.cast_fields(schema)
    is_valid = delimited.matches_schema(schema)
    raw_df = delimited.read_raw_fields(spark, dump, schema)
    with_path_df = raw_df.withColumn("path", col("_metadata.file_path"))
    with cached(with_path_df), warehouse.joint_load() as append:
        new_files_df = materialize(_find_new_files(with_path_df, warehouse))
        new_records_df = semi_join(with_path_df, new_files_df, "path").select(
            *raw_df.columns
        )
        append("details", new_records_df.filter(is_valid).select(*typed_cols), [])
        append("quarantine", new_records_df.filter(~is_valid), [])
        append("files", new_files_df, [])
    accepted_df = warehouse.read("details", schema).withColumn("accepted", lit(True))
    rejected_df = warehouse.read("quarantine", raw_df.schema).select(*typed_cols)
    return accepted_df.unionByName(rejected_df.withColumn("accepted", lit(False)))
