from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dialtide.functions.periods import epoch_midnight
from dialtide.jobs.callback_report import (
    callback_report_job,
)
from dialtide.jobs.current_state import (
    TICKET_STATES,
    merge_ticket_changes,
    refresh_completed_orders,
)
from dialtide.jobs.exports import sorted_order_export
from dialtide.jobs.landing import land_call_responses, unified_call_legs
from dialtide.jobs.stages import StageFailedError
from dialtide.plans.orders.customers import non_two_wheeler_customers
from dialtide.sources.schemas import SchemaMismatch
from dialtide.sources.tables import read_table
from tests.support import (
    assert_matches_statement,
    assert_rows,
    local_to_utc,
    collect_sorted_rows,
)


def test_missing_source_fails_read_stage(spark, tmp_path):
    with pytest.raises(StageFailedError, match="read sources"):
        callback_report_job(spark, str(tmp_path / "missing"))


def test_callback_report_publishes_to_database(spark, messy, database):
    totals_df = callback_report_job(spark, messy, target=database)
    assert_matches_statement(totals_df, messy, "callback_control_totals")


def test_landing_rejects_schema_mismatch(spark, messy):
    responses_df = read_table(spark, messy, "caller_responses").drop("ivr")
    with pytest.raises(SchemaMismatch):
        land_call_responses(spark, {"caller_responses": responses_df})


def test_republishing_call_legs_overwrites_previous_output(spark, tables, tmp_path):
    leg = {"customer_crt_id": "s", "created_at": local_to_utc("2023-03-01")}
    later_leg = {"customer_crt_id": "s", "created_at": local_to_utc("2023-03-02")}
    unified_call_legs(spark, tables(disposed_calls=[leg]), target=str(tmp_path))
    legs_df = unified_call_legs(
        spark, tables(disposed_calls=[leg, later_leg]), target=str(tmp_path)
    )
    assert collect_sorted_rows(legs_df, "id", "is_latest") == [(1, False), (2, True)]


def test_refresh_completed_orders_applies_source_changes_idempotently(
    spark, tables, tmp_path
):
    march, april = date(2023, 3, 1), date(2023, 4, 1)
    completed = {
        "status": 4,
        "order_type": 0,
        "pickup_time": epoch_midnight(march),
        "vehicle_id": 97,
    }
    updated_orders = [
        completed,
        {**completed, "deleted_at": local_to_utc("2023-04-01")},
        {**completed, "vehicle_id": None},
        {**completed, "pickup_time": epoch_midnight(april)},
        completed,
        {**completed, "status": 5},
    ]
    refresh_completed_orders(
        spark, tables(delivery_orders=[completed] * 4), target=str(tmp_path)
    )
    for _ in range(2):
        source = tables(delivery_orders=updated_orders)
        orders_df = refresh_completed_orders(spark, source, target=str(tmp_path))
        assert collect_sorted_rows(
            orders_df, "id", "vehicle_id", "month_start_date", "load_no"
        ) == [
            (1, 97, march, 1),
            (3, None, march, 1),
            (4, 97, april, 2),
            (5, 97, march, 2),
        ]
    assert not list(tmp_path.glob("_load=3/**/*.parquet"))


def test_customer_list_reads_from_stored_orders(spark, messy, empty, tmp_path):
    refresh_completed_orders(spark, messy, target=str(tmp_path))
    customers_df = non_two_wheeler_customers(spark, empty, stored=str(tmp_path))
    assert_matches_statement(customers_df, messy, "non_two_wheeler_customers")


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 0)])
def test_ticket_merge_keeps_highest_version_in_any_batch_order(spark, tmp_path, order):
    early = datetime(2023, 2, 1)
    late = datetime(2023, 3, 1)
    batches = [
        [(1, 1, "Open", late), (2, 1, "Open", early), (2, 1, "Open", early)],
        [(1, 2, None, early), (3, 1, "Open", early), (3, 2, "Closed", late)],
        [],
    ]
    for batch_index in order:
        changes_df = spark.createDataFrame(batches[batch_index], TICKET_STATES)
        state_df = merge_ticket_changes(changes_df, str(tmp_path))
    assert_rows(
        state_df, [(1, 2, None, early), (2, 1, "Open", early), (3, 2, "Closed", late)]
    )


def test_export_file_names_preserve_global_sort_order(spark, sample, tmp_path):
    target = str(tmp_path / "export")
    exported_df = sorted_order_export(spark, sample, target=target, files=12)
    positions = collect_sorted_rows(exported_df, "sort_position", "id")
    files = sorted(Path(target).glob("*.parquet"))
    written_ids = [
        key for file in files for key in pq.read_table(file)["id"].to_pylist()
    ]
    assert len(files) == 12 and positions == list(enumerate(written_ids, 1))
    with pytest.raises(Exception, match="already exists"):
        sorted_order_export(spark, sample, target=target)


def test_export_rejects_file_count_too_large_to_sort_by_name(spark, sample):
    with pytest.raises(ValueError, match="would not sort"):
        sorted_order_export(spark, sample, files=100_001)


def test_landing_flags_malformed_caller_info_json(spark, tables):
    # Synthetic, deliberately malformed payloads.
    malformed = [
        '{"channel":"inbound"} junk',
        '{"channel":"inbound"}{"user_ci',
        "{'channel':'inbound'}",
    ]
    response = {
        "customer_crt_id": "s",
        "caller_type": 1,
        "response_ts": local_to_utc("2023-03-01"),
    }
    payloads = [' {"channel":"inbound"}\n', *malformed]
    source = tables(
        caller_responses=[{**response, "caller_info": payload} for payload in payloads]
    )
    landed_rows = collect_sorted_rows(
        land_call_responses(spark, source), "verdict", "channel"
    )
    assert landed_rows == [*[("bad_info", None)] * 3, ("ok", "inbound")]
