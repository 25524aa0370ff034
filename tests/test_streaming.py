"""Test that streams match batch results regardless of arrival order, batch size or failure point."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dialtide.registry import STREAMS
from dialtide.sources.stored import StoredTable
from dialtide.sources.tables import table_path
from dialtide.streaming.callbacks import (
    stream_abandoned_without_callback,
    stream_callback_progress,
)
from dialtide.streaming.calls import stream_driver_episodes
from dialtide.streaming.counts import stream_daily_call_volume
from tests.messy import generate_messy_tables
from tests.support import (
    make_arrow_table,
    assert_matches_statement,
    local_to_utc,
    collect_sorted_rows,
)

STATEMENTS = {
    "stream_daily_call_volume": "call_volume_of_all_days",
    "stream_escalation_windows": "escalation_windows",
    "stream_enriched_responses": "enriched_responses",
    "stream_session_state": "session_states",
    "stream_driver_episodes": "driver_episodes",
    "stream_callback_progress": "callback_progress",
    "stream_abandoned_without_callback": "abandoned_without_callback",
}
STATIC_TABLES = ("delivery_orders", "drivers")
NOON = local_to_utc("2023-03-15 12:00")


class StreamHarness:
    """Write files incrementally to a source directory and stream them into a target table."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.source = str(base_dir / "source")
        self.target = str(base_dir / "target")
        self.deliveries = 0

    def deliver(self, **tables) -> None:
        self.deliveries += 1
        for name, rows in tables.items():
            table_dir = Path(table_path(self.source, name))
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows),
                table_dir / f"part-{self.deliveries}.parquet",
            )

    def run(self, stream, **options):
        return stream(self.spark, self.source, target=self.target, **options)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize("name", STREAMS)
@pytest.mark.parametrize("tables_name", ["sample", "empty"])
def test_single_run_over_full_tables_matches_batch_result(
    spark, request, tables_name, name
):
    source = request.getfixturevalue(tables_name)
    assert_matches_statement(STREAMS[name](spark, source), source, STATEMENTS[name])


@pytest.mark.parametrize("name", STREAMS)
def test_handles_out_of_order_data_and_failures_before_and_after_commit(
    inbox, messy, stop_at, name
):
    input_tables = generate_messy_tables()
    inbox.deliver(**{table: input_tables.pop(table) for table in STATIC_TABLES})
    for rows in input_tables.values():
        random.Random(3).shuffle(rows)
    batches = [
        {table: rows[n::4] for table, rows in input_tables.items()} for n in range(4)
    ]

    inbox.deliver(**batches[0])
    with stop_at(1, StreamingQueryException, after_commit=True, path=inbox.target):
        inbox.run(STREAMS[name])
    inbox.deliver(**batches[1])
    with stop_at(1, StreamingQueryException, path=inbox.target):
        inbox.run(STREAMS[name])
    inbox.deliver(**batches[2])
    inbox.deliver(**batches[3])
    inbox.run(STREAMS[name], batch_bytes=1)

    assert_matches_statement(inbox.run(STREAMS[name]), messy, STATEMENTS[name])
    assert StoredTable(inbox.spark, inbox.target).last_load() == 4


def test_late_response_merges_two_episodes(inbox):
    def make_response(offset_minutes, session_id):
        response_ts = NOON + timedelta(minutes=offset_minutes)
        caller = {"caller_type": 1, "driver_id": 1}
        return {
            "id": offset_minutes,
            **caller,
            "response_ts": response_ts,
            "customer_crt_id": session_id,
        }

    inbox.deliver(
        caller_responses=[
            make_response(0, "a"),
            make_response(60, "a"),
            make_response(91, None),
        ]
    )
    assert (
        collect_sorted_rows(inbox.run(stream_driver_episodes), "responses")
        == [(1,)] * 3
    )
    inbox.deliver(caller_responses=[make_response(30, "b"), make_response(0, "a")])
    assert collect_sorted_rows(
        inbox.run(stream_driver_episodes), "started_at", "responses", "sessions"
    ) == [
        (NOON, 3, 2),
        (NOON + timedelta(minutes=91), 1, 0),
    ]


def test_late_callback_request_retracts_abandoned_call(inbox):
    dialed_at = NOON + timedelta(minutes=7)
    grace_period = timedelta(minutes=10)
    microsecond = timedelta(microseconds=1)
    request_times = {
        "a": dialed_at - microsecond,
        "b": dialed_at,
        "c": dialed_at + grace_period,
        "d": dialed_at + grace_period + microsecond,
    }
    calls = [
        {"customer_crt_id": s, "call_type": "inbound", "dialed_time": dialed_at}
        for s in request_times
    ]
    inbox.deliver(abandoned_calls=calls, outbound_request_logs=[])
    assert inbox.run(stream_abandoned_without_callback).count() == 4
    inbox.deliver(
        outbound_request_logs=[
            {"source_id": s, "created_at": request_times[s]} for s in request_times
        ]
    )
    unmatched_df = inbox.run(stream_abandoned_without_callback)
    assert collect_sorted_rows(unmatched_df, "customer_crt_id") == [("a",), ("d",)]


def test_late_leg_marks_callback_request_as_connected(inbox):
    link = {
        "outbound_request_log_id": 1,
        "disposition_id": 1,
        "disposition_type": "disposed",
    }
    inbox.deliver(
        outbound_request_logs=[{"created_at": NOON}],
        outbound_call_dispositions=[link, link],
        disposed_calls=[],
        abandoned_calls=[{"system_disposition": "CONNECTED"}],
    )
    assert collect_sorted_rows(inbox.run(stream_callback_progress)) == [
        (1, 0, "waiting", None)
    ]
    leg = {
        "system_disposition": "CONNECTED",
        "dialed_time": NOON + timedelta(seconds=4.5),
    }
    inbox.deliver(disposed_calls=[leg])
    assert collect_sorted_rows(inbox.run(stream_callback_progress)) == [
        (1, 1, "connected", 5)
    ]


def test_rejects_target_populated_by_non_streaming_writer(inbox):
    StoredTable(inbox.spark, inbox.target).append(inbox.spark.range(1))
    inbox.deliver(caller_responses=[{"response_ts": NOON}])
    with pytest.raises(RuntimeError, match="did not come from a stream"):
        inbox.run(stream_daily_call_volume)


def test_rejects_target_ahead_of_stream_checkpoint(inbox):
    inbox.deliver(caller_responses=[{"response_ts": NOON}])
    inbox.run(stream_daily_call_volume)
    for _ in range(2):
        StoredTable(inbox.spark, inbox.target).append(inbox.spark.range(1))
    inbox.deliver(caller_responses=[{"response_ts": NOON}])
    with pytest.raises(StreamingQueryException, match="has 3 loads"):
        inbox.run(stream_daily_call_volume)
