"""Test the callback extracts and analyses on small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from dialtide.plans.callbacks import coverage, facts, retries
from tests.support import assert_rows, local_to_utc, collect_sorted_rows

DAY, WEEK = date(2023, 3, 15), date(2023, 3, 13)
ASKED = local_to_utc("2023-03-15 12:00")
ASKED_EPOCH = 1_678_861_800


def link(request_id, leg_id, disposition_type="disposed"):
    return {
        "outbound_request_log_id": request_id,
        "disposition_id": leg_id,
        "disposition_type": disposition_type,
    }


def make_dial(delay_seconds, disposition="BUSY", **overrides):
    dialed_at = (
        None if delay_seconds is None else ASKED + timedelta(seconds=delay_seconds)
    )
    return {
        "campaign_id": "38",
        "system_disposition": disposition,
        "dialed_time": dialed_at,
        **overrides,
    }


def test_request_date_range_includes_start_and_excludes_end(spark, tables):
    requests = [
        {"created_at": local_to_utc("2023-02-28 23:59:59.999999")},
        {
            "created_at": local_to_utc("2023-03-01"),
            "order_call_stage": "END_or_Start",
            "mobile": "",
        },
        {"created_at": local_to_utc("2023-04-04 23:59:59.5"), "status": 2},
        {"created_at": local_to_utc("2023-04-05")},
    ]
    first_ts = datetime(2023, 3, 1)
    last_ts = datetime(2023, 4, 4, 23, 59, 59)
    assert collect_sorted_rows(
        facts.callback_requests(spark, tables(outbound_request_logs=requests))
    ) == [
        (2, "", None, None, first_ts, 1_677_609_000, first_ts.date(), 0, "start"),
        (3, None, 2, None, last_ts, 1_680_633_000, last_ts.date(), 23, "other"),
    ]


def test_dials_join_legs_on_id_only_and_keep_unmatched_links(spark, tables):
    source = tables(
        outbound_request_logs=[{}, {"created_at": local_to_utc("2023-02-01")}, {}],
        outbound_call_dispositions=[
            link(1, 1),
            link(1, 2),
            link(1, 2),
            link(1, None),
            link(2, 1),
        ],
        disposed_calls=[
            make_dial(0.5, phone="+910000000001"),
            make_dial(9, campaign_id="380"),
        ],
        abandoned_calls=[make_dial(None, None, phone="12")],
    )
    dialed_at = datetime(2023, 3, 15, 12, 0, 0, 500_000)
    assert collect_sorted_rows(facts.callback_dials(spark, source)) == [
        (1, 1, "BUSY", dialed_at, DAY, ASKED_EPOCH + 1, "0000000001"),
        (1, 1, None, None, None, None, "12"),
        *[(1, 2, None, None, None, None, None)] * 2,
        (1, None, None, None, None, None, None),
    ]


def test_call_contexts_are_deduplicated_before_labelling(spark, tables):
    driver_response = {
        "id": 1,
        "customer_crt_id": "a",
        "caller_type": 1,
        "driver_id": 1,
    }
    unknown_caller_response = {
        "customer_crt_id": "b",
        "order_id": 1,
        "ivr": "x",
        "caller_info": '{"user_city": "C"}',
    }
    other_responses = [
        {**unknown_caller_response, "caller_type": 7},
        unknown_caller_response,
        {"customer_crt_id": "unasked"},
    ]
    source = tables(
        outbound_request_logs=[{"source_id": s} for s in ("a", "a", "b", None)],
        caller_responses=[driver_response, driver_response, *other_responses],
        abandoned_calls=[
            {"customer_crt_id": "a", "dtmf_inputs": dtmf}
            for dtmf in ("1", "1", "", None)
        ],
        delivery_orders=[{"order_id": "CRN1", "status": 2, "vehicle_id": 3}],
        drivers=[{"vehicle_id": 97}],
    )
    actual_df = facts.callback_call_context(spark, source)
    columns = [
        "ivr",
        "city",
        "crn",
        "call_raisedby",
        "order_status",
        "vehicle_name",
        "dtmf_inputs",
    ]
    driver_context = ("ivr_null", None, "CRN000000000000", "Driver", "NOR", "2w")
    assert collect_sorted_rows(actual_df, *columns) == [
        (*driver_context, "1"),
        *[(*driver_context, "NoDTMFFound")] * 2,
        *[("x", "C", "CRN1", "ND", "Cancelled", "Trucks", "NoDTMFFound")] * 2,
    ]


@pytest.fixture
def four_requests(tables):
    """Write four requests: connected on second attempt, dialed early, never dialed and non-unique."""
    return tables(
        outbound_request_logs=[{"mobile": "1"}, {"mobile": "1"}, {}, {"status": 5}],
        outbound_call_dispositions=[
            *(link(1, n) for n in (1, 2, 3, 3, 4)),
            link(2, 5),
            link(4, 3),
        ],
        disposed_calls=[
            make_dial(10),
            make_dial(40),
            make_dial(40, "CONNECTED"),
            make_dial(90),
            make_dial(-10),
        ],
    )


def test_wait_time_metrics_count_each_unique_request_once(spark, four_requests):
    service_levels_df = coverage.callback_service_levels(spark, four_requests)
    assert_rows(service_levels_df, [(DAY, "other", 3, 2, 0.0, 8.0, 9.8)])
    time_to_connect_df = coverage.callback_time_to_connect(spark, four_requests)
    assert_rows(time_to_connect_df, [(DAY, "other", 3, 1, 40.0, 40.0, 40.0)])


def test_full_funnel_includes_requests_without_call_context(spark, four_requests):
    segment = (DAY, None, None, "other", None, None, None, None, None)
    actual_df = coverage.callback_funnel_all_requests(spark, four_requests)
    assert collect_sorted_rows(actual_df) == [(*segment, 4, 3, 2, 2, 1, 1, 1, 1, 1)]


def test_retry_yield_merges_simultaneous_dials_and_ignores_dials_after_connection(
    spark, four_requests
):
    assert collect_sorted_rows(retries.callback_retry_yield(spark, four_requests)) == [
        (WEEK, 1, 2, 0, 0.0, 0.0),
        (WEEK, 2, 1, 1, 1.0, 0.5),
    ]


def test_chain_parent_is_strictly_earlier_request_with_lowest_id(spark, tables):
    def make_request(offset_minutes, session_id=None):
        return {
            "created_at": ASKED + timedelta(minutes=offset_minutes),
            "source_id": session_id,
        }

    source = tables(
        outbound_request_logs=[
            make_request(1),
            make_request(0),
            make_request(2, "a"),
            make_request(3, "b"),
            make_request(2, "b"),
        ],
        outbound_call_dispositions=[
            link(1, 1),
            link(2, 1),
            link(3, 1, "abandoned"),
            link(1, 1, "?"),
        ],
        disposed_calls=[{"customer_crt_id": "a"}],
        abandoned_calls=[{"customer_crt_id": "b"}],
    )
    assert collect_sorted_rows(retries.callback_chains(spark, source)) == [
        (1, None, 1, 0),
        (2, None, 2, 0),
        (3, 1, 1, 1),
        (4, 3, 1, 2),
        (5, None, 5, 0),
    ]
