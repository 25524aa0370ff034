"""Test the call reports on small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from dialtide.plans.calls import callers, cohort, handle_time, menus, volumes
from tests.support import assert_rows, local_to_utc, collect_sorted_rows

DAY = date(2023, 3, 15)
NOON = local_to_utc("2023-03-15 12:00")
ONE_MICROSECOND = timedelta(microseconds=1)


def make_call(session_id, **values):
    return {"customer_crt_id": session_id, **values}


def test_session_is_attributed_to_queue_of_first_response(spark, tables):
    session_queues = [("a", "x"), ("a", "y"), ("b", "x"), ("c", None)]
    source = tables(
        caller_responses=[
            make_call(s, queue_name=queue, response_ts=NOON)
            for s, queue in session_queues
        ],
        disposed_calls=[make_call("a")],
        abandoned_calls=[make_call("a"), make_call("b")],
    )
    assert collect_sorted_rows(volumes.queue_hourly_abandonment(spark, source)) == [
        (datetime(2023, 3, 15, 12), "x", 2, 1, 1, 0.5),
        (datetime(2023, 3, 15, 12), None, 1, 0, 0, None),
    ]


def test_tied_agents_share_a_rank(spark, tables):
    connected_leg = {"system_disposition": "CONNECTED", "talk_time": 1500}
    legs = [
        {**connected_leg, "user_id": "a", "hold_time": 500},
        {**connected_leg, "user_id": "b"},
        {"user_id": "c"},
        connected_leg,
    ]
    assert collect_sorted_rows(
        handle_time.agent_daily_scorecard(spark, tables(disposed_calls=legs))
    ) == [
        (DAY, "a", 1, 1, 2.0, 1),
        (DAY, "b", 1, 1, None, 1),
        (DAY, "c", 1, 0, None, 3),
    ]


def test_back_to_back_calls_are_not_concurrent(spark, tables):
    intervals = [(-1, 3000), (2, 1000), (-1, 1000), (0, 0)]
    legs = [
        {"dialed_time": NOON + timedelta(seconds=offset), "talk_time": talk_ms}
        for offset, talk_ms in intervals
    ]
    assert collect_sorted_rows(
        handle_time.peak_concurrent_calls(spark, tables(disposed_calls=legs))
    ) == [
        (datetime(2023, 3, 15, 11), 2, 2000),
        (datetime(2023, 3, 15, 12), 1, 3000),
    ]


def test_response_at_month_boundary_joins_legs_from_both_months(spark, tables):
    month_start = local_to_utc("2023-03-01")
    talk_times = {
        month_start - ONE_MICROSECOND: 1005,
        month_start + ONE_MICROSECOND: 4000,
        local_to_utc("2023-04-02"): 9000,
    }
    source = tables(
        caller_responses=[make_call("a", id=1, created_at=month_start)] * 2,
        disposed_calls=[
            make_call("a", created_at=ts, talk_time=talk_ms, hold_time=0)
            for ts, talk_ms in talk_times.items()
        ],
    )
    columns = [
        "month",
        "unknown_calls",
        "unknown_calls_aht",
        "or_calls",
        "or_calls_aht",
    ]
    assert collect_sorted_rows(
        handle_time.handle_time_by_month(spark, source), *columns
    ) == [
        (date(2023, 2, 1), 1, 2.01, 0, None),
        (date(2023, 3, 1), 1, 8.0, 0, None),
    ]


@pytest.fixture
def menu_calls(tables):
    ivr_response = {"caller_type": 1, "order_id": 1, "ivr": "Transit_Drop"}
    legs = [("a", "10", "1"), ("b", "9", "2,9"), ("b", None, None), ("c", "1", "1,1")]
    return tables(
        caller_responses=[
            *[make_call("a", id=1, **ivr_response)] * 2,
            make_call("b", **ivr_response),
            make_call("c", **{**ivr_response, "ivr": "transit_drop_customer"}),
        ],
        abandoned_calls=[
            make_call(s, call_id=call_id, dtmf_inputs=dtmf) for s, call_id, dtmf in legs
        ],
        delivery_orders=[{"geo_region_id": 5}],
    )


def test_menu_calls_are_ranked_lexicographically_with_ties_and_nulls_last(
    spark, menu_calls
):
    assert collect_sorted_rows(
        menus.ivr_transit_paths(spark, menu_calls).drop("ivr", "call_list_id")
    ) == [
        *[(1, 1, 3, "10", "1", "1", "", "1", 1, 5, None)] * 2,
        (1, 3, 3, "9", "2,9", "2", "9", "9", 2, 5, None),
        (1, 4, 3, None, None, None, None, None, None, 5, None),
    ]


def test_drop_menu_outcomes_are_derived_from_dtmf_inputs(spark, menu_calls):
    actual_df = menus.ivr_drop_outcomes(spark, menu_calls)
    assert collect_sorted_rows(
        actual_df, "dtmf_inputs", "complete_string", "auto_resolved"
    ) == [
        *[("1", 0, 1)] * 2,
        ("2,9", 1, 1),
        (None, 0, 0),
    ]


def test_containment_counts_follow_ups_within_inclusive_24_hour_window(spark, tables):
    delays = [
        -ONE_MICROSECOND,
        timedelta(0),
        timedelta(days=1),
        timedelta(days=1) + ONE_MICROSECOND,
    ]
    order_ids = range(1, 5)
    source = tables(
        delivery_orders=[{"order_id": f"N{n}", "geo_region_id": 1} for n in order_ids],
        caller_responses=[
            make_call(f"{menu}{n}", caller_type=1, order_id=n, ivr=menu)
            for n in order_ids
            for menu in ("drop", "drop", "none")
        ],
        abandoned_calls=[
            *(
                make_call(f"drop{n}", dialed_time=NOON, dtmf_inputs=f"1,{2 * n}")
                for n in order_ids
            ),
            make_call("drop1", dialed_time=NOON),
            make_call("drop1", dtmf_inputs="untimed"),
        ],
        disposed_calls=[
            make_call(
                f"none{n}", system_disposition="CONNECTED", dialed_time=NOON + delay
            )
            for n, delay in zip(order_ids, delays)
        ],
        sf_cases=[
            {"crn": "N1", "raised_by": "Customer", "created_at": NOON},
            {"crn": "N4", "raised_by": "Partner", "created_at": NOON + delays[2]},
        ],
    )
    assert collect_sorted_rows(menus.ivr_containment(spark, source)) == [
        ("1", "2", 1, 1, 0, 0, 1, 1.0),
        ("1", "4", 1, 1, 1, 0, 0, 0.0),
        ("1", "6", 0, 1, 1, 0, 0, 0.0),
        ("1", "8", 0, 1, 0, 1, 0, 0.0),
        (None, None, 0, 1, 0, 0, 1, 1.0),
    ]


def test_key_transitions_skip_empty_dtmf_keys(spark, tables):
    source = tables(
        caller_responses=[
            make_call("a", ivr=menu) for menu in ("m", "m", "none", None)
        ],
        abandoned_calls=[
            make_call("a", dtmf_inputs=dtmf) for dtmf in ("1,,1,1,", "", None)
        ],
    )
    assert_rows(
        menus.ivr_key_transitions(spark, source),
        [
            ("m", "START", "1", 1, 0.5),
            ("m", "START", "END", 1, 0.5),
            ("m", "1", "1", 2, 2 / 3),
            ("m", "1", "END", 1, 1 / 3),
        ],
    )


@pytest.fixture
def trial_accounts(tables):
    response_with_stage = {
        "driver_id": 1,
        "order_id": 1,
        "caller_info": '{"order_call_stage": "Drop"}',
    }
    queue_ivr_pairs = [
        ("Default_Unknown", None),
        (None, None),
        ("IN-TRANSIT", "none"),
        ("north", None),
    ]
    return tables(
        drivers=[
            {"is_test": True, "geo_region_id": 5, "vehicle_id": 97},
            {"on_test_list": True},
            {"is_test": True, "on_test_list": True},
            {"is_test": False},
        ],
        delivery_orders=[{"vehicle_id": 3, "driver_id": 1}],
        caller_responses=[
            *[{**response_with_stage, "id": 1, "response_ts": NOON}] * 2,
            *(
                {"driver_id": 1, "order_id": 9, "queue_name": q, "ivr": ivr}
                for q, ivr in queue_ivr_pairs
            ),
            {"driver_id": 4},
        ],
    )


def test_cohort_call_uses_order_region_and_vehicle_even_if_null(spark, trial_accounts):
    known_stage_rows = [
        (5, 97, "nor", 1),
        (5, 97, "start_end_transit", 1),
        (None, 3, "Drop", 1),
    ]
    unknown_stage_rows = [(5, 97, "unknown", 1), (5, 97, "unknown_vicinity", 1)]
    assert_rows(
        cohort.cohort_calls_by_stage(spark, trial_accounts),
        [*known_stage_rows, *unknown_stage_rows],
    )
    merged_df = cohort.cohort_calls_by_stage_merged(spark, trial_accounts)
    assert_rows(merged_df, [*known_stage_rows, (5, 97, "unknown", 2)])


def test_cohort_activity_includes_inactive_test_accounts(spark, trial_accounts):
    assert collect_sorted_rows(cohort.cohort_activity(spark, trial_accounts)) == [
        (1, "flag", 97, 5, 1, 5, NOON),
        (2, "list", None, None, 0, 0, None),
        (3, "both", None, None, 0, 0, None),
    ]


def test_top_calling_drivers_breaks_ties_by_lowest_id(spark, tables):
    driver_sessions = [
        *((n, "s") for n in range(1, 14)),
        (13, "t"),
        (12, "s"),
        (12, None),
    ]
    source = tables(
        drivers=[{"on_test_list": True}, *[{}] * 12],
        caller_responses=[
            make_call(s, driver_id=n, caller_type=1, response_ts=NOON)
            for n, s in driver_sessions
        ],
    )
    actual = collect_sorted_rows(
        callers.top_calling_drivers(spark, source), "place", "driver_id", "sessions"
    )
    assert actual == [(1, 13, 2), *((n, n, 1) for n in range(2, 11))]
