"""Test the reports on small datasets with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from dialtide.functions.periods import epoch_midnight
from dialtide.plain_sql import render_sql
from dialtide.plans.callbacks.coverage import callback_funnel_reconciliation
from dialtide.plans.callbacks.facts import callback_facts
from dialtide.plans.calls.callers import caller_identity_clusters, repeat_contact_rate
from dialtide.plans.calls.cohort import (
    cohort_calls_ivr_split,
    cohort_calls_stage_filtered,
    cohort_stage_totals,
)
from dialtide.plans.calls.handle_time import handle_time_by_segment
from dialtide.plans.calls.menus import ivr_drop_summary
from dialtide.plans.calls.volumes import call_volume_spikes, daily_call_volume
from dialtide.plans.orders.cancellations import calls_per_cancelled_order
from dialtide.plans.orders.contact_rates import (
    weekly_contact_rate,
    weekly_contact_rate_excl_test,
)
from dialtide.plans.orders.volumes import orders_by_day
from dialtide.plans.tickets.escalations import (
    escalated_case_comments,
    escalation_comments,
    escalation_rate,
    escalation_share,
)
from dialtide.plans.tickets.resolution import ticket_preceding_call, ticket_resolution
from tests.support import assert_matches_sql, local_to_utc, collect_sorted_rows

REQUESTED_AT = local_to_utc("2023-03-15 12:00")
LAST_WEEK = epoch_midnight(date(2023, 3, 31))


def order(**overrides):
    return {"status": 4, "order_type": 0, "pickup_time": LAST_WEEK, **overrides}


@pytest.fixture
def one_callback(tables):
    """Return a table factory for one callback request made during a call about an order.

    Each dial attempt is a (seconds after the request, disposition) tuple.
    """

    def build_source(*dial_attempts, order_id=1, mobile="0000000001"):
        legs = [
            {
                "campaign_id": "38",
                "system_disposition": disposition,
                "dialed_time": REQUESTED_AT + timedelta(seconds=delay),
            }
            for delay, disposition in dial_attempts
        ]
        response = {
            "customer_crt_id": "s",
            "caller_type": 2,
            "caller_info": '{"user_city": "A"}',
        }
        return tables(
            outbound_request_logs=[
                {"source_id": "s", "mobile": mobile, "created_at": REQUESTED_AT}
            ],
            outbound_call_dispositions=[
                {"outbound_request_log_id": 1, "disposition_id": n + 1}
                for n in range(len(dial_attempts))
            ],
            disposed_calls=legs,
            caller_responses=[{**response, "order_id": order_id}],
            delivery_orders=[order(vehicle_id=97)],
        )

    return build_source


def test_orders_by_day_counts_both_rebooking_outcomes_and_respects_as_of(spark, tables):
    source = tables(
        delivery_orders=[order(order_id="CRN1"), order(order_id="CRN1", status=5)]
    )
    assert collect_sorted_rows(orders_by_day(spark, source)) == [
        (date(2023, 3, 31), 1, 1, 1)
    ]
    assert orders_by_day(spark, source, as_of=date(2023, 3, 31)).isEmpty()
    assert orders_by_day(spark, source, days=4).isEmpty()


def test_call_class_averages_include_all_sessions_for_the_order(spark, tables):
    responses = [
        {
            "order_id": 1,
            "customer_crt_id": session_id,
            "caller_info": f'{{"channel": "{channel}"}}',
        }
        for session_id, channel in {
            "a": "inbound",
            "b": "outbound",
            "c": "outbound",
        }.items()
    ]
    source = tables(delivery_orders=[order()] * 2, caller_responses=responses)
    report_df = weekly_contact_rate(spark, source)
    metric_cols = [
        "avg_inbound_enquires",
        "avg_non_ivr_enquires",
        "perc_orders_with_inbound_calls",
    ]
    assert collect_sorted_rows(report_df, *metric_cols) == [(3.0, None, 0.5)]


def test_contact_rate_excludes_only_drivers_on_test_list(spark, tables):
    source = tables(
        drivers=[{"on_test_list": True}, {"is_test": True}],
        delivery_orders=[order(driver_id=driver_id) for driver_id in (1, 2, 99, None)],
    )
    assert collect_sorted_rows(
        weekly_contact_rate_excl_test(spark, source), "total_orders"
    ) == [(3,)]


def test_calls_per_cancelled_order_counts_only_orders_with_a_call(spark, tables):
    source = tables(
        delivery_orders=[order(status=5)] * 2,
        caller_responses=[{"order_id": 1, "customer_crt_id": "s"}],
        disposed_calls=[{"id": 1, "customer_crt_id": "s"}],
        abandoned_calls=[
            {"id": 1, "customer_crt_id": "s"},
            {"id": 2, "customer_crt_id": "s"},
        ],
    )
    report_df = calls_per_cancelled_order(spark, source)
    assert collect_sorted_rows(report_df) == [(None, date(2023, 3, 27), 1, 2, 2.0)]


def test_abandoned_session_lowers_average_handle_time(spark, tables):
    source = tables(
        caller_responses=[{"customer_crt_id": "a"}, {"customer_crt_id": "b"}],
        disposed_calls=[{"customer_crt_id": "a", "talk_time": 2000, "hold_time": 10}],
        abandoned_calls=[{"customer_crt_id": "b"}],
    )
    metric_cols = [
        "total_inbound_calls",
        "total_inbound_calls_aht",
        "or_calls",
        "or_calls_aht",
    ]
    assert collect_sorted_rows(handle_time_by_segment(spark, source), *metric_cols) == [
        (2, 1.01, 0, None)
    ]


def test_window_end_is_inclusive_for_tickets_and_exclusive_for_calls(spark, tables):
    window_end = local_to_utc("2023-04-05")
    source = tables(
        caller_responses=[{"response_ts": window_end}],
        sf_case_cc_details=[{"created_at": window_end}],
    )
    assert daily_call_volume(spark, source).isEmpty()
    assert collect_sorted_rows(escalation_rate(spark, source)) == [(0.0,)]
    assert collect_sorted_rows(escalation_share(spark, source)) == [(None, 0, None)]


def test_cohort_call_is_counted_in_every_region_the_driver_served(spark, tables):
    source = tables(
        drivers=[{"is_test": True}, {"on_test_list": True}],
        delivery_orders=[
            order(driver_id=1, geo_region_id=region_id) for region_id in (1, 1, 2)
        ],
        caller_responses=[{"driver_id": 1, "queue_name": "drop", "ivr": "none"}],
    )
    assert collect_sorted_rows(cohort_calls_ivr_split(spark, source)) == [
        (1, None, "drop_vicinity", 1, 0, 1),
        (2, None, "drop_vicinity", 1, 0, 1),
        (None, None, "other_vicinity", 0, 0, 0),
    ]


def test_each_filter_combination_matches_standalone_run(spark, messy):
    combined_df = cohort_calls_stage_filtered(spark, messy, region=2, vehicle=95)
    filter_sets = {"region": {"region": 2}, "both": {"region": 2, "vehicle": 95}}
    for name, filters in filter_sets.items():
        expected = collect_sorted_rows(cohort_stage_totals(spark, messy, **filters))
        assert expected and expected == collect_sorted_rows(
            combined_df.filter(combined_df.filters == name).drop("filters")
        )


def test_ivr_drop_percentages_are_null_for_legs_without_call_ids(spark, tables):
    source = tables(
        delivery_orders=[order(geo_region_id=1)],
        caller_responses=[
            {"customer_crt_id": "s", "order_id": 1, "caller_type": 1, "ivr": "drop"}
        ],
        abandoned_calls=[{"customer_crt_id": "s", "call_list_id": 4}],
    )
    assert collect_sorted_rows(ivr_drop_summary(spark, source)) == [
        ("IVR Drop", 0, *[None] * 8, 0)
    ]


def test_repeat_contact_must_be_strictly_later_and_within_24_hours(spark, tables):
    inbound = {
        "caller_type": 1,
        "driver_id": 1,
        "caller_info": '{"channel": "inbound"}',
    }
    times = ["01 12:00", "01 12:00", "02 12:00", "02 12:00", "03 12:00:00.000001"]
    responses = [
        {
            **inbound,
            "customer_crt_id": f"s{n}",
            "response_ts": local_to_utc(f"2023-03-{time}"),
        }
        for n, time in enumerate(times)
    ]
    report_df = repeat_contact_rate(spark, tables(caller_responses=responses))
    assert [row[2:] for row in collect_sorted_rows(report_df)] == [
        (2, 2, 1.0),
        (2, 0, 0.0),
        (1, 0, 0.0),
    ]


def test_spike_baseline_includes_zero_volume_hours(spark, tables):
    sessions_by_day = {1: 3, 2: 4, 3: 10, 5: 6, 8: 10, 9: 12}
    responses = [
        {
            "customer_crt_id": f"s{n}",
            "response_ts": local_to_utc(f"2023-03-0{day} 09:30"),
        }
        for day, session_count in sessions_by_day.items()
        for n in range(session_count)
    ]
    actual = collect_sorted_rows(
        call_volume_spikes(spark, tables(caller_responses=responses))
    )
    assert [row[3] for row in actual] == [0, 0, 0, 0, 3, 4]
    assert [row[1].day for row in actual if row[4]] == [3, 8]


def test_identity_clusters_ignore_phone_links_from_anonymous_sessions(spark, tables):
    phones_by_session = {
        "a": [1, 2],
        "b": [2],
        "c": [3],
        "d": [3],
        "nobody": [3, 4],
        "e": [4],
        "silent": [],
    }
    callers = [
        ("a", 9),
        ("b", 10),
        ("c", 10),
        ("d", 11),
        ("e", 12),
        ("silent", 13),
        ("silent", 14),
    ]
    source = tables(
        caller_responses=[
            {"customer_crt_id": s, "caller_type": 1, "driver_id": driver_id}
            for s, driver_id in callers
        ],
        disposed_calls=[
            {"customer_crt_id": s, "phone": f"{n:010d}"}
            for s in phones_by_session
            for n in phones_by_session[s]
        ],
    )
    assert collect_sorted_rows(caller_identity_clusters(spark, source)) == [
        ("driver:10", "driver:10", 3),
        ("driver:11", "driver:10", 3),
        ("driver:12", "driver:12", 1),
        ("driver:13", "driver:13", 1),
        ("driver:14", "driver:14", 1),
        ("driver:9", "driver:10", 3),
    ]


def test_preceding_call_24_hour_lookback_is_inclusive(spark, tables):
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    creation_times = [
        REQUESTED_AT - microsecond,
        REQUESTED_AT,
        REQUESTED_AT + day,
        REQUESTED_AT + day + microsecond,
    ]
    source = tables(
        delivery_orders=[order(order_id="CRN1")] * 2,
        caller_responses=[{"order_id": n, "response_ts": REQUESTED_AT} for n in (1, 2)],
        sf_cases=[
            {"crn": "CRN1", "created_at": created_at} for created_at in creation_times
        ],
    )
    actual = collect_sorted_rows(
        ticket_preceding_call(spark, source), "case_id", "response_id", "gap_seconds"
    )
    assert actual == [(1, None, None), (2, 2, 0), (3, 2, 86_400), (4, None, None)]


def test_ticket_resolution_supports_separate_order_source(spark, tables):
    ticket_source = tables(sf_cases=[{"crn": "CRN1"}])
    order_source = tables(delivery_orders=[order(order_id="CRN1", vehicle_id=97)])
    assert ticket_resolution(spark, ticket_source).isEmpty()
    joined_df = ticket_resolution(spark, ticket_source, order_source=order_source)
    assert collect_sorted_rows(joined_df, "tickets", "fcr", "vehicle_id") == [
        (1, 0, 97)
    ]


@pytest.mark.parametrize(
    ("report", "default"), [(escalation_comments, 500), (escalated_case_comments, 1000)]
)
def test_comments_are_sorted_by_issue(spark, messy, report, default):
    comments_df = report(spark, messy, threshold=1)
    assert_matches_sql(
        comments_df, messy, render_sql(report.__name__).replace(f"> {default}", "> 1")
    )
    issues = [row.issue_v2 for row in comments_df.collect()]
    assert issues == sorted(issues) and len(set(issues)) > 1
