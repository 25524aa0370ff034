"""Test the data quality reports on small datasets with hand-computed expected results."""

from datetime import date, timedelta

from dialtide.plans.quality import links, profiles
from tests.support import local_to_utc, collect_sorted_rows


def test_link_audit_distinguishes_null_and_orphaned_foreign_keys(spark, tables):
    source = tables(
        sf_cases=[{"crn": crn} for crn in ("A", "a", "a", "", None)],
        delivery_orders=[{"order_id": "A"}] * 2,
        outbound_call_dispositions=[
            {"outbound_request_log_id": 1, "disposition_id": n} for n in (1, 2)
        ],
        abandoned_calls=[{}],
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(links.link_integrity_audit(spark, source))
    }
    assert len(actual) == 11
    assert actual["sf_cases", "crn"] == (5, 1, 3, 2)
    assert actual["delivery_orders", "driver_id"] == (2, 2, 0, 0)
    assert actual["outbound_call_dispositions", "disposition_id"] == (2, 0, 1, 1)
    assert actual["outbound_call_dispositions", "outbound_request_log_id"] == (
        2,
        0,
        2,
        1,
    )
    assert actual["caller_responses", "order_id"] == (0, 0, 0, 0)


def test_sessions_without_legs_excludes_sessions_with_a_leg_on_any_date(spark, tables):
    window_end = local_to_utc("2023-04-01")
    unmatched = {"id": 1, "customer_crt_id": "a", "created_at": window_end}
    before_window = {**unmatched, "id": 9, "created_at": local_to_utc("2023-02-28")}
    source = tables(
        caller_responses=[
            unmatched,
            unmatched,
            before_window,
            {"customer_crt_id": "b"},
            {},
        ],
        abandoned_calls=[
            {"customer_crt_id": "b", "created_at": local_to_utc("2022-01-01")},
            {},
        ],
    )
    assert collect_sorted_rows(links.sessions_without_legs(spark, source)) == [
        ("a", 1, window_end)
    ]


def test_link_is_ambiguous_when_id_exists_in_both_leg_tables(spark, tables):
    busy_leg = {"campaign_id": "38", "system_disposition": "BUSY"}
    source = tables(
        outbound_call_dispositions=[
            {"outbound_request_log_id": 7, "disposition_id": n}
            for n in (1, 1, 2, 3, None)
        ],
        disposed_calls=[busy_leg] * 3,
        abandoned_calls=[busy_leg, {}],
    )
    assert collect_sorted_rows(links.ambiguous_dial_links(spark, source)) == [
        (7, 1, 2, "BUSY", "BUSY", True),
        (7, 2, 1, "BUSY", None, False),
    ]


def test_key_profile_ignores_malformed_json(spark, tables):
    valid_json = ['{"a": "y", "b": null}', ' {"\\u0061": "x"} ', '{"a": null}']
    # Synthetic, intentionally malformed JSON.
    malformed_json = ['{"a": "z"} junk', '{"a": "z"}{"a', "{'a': 'z'}"]
    responses = [{"caller_info": payload} for payload in [*valid_json, *malformed_json]]
    source = tables(caller_responses=[*responses, {**responses[0], "id": 1}])
    assert collect_sorted_rows(profiles.caller_info_key_profile(spark, source)) == [
        ("a", 3, 1, 2, "x"),
        ("b", 1, 1, 0, None),
    ]


def test_agreement_rate_only_counts_responses_with_a_recorded_stage(spark, tables):
    stage_payloads = [
        '{"order_call_stage": " NOR"}',
        '{"order_call_stage": "end_job"}',
        None,
    ]
    responses = [
        *(
            {"queue_name": "north", "caller_info": payload}
            for payload in stage_payloads
        ),
        {},
    ]
    assert collect_sorted_rows(
        profiles.queue_stage_agreement(spark, tables(caller_responses=responses))
    ) == [
        ("north", "nor", 3, 2, 1, 0.5),
        (None, "unknown", 1, 0, 0, None),
    ]


def test_one_hour_delay_is_not_late_but_can_cross_midnight(spark, tables):
    event_time = local_to_utc("2023-03-15 23:00")
    arrival_times = [
        event_time + timedelta(seconds=delay) for delay in (3600.4, 3600.5, -3)
    ]
    source = tables(
        disposed_calls=[
            *({"dialed_time": event_time, "created_at": ts} for ts in arrival_times),
            {},
        ],
        caller_responses=[
            {"id": 1, "response_ts": event_time, "created_at": arrival_times[2]}
        ]
        * 2,
    )
    assert collect_sorted_rows(profiles.late_arrival_profile(spark, source)) == [
        ("caller_responses", date(2023, 3, 15), 1, 0, 0, -3),
        ("disposed_calls", date(2023, 3, 15), 3, 1, 2, 3601),
    ]
