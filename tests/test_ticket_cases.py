"""Test the ticket reports on small datasets with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from dialtide.plans.tickets import duplicates, escalations, issues, resolution
from tests.support import assert_rows, local_to_utc, collect_sorted_rows

NOON = local_to_utc("2023-03-15 12:00")


def make_case_details(*case_issues):
    return [
        {"case_cc_id": case_id, "issue_v2": issue} for case_id, issue in case_issues
    ]


def seconds_after_noon(seconds):
    return None if seconds is None else NOON + timedelta(seconds=seconds)


@pytest.fixture
def five_tickets(tables):
    return tables(
        sf_cases=[
            {"status": "Open", "raised_by": "Customer", "geo_region_name": "North"},
            {"status": "Closed", "raised_by": "Partner", "geo_region_name": "North"},
            {"status": "open", "raised_by": "Partner"},
            {"status": "Open"},
            {"status": "Open", "raised_by": "Customer"},
        ],
        sf_case_cc_details=make_case_details(
            *enumerate(["Fare;Fare", "Fare; app", ";", "Toll", ""], 1),
            (1, "App"),
            (9, "A;B"),
        ),
    )


def test_issues_are_counted_once_per_case_without_normalization(spark, five_tickets):
    assert collect_sorted_rows(issues.tickets_by_issue(spark, five_tickets)) == [
        ("", 1, 0, 0, 1, 0),
        (" app", 1, 0, 1, 1, 0),
        ("App", 1, 1, 0, 0, 1),
        ("Fare", 2, 1, 1, 1, 1),
        ("Toll", 1, 1, 0, 0, 0),
    ]


def test_raiser_issue_counts_are_zero_for_unknown_status(spark, five_tickets):
    assert collect_sorted_rows(issues.tickets_by_raiser_issue(spark, five_tickets)) == [
        ("Customer", "App", 1, 1, 0),
        ("Customer", "Fare", 1, 1, 0),
        ("Partner", "", 0, 0, 0),
        ("Partner", " app", 1, 0, 1),
        ("Partner", "Fare", 1, 0, 1),
    ]


def test_region_counts_exclude_tickets_without_issues(spark, five_tickets):
    assert collect_sorted_rows(issues.tickets_by_region(spark, five_tickets)) == [
        ("North", 2, 1, 1, 2, 1, 1),
        (None, 0, 0, 0, 1, 0, 1),
    ]


def test_issue_pairs_use_normalized_issues_across_case_details(spark, five_tickets):
    assert collect_sorted_rows(issues.issue_pairs(spark, five_tickets)) == [
        ("app", "fare", 2, 2, 2, 1.5)
    ]


def test_case_with_many_issues_yields_each_pair_once(spark, tables):
    issue_names = [f"issue {n:03d}" for n in range(150)]
    source = tables(
        sf_cases=[{}], sf_case_cc_details=make_case_details((1, ";".join(issue_names)))
    )
    expected = [(a, b, 1, 1, 1, 1.0) for a in issue_names for b in issue_names if a < b]
    assert collect_sorted_rows(issues.issue_pairs(spark, source)) == expected


def test_escalation_percentages_use_total_across_issues_and_round_half_up(
    spark, tables
):
    escalated_detail = {"id": 99, "issue_v2": "", "actions_taken_v2": "ESCALATE TO X"}
    case_details = [
        *[
            {
                "created_at": local_to_utc("2023-03-29"),
                "actions_taken_v2": "Escalate  To",
            }
        ]
        * 31,
        *[{**escalated_detail, "created_at": local_to_utc("2023-04-05")}] * 2,
        {
            **escalated_detail,
            "id": 100,
            "created_at": local_to_utc("2023-04-05 00:00:00.000001"),
        },
    ]
    report_df = escalations.escalation_percentages(
        spark, tables(sf_case_cc_details=case_details)
    )
    assert collect_sorted_rows(report_df) == [
        ("", 1, 100.0, 1, 3.13),
        (None, 0, 0.0, 31, 0.0),
    ]


def test_open_ticket_lowers_sla_rates_without_affecting_median(spark, tables):
    source = tables(
        sf_cases=[
            {"closed_at": seconds_after_noon(seconds)}
            for seconds in (10.4, 10.5, None, None, -5)
        ],
        sf_case_cc_details=make_case_details((5, "earlier id"), (5, "later id")),
    )
    assert collect_sorted_rows(resolution.ticket_sla_summary(spark, source)) == [
        (date(2023, 3, 1), None, "later id", 1, 1.0, 1.0, 1.0, 1.0, -5.0),
        (date(2023, 3, 1), None, None, 4, 0.25, 0.5, 0.5, 0.5, 10.5),
    ]


def test_backlog_fills_date_gaps_and_is_never_negative(spark, tables):
    day_seconds = 86_400
    cases = [
        {"closed_at": seconds_after_noon(-day_seconds)},
        {"closed_at": seconds_after_noon(2 * day_seconds)},
        {"created_at": seconds_after_noon(2 * day_seconds)},
    ]
    assert collect_sorted_rows(
        resolution.ticket_backlog_daily(spark, tables(sf_cases=cases))
    ) == [
        (None, date(2023, 3, 15), 2, 1, 1),
        (None, date(2023, 3, 16), 0, 0, 1),
        (None, date(2023, 3, 17), 1, 1, 1),
    ]


def test_duplicate_references_earliest_ticket_still_open(spark, tables):
    open_intervals = [
        (0, 9000),
        (0, 20_000),
        (9000, None),
        (90_000.9, 1),
        (5, None),
        (6, None),
        (7, None),
    ]
    cases = [
        {
            "crn": "A",
            "created_at": seconds_after_noon(start),
            "closed_at": seconds_after_noon(end),
        }
        for start, end in open_intervals
    ]
    cases[5]["crn"] = cases[6]["crn"] = "unknown"
    source = tables(
        sf_cases=cases,
        sf_case_cc_details=make_case_details(
            *enumerate(["Fare", " fare", "App;FARE", "app", "Toll", "x", "x"], 1)
        ),
        delivery_orders=[{"order_id": "A"}] * 2,
    )
    expected = [(2, "A", 1, 0), (3, "A", 2, 9000), (4, "A", 3, 81_000)]
    assert_rows(duplicates.duplicate_tickets(spark, source), expected)
