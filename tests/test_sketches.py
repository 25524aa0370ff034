"""Validate the approximate reports against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from dialtide.plain_sql import render_sql
from dialtide.plans.calls.handle_time import approx_handle_time_quantiles
from dialtide.plans.calls.phones import approx_frequent_phones, approx_rolling_callers
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["large", "messy", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def phones_by_day(source) -> dict:
    sql = f"""
        SELECT (created_at + INTERVAL 330 MINUTE)::DATE, list(right(phone, 10))
        FROM ({render_sql("all_legs")})
        WHERE regexp_full_match(right(phone, 10), '[0-9]{{10}}')
        GROUP BY ALL
    """
    return dict(run_sql(source, sql).fetchall())


def test_rolling_caller_estimates_are_within_five_percent(spark, source):
    daily_phones = phones_by_day(source)
    actual = collect_sorted_rows(approx_rolling_callers(spark, source))
    assert [row[:2] for row in actual] == sorted(
        (day, len(phones)) for day, phones in daily_phones.items()
    )
    for day, _, *estimates in actual:
        for window_days, estimate in zip((1, 7, 28), estimates):
            window_phones = [
                phones
                for call_day, phones in daily_phones.items()
                if 0 <= (day - call_day).days < window_days
            ]
            assert estimate == pytest.approx(
                len(set().union(*window_phones)), rel=0.05, abs=2
            )


def test_all_frequent_phones_are_returned_with_exact_counts(spark, source):
    counts = Counter(
        phone for phones in phones_by_day(source).values() for phone in phones
    )
    total = counts.total()
    expected = [
        (phone, count, total)
        for phone, count in counts.items()
        if count > 0.002 * total
    ]
    assert collect_sorted_rows(approx_frequent_phones(spark, source)) == sorted(
        expected
    )


def test_handle_time_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    sql = """
        SELECT (date_trunc('week', created_at + INTERVAL 330 MINUTE)::DATE, campaign_id),
               list_sort(list(talk_time + hold_time))
        FROM disposed_calls
        WHERE system_disposition = 'CONNECTED' AND talk_time + hold_time IS NOT NULL
        GROUP BY ALL
    """
    times_by_group = dict(run_sql(source, sql).fetchall())
    actual = collect_sorted_rows(approx_handle_time_quantiles(spark, source))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(times) for key, times in times_by_group.items()
    }
    for week, campaign, leg_count, *quantiles in actual:
        times, tolerance = times_by_group[week, campaign], 0.01 * leg_count + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(times, value) + 1
            max_rank = bisect_right(times, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * leg_count
                <= max_rank + tolerance
            )
