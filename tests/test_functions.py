import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, lit, struct

from dialtide.functions import clock, numbers, rules, text
from dialtide.functions.clock import timestamp_literal
from dialtide.functions.periods import (
    Period,
    epoch_midnight,
    trailing_days,
    trailing_weeks,
)
from tests.support import local_to_utc


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column function on each input and collects the results."""

    def to_literal(value):
        return timestamp_literal(value) if isinstance(value, datetime) else lit(value)

    def run(function, *inputs):
        arg_tuples = (args if isinstance(args, tuple) else (args,) for args in inputs)
        return list(
            spark.range(1)
            .select(*(function(*map(to_literal, a)) for a in arg_tuples))
            .first()
        )

    return run


def test_local_day_starts_at_1830_utc(evaluate):
    before = datetime(2023, 1, 1, 18, 29, 59, 999_999)
    boundary = datetime(2023, 1, 1, 18, 30)
    assert evaluate(clock.local_day, before, boundary) == [
        date(2023, 1, 1),
        date(2023, 1, 2),
    ]
    assert evaluate(clock.local_week, before, boundary) == [
        date(2022, 12, 26),
        date(2023, 1, 2),
    ]
    assert evaluate(clock.local_hour, before) == [datetime(2023, 1, 1, 23)]
    assert evaluate(clock.local_month, datetime(2023, 1, 31, 18, 30)) == [
        date(2023, 2, 1)
    ]


def test_epoch_conversion_ignores_session_timezone_dst_gap(evaluate):
    dst_gap_time = datetime(2023, 3, 12, 2, 30)
    assert evaluate(clock.to_epoch, dst_gap_time) == [1_678_588_200]
    assert evaluate(clock.from_epoch, 1_678_588_200) == [dst_gap_time]


def test_to_epoch_rounds_half_up_before_and_after_1970(evaluate):
    post_epoch = [
        datetime(1970, 1, 1, 0, 0, 0, 499_999),
        datetime(1970, 1, 1, 0, 0, 0, 500_000),
    ]
    pre_epoch = [
        datetime(1969, 12, 31, 23, 59, 58, 499_999),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    assert evaluate(clock.to_epoch, *post_epoch, *pre_epoch) == [0, 1, -2, -1]


def test_elapsed_seconds_rounds_timestamps_before_subtracting(evaluate):
    start = datetime(2023, 1, 1, 0, 0, 0, 600_000)
    end = datetime(2023, 1, 1, 0, 0, 10, 400_000)
    assert evaluate(clock.elapsed_seconds, (start, end)) == [9]


def test_period_includes_end_boundary_only_when_closed(evaluate):
    boundaries = [
        local_to_utc("2023-04-02 23:59:59.999999"),
        local_to_utc("2023-04-03"),
        local_to_utc("2023-04-05"),
    ]
    as_of = date(2023, 4, 5)
    assert evaluate(trailing_days(as_of, 2).contains, *boundaries) == [
        False,
        True,
        False,
    ]
    assert evaluate(trailing_days(as_of, 2, closed=True).contains, *boundaries) == [
        False,
        True,
        True,
    ]
    end_epoch = epoch_midnight(as_of)
    assert evaluate(
        trailing_days(as_of, 2).contains_epoch, end_epoch - 1, end_epoch
    ) == [True, False]


@pytest.mark.parametrize("day", [3, 5, 9])
def test_trailing_weeks_end_on_monday_of_current_week(day):
    assert trailing_weeks(date(2023, 4, day), 2) == Period(
        date(2023, 3, 20), date(2023, 4, 3)
    )


def test_ratios(evaluate):
    pairs = [
        (1005, 1000),
        (-1005, 1000),
        (1004, 1000),
        (1, 0),
        (None, 3),
        (2**62, 2**60),
    ]
    assert evaluate(numbers.rounded_ratio, *pairs) == [
        1.01,
        -1.01,
        1.0,
        None,
        None,
        4.0,
    ]
    assert evaluate(numbers.safe_ratio, (1, 4), (1, 0)) == [0.25, None]


def test_floor_division_is_exact_for_large_and_negative_numbers(evaluate):
    values = [-11, -10, 9, 2**62 + 9]
    assert evaluate(lambda v: numbers.floor_div(v, 10), *values) == [
        v // 10 for v in values
    ]


def test_contains_keyword_treats_only_underscore_as_wildcard(evaluate):
    actual = evaluate(
        lambda name: text.contains_keyword(name, "a_b.c"),
        "xA\nB.Cx",
        "a🚚b.c",
        "a_bxc",
        None,
    )
    assert actual == [True, True, False, None]


def test_phone_suffix_and_validation(evaluate):
    # Synthetic phone numbers.
    phones = ["+000123456789", "0123456789 ", "123", "anonymous", "٠١٢٣٤٥٦٧٨٩", None]
    assert evaluate(text.phone_suffix, *phones[:3]) == [
        "0123456789",
        "123456789 ",
        "123",
    ]
    assert evaluate(text.valid_phone, *phones) == ["0123456789", *[None] * 5]


def test_split_delimited_keeps_blanks_and_returns_null_for_empty_input(evaluate):
    actual = evaluate(
        lambda issues: text.split_delimited(issues, ";"), "a;; b;", "", None
    )
    assert actual == [["a", "", " b", ""], None, None]


def test_truncated_json_parses_to_null(evaluate):
    # Synthetic, deliberately malformed payloads.
    malformed = ['{"city": "A", "x": "cut', '{"city": "A"', "", "[]", None]
    payloads = ['{"city": "Z\\u00e9 "}', '{"city": null}', "{}", *malformed]
    assert evaluate(lambda payload: text.json_text(payload, "city"), *payloads) == [
        "Zé ",
        *[None] * 7,
    ]
    assert evaluate(text.json_entries, *payloads[:-1])[2:] == [{}, *[None] * 4]


def test_json_parsing_is_strict_and_handles_large_objects(evaluate):
    # Synthetic, deliberately malformed payloads.
    malformed = [
        '{"a": "x"} y',
        '{"a": "x"}{}',
        "{'a': 'x'}",
        '{"a": "x",}',
        '{"a": "x\ny"}',
    ]
    assert (
        evaluate(lambda payload: text.json_text(payload, "a"), *malformed) == [None] * 5
    )
    assert evaluate(text.json_entries, *malformed) == [None] * 5
    large_json = json.dumps(
        {**{f"key {n}": None for n in range(5000)}, "a": 'é"\\\n' * 20_000}
    )
    assert evaluate(lambda payload: text.json_text(payload, "a"), large_json) == [
        json.loads(large_json)["a"]
    ]


def test_period_with_utc_offset_matches_overlapping_home_market_days(evaluate):
    days = [date(2023, 3, day) for day in range(1, 5)]
    expected = {-3: [False, True, True, False], 5.5: [False, True, False, False]}
    for offset_hours, overlaps in {**expected, 9: [True, True, False, False]}.items():
        period = Period(days[1], days[2], offset=timedelta(hours=offset_hours))
        assert evaluate(period.touches_day, *days) == overlaps


def test_dtmf_steps_are_parsed_by_position(evaluate):
    def parse_steps(keys):
        return struct(*text.dtmf_steps(keys).values())

    actual = [tuple(row) for row in evaluate(parse_steps, "", "1", "11,2,", "1,5,9")]
    assert actual == [
        ("", "", "", 1),
        ("1", "", "1", 1),
        ("1", ",", ",", 3),
        ("1", "5", "9", 3),
    ]


def test_single_keypress_resolves_call_without_completing_ivr_path(evaluate):
    def get_outcome_flags(keys):
        return array(*rules.ivr_outcome_flags(text.dtmf_steps(keys)).values())

    actual = evaluate(get_outcome_flags, "", "1", "1,5", "2,9", "2,4", None)
    assert actual == [[0, 0], [0, 1], [1, 0], [1, 1], [0, 0], [0, 0]]


def test_request_and_queue_stages_use_different_keyword_precedence(evaluate):
    names = ["start_end_transit", "Payment_PENDING", "north", "Default-Unknown", None]
    request_stages = ["transit", "end", "nor", "unable_to_fetch_location", "other"]
    queue_stages = [
        "start_vicinity",
        "end_vicinity",
        "nor_vicinity",
        "default_unknown",
        "other_vicinity",
    ]
    assert evaluate(rules.request_stage, *names) == request_stages
    assert evaluate(rules.queue_stage_coarse, *names) == queue_stages


def test_queue_stage_fine_distinguishes_transit_stages_by_ivr(evaluate):
    cases = {
        ("In_Transit", "none"): "start_end_transit",
        ("transit", "accept-vicinity-no-waypoint"): "accept_start_transit",
        ("transit", None): "transit_vicinity",
        ("end.trip.vicinity", "none"): "end_trip_vicinity",
        ("Start_Trip_North", None): "nor",
        ("Default_Unknown", None): "?",
        ("endtrip", None): "unknown",
    }
    actual = evaluate(
        lambda queue, ivr: rules.queue_stage_fine(queue, ivr, "?"), *cases
    )
    assert actual == list(cases.values())


def test_null_codes_count_as_attributed_cancellations_and_unique_requests(evaluate):
    outcomes = evaluate(rules.cancel_attribution, (5, None), (5, 68), (5, 61), (4, 61))
    attributed = "cancelled with attribution"
    assert outcomes == [
        attributed,
        attributed,
        "cancelled without attribution",
        "completed",
    ]
    assert evaluate(rules.is_unique_request, None, 1, 2, 5) == [
        True,
        True,
        False,
        False,
    ]


def test_is_escalated_ignores_case_but_not_whitespace(evaluate):
    actions = ["called;ESCALATE to city", "Escalate  To", "Escalated", None]
    assert evaluate(rules.is_escalated, *actions) == [True, False, False, False]


def test_resolution_flags_are_cumulative(evaluate):
    actual = evaluate(
        lambda s: array(*rules.resolution_flags(s).values()), 10, 11, 86_401, None
    )
    assert actual == [[1, 1, 1, 1], [1, 1, 1, 0], [0, 0, 1, 0], [0, 0, 0, 0]]
