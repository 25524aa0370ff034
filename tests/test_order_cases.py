"""Test the order reports on small datasets with hand-computed expected results."""

from datetime import date

import pytest

from dialtide.functions.periods import epoch_midnight
from dialtide.plans.orders import cancellations, contact_rates, customers, volumes
from tests.support import assert_rows, local_to_utc, collect_sorted_rows

DAY, WEEK = date(2023, 3, 31), date(2023, 3, 27)


def order(day=DAY, **overrides):
    return {
        "status": 4,
        "order_type": 0,
        "pickup_time": epoch_midnight(day),
        **overrides,
    }


@pytest.fixture
def recent_orders(tables):
    return tables(
        delivery_orders=[
            order(order_id="A", geo_region_id=1, vehicle_id=1),
            order(order_id="A", geo_region_id=1, vehicle_id=2, status=5),
            order(geo_region_id=2, vehicle_id=3),
            order(order_id="B", geo_region_id=9),
            order(date(2023, 4, 5), order_id="C", geo_region_id=1, vehicle_id=1),
            order(
                order_id="D",
                geo_region_id=1,
                vehicle_id=1,
                deleted_at=local_to_utc("2023-04-01"),
            ),
        ],
        geo_regions=[{"name": "North"}, {}],
        vehicles=[{"display_name": "Van"}, {"display_name": "Van"}, {}],
    )


def test_duplicate_order_id_counts_once_per_region_and_status(spark, recent_orders):
    assert collect_sorted_rows(volumes.orders_by_day_region(spark, recent_orders)) == [
        (DAY, 1, "North", 1, 1, 1),
        (DAY, 2, None, 0, 0, 0),
    ]


def test_orders_by_vehicle_groups_by_display_name(spark, recent_orders):
    result_df = volumes.orders_by_vehicle(spark, recent_orders)
    assert collect_sorted_rows(result_df) == [("Van", 1, 1, 1), (None, 0, 0, 0)]


def test_order_preview_returns_lowest_ids(spark, tables):
    source = tables(
        delivery_orders=[{"id": n, "vehicle_id": 7} for n in range(11, -2, -1)]
    )
    assert collect_sorted_rows(volumes.order_preview(spark, source)) == [
        (n, None, 7, None) for n in range(-1, 9)
    ]


def test_multi_region_session_counts_once_in_subtotal(spark, tables):
    calls = [(1, "s"), (2, "s"), (2, "t"), (3, None)]
    source = tables(
        delivery_orders=[order(geo_region_id=1), order(), order(), order()],
        caller_responses=[
            {"order_id": n, "customer_crt_id": session} for n, session in calls
        ],
    )
    by_region = [
        (0, 1, 1, 1, 1.0, 1),
        (0, None, 3, 1, 1 / 3, 2),
        (2, None, 4, 2, 0.5, 2),
    ]
    week_vehicle_groups = [
        (0, WEEK, "ND"),
        (1, WEEK, None),
        (4, None, "ND"),
        (5, None, None),
    ]
    assert_rows(
        contact_rates.contact_rate_subtotals(spark, source),
        [
            (region_bit + week_vehicle_bits, week, region, vehicle, *metrics)
            for region_bit, region, *metrics in by_region
            for week_vehicle_bits, week, vehicle in week_vehicle_groups
        ],
    )


def test_shared_sessions_and_tickets_are_fully_attributed_to_each_order(spark, tables):
    source = tables(
        delivery_orders=[{"order_id": "A"}, {"order_id": "A"}, {}],
        caller_responses=[{"order_id": n, "customer_crt_id": "s"} for n in (1, 1, 2)],
        disposed_calls=[
            {"customer_crt_id": "s", "talk_time": 5},
            {"customer_crt_id": "s", "hold_time": 2},
        ],
        outbound_request_logs=[{"source_id": "s"}, {}],
        sf_cases=[{"crn": "A"}, {"crn": "A"}, {"crn": "a"}, {}],
        sf_case_cc_details=[{"case_cc_id": 1, "actions_taken_v2": "escalate to X"}] * 2,
    )
    assert collect_sorted_rows(
        contact_rates.order_support_footprint(spark, source)
    ) == [
        (1, 1, 7, 1, 2, 1),
        (2, 1, 7, 1, 2, 1),
        (3, 0, 0, 0, 0, 0),
    ]


def test_driverless_orders_fan_out_per_response_and_omit_platform_reasons(
    spark, tables
):
    source = tables(
        delivery_orders=[
            order(WEEK, status=5, cancel_reason_id=1),
            order(status=5, cancel_reason_id=68),
            order(status=5),
            order(cancel_reason_id=1),
            order(driver_id=1),
            order(date(2023, 4, 3)),
        ],
        caller_responses=[{"id": 1, "order_id": 1}] * 2,
        cancel_reasons=[{"name": "Too slow"}, {"id": 68, "name": "No driver"}],
    )
    assert collect_sorted_rows(cancellations.driverless_orders(spark, source)) == [
        (WEEK, "cancelled with attribution", 2, None, None),
        (WEEK, "cancelled with attribution", 3, None, None),
        *[(WEEK, "cancelled without attribution", 1, "Too slow", 1)] * 2,
        (WEEK, "completed", 4, "Too slow", 1),
    ]


def test_non_two_wheeler_customers_excludes_ineligible_orders(spark, tables):
    truck_order = order(date(2023, 2, 28), order_id="A", vehicle_id=3)
    variants = [
        {},
        {"vehicle_id": 97},
        {"vehicle_id": None},
        {"order_id": None},
        order(date(2023, 3, 1)),
    ]
    orders = [
        truck_order,
        truck_order,
        *(
            {**truck_order, "customer_id": n, **overrides}
            for n, overrides in enumerate(variants)
        ),
    ]
    result_df = customers.non_two_wheeler_customers(
        spark, tables(delivery_orders=orders)
    )
    assert collect_sorted_rows(result_df) == [(0,), (None,)]


def test_cohort_contact_flag_considers_only_first_week_orders(spark, tables):
    later_day = date(2023, 4, 10)
    orders = [
        *(order(customer_id=n) for n in (1, 1, 2, 3, None)),
        order(later_day, customer_id=2),
    ]
    source = tables(
        delivery_orders=orders, caller_responses=[{"order_id": 2}, {"order_id": 6}]
    )
    assert collect_sorted_rows(customers.customer_retention_cohorts(spark, source)) == [
        (WEEK, False, 0, 2, 2, 1.0),
        (WEEK, False, 2, 1, 2, 0.5),
        (WEEK, True, 0, 1, 1, 1.0),
    ]
