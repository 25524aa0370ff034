"""Test publishing jobs across reruns, interruptions, and source or configuration changes."""

from datetime import date, timedelta

import pytest

from dialtide.functions.periods import epoch_midnight
from dialtide.jobs import support_costs
from dialtide.jobs.callback_report import (
    TargetMismatchError,
    callback_report_job,
    load_new_funnel_days,
)
from dialtide.jobs.landing import ingest_ticket_dump
from dialtide.jobs.report_pack import publish_report_pack
from dialtide.jobs.stages import StageFailedError
from dialtide.settings import Market, ResolutionLimits
from dialtide.sources.schemas import SCHEMAS
from dialtide.sources.tables import read_table
from tests.support import assert_matches_statement, local_to_utc, collect_sorted_rows

WEST_MARKET = Market("west", timedelta(hours=-3), (60,), ResolutionLimits(fcr=60))


def test_campaign_mismatch_is_rejected_before_writing(spark, messy, tmp_path):
    callback_report_job(spark, messy, campaign="83", target=str(tmp_path))
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(TargetMismatchError, match="holds campaign '83'"):
        callback_report_job(spark, messy, target=str(tmp_path))
    assert set(tmp_path.rglob("*")) == files_before


def test_populated_target_without_completed_run_is_rejected(spark, messy, tmp_path):
    load_new_funnel_days(spark, messy, target=str(tmp_path))
    with pytest.raises(TargetMismatchError, match="no finished run"):
        callback_report_job(spark, messy, target=str(tmp_path))


def test_ticket_dump_files_are_ingested_exactly_once(spark, tmp_path, stop_at):
    dump_dir = tmp_path / "dump"
    target = str(tmp_path / "tables")
    dump_dir.mkdir()

    def write_csv(filename, *case_ids):
        # Synthetic records; "n/a" is a deliberately malformed case ID.
        records = [f"1,{case_id},,,,,2023-03-01 10:00:00" for case_id in case_ids]
        (dump_dir / filename).write_text(
            "\n".join([",".join(SCHEMAS["sf_case_cc_details"].names), *records])
        )

    def ingest():
        return collect_sorted_rows(
            ingest_ticket_dump(spark, str(dump_dir), target=target), "case_cc_id"
        )

    write_csv("a.csv", 7, 7, "n/a")
    with stop_at(1, after_commit=True):
        ingest()
    assert ingest() == ingest() == [(7,), (7,), (None,)]
    write_csv("b.csv", 8)
    assert ingest() == [(7,), (7,), (8,), (None,)]


def test_report_pack_matches_reference_sql(spark, any_source):
    totals_df = publish_report_pack(spark, any_source).drop("settings")
    assert_matches_statement(totals_df, any_source, "report_pack_totals")


def test_report_pack_isolates_settings_and_tables_per_market(
    spark, tables, tmp_path, stop_at
):
    monday = local_to_utc("2023-04-03 01:00")
    cancelled = {"order_id": "A", "order_type": 0, "status": 5, "cancel_reason_id": 60}
    opened_at = local_to_utc("2023-04-01 01:00")
    source = tables(
        caller_responses=[
            {"customer_crt_id": "s", "caller_type": 1, "response_ts": monday}
        ],
        outbound_request_logs=[{"created_at": monday}],
        delivery_orders=[
            {**cancelled, "pickup_time": epoch_midnight(date(2023, 4, 3))}
        ],
        cancel_reasons=[{"id": 60}],
        sf_cases=[
            {
                "crn": "A",
                "created_at": opened_at,
                "closed_at": opened_at + timedelta(minutes=1),
            }
        ],
    )
    totals_df = publish_report_pack(
        spark, source, market=WEST_MARKET, target=str(tmp_path)
    )
    with stop_at(3, StageFailedError) as exc_info:
        publish_report_pack(spark, source, target=str(tmp_path))
    assert exc_info.value.stage == "weekly_contact_rate"

    sunday = date(2023, 4, 2)
    week = date(2023, 3, 27)
    attributed = "cancelled with attribution"
    flags = sorted(ResolutionLimits._fields)
    assert collect_sorted_rows(totals_df) == [
        ("west", "callback_requests", sunday, "requests", 1),
        ("west", "daily_call_volume", sunday, "calls", 1),
        ("west", "driverless_orders", week, attributed, 0),
        *(("west", "ticket_resolution", date(2023, 3, 1), flag, 1) for flag in flags),
        ("west", "weekly_contact_rate", week, attributed, 1),
    ]


def test_market_from_json_parses_and_validates_config():
    market_json = '{"name": "west", "offset_minutes": -180, "cancel_reasons": [60], "limits": [60]}'
    assert Market.from_json(market_json) == WEST_MARKET
    for invalid_config in ('{"name": "../up"}', '{"name": "x", "offset": 1}'):
        with pytest.raises(ValueError):
            Market.from_json(invalid_config)


def test_cost_allocation_matches_reference_sql(spark, any_source):
    costs_df = support_costs.support_cost_allocation(spark, any_source)
    assert_matches_statement(costs_df, any_source, "support_cost_allocation")


def test_leg_cost_is_allocated_to_first_existing_order_with_driver_fallback(
    spark, tables
):
    responses = [
        ("a", 0, 1),
        ("a", 2, None),
        ("a", 1, None),
        ("b", 9, 1),
        ("c", None, 9),
    ]
    march = date(2023, 3, 1)
    completed = {"status": 4, "order_type": 0, "pickup_time": epoch_midnight(march)}
    talk_times = {"a": 1500, "b": 500, "c": 250, None: 250}
    source = tables(
        caller_responses=[
            {"customer_crt_id": s, "order_id": o, "driver_id": d}
            for s, o, d in responses
        ],
        disposed_calls=[
            {"customer_crt_id": s, "talk_time": ms} for s, ms in talk_times.items()
        ],
        delivery_orders=[
            {**completed, "geo_region_id": 5, "vehicle_id": 97},
            {**completed, "vehicle_id": 3},
        ],
        drivers=[{"geo_region_id": 5, "vehicle_id": 97}],
    )
    assert collect_sorted_rows(
        support_costs.support_cost_allocation(spark, source)
    ) == [
        (march, 5, "2w", 1.5, 0.5, 0.0, 1, 2.0),
        (march, None, "ND", 0.0, 0.0, 0.5, 0, None),
        (march, None, "Trucks", 0.0, 0.0, 0.0, 1, 0.0),
    ]


def test_costs_are_not_published_when_reconciliation_fails(
    spark, messy, tmp_path, monkeypatch
):
    payers_df = support_costs._payers(spark, messy)
    monkeypatch.setattr(support_costs, "_payers", lambda *_: payers_df.union(payers_df))
    with pytest.raises(support_costs.ReconciliationError):
        support_costs.support_cost_allocation(spark, messy, target=str(tmp_path))
    assert not list(tmp_path.iterdir())
