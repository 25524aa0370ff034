"""Generate small source tables with many nulls, ties, duplicates, hot keys and boundary timestamps.

All values, including the phone numbers and malformed JSON, are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from dialtide.functions.clock import EPOCH, SECOND
from tests.support import local_to_utc

DAYS = [
    "2023-01-23",
    "2023-03-01",
    "2023-03-06",
    "2023-03-12",
    "2023-03-15",
    "2023-03-20",
    "2023-03-27",
    "2023-03-28",
    "2023-03-29",
    "2023-03-30",
    "2023-03-31",
    "2023-04-01",
    "2023-04-03",
    "2023-04-04",
    "2023-04-05",
]
OFFSETS = [
    -0.5,
    -0.000001,
    0,
    0,
    0.000001,
    0.499999,
    0.5,
    600,
    1800,
    3600,
    3600.000001,
    28_800,
]
QUEUES = [
    "NOR_General",
    "Start_Trip_North",
    "start-trip-vicinity",
    "END_TRIP_VICINITY",
    "start trip",
    "end_trip",
    "endtrip",
    "end_job",
    "accept_vicinity",
    "In_Transit",
    "transit",
    "drop",
    "Default.Unknown",
    "none",
    "pending",
    "",
]
MENUS = [
    "none",
    "none",
    "None",
    "Drop_partner",
    "drop",
    "drop",
    "drop_CUSTOMER",
    "transit-partner",
    "Transit",
    "accept_vicinity_no_waypoint",
    "ivr_null",
    "",
]
DISPOSITIONS = [
    "CONNECTED",
    "CONNECTED",
    "connected",
    "BUSY",
    "CALL_HANGUP",
    "CALL_DROP",
    "FAILED",
]
KEY_LISTS = [
    "",
    "1",
    "2",
    "1,4",
    "1,6",
    "1,3,7",
    "2,9",
    "2,",
    ",,",
    "11,*,#",
    " 1,1",
    "NoDTMFFound",
]
ISSUES = [
    "Fare",
    "Fare",
    "fare",
    "Delay",
    "Fare;Delay",
    "App; Fare",
    "App;;App",
    ";",
    "",
    "Zoë;App",
]
ORIGINS = ["disposed", "disposed", "abandoned", "abandoned", "other"]
ACTIONS = [
    "Escalate To Ops",
    "Called;ESCALATE TO city",
    "Escalate  To Ops",
    "Escalated",
    "",
]
COMMENTS = [
    'said "late", twice',
    "line one\nline two",
    "back\\slash",
    "  पैसे कट गए ",
    "",
    None,
]


class _RowFactory(random.Random):
    def maybe(self, *values):
        """Return a random element of ``values``, or None with 10% probability."""
        return None if self.random() < 0.1 else self.choice(values)

    def key(self, num_rows: int) -> int | None:
        """Return a foreign key into ``num_rows`` rows: skewed to 1, sometimes orphaned or null."""
        return (
            1
            if self.random() < 0.15
            else self.maybe(self.randint(1, num_rows + num_rows // 10 + 1))
        )

    def named(self, prefix: str, num_rows: int) -> str | None:
        foreign_key = self.key(num_rows)
        return None if foreign_key is None else f"{prefix}{foreign_key}"

    def moment(self) -> datetime:
        return local_to_utc(self.choice(DAYS)) + timedelta(seconds=self.choice(OFFSETS))

    def json(self, **fields) -> str | None:
        entries = [entry for entry in fields.items() if self.random() < 0.85]
        self.shuffle(entries)
        text = json.dumps(dict(entries), ensure_ascii=self.random() < 0.5)
        return self.maybe(*[text] * 12, text[:-1], text[: len(text) // 2], "", "[]")

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10)

    def leg(self, row_id: int) -> dict:
        phone = f"{self.randint(1, 400):010d}"
        return {
            "id": row_id,
            "customer_crt_id": self.named("s", 150),
            "campaign_id": self.maybe("38", "38", "38", "38 ", "12"),
            "call_type": self.maybe("inbound", "inbound", "Inbound", "auto"),
            "system_disposition": self.maybe(*DISPOSITIONS),
            "hangup_desc": self.maybe("HANGUP", ""),
            "phone": self.maybe(phone, f"+00{phone}", f"{phone} ", "anonymous", ""),
            "user_id": self.named("agent", 6),
            "dailer_id": self.maybe("a", "b"),
            "dialed_time": self.maybe(self.moment()),
            "created_at": self.moment(),
            "talk_time": self.maybe(
                0, 5, 1005, 600_000, 1_800_000, 3_600_000, 9_000_000
            ),
            "hold_time": self.maybe(0, 0, 500, -2000),
            "call_id": self.named("call-", 120),
            "call_list_id": self.key(30),
            "dtmf_inputs": self.maybe(*KEY_LISTS),
        }

    def order(self, row_id: int) -> dict:
        return {
            "id": row_id,
            "order_id": self.named("CRN", 150),
            "customer_id": self.key(25),
            "driver_id": self.maybe(self.key(20), self.key(20), None),
            "vehicle_id": self.maybe(97, 97, 95, 96, 98, 99),
            "geo_region_id": self.key(3),
            "status": self.maybe(4, 4, 4, 5, 5, 5, 2),
            "order_type": self.maybe(*[0] * 9, 1),
            "cancel_reason_id": self.maybe(61, 62, 63, 64, 68, 80),
            "pickup_time": self.maybe((self.moment() - EPOCH) // SECOND),
            "created_at": self.moment(),
            "deleted_at": self.maybe(None, None, None, None, self.moment()),
        }

    def response(self, row_id: int) -> dict:
        return {
            "id": row_id,
            "customer_crt_id": self.named("s", 170),
            "order_id": self.maybe(self.key(200), self.key(200), self.key(200), None),
            "caller_type": self.maybe(1, 1, 1, 2, 2, 0, 7),
            "driver_id": self.key(20),
            "customer_id": self.key(150),
            "ivr": self.maybe(*MENUS),
            "queue_name": self.maybe(*QUEUES),
            "caller_info": self.json(
                channel=self.maybe("inbound", "inbound", "outbound", "Inbound"),
                user_city=self.maybe("Avel", "Avel", "Avel", "Zénou", ""),
                order_call_stage=self.maybe(
                    None, None, None, "unknown_vicinity", " end_job", ""
                ),
            ),
            "response_ts": self.maybe(self.moment()),
            "created_at": self.moment(),
        }

    def request(self, row_id: int) -> dict:
        return {
            "id": row_id,
            "mobile": self.maybe(f"{self.randint(1, 9):010d}", "", None),
            "status": self.maybe(1, 3, 3, 2, 5),
            "status_reason": self.maybe("done"),
            "order_call_stage": self.maybe(*QUEUES, *["nor"] * 12),
            "source_type": self.maybe("call", "app"),
            "source_id": self.named("s", 150),
            "created_at": self.moment(),
        }

    def link(self) -> dict:
        return {
            "outbound_request_log_id": self.key(120) or 2,
            "disposition_id": self.key(300),
            "disposition_type": self.maybe(*ORIGINS),
        }

    def case(self, row_id: int) -> dict:
        opened_at = self.moment()
        duration_seconds = self.choice(
            [-90_000, 0, 10, 10.4, 10.6, 14_400, 14_401, 86_400, 172_801, 999_999]
        )
        return {
            "id": row_id,
            "status": self.maybe("Open", "Closed", "Closed", "closed", "Pending"),
            "raised_by": self.maybe("Customer", "Partner", "customer", "Agent"),
            "case_type": self.maybe("support", "complaint"),
            "geo_region_name": self.maybe("Avel", "Avel ", "AVEL", "Zénou", ""),
            "crn": self.maybe(self.named("CRN", 150), self.named("CRN", 150), "NA", ""),
            "created_at": opened_at,
            "closed_at": self.maybe(opened_at + timedelta(seconds=duration_seconds)),
        }

    def detail(self, row_id: int) -> dict:
        return {
            "id": row_id,
            "case_cc_id": self.key(150),
            "order_stage_v2": self.maybe("In trip", "After trip", "", " "),
            "issue_v2": self.maybe(*ISSUES),
            "actions_taken_v2": self.maybe(*ACTIONS),
            "extra_data": self.json(
                Action_Comments__c=self.choice(COMMENTS), Desk__c="day"
            ),
            "created_at": self.moment(),
        }

    def driver(self, row_id: int) -> dict:
        return {
            "id": row_id,
            "vehicle_id": self.maybe(97, 95),
            "geo_region_id": self.key(3),
            "is_test": self.maybe(True, False, False, False),
            "on_test_list": self.random() < 0.25,
        }


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    factory = _RowFactory(seed)
    reasons = {61: "Late", 62: "Late", 63: None, 68: "No driver", 70: "Unused"}
    vehicles = {95: "Truck", 96: "Truck", 97: "Bike", 98: None}
    return {
        "delivery_orders": [factory.order(n) for n in range(1, 201)],
        "caller_responses": factory.with_copies(
            [factory.response(n) for n in range(1, 501)]
        ),
        "disposed_calls": [factory.leg(n) for n in range(1, 181)],
        "abandoned_calls": [factory.leg(n) for n in range(141, 301)],
        "outbound_request_logs": [factory.request(n) for n in range(1, 121)],
        "outbound_call_dispositions": factory.with_copies(
            [factory.link() for _ in range(400)]
        ),
        "sf_cases": [factory.case(n) for n in range(1, 151)],
        "sf_case_cc_details": factory.with_copies(
            [factory.detail(n) for n in range(1, 251)]
        ),
        "drivers": [factory.driver(n) for n in [*range(1, 21), *range(30, 40)]],
        "vehicles": [
            {"id": key, "display_name": name} for key, name in vehicles.items()
        ],
        "geo_regions": [
            {"id": 1, "name": "Avel"},
            {"id": 2, "name": "Zénou"},
            {"id": 3},
        ],
        "cancel_reasons": [{"id": key, "name": name} for key, name in reasons.items()],
    }
