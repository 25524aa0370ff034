"""Source system codes, default report dates and market configuration."""

import json
import re
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

# Business time is UTC+05:30 with no DST; source tables store timestamps in UTC.
UTC_OFFSET = timedelta(hours=5, minutes=30)

# Default run parameters, overridden by scheduled runs.
AS_OF = date(2023, 4, 5)
CALLBACK_START = date(2023, 3, 1)
MONTH_START = date(2023, 3, 1)
MONTH_END = date(2023, 4, 1)
TRAINING_END = date(2023, 3, 20)

# Order codes.
STANDARD_ORDER_TYPE = 0
STATUS_COMPLETED = 4
STATUS_CANCELLED = 5
TWO_WHEELER_VEHICLE_ID = 97
PLATFORM_CANCEL_REASONS = (68, 70, 79, 80)

# Caller types.
UNKNOWN_CALLER = 0
DRIVER_CALLER = 1
CUSTOMER_CALLER = 2

# Telephony codes. NO_MENU marks a call that bypassed the IVR and went straight to an agent.
NO_MENU = "none"
CALLBACK_CAMPAIGN = "38"
CONNECTED = "CONNECTED"
ATTEMPTED_DISPOSITIONS = (
    "CONNECTED",
    "CALL_DROP",
    "CALL_NOT_PICKED",
    "BUSY",
    "CALL_HANGUP",
)

# Callback requests with these statuses are not counted as separate requests.
REDUNDANT_REQUEST_STATUSES = (2, 5)

# Ticket conventions.
ISSUE_SEPARATOR = ";"
ESCALATION_PHRASE = "Escalate To"
COMMENT_KEY = "Action_Comments__c"

# Time-to-close targets for tickets, in seconds.
FIRST_CONTACT_SECONDS = 10
FOUR_HOURS_SECONDS = 14_400
ONE_DAY_SECONDS = 86_400
TWO_DAYS_SECONDS = 172_800


class ResolutionLimits(NamedTuple):
    """Maximum ticket resolution times in seconds, named after the report's flag columns."""

    fcr: int = FIRST_CONTACT_SECONDS
    resolved_in_four_hours: int = FOUR_HOURS_SECONDS
    resolved_in_a_day: int = ONE_DAY_SECONDS
    resolved_in_2_day: int = TWO_DAYS_SECONDS


@dataclass(frozen=True)
class Market:
    """Market-specific business rules."""

    name: str = "default"
    utc_offset: timedelta = UTC_OFFSET
    platform_cancel_reasons: tuple[int, ...] = PLATFORM_CANCEL_REASONS
    resolution_limits: ResolutionLimits = ResolutionLimits()

    def __post_init__(self):
        if not re.fullmatch(r"[^\W_][\w-]*", self.name):
            raise ValueError(
                f"A market's name must suit a folder, unlike {self.name!r}."
            )

    @classmethod
    def from_json(cls, text: str) -> "Market":
        """Parse a market from a JSON object.

        ``name`` is required; ``offset_minutes``, ``cancel_reasons`` and ``limits`` are optional.
        """
        config = json.loads(text)
        market = cls(
            config.pop("name", ""),
            timedelta(
                minutes=config.pop("offset_minutes", UTC_OFFSET.total_seconds() / 60)
            ),
            tuple(config.pop("cancel_reasons", PLATFORM_CANCEL_REASONS)),
            ResolutionLimits(*config.pop("limits", ())),
        )
        if config:
            raise ValueError(f"Unknown market settings: {', '.join(config)}.")
        return market


DEFAULT_MARKET = Market()
