"""Business rules that map source codes and free text to report labels and flags."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    substring_index,
    trim,
    when,
)

from dialtide import settings
from dialtide.functions.numbers import as_column, as_flag, holds
from dialtide.functions.text import blank_to_null, contains_keyword

# Keyword-to-label mappings. The first match wins, so order matters.
REQUEST_STAGES = {
    "accept": "accept",
    "transit": "transit",
    "start": "start",
    "drop": "drop",
    "end": "end",
    "nor": "nor",
    "unknown": "unable_to_fetch_location",
}
COARSE_QUEUE_STAGES = {
    "accept": "accept_vicinity",
    "start": "start_vicinity",
    "end": "end_vicinity",
    "transit": "transit_vicinity",
    "nor": "nor_vicinity",
    "drop": "drop_vicinity",
    "default_unknown": "default_unknown",
    "none": "none_vicinity",
}
TRANSIT_MENU_STAGES = {
    "transit_partner": "start_end_transit",
    "none": "start_end_transit",
    "accept_vicinity_no_waypoint": "accept_start_transit",
}

# Queue keywords used directly as labels, in order of precedence.
FINE_QUEUE_STAGES = (
    "nor",
    "start_trip_vicinity",
    "end_trip_vicinity",
    "start_trip",
    "end_trip",
    "end_job",
    "accept_vicinity",
)

# Drop-menu IVR paths: first key -> last keys that complete the path, or resolve it with no agent.
COMPLETE_PATHS = {"1": "123456", "2": "19"}
SELF_SERVICE_PATHS = {"1": "1234", "2": "19"}


def label_by_keyword(
    text: Column | str, labels: Mapping[str, Column | str], default: str
) -> Column:
    """Return the first matching keyword's label, or ``default`` for null or unmatched text."""
    matches = (
        when(contains_keyword(text, keyword), label)
        for keyword, label in labels.items()
    )
    return coalesce(*matches, lit(default))


def request_stage(order_call_stage: Column | str) -> Column:
    """Return the trip stage at which a callback was requested."""
    return label_by_keyword(order_call_stage, REQUEST_STAGES, "other")


def queue_stage_coarse(queue_name: Column | str) -> Column:
    """Map a queue name to its coarse-grained trip stage."""
    return label_by_keyword(queue_name, COARSE_QUEUE_STAGES, "other_vicinity")


def queue_stage_fine(
    queue_name: Column | str, ivr: Column | str, unknown_label: str
) -> Column:
    """Map a queue name to its fine-grained trip stage; the IVR menu determines the transit type."""
    labels = {
        **{stage: stage for stage in FINE_QUEUE_STAGES},
        "transit": label_by_keyword(ivr, TRANSIT_MENU_STAGES, "transit_vicinity"),
        "unknown": unknown_label,
    }
    return label_by_keyword(queue_name, labels, "unknown")


def caller_label(caller_type: Column | str) -> Column:
    """Map a caller type to its label, or ``ND`` (not determined) for an invalid or null code."""
    code = as_column(caller_type)
    return (
        when(code == settings.UNKNOWN_CALLER, "Unknown")
        .when(code == settings.DRIVER_CALLER, "Driver")
        .when(code == settings.CUSTOMER_CALLER, "Customer")
        .otherwise("ND")
    )


def caller_id() -> Column:
    """Return a response's driver id or customer id, depending on its caller type."""
    caller_type = col("caller_type")
    return coalesce(
        when(caller_type == settings.DRIVER_CALLER, col("driver_id")),
        when(caller_type == settings.CUSTOMER_CALLER, col("customer_id")),
    )


def order_relation(order_id: Column | str) -> Column:
    """Return ``OR`` for an order-related call and ``NOR`` otherwise."""
    return when(as_column(order_id).isNull(), "NOR").otherwise("OR")


def order_status_label(status: Column | str) -> Column:
    """Map an order status to its label in the callback reports.

    Null maps to ``NOR``; every other status except completed counts as cancelled.
    """
    code = as_column(status)
    return (
        when(code.isNull(), "NOR")
        .when(code == settings.STATUS_COMPLETED, "Completed")
        .otherwise("Cancelled")
    )


def vehicle_class(vehicle_id: Column | str) -> Column:
    """Classify a vehicle as ``2w`` or ``Trucks``, or ``ND`` if its id is null."""
    code = as_column(vehicle_id)
    return (
        when(code.isNull(), "ND")
        .when(code == settings.TWO_WHEELER_VEHICLE_ID, "2w")
        .otherwise("Trucks")
    )


def cancel_attribution(
    status: Column | str,
    reason_id: Column | str,
    platform_reasons: Collection[int] = settings.PLATFORM_CANCEL_REASONS,
) -> Column:
    """Label a finished order's outcome, attributing null cancellation reasons to the platform."""
    is_cancelled = as_column(status) == settings.STATUS_CANCELLED
    reason = as_column(reason_id)
    is_non_platform_reason = reason.isNotNull() & ~reason.isin(*platform_reasons)
    return (
        when(is_cancelled & is_non_platform_reason, "cancelled without attribution")
        .when(is_cancelled, "cancelled with attribution")
        .otherwise("completed")
    )


def is_unique_request(status: Column | str = "status") -> Column:
    """Check that a callback request is not redundant; a null status counts as unique."""
    return ~holds(as_column(status).isin(*settings.REDUNDANT_REQUEST_STATUSES))


def is_attempted(disposition: Column | str = "system_disposition") -> Column:
    """Check whether a dialled call rang at its destination instead of failing beforehand."""
    return holds(as_column(disposition).isin(*settings.ATTEMPTED_DISPOSITIONS))


def is_connected(disposition: Column | str = "system_disposition") -> Column:
    """Check whether a call leg was connected."""
    return as_column(disposition).eqNullSafe(settings.CONNECTED)


def is_escalated(actions: Column | str = "actions_taken_v2") -> Column:
    """Check whether the agent's actions on a ticket include an escalation."""
    return holds(contains_keyword(actions, settings.ESCALATION_PHRASE))


def main_issue(issues: Column | str = "issue_v2") -> Column:
    """Return the first entry of an issue list, trimmed and lowercased, or null if it is blank."""
    return blank_to_null(
        lower(trim(substring_index(issues, settings.ISSUE_SEPARATOR, 1)))
    )


def is_test_driver() -> Column:
    """Check whether a driver is flagged or listed as a test account."""
    return holds("is_test") | holds("on_test_list")


def known_handle_ms() -> Column:
    """Return a handled leg's talk time plus hold time, treating nulls as zero."""
    return coalesce("talk_time", lit(0)) + coalesce("hold_time", lit(0))


def ivr_outcome_flags(steps: Mapping[str, Column]) -> dict[str, Column]:
    """Flag complete and self-service IVR paths from the ``dtmf_steps`` of a drop-menu call."""

    def matches_path(paths: Mapping[str, str]) -> Column:
        key_pairs = [
            f"{first},{last}"
            for first, last_keys in paths.items()
            for last in last_keys
        ]
        return concat(steps["first_step"], lit(","), steps["last_step"]).isin(key_pairs)

    return {
        "complete_string": as_flag(
            (steps["total_steps"] > 1) & matches_path(COMPLETE_PATHS)
        ),
        "auto_resolved": as_flag(matches_path(SELF_SERVICE_PATHS)),
    }


def resolution_flags(
    seconds: Column,
    limits: settings.ResolutionLimits = settings.DEFAULT_MARKET.resolution_limits,
) -> dict[str, Column]:
    """Flag the resolution-time targets that a ticket met; all flags are 0 for an open ticket."""
    return {
        "resolved_in_four_hours": as_flag(seconds <= limits.resolved_in_four_hours),
        "resolved_in_a_day": as_flag(seconds <= limits.resolved_in_a_day),
        "resolved_in_2_day": as_flag(seconds <= limits.resolved_in_2_day),
        "fcr": as_flag(seconds <= limits.fcr),
    }
