"""Registry of tasks that the CLI and schedulers can run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from dialtide.jobs import (
    callback_report,
    current_state,
    exports,
    landing,
    layout,
    report_pack,
    support_costs,
)
from dialtide.models import callbacks as callback_models
from dialtide.models import drivers, forecast, themes
from dialtide.models import tickets as ticket_models
from dialtide.plans.callbacks import coverage, facts, retries
from dialtide.plans.calls import callers, cohort, handle_time, menus, phones
from dialtide.plans.calls import volumes as call_volumes
from dialtide.plans.orders import cancellations, contact_rates, customers
from dialtide.plans.orders import volumes as order_volumes
from dialtide.plans.quality import links, profiles
from dialtide.plans.tickets import duplicates, escalations, issues, resolution
from dialtide.streaming import callbacks as callback_streams
from dialtide.streaming import calls as call_streams
from dialtide.streaming import counts

Task = Callable[..., DataFrame]


def _index_by_name(*tasks: Task) -> dict[str, Task]:
    return {task.__name__: task for task in tasks}


STREAMS = _index_by_name(
    counts.stream_daily_call_volume,
    counts.stream_escalation_windows,
    call_streams.stream_enriched_responses,
    call_streams.stream_session_state,
    call_streams.stream_driver_episodes,
    callback_streams.stream_callback_progress,
    callback_streams.stream_abandoned_without_callback,
)

MODELS = _index_by_name(
    callback_models.callback_connect_model,
    callback_models.score_callbacks,
    ticket_models.ticket_escalation_model,
    ticket_models.score_tickets,
    ticket_models.comment_issue_model,
    themes.escalation_comment_themes,
    forecast.call_volume_forecast,
    drivers.driver_contact_segments,
)
