"""Publish a market's five standard reports in one run, using that market's business rules."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dialtide import settings
from dialtide.functions.numbers import as_column, as_flag
from dialtide.jobs.stages import job_stage
from dialtide.operators.joins import union_all
from dialtide.plans.callbacks.facts import callback_requests
from dialtide.plans.calls.volumes import daily_call_volume
from dialtide.plans.orders.cancellations import driverless_orders
from dialtide.plans.orders.contact_rates import weekly_contact_rate
from dialtide.plans.tickets.resolution import ticket_resolution
from dialtide.session import make_unique_path
from dialtide.settings import DEFAULT_MARKET, Market, ResolutionLimits
from dialtide.sources.tables import Source
from dialtide.sources.warehouse import FolderWarehouse


def _control_totals(reports: dict[str, DataFrame], market: Market) -> DataFrame:
    """Compute one control total per report, period and label for reconciling the tables."""
    control_specs = [
        ("daily_call_volume", "day", lit("calls"), col("total_calls")),
        ("callback_requests", "date", lit("requests"), lit(1)),
        ("weekly_contact_rate", "order_week", "status", col("total_orders")),
        (
            "driverless_orders",
            "order_week",
            "status",
            as_flag(col("reason_id").isNotNull()),
        ),
        *(
            ("ticket_resolution", "month", lit(flag), col("tickets") * col(flag))
            for flag in ResolutionLimits._fields
        ),
    ]

    def select_amounts(
        report_name: str, period_col: str, label: Column | str, amount: Column
    ) -> DataFrame:
        amounts_df = reports[report_name].select(
            lit(report_name), period_col, as_column(label), amount.cast("long")
        )
        return amounts_df.toDF("report", "period", "label", "amount")

    return (
        union_all(*(select_amounts(*spec) for spec in control_specs))
        .groupBy(lit(market.name).alias("settings"), "report", "period", "label")
        .agg(F.sum("amount").alias("total"))
    )


def publish_report_pack(
    spark: SparkSession,
    source: Source,
    *,
    market: Market = DEFAULT_MARKET,
    as_of: date = settings.AS_OF,
    call_days: int = 5,
    contact_weeks: int = 10,
    driverless_weeks: int = 1,
    callback_start: date = settings.CALLBACK_START,
    ticket_start: date = settings.MONTH_START,
    ticket_end: date = settings.MONTH_END,
    target: str | None = None,
) -> DataFrame:
    """Publish a market's order, call, callback and ticket reports, and return their control totals.

    Tables are written to ``<target>/<market name>``, so a run overwrites only that market's data.
    If a report fails, ``StageFailedError`` is raised with its name and its table is left unchanged.
    """
    period_kwargs_by_report = {
        daily_call_volume: {"as_of": as_of, "days": call_days},
        callback_requests: {"as_of": as_of, "start": callback_start},
        weekly_contact_rate: {"as_of": as_of, "weeks": contact_weeks},
        driverless_orders: {"as_of": as_of, "weeks": driverless_weeks},
        ticket_resolution: {"start": ticket_start, "end": ticket_end},
    }
    target_dir = target or make_unique_path(spark, "report-pack")
    warehouse = FolderWarehouse(spark, f"{target_dir}/{market.name}")
    published_reports = {}
    for report_fn, period_kwargs in period_kwargs_by_report.items():
        with job_stage(report_fn.__name__):
            report_df = report_fn(spark, source, market=market, **period_kwargs)
            published_reports[report_fn.__name__] = warehouse.table(
                report_fn.__name__
            ).replace(report_df)
    return _control_totals(published_reports, market)
