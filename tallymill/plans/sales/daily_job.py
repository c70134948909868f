"""Daily sales job that loads raw API responses into the funnel and KPI tables."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators import quality
from tallymill.operators.cleaning import has_columns
from tallymill.operators.funnel import funnel_conversion
from tallymill.operators.kpis import sales_kpis, round_kpis
from tallymill.plans.runs import FeedRun, start_run
from tallymill.sinks import Mode, Table, Warehouse
from tallymill.sources.feeds import SALES_FEED
from tallymill.stages import FUNNEL_STAGES
from tallymill.storage import materialize

FUNNEL_TABLE = Table(
    "analytics_output",
    "sales_funnel_daily",
    "loaded_date date, stage string, stage_order int, users bigint, prev_users bigint, "
    "conversion_pct double, drop_off_pct double, pct_of_total double",
    partition_by=("loaded_date",),
    small_partitions=True,
)
KPI_TABLE = Table(
    "analytics_output",
    "sales_kpis",
    "loaded_date date, total_leads bigint, closed_won bigint, overall_conversion double, "
    "avg_deal_value double, total_deal_value double",
    partition_by=("loaded_date",),
    small_partitions=True,
)


def run_sales_job(
    responses: DataFrame | str,
    warehouse: Warehouse,
    start_date: date | None = None,
    end_date: date | None = None,
    *,
    strict: bool = False,
    mode: Mode = Mode.APPEND,
    stages: Sequence[str] = FUNNEL_STAGES,
    funnel_table: Table | str | None = FUNNEL_TABLE,
    kpi_table: Table | str | None = KPI_TABLE,
) -> FeedRun:
    """Load a single request date, a date range, or all available dates (the default).

    Dates are aggregated independently within the same Spark jobs. A date with no records is marked
    as failed and not written. With ``strict``, an invalid response or unparseable event date also
    fails that date. Reruns should pass `Mode.REPLACE_PARTITIONS`. Sources and targets accept
    ``dataset.table`` names; pass None to skip a target.
    """
    funnel_table = FUNNEL_TABLE.redirected(funnel_table)
    kpi_table = KPI_TABLE.redirected(kpi_table)
    responses = warehouse.source(responses)
    records, run = start_run(
        responses, SALES_FEED, start_date, end_date, timedelta(days=1)
    )
    for delivery in run.deliveries:
        if strict and (delivery.unusable_responses or delivery.unreadable_dates):
            run.fail(delivery.period, "unusable responses or unreadable event dates")
    events = records.withColumnRenamed("request_date", "loaded_date").filter(
        ~F.col("loaded_date").isin(list(run.failed))
    )
    if funnel_table:
        funnel = funnel_conversion(
            events, "stage_name", "customer_id", stages, ["loaded_date"]
        )
        funnel = materialize(funnel)
        if run.periods:
            quality.enforce(check_funnel(funnel))
        run.rows_loaded[funnel_table.name] = funnel_table.load(warehouse, funnel, mode)
    if kpi_table:
        kpis = daily_kpis(events, run.periods_with("deal_value"), won_stage=stages[-1])
        run.rows_loaded[kpi_table.name] = kpi_table.load(warehouse, kpis, mode)
    return run


def check_funnel(funnel: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Evaluate pre-write quality checks on the whole funnel, or per day if ``days`` is given."""
    is_non_negative = (
        F.col("users") >= 0 if has_columns(funnel, "users") else F.lit(True)
    )
    checks = [
        quality.NotEmpty(),
        quality.HasColumn("has_stage_col", "stage"),
        quality.EveryRow("no_negative_users", is_non_negative),
    ]
    if days is None:
        return quality.evaluate(funnel, checks)
    return quality.evaluate_groups(funnel, checks, days)


def daily_kpis(
    events: DataFrame, deal_value_dates: Sequence[date], won_stage: str
) -> DataFrame:
    """Compute KPIs per date. The average deal value is 0 when the feed omitted that field."""
    has_deal_value = F.col("loaded_date").isin(list(deal_value_dates))
    avg_deal_value = F.when(has_deal_value, F.col("avg_deal_value")).otherwise(0.0)
    kpis = sales_kpis(events, ["loaded_date"], won_stage)
    return round_kpis(kpis.withColumn("avg_deal_value", avg_deal_value))
