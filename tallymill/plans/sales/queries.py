"""Predefined sales queries over a directory of raw tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import funnel, kpis
from tallymill.operators.cleaning import clean_table, trim_strings
from tallymill.plans.sales import deals, funnels, totals
from tallymill.plans.sales.daily_job import FUNNEL_TABLE, KPI_TABLE, run_sales_job
from tallymill.plans.sales.events import customer_events, dated_events
from tallymill.sinks import Warehouse
from tallymill.sources.tables import YEAR_END_RUN, read_table, read_tables
from tallymill.stages import FUNNEL_STAGES

LAST_QUARTER_START = datetime(2025, 4, 1, tzinfo=UTC)


def sales_funnel_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily sales job for all available dates and return its funnel table."""
    warehouse = Warehouse.temporary(spark)
    run_sales_job(
        read_table(spark, data_dir, "sales_payloads"), warehouse, kpi_table=None
    )
    return FUNNEL_TABLE.read(warehouse)


def sales_kpis_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily sales job for all available dates and return its KPI table."""
    warehouse = Warehouse.temporary(spark)
    run_sales_job(
        read_table(spark, data_dir, "sales_payloads"), warehouse, funnel_table=None
    )
    return KPI_TABLE.read(warehouse)


def sales_funnel_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the funnel as of the last quarter's start, then run the incremental refresh twice."""
    events = read_table(spark, data_dir, "sales_events")
    warehouse = Warehouse.temporary(spark)
    funnels.refresh_funnel_days(
        events, warehouse, 1, received_before=LAST_QUARTER_START
    )
    for _ in range(2):
        funnels.refresh_funnel_days(
            events, warehouse, 2, received_from=LAST_QUARTER_START
        )
    stored = funnels.EVENT_FUNNEL_TABLE.read(warehouse)
    return stored.select("loaded_date", "stage", "stage_order", "users", "written_by")


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel conversion over the full event archive."""
    events = trim_strings(read_table(spark, data_dir, "sales_events"))
    return funnel.funnel_conversion(events, "stage_name", "customer_id", FUNNEL_STAGES)


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales KPIs over the full event archive, rounded to two decimal places."""
    events = clean_table(
        read_table(spark, data_dir, "sales_events").drop("received_at")
    )
    return kpis.round_kpis(kpis.sales_kpis(events)).select(*kpis.KPI_COLUMNS)


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job's quality checks for every calendar day in the archive's date range."""
    return funnels.check_daily_funnels(read_table(spark, data_dir, "sales_events"))


def daily_funnel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel for each event date in the archive."""
    return funnels.daily_funnel(read_table(spark, data_dir, "sales_events"))


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time funnel for each customer segment."""
    events, accounts = read_tables(spark, data_dir, "sales_events", "customer_accounts")
    segment_funnels = funnels.segment_funnel(events, accounts)
    return segment_funnels.select(
        "segment", "stage", "stage_order", "users", "conversion_pct"
    )


def funnel_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers who reached each stage in sequence, alongside those who reached it at all."""
    events = customer_events(read_table(spark, data_dir, "sales_events"))
    return funnel.ordered_funnel(
        events, "stage_name", "customer_id", "event_time", FUNNEL_STAGES
    )


def funnel_trailing_28_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct customer counts per stage over each day's trailing 28-day window."""
    events = dated_events(read_table(spark, data_dir, "sales_events"))
    return funnel.trailing_funnel(
        events, "stage_name", "customer_id", "event_day", FUNNEL_STAGES, days=28
    )


def approx_funnel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate customers per stage by week, month and overall."""
    warehouse = Warehouse.temporary(spark)
    funnels.store_funnel_sketches(
        read_table(spark, data_dir, "sales_events"), warehouse
    )
    return funnels.estimate_funnel_users(funnels.SKETCH_TABLE.read(warehouse))


def funnel_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales velocity as the hours between consecutive stages."""
    return deals.stage_durations(read_table(spark, data_dir, "sales_events"))


def lead_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads in each weekly cohort that were won within 30, 60 and 90 days."""
    return deals.lead_cohorts(read_table(spark, data_dir, "sales_events"))


def open_deal_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open deals and their days of inactivity as of the year-end run."""
    return deals.open_deals(read_table(spark, data_dir, "sales_events"), YEAR_END_RUN)


def won_deal_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each won customer's time to first login and first purchase."""
    tables = ("sales_events", "customer_logins", "customer_transactions")
    return deals.activation(*read_tables(spark, data_dir, *tables))


def sales_kpis_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales KPIs by month, quarter, year and overall."""
    return totals.calendar_kpis(read_table(spark, data_dir, "sales_events"))


def sales_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's completeness at its scheduled run, to size the rerun lookback window."""
    return totals.late_arrivals(read_table(spark, data_dir, "sales_events"))
