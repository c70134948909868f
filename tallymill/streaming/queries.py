"""Predefined queries that replay a raw table in chunks, restarting the stream for each chunk."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.sinks import Warehouse
from tallymill.sources.tables import read_table
from tallymill.storage import create_scratch_folder
from tallymill.streaming.churn_tiers import LIVE_TIER_TABLE, update_churn_tiers
from tallymill.streaming.daily_funnel import CLOSED_FUNNEL_TABLE, update_daily_funnel
from tallymill.streaming.deal_stages import DEAL_STAGE_TABLE, update_deal_stages
from tallymill.streaming.lead_to_win import read_all_matches, update_lead_to_win
from tallymill.streaming.login_spells import read_all_sessions, update_login_spells
from tallymill.streaming.runner import replay
from tallymill.streaming.sales_kpis import LIVE_KPI_TABLE, update_sales_kpis
from tallymill.streaming.vendor_weeks import LIVE_GMV_TABLE, update_vendor_weeks


def stream_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closed day's funnel, built from the events that arrived before its cutoff."""
    warehouse = _replay_stream(spark, data_dir, "sales_events", update_daily_funnel)
    return CLOSED_FUNNEL_TABLE.read(warehouse)


def stream_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily KPIs after replaying all sales events."""
    warehouse = _replay_stream(spark, data_dir, "sales_events", update_sales_kpis)
    return LIVE_KPI_TABLE.read(warehouse)


def stream_deal_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current and furthest stage after replaying all sales events."""
    warehouse = _replay_stream(spark, data_dir, "sales_events", update_deal_stages)
    return DEAL_STAGE_TABLE.read(warehouse)


def stream_lead_to_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every win received on time, matched to its originating lead."""
    return read_all_matches(
        _replay_stream(spark, data_dir, "sales_events", update_lead_to_win)
    )


def stream_churn_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn tier as of the login stream's latest arrival date."""
    warehouse = _replay_stream(spark, data_dir, "customer_logins", update_churn_tiers)
    return LIVE_TIER_TABLE.read(warehouse)


def stream_login_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer's login sessions, both closed and open."""
    return read_all_sessions(
        _replay_stream(spark, data_dir, "customer_logins", update_login_spells)
    )


def stream_vendor_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GMV table after replaying all vendor responses."""
    warehouse = _replay_stream(spark, data_dir, "vendor_payloads", update_vendor_weeks)
    return LIVE_GMV_TABLE.read(warehouse)


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    update: Callable[[str, Warehouse, str], object],
) -> Warehouse:
    scratch_dir = create_scratch_folder(spark, "replay")
    landing = f"{scratch_dir}/landing"
    checkpoint = f"{scratch_dir}/checkpoint"
    warehouse = Warehouse(spark, f"{scratch_dir}/warehouse")
    history_df = read_table(spark, data_dir, table)
    replay(history_df, table, landing, lambda: update(landing, warehouse, checkpoint))
    return warehouse
