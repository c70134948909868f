"""Daily sales KPIs that handle late-arriving and duplicate events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.kpis import sales_kpis
from tallymill.plans.sales.events import deduplicate_events, event_day_filter
from tallymill.sinks import KeyedTable, Table, Warehouse
from tallymill.sinks.table import get_affected_partitions
from tallymill.storage import materialize
from tallymill.streaming.runner import read_landing_stream, run_available_now

EVENT_LOG_TABLE = Table(
    "live",
    "sales_event_log",
    "customer_id bigint, stage_name string, event_date string, deal_value double, event_day date, "
    "event_month date",
    partition_by=("event_month",),
    sort_by=("event_day",),
)
LIVE_KPI_TABLE = KeyedTable(
    "live",
    "sales_kpis",
    "event_day date, event_count bigint, total_leads bigint, closed_won bigint, "
    "overall_conversion double, avg_deal_value double, total_deal_value double",
    key=("event_day",),
)


def update_sales_kpis(landing: str, warehouse: Warehouse, checkpoint: str) -> None:
    """Append new events to the log, then recompute and upsert KPIs for the affected days.

    Duplicates can arrive arbitrarily late, so deduplication uses a table sorted and filtered by
    day rather than a state store, which would grow without bound.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        month = F.trunc("event_day", "month")
        events = materialize(
            deduplicate_events(batch_df).withColumn("event_month", month)
        )
        day_filter = event_day_filter(get_affected_partitions(events, "event_day"))
        EVENT_LOG_TABLE.add_new(warehouse, events, day_filter)
        affected_events = EVENT_LOG_TABLE.read(warehouse).filter(day_filter)
        LIVE_KPI_TABLE.upsert(warehouse, sales_kpis(affected_events, ["event_day"]))

    stream = read_landing_stream(warehouse.spark, landing, "sales_events")
    run_available_now(stream.writeStream.foreachBatch(process_batch), checkpoint)
