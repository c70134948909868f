"""Incrementally update the competitor job's raw and GMV tables from vendor responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.plans.market.metrics import gmv_by_category
from tallymill.plans.market.weekly_job import RAW_TABLE, WEEK, raw_rows
from tallymill.plans.runs import start_run
from tallymill.sinks import Mode, Table, Warehouse
from tallymill.sinks.table import get_affected_partitions
from tallymill.sources.feeds import VENDOR_FEED
from tallymill.streaming.runner import read_landing_stream, run_available_now

# The unparsed report date distinguishes duplicates from new records.
LIVE_RAW_TABLE = Table(
    "live",
    "vendor_raw_weekly",
    f"{RAW_TABLE.columns}, report_date_sent string",
    partition_by=("week_ending",),
)
# Weeks in which any record had a gmv field. A null value does not show whether it was present.
GMV_WEEKS_TABLE = Table("live", "weeks_with_gmv", "week_ending date")
LIVE_GMV_TABLE = Table(
    "live",
    "gmv_by_category_weekly",
    "week_ending date, category string, vendor_source string, records bigint, total_gmv double",
    partition_by=("week_ending",),
    small_partitions=True,
)


def update_vendor_weeks(landing: str, warehouse: Warehouse, checkpoint: str) -> None:
    """Append new records, including late arrivals, and recompute GMV for the affected weeks."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        records, run = start_run(batch_df, VENDOR_FEED, None, None, WEEK)
        week = F.col("week_ending")
        week_filter = week.isin(run.periods)
        with_raw_date = records.withColumn("report_date_sent", F.col("report_date"))
        LIVE_RAW_TABLE.add_new(warehouse, raw_rows(with_raw_date), week_filter)
        with_gmv = records.filter(week.isin(run.periods_with("gmv")))
        GMV_WEEKS_TABLE.add_new(warehouse, with_gmv, week_filter)
        gmv_weeks = get_affected_partitions(
            GMV_WEEKS_TABLE.read(warehouse).filter(week_filter), "week_ending"
        )
        gmv_records = LIVE_RAW_TABLE.read(warehouse).filter(week.isin(gmv_weeks))
        LIVE_GMV_TABLE.load(
            warehouse, gmv_by_category(gmv_records), Mode.REPLACE_PARTITIONS
        )

    stream = read_landing_stream(warehouse.spark, landing, "vendor_payloads")
    run_available_now(stream.writeStream.foreachBatch(process_batch), checkpoint)
