"""Daily sales funnel, appended once when each day's window closes."""

import logging
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import position_in
from tallymill.functions.dates import parse_date, utc_instant
from tallymill.functions.text import strip
from tallymill.operators.funnel import build_funnel_rows, users_per_stage
from tallymill.plans.sales.totals import RUN_AFTER_HOURS
from tallymill.session import spark_settings
from tallymill.sinks import Table, Warehouse
from tallymill.stages import FUNNEL_STAGES
from tallymill.streaming.runner import read_landing_stream, run_available_now

log = logging.getLogger(__name__)

# Pin these Spark defaults because closing the daily windows depends on them.
WATERMARK_SETTINGS = {
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}
CLOSED_FUNNEL_TABLE = Table(
    "live",
    "sales_funnel_closed_days",
    "event_day date, stage string, stage_order int, users bigint, conversion_pct double, "
    "drop_off_pct double, pct_of_total double",
)


def update_daily_funnel(
    landing: str,
    warehouse: Warehouse,
    checkpoint: str,
    stages: Sequence[str] = FUNNEL_STAGES,
) -> dict[str, int]:
    """Append newly closed days and return the ``late`` and ``unreadable`` event counts."""
    events_df = read_landing_stream(warehouse.spark, landing, "sales_events")
    funnel_df = closed_day_funnel(events_df, stages).select(
        *CLOSED_FUNNEL_TABLE.column_names
    )
    path = CLOSED_FUNNEL_TABLE.path(warehouse)
    writer = funnel_df.writeStream.format("parquet").option("path", path)
    with spark_settings(warehouse.spark, WATERMARK_SETTINGS):
        progress_updates = run_available_now(writer, checkpoint)
    dropped_counts = Counter(late=0, unreadable=0)
    for progress in progress_updates:
        if "dropped" in progress.observedMetrics:
            dropped_counts.update(progress.observedMetrics["dropped"].asDict())
    log.info(
        "%d late and %d unreadable events dropped",
        dropped_counts["late"],
        dropped_counts["unreadable"],
    )
    return dict(dropped_counts)


def closed_day_funnel(
    events_df: DataFrame, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Emit each day's funnel once any event arrives at or after 06:00 UTC on the next day.

    State is keyed by cutoff time and evicted by the watermark. The watermark must track arrival
    time, or a single future-dated event would close every day at once. Spark uses the minimum of
    multiple watermarks, so a second branch that emits no rows caps it at the latest arrival time.
    """
    event_day = F.col("event_day")
    received_at = F.col("received_at")
    cutoff = utc_instant(event_day, RUN_AFTER_HOURS)
    parsed_df = events_df.select(
        parse_date("event_date").alias("event_day"),
        strip("stage_name").alias("stage_name"),
        "customer_id",
        "received_at",
    ).observe(
        "dropped",
        F.count_if(received_at >= cutoff).alias("late"),
        F.count_if(event_day.isNull()).alias("unreadable"),
    )

    def with_cutoff_watermark(df: DataFrame, closes_at: Column) -> DataFrame:
        return df.withColumn("closes_at", closes_at).withWatermark(
            "closes_at", "0 seconds"
        )

    arrival_watermark_df = with_cutoff_watermark(
        events_df.select("received_at"), received_at
    )
    stage_counts = users_per_stage(F.col("position"), F.col("customer_id"), stages)
    daily_counts_df = (
        with_cutoff_watermark(parsed_df, F.greatest(cutoff, received_at))
        .unionByName(arrival_watermark_df, allowMissingColumns=True)
        .filter(received_at < F.col("closes_at"))
        .withColumn("position", position_in("stage_name", stages))
        .groupBy("closes_at", "event_day", "position", "customer_id")
        .count()
        .groupBy("closes_at", "event_day")
        .agg(stage_counts.alias("counts"))
    )
    return build_funnel_rows(daily_counts_df, stages, ["event_day"])
