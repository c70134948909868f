"""Daily, per-segment, incremental and sketch-based funnels over the event archive."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import strip
from tallymill.operators.accounts import with_segments
from tallymill.operators.cleaning import add_constant_columns
from tallymill.operators.funnel import funnel_conversion
from tallymill.operators.periods import date_sequence, with_periods
from tallymill.operators.sketches import distinct_estimate, distinct_sketch
from tallymill.plans.sales.daily_job import FUNNEL_TABLE, check_funnel
from tallymill.plans.sales.events import customer_events, dated_events, event_day_filter
from tallymill.sinks import Mode, Table, Warehouse
from tallymill.stages import FUNNEL_STAGES
from tallymill.storage import materialize, read_metadata, write_metadata

EVENT_FUNNEL_TABLE = Table(
    "analytics_output",
    "sales_funnel_by_event_day",
    f"{FUNNEL_TABLE.columns}, written_by int",
    partition_by=("loaded_date",),
    small_partitions=True,
)
VISITS_TABLE = Table(
    "analytics_output",
    "sales_stage_visits",
    "event_day date, stage_name string, customer_id bigint, event_month date",
    partition_by=("event_month",),
    sort_by=("event_day",),
)
SKETCH_TABLE = Table(
    "analytics_output",
    "sales_funnel_sketches",
    "event_day date, stage string, customers binary, event_month date",
    partition_by=("event_month",),
    small_partitions=True,
)


def daily_funnel(events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """Compute the funnel for each ``event_day`` with at least one event."""
    valid_events = dated_events(events)
    return funnel_conversion(
        valid_events, "stage_name", "customer_id", stages, ["event_day"]
    )


def check_daily_funnels(events: DataFrame) -> DataFrame:
    """Run the daily job's quality checks on each day in the events' date range; empty days fail."""
    funnel = materialize(daily_funnel(events))
    date_range = funnel.agg(
        date_sequence(F.min("event_day"), F.max("event_day"), "1 day").alias("days")
    )
    return check_funnel(funnel, date_range.select(F.explode("days").alias("event_day")))


def segment_funnel(
    events: DataFrame, accounts: DataFrame, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Compute the funnel per customer ``segment``, which is null for prospects with no account."""
    stage = strip("stage_name")
    funnel_stage = F.when(stage.isin(list(stages)), stage).alias("stage_name")
    customer_stages = events.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", funnel_stage
    )
    visits = with_segments(customer_stages.distinct(), accounts)
    return funnel_conversion(visits, "stage_name", "customer_id", stages, ["segment"])


def refresh_funnel_days(
    events: DataFrame,
    warehouse: Warehouse,
    run_number: int,
    received_from: datetime | None = None,
    received_before: datetime | None = None,
) -> int:
    """Recompute and overwrite days with events received between two timezone-aware timestamps.

    Events are parsed from ``received_from`` or just after the stored high-water mark, whichever is
    earlier; if either is missing, there is no lower bound. They are merged into the stored visits,
    from which only the affected days are rebuilt. Idempotent. Returns the number of rows written.
    """
    spark = warehouse.spark
    received_at = F.col("received_at")
    progress_path = VISITS_TABLE.note_path(warehouse, "progress")
    high_water_mark = (read_metadata(spark, progress_path) or {}).get("micros")
    if received_before:
        events = events.filter(received_at < received_before)
    if received_from and high_water_mark is not None:
        unprocessed_from = F.timestamp_micros(F.lit(high_water_mark + 1))
        events = events.filter(
            received_at >= F.least(F.lit(received_from), unprocessed_from)
        )
    incoming_visits = materialize(
        dated_events(events)
        .withColumn("event_month", F.trunc("event_day", "month"))
        .groupBy(*VISITS_TABLE.column_names)
        .agg(F.max(F.unix_micros(received_at)).alias("micros"))
    )
    max_received_by_day = dict(
        incoming_visits.groupBy("event_day").max("micros").collect()
    )
    if not max_received_by_day:
        return 0
    VISITS_TABLE.add_new(
        warehouse, incoming_visits, event_day_filter(max_received_by_day)
    )
    visits = VISITS_TABLE.read(warehouse).filter(event_day_filter(max_received_by_day))
    funnel = funnel_conversion(
        visits, "stage_name", "customer_id", FUNNEL_STAGES, ["event_day"]
    )
    output_df = add_constant_columns(
        funnel.withColumnRenamed("event_day", "loaded_date"), written_by=run_number
    )
    rows_written = EVENT_FUNNEL_TABLE.load(
        warehouse, output_df, Mode.REPLACE_PARTITIONS
    )
    write_metadata(spark, progress_path, {"micros": max(max_received_by_day.values())})
    return rows_written


def store_funnel_sketches(
    events: DataFrame, warehouse: Warehouse, stages: Sequence[str] = FUNNEL_STAGES
) -> int:
    """Idempotently merge events into the stored HyperLogLog sketches, one per day and stage."""
    sketches = (
        customer_events(events)
        .filter(F.col("stage_name").isin(list(stages)))
        .groupBy("event_day", F.col("stage_name").alias("stage"))
        .agg(distinct_sketch("customer_id").alias("customers"))
        .withColumn("event_month", F.trunc("event_day", "month"))
    )

    def merge_sketches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        grouped = existing.unionByName(incoming).groupBy(
            "event_month", "event_day", "stage"
        )
        return grouped.agg(F.hll_union_agg("customers").alias("customers"))

    return SKETCH_TABLE.merge(warehouse, materialize(sketches), merge_sketches)


def estimate_funnel_users(
    sketches: DataFrame, grains: Sequence[str] = ("week", "month", "all")
) -> DataFrame:
    """Estimate distinct customers per stage and period using only the stored sketches."""
    return (
        with_periods(sketches, "event_day", grains)
        .groupBy("grain", "period_start", "stage")
        .agg(distinct_estimate("customers").alias("users_estimate"))
    )
