"""Calendar KPI rollups and late-arriving event metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import utc_instant
from tallymill.functions.numbers import percent
from tallymill.operators import kpis
from tallymill.operators.cleaning import clean_values
from tallymill.operators.periods import with_periods
from tallymill.plans.sales.events import (
    RECORD_COLUMNS,
    deduplicate_events,
    with_event_time,
)

# Each day's run starts at 06:00 UTC the following day.
RUN_AFTER_HOURS = 24 + 6


def calendar_kpis(events: DataFrame) -> DataFrame:
    """Compute exact KPIs per month, quarter, year and overall.

    Events are pre-aggregated by customer and month, then repartitioned by customer so that the
    per-customer rollup to each grain needs no further shuffle.
    """
    events_with_month = deduplicate_events(events).withColumn(
        "month", F.trunc("event_day", "month")
    )
    monthly_totals = kpis.customer_totals(events_with_month, ["month"]).repartition(
        "customer_id"
    )
    period_cols = ["grain", "period_start"]
    periods_df = with_periods(
        monthly_totals, "month", ("month", "quarter", "year", "all")
    )
    totals = kpis.kpis_from_customer_totals(
        kpis.regroup_customers(periods_df, period_cols), period_cols
    )
    return totals.select(*period_cols, *kpis.KPI_COLUMNS)


def late_arrivals(
    events: DataFrame, run_after_hours: int = RUN_AFTER_HOURS
) -> DataFrame:
    """Count, per event day, events received by run time and by a week later, plus duplicates."""
    first_arrivals = (
        clean_values(events)
        .groupBy(*RECORD_COLUMNS)
        .agg(F.min("received_at").alias("arrived"), F.count("*").alias("copies"))
    )

    def count_arrivals_within(hours: int):
        return F.count_if(F.col("arrived") < utc_instant("event_day", hours))

    return (
        with_event_time(first_arrivals)
        .filter(F.col("event_day").isNotNull())
        .groupBy("event_day")
        .agg(
            F.count("*").alias("event_count"),
            count_arrivals_within(run_after_hours).alias("on_time"),
            count_arrivals_within(run_after_hours + 7 * 24).alias("within_week"),
            F.sum(F.col("copies") - 1).alias("resent_rows"),
        )
        .withColumn("on_time_pct", percent("on_time", "event_count"))
    )
