"""Deal metrics: stage velocity, aging, cohort conversion and post-win activation."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import position_in, value_at
from tallymill.functions.dates import (
    DAY_SECONDS,
    HOUR_SECONDS,
    elapsed_days_since,
    epoch_seconds,
)
from tallymill.functions.numbers import from_cents, percent, sum_cents, sum_if
from tallymill.operators.activity import build_login_bitmaps
from tallymill.operators.day_sets import DaySet
from tallymill.operators.joins import max_per_key, join_lookup
from tallymill.operators.ranking import quantile, with_position
from tallymill.plans.sales.events import customer_events
from tallymill.stages import DEAL_STAGES, FUNNEL_STAGES, LEAD, OPEN_STAGES, WON


def stage_durations(
    events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Compute the exact mean, median and 90th percentile of hours between consecutive stages.

    A customer's entry time is their earliest event in that stage. Transitions are attributed to
    the month in which they end, and those with a negative duration are excluded.
    """
    entry_times = [
        F.min(_stage_event_time(stage)).alias(f"entered_{i}")
        for i, stage in enumerate(stages)
    ]
    transitions = [
        F.struct(
            F.lit(from_stage).alias("from_stage"),
            F.lit(to_stage).alias("to_stage"),
            F.trunc(F.col(f"entered_{i + 1}").cast("date"), "month").alias(
                "month_start"
            ),
            (epoch_seconds(f"entered_{i + 1}") - epoch_seconds(f"entered_{i}")).alias(
                "seconds"
            ),
        )
        for i, (from_stage, to_stage) in enumerate(pairwise(stages))
    ]
    durations = (
        customer_events(events)
        .groupBy("customer_id")
        .agg(*entry_times)
        .select("customer_id", F.inline(F.array(*transitions)))
        .filter(F.col("seconds") >= 0)
    )
    group_cols = ["month_start", "from_stage", "to_stage"]
    hours = F.col("seconds") / HOUR_SECONDS
    return (
        with_position(durations, ["seconds", "customer_id"], group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("customers"),
            F.avg(hours).alias("mean_hours"),
            quantile(hours, 0.5).alias("median_hours"),
            quantile(hours, 0.9).alias("p90_hours"),
        )
    )


def with_time_since_first_lead(events: DataFrame) -> DataFrame:
    """Add ``lead_time`` and ``lead_seconds`` to `customer_events`, dropping customers with no lead.

    ``lead_seconds`` is measured from the customer's first lead and is negative for earlier events.
    """
    first_leads = (
        events.filter(F.col("stage_name") == LEAD)
        .groupBy("customer_id")
        .agg(F.min("event_time").alias("lead_time"))
    )
    elapsed = epoch_seconds("event_time") - epoch_seconds("lead_time")
    return join_lookup(events, first_leads, ["customer_id"], "inner").withColumn(
        "lead_seconds", elapsed
    )


def seconds_to_win() -> Column:
    """Aggregate a customer's `with_time_since_first_lead` rows into seconds from lead to win."""
    is_win = (F.col("stage_name") == WON) & (F.col("lead_seconds") >= 0)
    return F.min(F.when(is_win, F.col("lead_seconds")))


def lead_cohorts(
    events: DataFrame, horizons: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Count new leads per weekly cohort, and their wins within each horizon (days) and overall."""
    leads_and_wins = customer_events(events).filter(F.col("stage_name").isin(LEAD, WON))
    time_to_win = F.col("wait")
    return (
        with_time_since_first_lead(leads_and_wins)
        .groupBy("customer_id", "lead_time")
        .agg(seconds_to_win().alias("wait"))
        .groupBy(F.trunc(F.col("lead_time").cast("date"), "week").alias("cohort_week"))
        .agg(
            F.count("*").alias("leads"),
            *[
                F.count_if(time_to_win <= days * DAY_SECONDS).alias(f"won_{days}d")
                for days in horizons
            ],
            F.count(time_to_win).alias("won_ever"),
        )
        .withColumn("won_pct", percent("won_ever", "leads"))
    )


def open_deals(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return customers whose latest event is in an open stage, with whole days since that event.

    Timestamp ties are broken by the later stage, then by the higher deal value.
    """
    stage_events = customer_events(events).withColumn(
        "position", position_in("stage_name", DEAL_STAGES)
    )
    latest_events = max_per_key(
        stage_events.filter(F.col("position").isNotNull()),
        ["customer_id"],
        ["event_time", "position", "deal_value"],
    )
    return latest_events.filter(F.col("position") <= len(OPEN_STAGES)).select(
        "customer_id",
        value_at("position", DEAL_STAGES).alias("stage"),
        F.col("event_time").alias("last_event_time"),
        "deal_value",
        elapsed_days_since("event_time", as_of).alias("idle_days"),
    )


def activation(
    events: DataFrame, logins: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute each won customer's days to first login and purchase, and first 90 days of spend.

    Logins and purchases are pre-aggregated by customer and day before the join to wins, so even a
    high-volume automated customer's row count is bounded by the number of days.
    """
    wins = (
        customer_events(events)
        .filter(F.col("stage_name") == WON)
        .groupBy("customer_id")
        .agg(F.min("event_day").alias("won_date"))
    )
    purchases = transactions.groupBy("customer_id", "transaction_date").agg(
        sum_cents("amount").alias("cents")
    )
    activity = build_login_bitmaps(logins).unionByName(
        purchases, allowMissingColumns=True
    )
    first_login = DaySet.stored().since("won_date").first()
    days_since_win = F.datediff("transaction_date", "won_date")
    return (
        wins.join(activity, "customer_id", "left")
        .groupBy("customer_id", "won_date")
        .agg(
            F.min(F.datediff(first_login, "won_date")).alias("days_to_login"),
            F.min(F.when(days_since_win >= 0, days_since_win)).alias(
                "days_to_purchase"
            ),
            from_cents(sum_if(days_since_win.between(0, 89), "cents")).alias(
                "spend_first_90d"
            ),
        )
    )


def _stage_event_time(stage: str) -> Column:
    return F.when(F.col("stage_name") == stage, F.col("event_time"))
