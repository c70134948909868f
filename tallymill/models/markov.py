"""Markov chains over deal stages and churn tiers.

Spark counts the observed transitions. The matrix algebra, one row per state, runs on the driver.
"""

from datetime import date, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import position_in
from tallymill.functions.numbers import sum_if, sum_money
from tallymill.operators.activity import weekly_tier_transitions
from tallymill.operators.tiers import TIERS
from tallymill.plans.sales.deals import open_deals
from tallymill.plans.sales.events import customer_events
from tallymill.stages import DEAL_STAGES, OPEN_STAGES, WON


def count_stage_transitions(events: DataFrame) -> DataFrame:
    """Count distinct events by stage ``position`` and the customer's ``previous`` position.

    To limit skew, events are sorted per customer and day. Only the daily transition counts are
    shuffled to a single task per customer.
    """
    stage_events = (
        customer_events(events)
        .withColumn("position", position_in("stage_name", DEAL_STAGES))
        .select("customer_id", "event_time", "position")
        .filter(F.col("position").isNotNull())
        .distinct()
    )
    day_window = Window.partitionBy("customer_id", "day").orderBy(
        "event_time", "position"
    )
    prev_stage = F.lag("position").over(day_window)
    next_stage = F.lead("position").over(day_window)
    daily_counts = (
        stage_events.withColumn("day", F.col("event_time").cast("date"))
        .withColumns({"previous": prev_stage, "ends_day": next_stage.isNull()})
        .groupBy("customer_id", "day", "ends_day", "previous", "position")
        .count()
    )
    # A day's first event has a null `previous`, so it sorts right after the last earlier event.
    customer_window = Window.partitionBy("customer_id").orderBy(
        "day", "ends_day", "previous"
    )
    return (
        daily_counts.withColumn(
            "previous", F.coalesce("previous", F.lag("position").over(customer_window))
        )
        .groupBy("previous", "position")
        .agg(F.sum("count").alias("count"))
    )


def compute_win_probabilities(events: DataFrame) -> DataFrame:
    """Compute the eventual win probability and expected remaining transitions for each stage.

    A deal ends when it is won or lost, or when its customer has no further events.
    """
    n_stages = len(DEAL_STAGES)
    n_open = len(OPEN_STAGES)
    transition_counts = np.zeros((n_stages, n_stages))
    event_counts = np.zeros(n_stages, dtype=np.int64)
    for previous, position, count in count_stage_transitions(events).collect():
        event_counts[position - 1] += count
        if previous:
            transition_counts[previous - 1, position - 1] = count
    transition_matrix = transition_counts / np.maximum(event_counts, 1)[:, None]
    fundamental_matrix = np.linalg.inv(
        np.eye(n_open) - transition_matrix[:n_open, :n_open]
    )
    win_probs = np.array([float(stage == WON) for stage in DEAL_STAGES])
    expected_steps = np.zeros(n_stages)
    win_probs[:n_open] = (
        fundamental_matrix @ transition_matrix[:n_open, DEAL_STAGES.index(WON)]
    )
    expected_steps[:n_open] = fundamental_matrix.sum(axis=1)
    stage_stats = pa.table(
        [list(DEAL_STAGES), event_counts, win_probs, expected_steps],
        names=["stage", "event_count", "win_probability", "expected_moves"],
    )
    return events.sparkSession.createDataFrame(stage_stats).filter(
        F.col("event_count") > 0
    )


def weighted_open_deals(events: DataFrame, snapshot: datetime) -> DataFrame:
    """Return the deal count, total value and probability-weighted value for each open stage."""
    stage_stats = (
        open_deals(events, snapshot)
        .groupBy("stage")
        .agg(
            F.count("*").alias("deals"),
            F.avg("idle_days").alias("mean_idle_days"),
            sum_money("deal_value").alias("open_value"),
        )
    )
    win_probs = compute_win_probabilities(events).select("stage", "win_probability")
    expected_value = F.col("open_value") * F.col("win_probability")
    return stage_stats.join(win_probs, "stage").withColumn(
        "expected_value", expected_value
    )


def project_tiers(
    logins: DataFrame, first_run: date, last_run: date, weeks: int = 26
) -> DataFrame:
    """Project the expected customer count per tier for the ``weeks`` after ``last_run``.

    Transition probabilities are estimated from the weekly runs since ``first_run`` and assumed
    constant. A tier with no observed outgoing transitions is treated as an absorbing state.
    """
    transitions = (
        weekly_tier_transitions(logins, first_run, last_run)
        .groupBy("from_tier", "to_tier")
        .agg(
            F.sum("customers"),
            sum_if(F.datediff(F.lit(last_run), "run_date") < 7, "customers"),
        )
    )
    transition_counts = np.zeros((len(TIERS), len(TIERS)))
    tier_counts = np.zeros(len(TIERS))
    for from_tier, to_tier, customer_count, last_run_count in transitions.collect():
        tier_counts[TIERS.index(to_tier)] += last_run_count
        if from_tier:
            transition_counts[TIERS.index(from_tier), TIERS.index(to_tier)] = (
                customer_count
            )
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    weeks_ahead = np.arange(weeks + 1, dtype=np.int32)
    projection = {
        "weeks_ahead": weeks_ahead.repeat(len(TIERS)),
        "churn_risk_tier": list(TIERS) * len(weeks_ahead),
        "expected_customers": np.hstack(
            [
                tier_counts @ np.linalg.matrix_power(transition_matrix, n)
                for n in weeks_ahead
            ]
        ),
    }
    return logins.sparkSession.createDataFrame(pa.table(projection))
