"""Predict a lead's 60-day win probability from the data available after its first week."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import DAY_SECONDS, in_range
from tallymill.functions.numbers import zero_if_null
from tallymill.functions.text import normalize_name
from tallymill.models.training import train_classifier, with_probability
from tallymill.operators.activity import build_login_bitmaps
from tallymill.operators.day_sets import DaySet
from tallymill.plans.sales.deals import seconds_to_win, with_time_since_first_lead
from tallymill.plans.sales.events import customer_events
from tallymill.stages import DEAL_STAGES, ON_HOLD

OBSERVED_DAYS = 7
WIN_WITHIN_DAYS = 60
_STAGE_FLAGS = {normalize_name(stage): stage for stage in (*DEAL_STAGES[1:], ON_HOLD)}


def build_lead_examples(events: DataFrame, logins: DataFrame) -> DataFrame:
    """Return the date, ``won`` label and early features of each customer's first lead."""
    is_observed = F.col("lead_seconds").between(0, OBSERVED_DAYS * DAY_SECONDS)
    stage_counts = [
        F.count_if(is_observed & (F.col("stage_name") == stage)).alias(flag)
        for flag, stage in _STAGE_FLAGS.items()
    ]
    leads = (
        with_time_since_first_lead(customer_events(events))
        .groupBy("customer_id")
        .agg(
            F.min("lead_time").cast("date").alias("lead_date"),
            (seconds_to_win() <= WIN_WITHIN_DAYS * DAY_SECONDS)
            .eqNullSafe(True)
            .alias("won"),
            F.max(F.when(is_observed, F.col("deal_value"))).alias("deal_value"),
            *stage_counts,
        )
    )
    features = [expr.cast("double").alias(name) for name, expr in _features().items()]
    return (
        leads.join(build_login_bitmaps(logins), "customer_id", "left")
        .groupBy(*leads.columns)
        .agg(
            _count_login_days(-30, -1).alias("days_before"),
            _count_login_days(0, OBSERVED_DAYS).alias("days_after"),
        )
        .select("customer_id", "lead_date", "won", *features)
    )


def train_lead_model(examples: DataFrame, cutoff: date, model_path: str) -> None:
    """Train on `build_lead_examples` rows before ``cutoff``, which should be 60 days ago."""
    train_classifier(
        examples.filter(F.col("lead_date") < cutoff),
        list(_features()),
        "won",
        model_path,
    )


def score_leads(
    examples: DataFrame, start: date, end: date, model_path: str
) -> DataFrame:
    """Predict ``win_probability`` for the `build_lead_examples` rows in a date range."""
    leads_in_range = examples.filter(in_range("lead_date", start, end))
    scored = with_probability(leads_in_range, model_path, "win_probability")
    return scored.select("customer_id", "lead_date", "won", "win_probability")


def _count_login_days(start_offset: int, end_offset: int) -> Column:
    """Return an aggregate that counts login days between two day offsets from the lead date."""
    lead_date = F.col("lead_date")
    login_days = (
        DaySet.stored().since(lead_date + start_offset).up_to(lead_date + end_offset)
    )
    return zero_if_null(F.sum(login_days.size()))


def _features() -> dict[str, Column]:
    return {f"reached_{flag}": F.col(flag) > 0 for flag in _STAGE_FLAGS} | {
        "deal_size": F.log1p(F.greatest("deal_value", F.lit(0))),
        "no_deal_value": F.col("deal_value").isNull(),
        "use_before": F.log1p("days_before"),
        "use_after": F.log1p("days_after"),
        "any_use": F.col("days_before") + F.col("days_after") > 0,
    }
