"""Predict each customer's 90-day churn probability, as a successor to the rule-based tiers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import calendar_days_since
from tallymill.functions.numbers import zero_if_null
from tallymill.models.training import train_classifier, with_probability
from tallymill.operators.accounts import customer_mrr
from tallymill.operators.activity import filter_valid_logins
from tallymill.operators.periods import filter_trailing_days
from tallymill.plans.churn.risk import CHURN_HORIZON, label_churn_outcomes
from tallymill.storage import materialize

# Cap inactivity and tenure, since larger values would only reflect how far back the data goes.
HISTORY_DAYS = 180


def train_churn_model(
    accounts: DataFrame,
    logins: DataFrame,
    transactions: DataFrame,
    cancellations: DataFrame,
    cutoff: date,
    model_path: str,
) -> None:
    """Train on features as of 90 days before ``cutoff``, so all labels are known by ``cutoff``."""
    examples = build_churn_examples(
        accounts, logins, transactions, cancellations, cutoff - CHURN_HORIZON
    )
    train_classifier(materialize(examples), list(_features()), "cancelled", model_path)


def score_churn(
    accounts: DataFrame,
    logins: DataFrame,
    transactions: DataFrame,
    cancellations: DataFrame,
    cutoff: date,
    model_path: str,
) -> DataFrame:
    """Predict ``churn_probability`` for every customer under contract at ``cutoff``."""
    examples = build_churn_examples(
        accounts, logins, transactions, cancellations, cutoff
    )
    scored = with_probability(examples, model_path, "churn_probability")
    return scored.select("customer_id", "cancelled", "churn_probability")


def build_churn_examples(
    accounts: DataFrame,
    logins: DataFrame,
    transactions: DataFrame,
    cancellations: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Build features as of ``cutoff``, labelled with whether the customer later ``cancelled``."""
    age_days = calendar_days_since("login_date", cutoff)
    usage = (
        filter_valid_logins(logins)
        .filter(F.col("login_date") <= cutoff)
        .groupBy("customer_id")
        .agg(
            F.least(F.min(age_days), F.lit(HISTORY_DAYS)).alias("idle_days"),
            F.least(F.max(age_days), F.lit(HISTORY_DAYS)).alias("known_days"),
            F.count_if(age_days < 30).alias("month_logins"),
            F.count_if(age_days < HISTORY_DAYS).alias("history_logins"),
        )
    )
    purchases = (
        filter_trailing_days(
            transactions, "transaction_date", cutoff, 60, keep_later=False
        )
        .groupBy("customer_id")
        .agg(F.count("*").alias("recent_purchases"))
    )
    customers = customer_mrr(accounts).join(usage, "customer_id")
    examples = label_churn_outcomes(customers, cancellations, cutoff).join(
        purchases, "customer_id", "left"
    )
    features = [expr.cast("double").alias(name) for name, expr in _features().items()]
    return examples.select("customer_id", "cancelled", *features)


def _features() -> dict[str, Column]:
    idle_days = F.col("idle_days")
    login_rate = F.col("history_logins") / (F.col("known_days") - idle_days + 14)
    return {
        "idleness": F.log1p(idle_days),
        "idle_up_to_quarter": F.least(idle_days, F.lit(90)),
        "idle_beyond_quarter": F.greatest(idle_days - 90, F.lit(0)),
        "logins_missed": F.log1p(idle_days * login_rate),
        "recent_use": F.log1p("month_logins"),
        "usual_use": F.log1p(30 * login_rate),
        "recent_buying": F.log1p(zero_if_null("recent_purchases")),
        "account_size": F.log1p(F.greatest("mrr", F.lit(0))),
    }
