"""Point-in-time churn risk reports: summaries, rule comparisons and threshold backtesting."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import value_at
from tallymill.functions.numbers import percent, sum_if, sum_money
from tallymill.operators import rfm, tiers
from tallymill.operators.accounts import (
    active_accounts,
    customer_mrr,
    first_cancellations,
    filter_active,
)
from tallymill.operators.activity import login_recency, with_current_tier
from tallymill.operators.joins import join_lookup
from tallymill.operators.periods import fill_missing_periods
from tallymill.plans.churn.weekly_job import (
    CORRECTED_RULES,
    LEGACY_RULES,
    ChurnRules,
    recent_logins,
    score_accounts,
)

CHURN_HORIZON = timedelta(days=90)


def risk_summary(
    accounts: DataFrame,
    logins: DataFrame,
    run_date: date,
    rules: ChurnRules = LEGACY_RULES,
) -> DataFrame:
    """Count all accounts and those with no qualifying login per tier, most frequent tier first."""
    recency = recent_logins(logins, run_date, rules)
    activity = join_lookup(active_accounts(accounts), recency, ["customer_id"])
    tier_counts = (
        score_accounts(activity, rules=rules)
        .groupBy("churn_risk_tier")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(F.col("days_since_login").isNull()).alias("without_login"),
        )
    )
    tier_struct = F.struct(-F.col("accounts"), *tier_counts.columns)
    return (
        tier_counts.agg(F.sort_array(F.collect_list(tier_struct)).alias("four_tiers"))
        .select(F.posexplode("four_tiers").alias("index", "tier"))
        .select(
            *[f"tier.{name}" for name in tier_counts.columns],
            (F.col("index") + 1).alias("tier_rank"),
        )
    )


def compare_thresholds(
    accounts: DataFrame, logins: DataFrame, run_date: date, thresholds: tiers.Thresholds
) -> DataFrame:
    """Return each customer's tier under both the default and the given thresholds."""
    recency = login_recency(logins, run_date, keep_later=True)
    customers = (
        accounts.select("customer_id").distinct().join(recency, "customer_id", "left")
    )
    return customers.select(
        "customer_id",
        "days_since_login",
        tiers.churn_tier("days_since_login").alias("default_tier"),
        tiers.churn_tier("days_since_login", thresholds).alias("custom_tier"),
    )


def compare_rules(accounts: DataFrame, logins: DataFrame, run_date: date) -> DataFrame:
    """Aggregate active accounts and MRR by their tiers under the legacy and corrected rules."""
    rule_sets = {"established": LEGACY_RULES, "corrected": CORRECTED_RULES}
    legacy_recency, corrected_recency = (
        recent_logins(logins, run_date, rules).select(
            "customer_id", F.col("days_since_login").alias(name)
        )
        for name, rules in rule_sets.items()
    )
    recency = legacy_recency.join(corrected_recency, "customer_id", "full")
    tier_cols = [
        tiers.churn_tier(name, missing=rules.no_login_tier).alias(f"{name}_tier")
        for name, rules in rule_sets.items()
    ]
    return (
        join_lookup(active_accounts(accounts), recency, ["customer_id"])
        .groupBy(*tier_cols)
        .agg(F.count("*").alias("accounts"), sum_money("mrr").alias("total_mrr"))
    )


def tiers_with_rfm(
    accounts: DataFrame, logins: DataFrame, transactions: DataFrame, run_date: date
) -> DataFrame:
    """Join active customers' tiers and priorities to RFM scores based on all paying customers."""
    customers = with_current_tier(
        customer_mrr(filter_active(accounts)), logins, run_date
    )
    return customers.join(
        rfm.rfm_scores(transactions, run_date), "customer_id", "left"
    ).select(
        "customer_id",
        "churn_risk_tier",
        tiers.priority_score("mrr").alias("priority_score"),
        *rfm.SCORE_COLUMNS,
    )


def revenue_at_risk(
    accounts: DataFrame, logins: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate active accounts and their at-risk MRR by segment and plan, with subtotals."""
    is_flagged = F.col("churn_risk_tier") != tiers.ACTIVE
    grains = ("segment_plan", "segment", "plan", "all")
    return (
        with_current_tier(active_accounts(accounts), logins, run_date)
        .cube("segment", "plan_type")
        .agg(
            value_at(F.grouping_id().cast("int") + 1, grains).alias("grain"),
            F.count("*").alias("accounts"),
            F.count_if(is_flagged).alias("flagged_accounts"),
            F.count_if(F.col("churn_risk_tier") == tiers.HIGH).alias(
                "high_risk_accounts"
            ),
            sum_money("mrr").alias("total_mrr"),
            sum_money(F.when(is_flagged, F.col("mrr"))).alias("flagged_mrr"),
        )
        .select(
            "grain",
            "segment",
            "plan_type",
            "accounts",
            "flagged_accounts",
            "high_risk_accounts",
            "total_mrr",
            "flagged_mrr",
            tiers.exceeds_alert_threshold("high_risk_accounts", "accounts").alias(
                "alert"
            ),
        )
    )


def label_churn_outcomes(
    customers: DataFrame, cancellations: DataFrame, cutoff: date
) -> DataFrame:
    """Keep customers not churned by ``cutoff`` and label those who ``cancelled`` within 90 days."""
    cancelled_date = F.col("cancelled_date")
    return (
        customers.join(first_cancellations(cancellations), "customer_id", "left")
        .filter(cancelled_date.isNull() | (cancelled_date > cutoff))
        .withColumn(
            "cancelled",
            cancelled_date.isNotNull() & (cancelled_date <= cutoff + CHURN_HORIZON),
        )
        .drop("cancelled_date")
    )


def backtest_thresholds(
    accounts: DataFrame,
    logins: DataFrame,
    cancellations: DataFrame,
    cutoff: date,
    max_days: int = 120,
) -> DataFrame:
    """Compute precision and recall per inactivity threshold for cancellations after ``cutoff``."""
    customers = login_recency(logins, cutoff).join(
        accounts.select("customer_id").distinct(), "customer_id"
    )
    capped_days_inactive = F.least("days_since_login", F.lit(max_days + 1))
    label_counts = (
        label_churn_outcomes(customers, cancellations, cutoff)
        .groupBy(capped_days_inactive.alias("idle"), "cancelled")
        .count()
    )
    thresholds = F.explode(F.sequence(F.lit(1), F.lit(max_days))).alias(
        "threshold_days"
    )
    is_flagged = F.col("idle") > F.col("threshold_days")
    is_cancelled = F.col("cancelled")
    outcomes = (
        label_counts.select("*", thresholds)
        .groupBy("threshold_days")
        .agg(
            sum_if(is_flagged, "count").alias("flagged"),
            sum_if(is_flagged & is_cancelled, "count").alias("caught"),
            sum_if(~is_flagged & is_cancelled, "count").alias("missed"),
        )
    )
    return fill_missing_periods(
        accounts.sparkSession.range(1).select(thresholds), outcomes
    ).withColumns(
        {
            "precision_pct": percent("caught", "flagged"),
            "recall_pct": percent("caught", F.col("caught") + F.col("missed")),
        }
    )
