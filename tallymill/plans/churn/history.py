"""Weekly churn tier history: alert replay and tier migration."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numbers import (
    from_cents,
    zero_if_null,
    sum_cents,
    sum_if,
    to_cents,
)
from tallymill.operators import tiers
from tallymill.operators.accounts import active_accounts, customer_mrr, filter_active
from tallymill.operators.activity import filter_valid_logins, weekly_tier_transitions
from tallymill.operators.cleaning import add_constant_columns
from tallymill.operators.joins import join_lookup
from tallymill.operators.periods import build_calendar, fill_missing_periods
from tallymill.plans.churn.weekly_job import (
    CORRECTED_RULES,
    RECENT_DAYS,
    customer_activity,
    score_accounts,
)
from tallymill.sinks import Mode, Table, Warehouse
from tallymill.storage import materialize

log = logging.getLogger(__name__)

ALERTS_TABLE = Table(
    "churn_replay",
    "churn_alerts",
    "run_date date, accounts bigint, high_risk bigint, medium_risk bigint, low_risk bigint, "
    "active bigint, high_risk_pct double",
)
REPLAYED_SCORES_TABLE = Table(
    "churn_replay",
    "churn_risk_scores",
    "customer_id bigint, account_name string, plan_type string, mrr double, segment string, "
    "csm_owner string, days_since_login int, transactions_last_90d bigint, spend_last_90d double, "
    "churn_risk_tier string, priority_score double, scored_date date",
)


def weekly_alert_summary(
    accounts: DataFrame, logins: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Return tier counts and alert status per weekly run, for accounts with a login by then."""
    account_counts = (
        active_accounts(accounts).groupBy("customer_id").agg(F.count("*").alias("rows"))
    )
    tier_counts = (
        weekly_tier_transitions(logins, first_run, last_run, account_counts, ["rows"])
        .groupBy("run_date")
        .agg(
            F.sum("rows").alias("accounts"),
            *[
                sum_if(F.col("to_tier") == tier, "rows").alias(tier)
                for tier in tiers.TIERS
            ],
        )
    )
    calendar = build_calendar(
        accounts.sparkSession, "run_date", first_run, last_run, "7 days"
    )
    return tiers.with_high_risk_alert(fill_missing_periods(calendar, tier_counts))


def replay_weekly_runs(
    accounts: DataFrame,
    logins: DataFrame,
    transactions: DataFrame,
    warehouse: Warehouse,
    first_run: date,
    last_run: date,
) -> DataFrame:
    """Replay the weekly runs and write the alerts and scores they would have produced.

    Returns `weekly_alert_summary` plus ``stored_scored_date`` (the latest run to date with accounts
    and no alert) and the recent transaction and spend totals of that run's scores. Each such run
    overwrites the scores table, so only the last one's scores are written.
    """
    summary = materialize(weekly_alert_summary(accounts, logins, first_run, last_run))
    alert_count = ALERTS_TABLE.load(
        warehouse, summary.filter("alert"), Mode.REPLACE, skip_empty=False
    )
    load_dates = [
        row.run_date for row in summary.filter("accounts > 0 AND NOT alert").collect()
    ]
    log.info(
        "%d runs raised an alert and %d stored their scores",
        alert_count,
        len(load_dates),
    )
    if load_dates:
        activity = customer_activity(
            accounts, logins, transactions, max(load_dates), CORRECTED_RULES
        )
        scores = score_accounts(activity.dropna(subset="days_since_login"))
        scores = add_constant_columns(scores, scored_date=max(load_dates))
        REPLAYED_SCORES_TABLE.load(warehouse, scores, Mode.REPLACE, skip_empty=False)
    run_dates = F.lit(load_dates).cast("array<date>")
    latest_load_date = F.array_max(
        F.filter(run_dates, lambda day: day <= F.col("run_date"))
    )
    has_scores = F.col("stored_scored_date").isNotNull()
    totals = _recent_transaction_totals(accounts, logins, transactions, run_dates)
    return join_lookup(
        summary.withColumn("stored_scored_date", latest_load_date),
        totals,
        ["stored_scored_date"],
    ).withColumns(
        {name: F.when(has_scores, zero_if_null(name)) for name in totals.columns[1:]}
    )


def tier_migration(
    accounts: DataFrame, logins: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Aggregate active customers and MRR by weekly tier transition, excluding the first run."""
    customers = customer_mrr(filter_active(accounts)).withColumn(
        "cents", to_cents("mrr")
    )
    transitions = weekly_tier_transitions(
        logins, first_run, last_run, customers, ["cents"]
    )
    return transitions.filter(F.col("run_date") > first_run).select(
        "run_date",
        F.coalesce("from_tier", F.lit("new")).alias("from_tier"),
        "to_tier",
        "customers",
        from_cents("cents").alias("total_mrr"),
    )


def _recent_transaction_totals(
    accounts: DataFrame, logins: DataFrame, transactions: DataFrame, run_dates: Column
) -> DataFrame:
    """Sum recent transactions and spend over each run's scored accounts, in one pass for all runs.

    A transaction with line items on several dates is counted once, on the earliest date within
    the lookback window.
    """
    scored_date = F.col("stored_scored_date")
    transaction_date = F.col("transaction_date")
    first_logins = (
        filter_valid_logins(logins)
        .groupBy("customer_id")
        .agg(F.min("login_date").alias("since"))
    )
    account_counts = (
        active_accounts(accounts).groupBy("customer_id").agg(F.count("*").alias("rows"))
    )
    transaction_window = Window.partitionBy("customer_id", "transaction_id").orderBy(
        transaction_date
    )
    purchases = (
        transactions.dropna(subset=["customer_id", "transaction_date"])
        .groupBy("customer_id", "transaction_id", transaction_date)
        .agg(sum_cents("amount").alias("cents"))
        .withColumn("earlier_day", F.lag(transaction_date).over(transaction_window))
    )

    def is_included_in_run(run_date: Column) -> Column:
        return (run_date >= F.col("since")) & F.datediff(
            run_date, transaction_date
        ).between(0, RECENT_DAYS)

    is_first_in_lookback = F.coalesce(
        F.datediff(scored_date, "earlier_day") > RECENT_DAYS, F.lit(True)
    )
    return (
        join_lookup(
            purchases,
            account_counts.join(first_logins, "customer_id"),
            ["customer_id"],
            "inner",
        )
        .withColumn(
            "stored_scored_date", F.explode(F.filter(run_dates, is_included_in_run))
        )
        .groupBy(scored_date)
        .agg(
            sum_if(is_first_in_lookback, "rows").alias("stored_transactions"),
            from_cents(F.sum(F.col("cents") * F.col("rows"))).alias("stored_spend"),
        )
    )
