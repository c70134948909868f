"""Predefined churn queries over a directory of raw tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import tiers
from tallymill.operators.accounts import active_accounts
from tallymill.operators.activity import login_recency, with_current_tier
from tallymill.plans.churn import engagement, follow_up, history, risk, weekly_job
from tallymill.plans.churn.state_history import (
    STATE_HISTORY_TABLE,
    update_state_history,
)
from tallymill.plans.churn.weekly_job import (
    CORRECTED_RULES,
    SCORES_TABLE,
    run_churn_job,
)
from tallymill.sinks import Warehouse
from tallymill.sources.tables import (
    THIRD_QUARTER_END,
    YEAR_END,
    YEAR_START,
    read_table,
    read_tables,
)
from tallymill.storage import create_scratch_folder

USAGE_TABLES = ("customer_accounts", "customer_logins")
STRICTER_THRESHOLDS = {"high": 50, "medium": 20, "low": 5}
SECOND_MONTH = date(2024, 8, 1)


def churn_scores_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly churn job with the legacy rules and return the scores table."""
    sources = read_tables(spark, data_dir, *USAGE_TABLES, "customer_transactions")
    warehouse = Warehouse.temporary(spark)
    run_churn_job(*sources, warehouse, YEAR_END)
    return SCORES_TABLE.read(warehouse).drop("alert")


def churn_scores_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly churn job with the corrected rules and return the scores table."""
    sources = read_tables(spark, data_dir, *USAGE_TABLES, "customer_transactions")
    warehouse = Warehouse.temporary(spark)
    run_churn_job(*sources, warehouse, YEAR_END, rules=CORRECTED_RULES)
    return SCORES_TABLE.read(warehouse)


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn job's input: each active account's recent logins and purchases."""
    sources = read_tables(spark, data_dir, *USAGE_TABLES, "customer_transactions")
    return weekly_job.customer_activity(*sources, YEAR_END)


def churn_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return login recency and tier for every customer with a login, even without an account."""
    recency = login_recency(read_table(spark, data_dir, "customer_logins"), YEAR_END)
    return tiers.with_churn_tier(recency.drop("login_rows"))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active accounts per tier using the full login history, most frequent first."""
    accounts, logins = read_tables(spark, data_dir, *USAGE_TABLES)
    return tiers.tier_distribution(
        with_current_tier(active_accounts(accounts), logins, YEAR_END)
    )


def high_risk_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of active accounts at high risk at year end and the alert status."""
    accounts, logins = read_tables(spark, data_dir, *USAGE_TABLES)
    return tiers.summarize_high_risk(
        with_current_tier(active_accounts(accounts), logins, YEAR_END)
    )


def churn_alert_weekly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the high-risk alert check for every Monday of the year."""
    sources = read_tables(spark, data_dir, *USAGE_TABLES, "customer_transactions")
    return history.replay_weekly_runs(
        *sources, Warehouse.temporary(spark), YEAR_START, YEAR_END
    )


def churn_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 churn state history from a backfill, two weekly runs and a rerun."""
    sources = read_tables(spark, data_dir, *USAGE_TABLES, "account_cancellations")
    warehouse = Warehouse.temporary(spark)
    week = timedelta(weeks=1)
    update_state_history(*sources, warehouse, YEAR_START, YEAR_END - 2 * week)
    for run_date in (YEAR_END - week, YEAR_END, YEAR_END):
        update_state_history(*sources, warehouse, run_date)
    return STATE_HISTORY_TABLE.read(warehouse)


def churn_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers and MRR by tier transition between consecutive Mondays."""
    sources = read_tables(spark, data_dir, *USAGE_TABLES)
    return history.tier_migration(*sources, YEAR_START, YEAR_END)


def churn_tiers_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's tier under the default and stricter thresholds."""
    sources = read_tables(spark, data_dir, *USAGE_TABLES)
    return risk.compare_thresholds(*sources, YEAR_END, STRICTER_THRESHOLDS)


def churn_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per tier under the legacy rules, and dormant ones misclassified as active."""
    return risk.risk_summary(*read_tables(spark, data_dir, *USAGE_TABLES), YEAR_END)


def churn_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how accounts and MRR shift between tiers under the corrected rules."""
    return risk.compare_rules(*read_tables(spark, data_dir, *USAGE_TABLES), YEAR_END)


def churn_with_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join churn tiers with RFM scores to identify high-value customers with no recent logins."""
    sources = read_tables(spark, data_dir, *USAGE_TABLES, "customer_transactions")
    return risk.tiers_with_rfm(*sources, YEAR_END)


def mrr_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate at-risk accounts and MRR by segment and plan, with all subtotals."""
    return risk.revenue_at_risk(*read_tables(spark, data_dir, *USAGE_TABLES), YEAR_END)


def churn_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per inactivity threshold against Q4 cancellations."""
    sources = read_tables(spark, data_dir, *USAGE_TABLES, "account_cancellations")
    return risk.backtest_thresholds(*sources, THIRD_QUARTER_END)


def flagged_accounts_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the CRM table on the year's last two Mondays and return the second merge result."""
    sources = read_tables(spark, data_dir, *USAGE_TABLES)
    warehouse = Warehouse.temporary(spark)
    outbox = create_scratch_folder(spark, "crm")
    follow_up.sync_flagged_customers(
        *sources, warehouse, YEAR_END - timedelta(weeks=1), outbox
    )
    return follow_up.sync_flagged_customers(*sources, warehouse, YEAR_END, outbox)


def monthly_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churned customers and lost MRR per month against the attrition target."""
    sources = read_tables(spark, data_dir, *USAGE_TABLES, "account_cancellations")
    return engagement.attrition(*sources, SECOND_MONTH, YEAR_END)


def active_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact active customer counts per day and over 30-, 60- and 90-day lookbacks."""
    logins = read_table(spark, data_dir, "customer_logins")
    return engagement.daily_active_customers(logins, YEAR_START, YEAR_END)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers over a 30-day lookback, per day and segment."""
    accounts, logins = read_tables(spark, data_dir, *USAGE_TABLES)
    return engagement.estimate_active_customers(logins, accounts, YEAR_START, YEAR_END)


def approx_heavy_login_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers with the most logins each month, which usually indicates automation."""
    return engagement.heavy_login_sources(
        read_table(spark, data_dir, "customer_logins")
    )


def login_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each monthly cohort that logs in during each subsequent month."""
    logins = read_table(spark, data_dir, "customer_logins")
    return engagement.retention_cohorts(logins, YEAR_START, YEAR_END)


def churn_tier_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the customer's tier as of the transaction date."""
    sources = read_tables(spark, data_dir, "customer_transactions", "customer_logins")
    return engagement.tier_at_purchase(*sources)
