"""Weekly churn job: score accounts on recent activity, check for alerts and load the scores."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import from_cents, zero_if_null
from tallymill.operators import tiers
from tallymill.operators.accounts import ACCOUNT_COLUMNS, active_accounts
from tallymill.operators.activity import login_recency, recent_purchases
from tallymill.operators.cleaning import require_columns, add_constant_columns
from tallymill.operators.joins import join_lookup
from tallymill.sinks import Mode, Table, Warehouse
from tallymill.storage import materialize

log = logging.getLogger(__name__)

RECENT_DAYS = 90
SCORES_TABLE = Table(
    "analytics_output",
    "churn_risk_scores",
    "customer_id bigint, account_name string, plan_type string, mrr double, segment string, "
    "csm_owner string, days_since_login int, transactions_last_90d bigint, spend_last_90d double, "
    "churn_risk_tier string, priority_score double, scored_date date, alert boolean",
)


@dataclass(frozen=True)
class ChurnRules:
    """Business rules for the churn job. The defaults preserve legacy results, including known bugs.

    By default, only the last 90 days of logins are read and accounts with no login in that window
    are classified as active, so no account is ever high risk. Spend is multiplied by the account's
    recent login count and duplicate row count, reproducing the fan-out of a naive three-table
    join. Each option fixes one bug.
    """

    all_login_history: bool = False
    no_login_is_high_risk: bool = False
    ignore_future_rows: bool = False
    true_spend: bool = False
    load_on_alert: bool = False

    @property
    def no_login_tier(self) -> str:
        """The tier assigned to accounts with no qualifying login."""
        return tiers.HIGH if self.no_login_is_high_risk else tiers.ACTIVE


LEGACY_RULES = ChurnRules()
CORRECTED_RULES = ChurnRules(
    all_login_history=True,
    no_login_is_high_risk=True,
    ignore_future_rows=True,
    true_spend=True,
    load_on_alert=True,
)


@dataclass
class ChurnRun:
    """The result of a churn job run. ``rows_loaded`` is 0 if the existing scores were kept."""

    run_date: date
    accounts_per_tier: dict[str, int]
    high_risk_pct: float
    alert: bool
    rows_loaded: int = 0


def log_alert(run: ChurnRun) -> None:
    """Log a churn alert as a warning. This is the default alert handler."""
    message = "Churn alert on %s: %.1f%% of the accounts are at high risk, %s"
    log.warning(message, run.run_date, run.high_risk_pct, run.accounts_per_tier)


def run_churn_job(
    accounts: DataFrame | str,
    logins: DataFrame | str,
    transactions: DataFrame | str,
    warehouse: Warehouse,
    run_date: date,
    *,
    thresholds: tiers.Thresholds = tiers.DEFAULT_THRESHOLDS,
    rules: ChurnRules = LEGACY_RULES,
    table: Table | str = SCORES_TABLE,
    on_alert: Callable[[ChurnRun], None] = log_alert,
) -> ChurnRun:
    """Score the active accounts and overwrite the scores table, unless an alert blocks the load.

    Scores are materialized before the table is modified, and an empty result leaves it unchanged.
    Sources and the target can be given as ``dataset.table``.
    """
    sources = map(warehouse.source, (accounts, logins, transactions))
    activity = customer_activity(*sources, run_date, rules)
    scores = materialize(score_accounts(activity, thresholds, rules))
    summary = tiers.summarize_high_risk(scores).first()
    tier_counts = {tier: summary[tier] for tier in tiers.TIERS}
    run = ChurnRun(run_date, tier_counts, summary.high_risk_pct, summary.alert)
    log.info("Accounts per tier on %s: %s", run_date, tier_counts)
    if run.alert:
        on_alert(run)
    if rules.load_on_alert or not run.alert:
        output = add_constant_columns(scores, scored_date=run_date, alert=run.alert)
        run.rows_loaded = SCORES_TABLE.redirected(table).load(
            warehouse, output, Mode.REPLACE
        )
    return run


def recent_logins(logins: DataFrame, run_date: date, rules: ChurnRules) -> DataFrame:
    """Compute `login_recency` over the logins that qualify under ``rules``."""
    lookback_days = None if rules.all_login_history else RECENT_DAYS
    return login_recency(
        logins, run_date, lookback_days, keep_later=not rules.ignore_future_rows
    )


def customer_activity(
    accounts: DataFrame,
    logins: DataFrame,
    transactions: DataFrame,
    run_date: date,
    rules: ChurnRules = LEGACY_RULES,
) -> DataFrame:
    """Return deduplicated active accounts with login recency, recent transactions and spend."""
    require_columns(accounts, [*ACCOUNT_COLUMNS, "is_active"], "The accounts table")
    require_columns(logins, ["customer_id", "login_date"], "The logins table")
    require_columns(
        transactions,
        ["transaction_id", "customer_id", "transaction_date", "amount"],
        "The transactions table",
    )
    purchases = recent_purchases(
        transactions, run_date, RECENT_DAYS, keep_later=not rules.ignore_future_rows
    )
    customer_metrics = recent_logins(logins, run_date, rules).join(
        purchases, "customer_id", "full"
    )
    spend_cents = F.col("spend_cents").cast("double")
    if not rules.true_spend:
        spend_cents = spend_cents * F.coalesce("login_rows", F.lit(1)) * F.col("copies")
    return join_lookup(
        active_accounts(accounts), customer_metrics, ["customer_id"]
    ).select(
        *ACCOUNT_COLUMNS,
        "days_since_login",
        zero_if_null("transactions").alias("transactions_last_90d"),
        from_cents(spend_cents).alias("spend_last_90d"),
    )


def score_accounts(
    activity: DataFrame,
    thresholds: tiers.Thresholds = tiers.DEFAULT_THRESHOLDS,
    rules: ChurnRules = LEGACY_RULES,
) -> DataFrame:
    """Add ``churn_risk_tier`` and ``priority_score`` based on ``days_since_login`` and ``mrr``."""
    tiered = tiers.with_churn_tier(
        activity, "days_since_login", thresholds, rules.no_login_tier
    )
    return tiered.withColumn("priority_score", tiers.priority_score("mrr"))
