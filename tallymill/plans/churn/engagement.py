"""Customer engagement, retention and attrition metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import calendar_days_since, in_range
from tallymill.functions.numbers import (
    from_cents,
    percent_or_zero,
    percent,
    sum_cents,
    sum_if,
)
from tallymill.operators import tiers
from tallymill.operators.accounts import (
    customer_mrr,
    first_cancellations,
    with_segments,
)
from tallymill.operators.activity import (
    filter_valid_logins,
    build_login_bitmaps,
    with_last_login,
)
from tallymill.operators.cleaning import nan_as_null
from tallymill.operators.day_sets import unpack_days
from tallymill.operators.periods import (
    build_calendar,
    date_sequence,
    count_trailing_distinct,
    fill_missing_periods,
)
from tallymill.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    heavy_hitters,
)

ATTRITION_TARGET_PCT = 2.0


def daily_active_customers(logins: DataFrame, start: date, end: date) -> DataFrame:
    """Return daily login counts and exact active customer counts for each inactivity threshold."""
    threshold_days = sorted(tiers.DEFAULT_THRESHOLDS.values())
    window_sizes = {"customers": 1} | {
        f"within_{days}d": days + 1 for days in threshold_days
    }
    logins_in_range = _filter_logins_between(
        logins, start - timedelta(threshold_days[-1]), end
    )
    active_counts = count_trailing_distinct(
        logins_in_range, "customer_id", "login_date", window_sizes
    )
    login_counts = logins_in_range.groupBy("login_date").agg(
        F.count("*").alias("logins")
    )
    calendar = build_calendar(logins.sparkSession, "login_date", start, end, "1 day")
    filled = fill_missing_periods(
        calendar,
        login_counts.join(active_counts.drop("visited"), "login_date", "right"),
    )
    return filled.withColumnRenamed("login_date", "activity_date")


def estimate_active_customers(
    logins: DataFrame,
    accounts: DataFrame,
    start: date,
    end: date,
    lookback_days: int = 30,
) -> DataFrame:
    """Estimate distinct customers with a login within ``lookback_days``, per day and segment.

    Rolling windows are computed by merging daily sketches for each segment.
    """
    bitmaps = build_login_bitmaps(
        _filter_logins_between(logins, start - timedelta(lookback_days), end)
    )
    activity_dates = F.sequence("login_date", F.date_add("login_date", lookback_days))
    return (
        unpack_days(with_segments(bitmaps, accounts), "login_date")
        .groupBy("login_date", "segment")
        .agg(distinct_sketch("customer_id").alias("customers"))
        .withColumn("activity_date", F.explode(activity_dates))
        .filter(in_range("activity_date", start, end))
        .groupBy("activity_date", "segment")
        .agg(distinct_estimate("customers").alias("customers_estimate"))
    )


def heavy_login_sources(
    logins: DataFrame, min_share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find customers with at least ``min_share`` of a month's logins; see `heavy_hitters`."""
    logins_with_month = filter_valid_logins(logins).withColumn(
        "month_start", F.trunc("login_date", "month")
    )
    top_customers = heavy_hitters(
        logins_with_month, "customer_id", ["month_start"], min_share, error
    )
    return top_customers.withColumnsRenamed(
        {"estimate": "logins_estimate", "group_rows": "month_logins"}
    )


def retention_cohorts(logins: DataFrame, start: date, end: date) -> DataFrame:
    """Compute monthly login retention, with cohorts based on the first login in the date range."""
    activity_patterns = (
        _filter_logins_between(logins, start, end)
        .select("customer_id", F.trunc("login_date", "month").alias("month"))
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("month")).alias("months"))
        .groupBy("months")
        .count()
    )
    cohort_month = F.col("months")[0]
    retention_months = date_sequence(cohort_month, end, "1 month")
    return (
        activity_patterns.select(
            "*", F.posexplode(retention_months).alias("months_later", "month")
        )
        .groupBy(cohort_month.alias("cohort_month"), "months_later")
        .agg(
            F.sum("count").alias("cohort_size"),
            sum_if(F.array_contains("months", F.col("month")), "count").alias(
                "retained"
            ),
        )
        .withColumn("retention_pct", percent("retained", "cohort_size"))
    )


def attrition(
    accounts: DataFrame,
    logins: DataFrame,
    cancellations: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Compute the opening customer count, churned customers and lost MRR for each month.

    A customer's lifetime runs from their first login to their first cancellation.
    """
    start = start.replace(day=1)
    first_logins = (
        filter_valid_logins(logins)
        .groupBy("customer_id")
        .agg(F.min("login_date").alias("start"))
    )
    lifetimes = (
        customer_mrr(accounts)
        .join(first_logins, "customer_id")
        .join(first_cancellations(cancellations), "customer_id", "left")
        .groupBy(
            F.trunc("start", "month").alias("started"),
            F.trunc("cancelled_date", "month").alias("ended"),
        )
        .agg(F.count("*").alias("customers"), sum_cents("mrr").alias("cents"))
    )
    month = F.col("month_start")
    churn_month = F.col("ended")
    monthly_totals = (
        lifetimes.withColumn(
            "month_start", F.explode(date_sequence(start, end, "1 month"))
        )
        .filter(
            (F.col("started") < month) & (churn_month.isNull() | (churn_month >= month))
        )
        .groupBy(month)
        .agg(
            F.sum("customers").alias("opening_customers"),
            sum_if(churn_month == month, "customers").alias("lost_customers"),
            from_cents(sum_if(churn_month == month, "cents")).alias("lost_mrr"),
        )
    )
    return (
        fill_missing_periods(
            build_calendar(accounts.sparkSession, "month_start", start, end, "1 month"),
            monthly_totals,
        )
        .withColumn(
            "attrition_pct", percent_or_zero("lost_customers", "opening_customers")
        )
        .withColumn("above_target", F.col("attrition_pct") > ATTRITION_TARGET_PCT)
    )


def tier_at_purchase(transactions: DataFrame, logins: DataFrame) -> DataFrame:
    """Add the customer's tier as of each transaction date; null if the customer or date is null."""
    has_join_keys = (
        F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
    )
    days_inactive = calendar_days_since("last_login_date", F.col("transaction_date"))
    return with_last_login(
        nan_as_null(transactions), logins, "transaction_date"
    ).withColumns(
        {
            "days_since_login": days_inactive,
            "churn_risk_tier": F.when(
                has_join_keys, tiers.churn_tier(days_inactive, missing=tiers.HIGH)
            ),
        }
    )


def _filter_logins_between(logins: DataFrame, start: date, end: date) -> DataFrame:
    return filter_valid_logins(logins).filter(in_range("login_date", start, end))
