"""Churn risk tiers based on days since last login, account priority scores and high-risk alerts."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, lookup
from tallymill.functions.numbers import finite, percent_or_zero, zero_if_null

Thresholds = Mapping[str, float]

# Tiers from highest to lowest risk, their inactivity thresholds in days (exclusive), their priority
# score weights, and the percentage of high-risk accounts above which a run raises an alert.
TIERS = HIGH, MEDIUM, LOW, ACTIVE = ("high_risk", "medium_risk", "low_risk", "active")
DEFAULT_THRESHOLDS: Thresholds = MappingProxyType({"high": 90, "medium": 60, "low": 30})
TIER_WEIGHTS = {HIGH: 3, MEDIUM: 2, LOW: 1, ACTIVE: 0}
ALERT_PCT = 5.0


def churn_tier(
    days_inactive: ColumnOrName,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    missing: str | None = ACTIVE,
) -> Column:
    """Return the highest tier whose threshold ``days_inactive`` exceeds; ``missing`` if unknown."""
    if missing_levels := [
        level for level in DEFAULT_THRESHOLDS if thresholds.get(level) is None
    ]:
        raise ValueError(f"The churn thresholds lack {missing_levels}")
    days = finite(days_inactive)
    return (
        F.when(days.isNull(), missing)
        .when(days > thresholds["high"], HIGH)
        .when(days > thresholds["medium"], MEDIUM)
        .when(days > thresholds["low"], LOW)
        .otherwise(ACTIVE)
    )


def with_churn_tier(
    df: DataFrame,
    days_col: str = "days_since_login",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    missing: str = ACTIVE,
) -> DataFrame:
    """Add a ``churn_risk_tier`` column computed by `churn_tier`."""
    return df.withColumn("churn_risk_tier", churn_tier(days_col, thresholds, missing))


def priority_score(mrr: ColumnOrName, tier: ColumnOrName = "churn_risk_tier") -> Column:
    """Return MRR multiplied by the tier weight, treating missing MRR as 0."""
    # Adding 0 normalizes the -0.0 produced by negative MRR in the active tier to 0.0.
    return zero_if_null(finite(mrr)) * lookup(tier, TIER_WEIGHTS) + 0


def exceeds_alert_threshold(
    high_risk_count: ColumnOrName, total_count: ColumnOrName
) -> Column:
    """Return whether the percentage of high-risk accounts is strictly above `ALERT_PCT`."""
    return percent_or_zero(high_risk_count, total_count) > ALERT_PCT


def tier_distribution(scores: DataFrame) -> DataFrame:
    """Count the ``accounts`` in each tier present in ``scores``, most frequent first."""
    counts = scores.groupBy("churn_risk_tier").agg(F.count("*").alias("accounts"))
    return counts.orderBy(F.desc("accounts"), "churn_risk_tier")


def summarize_high_risk(scores: DataFrame) -> DataFrame:
    """Return one row with total ``accounts``, per-tier counts, ``high_risk_pct`` and ``alert``."""
    tier_counts = [
        F.count_if(F.col("churn_risk_tier") == tier).alias(tier) for tier in TIERS
    ]
    return with_high_risk_alert(
        scores.agg(F.count("*").alias("accounts"), *tier_counts)
    )


def with_high_risk_alert(counts: DataFrame) -> DataFrame:
    """Add ``high_risk_pct`` and ``alert`` based on the ``accounts`` and ``high_risk`` counts."""
    return counts.withColumns(
        {
            "high_risk_pct": percent_or_zero(HIGH, "accounts"),
            "alert": exceeds_alert_threshold(HIGH, "accounts"),
        }
    )
