"""Weekly market metrics and trends. All functions expect cleaned, deduplicated reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numbers import from_cents, percent, sum_cents, to_cents
from tallymill.operators.periods import week_over_week

SERIES_KEY = ("category", "vendor_source")
WEEKLY_SERIES_KEY = ("week_ending", *SERIES_KEY)


def gmv_by_category(reports: DataFrame) -> DataFrame:
    """Count records and sum GMV (0 if all null) per week, non-null category and vendor."""
    return (
        reports.filter(F.col("category").isNotNull())
        .groupBy(*WEEKLY_SERIES_KEY)
        .agg(
            F.count("*").alias("records"),
            from_cents(sum_cents("gmv")).alias("total_gmv"),
        )
    )


def reported_gmv(reports: DataFrame) -> DataFrame:
    """Compute `gmv_by_category` on non-null GMV only, so missing data is not reported as 0."""
    return gmv_by_category(reports.filter(F.col("gmv").isNotNull())).drop("records")


def pricing_index(reports: DataFrame) -> DataFrame:
    """Compute the unweighted mean of reported prices per week and non-null competitor."""
    return (
        reports.filter(F.col("competitor").isNotNull())
        .groupBy("week_ending", "competitor")
        .agg(F.avg("avg_price").alias("avg_pricing_index"))
    )


def price_bands(reports: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Approximate the p10, p50 and p90 prices per category and month with a bounded-size sketch.

    Each percentile is a reported price with a relative rank error of at most ``relative_error``.
    """
    percentiles = F.percentile_approx(
        "avg_price", [0.1, 0.5, 0.9], round(1 / relative_error)
    )
    return (
        reports.dropna(subset=["category", "avg_price"])
        .groupBy("category", F.trunc("week_ending", "month").alias("month_start"))
        .agg(
            F.count("*").alias("prices"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(("p10", "p50", "p90"))
            ],
        )
    )


def gmv_trend(reports: DataFrame) -> DataFrame:
    """Return `gmv_by_category` with the week-over-week change."""
    weekly = gmv_by_category(reports).withColumn("cents", to_cents("total_gmv"))
    return week_over_week(weekly, SERIES_KEY, "week_ending", "cents").select(
        *WEEKLY_SERIES_KEY,
        "total_gmv",
        from_cents("previous").alias("prev_gmv"),
        from_cents("change").alias("gmv_change"),
        "change_pct",
    )


def pricing_trend(reports: DataFrame) -> DataFrame:
    """Return `pricing_index` with the week-over-week change, ignoring floating-point noise."""
    trend = week_over_week(
        pricing_index(reports),
        ["competitor"],
        "week_ending",
        "avg_pricing_index",
        noise=1e-9,
    )
    return trend.withColumnsRenamed(
        {"previous": "prev_index", "change": "index_change"}
    )


def gmv_anomalies(
    reports: DataFrame,
    lookback_weeks: int = 8,
    min_history: int = 4,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Compute GMV z-scores against the prior ``lookback_weeks``; flag those beyond ``z_threshold``."""
    window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.unix_date("week_ending"))
        .rangeBetween(-7 * lookback_weeks, -1)
    )
    total = F.col("total_gmv")
    history_weeks = F.count(total).over(window)
    baseline = F.avg(total).over(window)
    has_variance = F.min(total).over(window) < F.max(total).over(window)
    z_score = F.try_divide(total - baseline, F.stddev_samp(total).over(window))
    return (
        reported_gmv(reports)
        .withColumns(
            {
                "history_weeks": history_weeks.cast("int"),
                "baseline_gmv": baseline,
                "z_score": F.when(
                    (history_weeks >= min_history) & has_variance, z_score
                ),
            }
        )
        .withColumn(
            "is_anomaly", F.coalesce(F.abs("z_score") > z_threshold, F.lit(False))
        )
    )


def traffic_and_inventory(reports: DataFrame) -> DataFrame:
    """Compute traffic, inventory, GMV per visit and stockout rate; unreported metrics are null."""
    has_gmv_and_traffic = F.col("gmv").isNotNull() & (F.col("traffic") > 0)
    gmv = from_cents(F.sum(F.when(has_gmv_and_traffic, to_cents("gmv"))))
    stockouts = F.count_if(F.col("inventory") == 0)
    return (
        reports.filter(F.col("category").isNotNull())
        .groupBy(*WEEKLY_SERIES_KEY)
        .agg(
            F.sum("traffic").alias("total_traffic"),
            F.sum("inventory").alias("total_inventory"),
            (gmv / F.sum(F.when(has_gmv_and_traffic, F.col("traffic")))).alias(
                "gmv_per_visit"
            ),
            percent(stockouts, F.count("inventory")).alias("stockout_pct"),
        )
    )
