"""Customer migration between RFM segments, and monthly revenue movements."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import calendar_days_since
from tallymill.functions.numbers import from_cents, percent, sum_cents, sum_if, to_cents
from tallymill.operators import rfm
from tallymill.operators.periods import build_calendar, fill_missing_periods
from tallymill.operators.ranking import compute_quintile_boundaries
from tallymill.storage import materialize


def segment_migration(
    transactions: DataFrame, from_date: date, to_date: date
) -> DataFrame:
    """Count customers per RFM segment transition between two dates, with their spend in between.

    Quintiles are computed separately as of each date. Customers whose first transaction is after
    ``from_date`` start in the ``New`` segment. Both snapshots share one scan and one sort.
    """
    transaction_date = F.col("transaction_date")
    from_aggs = _rfm_aggregates_as_of(from_date, "from")
    to_aggs = _rfm_aggregates_as_of(to_date, "to")
    customers = materialize(
        transactions.filter(
            F.col("customer_id").isNotNull() & (transaction_date <= to_date)
        )
        .groupBy("customer_id")
        .agg(
            sum_if(transaction_date > from_date, to_cents("amount")).alias("cents"),
            *[measure.alias(name) for name, measure in (from_aggs | to_aggs).items()],
        )
    )
    boundaries = compute_quintile_boundaries(
        customers, "customer_id", [*from_aggs, *to_aggs]
    )

    def assign_segment(measures: dict[str, Column]) -> Column:
        return rfm.score_columns(boundaries, "customer_id", list(measures))[
            "rfm_segment"
        ]

    from_segment_size = F.sum("customers").over(Window.partitionBy("from_segment"))
    return (
        customers.groupBy(
            F.coalesce(assign_segment(from_aggs), F.lit("New")).alias("from_segment"),
            assign_segment(to_aggs).alias("to_segment"),
        )
        .agg(
            F.count("*").alias("customers"),
            from_cents(F.sum("cents")).alias("quarter_spend"),
        )
        .withColumn("share_pct", percent("customers", from_segment_size))
    )


def monthly_movements(
    transactions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute monthly revenue and its new, returning, expansion, contraction and lapsed movements.

    A customer whose refunds exceed their purchases in a month counts as having no spend that month.
    """
    window = Window.partitionBy("customer_id").orderBy("month")
    monthly_spend = (
        transactions.dropna(subset=["customer_id", "transaction_date"])
        .groupBy("customer_id", F.trunc("transaction_date", "month").alias("month"))
        .agg(sum_cents("amount").alias("cents"))
        .filter(F.col("cents") > 0)
        .withColumns(
            {
                "growth": F.col("cents") - F.lag("cents").over(window),
                "continues": F.lag("month").over(window) == F.add_months("month", -1),
                "goes_on": F.lead("month")
                .over(window)
                .eqNullSafe(F.add_months("month", 1)),
            }
        )
    )
    growth = F.col("growth")
    is_retained = F.col("continues")
    revenue_aggs = {
        "revenue": F.sum("cents"),
        "new_revenue": sum_if(is_retained.isNull(), "cents"),
        "returning_revenue": sum_if(~is_retained, "cents"),
        "expansion": sum_if(is_retained & (growth > 0), growth),
        "contraction": sum_if(is_retained & (growth < 0), -growth),
    }
    monthly_totals = monthly_spend.groupBy("month").agg(
        *[total.alias(name) for name, total in revenue_aggs.items()],
        sum_if(~F.col("goes_on"), "cents").alias("lapsing"),
    )
    month_offset = F.col("ahead")
    movements = (
        monthly_totals.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(F.add_months("month", month_offset).alias("month_start"))
        .agg(
            *[
                from_cents(sum_if(month_offset == 0, name)).alias(name)
                for name in revenue_aggs
            ],
            from_cents(sum_if(month_offset == 1, "lapsing")).alias("lapsed_revenue"),
        )
    )
    spark = transactions.sparkSession
    start_month = start_date.replace(day=1)
    return fill_missing_periods(
        build_calendar(spark, "month_start", start_month, end_date, "1 month"),
        movements,
    )


def _rfm_aggregates_as_of(snapshot_date: date, prefix: str) -> dict[str, Column]:
    """Build the three RFM aggregates; null for customers with no transactions by ``snapshot_date``."""
    in_snapshot = F.col("transaction_date") <= snapshot_date
    latest_date = F.max(F.when(in_snapshot, F.col("transaction_date")))
    measures = (
        calendar_days_since(latest_date, snapshot_date),
        F.count_if(in_snapshot),
        sum_if(in_snapshot, to_cents("amount")),
    )
    return {
        f"{prefix}_{name}": F.when(latest_date.isNotNull(), measure)
        for name, measure in zip(rfm.MEASURES, measures)
    }
