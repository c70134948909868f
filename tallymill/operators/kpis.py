"""Sales KPIs: leads, wins, conversion rate and deal values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import (
    finite,
    from_cents,
    percent_or_zero,
    zero_if_null,
    round_exact,
    sum_cents,
)
from tallymill.operators.cleaning import has_columns
from tallymill.stages import WON

KPI_COLUMNS = (
    "total_leads",
    "closed_won",
    "overall_conversion",
    "avg_deal_value",
    "total_deal_value",
)


def sales_kpis(
    events: DataFrame, by: Sequence[str] = (), won_stage: str = WON
) -> DataFrame:
    """Compute unrounded KPIs and ``event_count`` for each ``by`` group of cleaned events.

    Every distinct customer is a lead, regardless of stage. Deal values include all events, even
    those with a null customer. Both deal value metrics are 0 if there is no ``deal_value`` column.
    """
    if not has_columns(events, "deal_value"):
        padded_df = events.withColumn("deal_value", F.lit(None).cast("double"))
        return sales_kpis(padded_df, by, won_stage).withColumn(
            "avg_deal_value", F.lit(0.0)
        )
    return kpis_from_customer_totals(customer_totals(events, by, won_stage), by)


def customer_totals(
    events: DataFrame, by: Sequence[str], won_stage: str = WON
) -> DataFrame:
    """Pre-aggregate events by group and customer so the KPIs need no distinct count."""
    return events.groupBy(*by, "customer_id").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("stage_name") == won_stage).alias("wins"),
        F.count(finite("deal_value")).alias("valued"),
        sum_cents("deal_value").alias("cents"),
    )


def regroup_customers(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up `customer_totals` to a coarser grain."""
    sums = [F.sum(name).alias(name) for name in ("events", "wins", "valued", "cents")]
    return totals.groupBy(*by, "customer_id").agg(*sums)


def kpis_from_customer_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the KPIs for each group from the output of `customer_totals`."""
    lead_count = F.count("customer_id")
    won_count = F.count(F.when(F.col("wins") > 0, F.col("customer_id")))
    total_value = from_cents(zero_if_null(F.sum("cents")))
    return totals.groupBy(*by).agg(
        zero_if_null(F.sum("events")).alias("event_count"),
        lead_count.alias("total_leads"),
        won_count.alias("closed_won"),
        percent_or_zero(won_count, lead_count).alias("overall_conversion"),
        F.try_divide(total_value, F.sum("valued")).alias("avg_deal_value"),
        total_value.alias("total_deal_value"),
    )


def round_kpis(kpis: DataFrame) -> DataFrame:
    """Round the fractional KPIs to two decimal places for dashboards."""
    fractional_cols = ("overall_conversion", "avg_deal_value", "total_deal_value")
    return kpis.withColumns({name: round_exact(name, 2) for name in fractional_cols})
