"""Predefined revenue queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import rfm
from tallymill.operators.ranking import with_position
from tallymill.plans.revenue import movements
from tallymill.sources.sql import run_sql
from tallymill.sources.tables import THIRD_QUARTER_END, YEAR_END, YEAR_START, read_table
from tallymill.storage import create_scratch_folder

REVENUE_BY_ACCOUNT_STATE_SQL = """
WITH states AS (
  SELECT customer_id, if(bool_or(is_active), 'active', 'inactive') AS account_state
  FROM customer_accounts
  WHERE customer_id IS NOT NULL
  GROUP BY customer_id
)
SELECT
  trunc(transaction_date, 'month') AS month_start,
  coalesce(account_state, 'unknown') AS account_state,
  count(DISTINCT transaction_id) AS transaction_count,
  count(DISTINCT paid.customer_id) AS customers,
  CAST(sum(CAST(amount AS DECIMAL(38, 2))) AS DOUBLE) AS revenue
FROM customer_transactions AS paid
-- The null-safe comparison lets adaptive execution split a very busy customer.
LEFT JOIN states ON paid.customer_id <=> states.customer_id
WHERE transaction_date BETWEEN :from_date AND :to_date
GROUP BY ALL
"""


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exact RFM scores and segment as of year end."""
    return rfm.rfm_scores(
        read_table(spark, data_dir, "customer_transactions"), YEAR_END
    )


def rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary value as of year end."""
    return rfm.rfm_measures(
        read_table(spark, data_dir, "customer_transactions"), YEAR_END
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and typical customer profile of each RFM segment."""
    return rfm.segment_profiles(rfm_scores(spark, data_dir))


def ordinal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exact rank by ascending spend, breaking ties by customer ID."""
    spend = rfm_measures(spark, data_dir).select("customer_id", "monetary")
    ranked = with_position(spend, ["monetary", "customer_id"])
    return ranked.drop("group_size").withColumnRenamed("position", "monetary_rank")


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries, excluding null transaction dates."""
    transactions = read_table(spark, data_dir, "customer_transactions").dropna(
        subset="transaction_date"
    )
    return rfm.approximate_scores(rfm.rfm_measures(transactions, YEAR_END)).drop(
        "rfm_total"
    )


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM segment transitions and the associated spend for the fourth quarter."""
    transactions = read_table(spark, data_dir, "customer_transactions")
    return movements.segment_migration(transactions, THIRD_QUARTER_END, YEAR_END)


def revenue_monthly_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and its new, returning, expansion, contraction and lapsed movements."""
    transactions = read_table(spark, data_dir, "customer_transactions")
    return movements.monthly_movements(transactions, YEAR_START, YEAR_END)


def warehouse_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL query for monthly revenue from active, inactive and unknown accounts."""
    table_names = ("customer_accounts", "customer_transactions")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    params = {"from_date": YEAR_START, "to_date": YEAR_END}
    output_path = f"{create_scratch_folder(spark, 'sql')}/answer"
    return run_sql(spark, REVENUE_BY_ACCOUNT_STATE_SQL, tables, params, output_path)
