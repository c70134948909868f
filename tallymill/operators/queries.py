"""Queries that apply the generic cleaning steps to a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.dates import parse_time
from tallymill.operators import cleaning
from tallymill.operators.periods import filter_trailing_days
from tallymill.sources.tables import YEAR_END, read_table


def event_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales events with the event date parsed and split into date parts."""
    events = read_table(spark, data_dir, "sales_events").drop(
        "deal_value", "received_at"
    )
    events = events.withColumn("event_date", parse_time("event_date"))
    return cleaning.add_date_parts(events, "event_date")


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the descriptive account columns with surrounding whitespace trimmed."""
    return cleaning.trim_strings(
        read_table(spark, data_dir, "customer_accounts").drop("mrr")
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated transactions."""
    transactions = read_table(spark, data_dir, "customer_transactions")
    return cleaning.deduplicate_rows(cleaning.nan_as_null(transactions))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with defaults filled in for a missing MRR, owner or active flag."""
    defaults = {"mrr": 0.0, "csm_owner": "unassigned", "is_active": False}
    return cleaning.fill_missing(
        read_table(spark, data_dir, "customer_accounts"), defaults
    )


def trailing_days_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions dated no earlier than 90 days before year end."""
    transactions = cleaning.nan_as_null(
        read_table(spark, data_dir, "customer_transactions")
    )
    return filter_trailing_days(transactions, "transaction_date", YEAR_END, 90)
