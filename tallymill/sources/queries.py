"""Predefined queries for the feeds and for data quality checks on the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.cleaning import nan_as_null
from tallymill.operators.quality import find_conflicts
from tallymill.sources import feed_health
from tallymill.sources.checks import check_sources
from tallymill.sources.feeds import (
    SALES_FEED,
    VENDOR_FEED,
    Feed,
    audit_deliveries,
    land_responses,
    read_responses,
    scan_feed,
)
from tallymill.sources.tables import read_table, read_tables
from tallymill.storage import create_scratch_folder

DAILY_EXTRACT_LIMIT = 10_000


def sales_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the sales responses as JSON files and read them into typed records."""
    return _land_and_scan(read_table(spark, data_dir, "sales_payloads"), SALES_FEED)


def vendor_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the vendor responses as JSON files and read them into typed records."""
    return _land_and_scan(read_table(spark, data_dir, "vendor_payloads"), VENDOR_FEED)


def sales_extract_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales records within the daily extract limit, with the number dropped."""
    responses = read_table(spark, data_dir, "sales_payloads")
    return feed_health.limit_records_per_delivery(
        responses, SALES_FEED, DAILY_EXTRACT_LIMIT
    ).select(
        "request_date",
        "record_rank",
        "payload_id",
        "record_index",
        "customer_id",
        "records_cut",
    )


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales feed's unusable responses, records, duplicates and invalid dates per day."""
    responses = read_table(spark, data_dir, "sales_payloads")
    audit_df = audit_deliveries(responses, SALES_FEED).drop("source", "fields_sent")
    return audit_df.withColumnRenamed("period", "request_date")


def vendor_feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery status for each vendor and week."""
    return feed_health.vendor_status(read_table(spark, data_dir, "vendor_payloads"))


def vendor_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw field names and value types that each vendor sent each week."""
    return feed_health.vendor_fields(read_table(spark, data_dir, "vendor_payloads"))


def source_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all data quality checks on the four input tables."""
    table_names = (
        "sales_events",
        "customer_accounts",
        "customer_logins",
        "customer_transactions",
    )
    return check_sources(*read_tables(spark, data_dir, *table_names))


def account_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting account fields per customer. The churn job scores each row version."""
    accounts = nan_as_null(read_table(spark, data_dir, "customer_accounts"))
    return find_conflicts(accounts, "customer_id")


def _land_and_scan(responses: DataFrame, feed: Feed) -> DataFrame:
    spark = responses.sparkSession
    folder = create_scratch_folder(spark, "feed")
    land_responses(responses, feed, f"{folder}/landed")
    return scan_feed(
        read_responses(spark, f"{folder}/landed", feed), feed, f"{folder}/quarantine"
    )
