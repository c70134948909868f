"""Schemas and readers for the raw input tables, stored as ``<data_dir>/<name>.parquet``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.operators.cleaning import require_columns

SCHEMAS = {
    "customer_accounts": (
        "customer_id bigint, account_name string, plan_type string, mrr double, segment string, "
        "csm_owner string, is_active boolean"
    ),
    "customer_logins": "customer_id bigint, login_date date, received_at timestamp",
    "customer_transactions": (
        "transaction_id bigint, customer_id bigint, transaction_date date, amount double"
    ),
    "account_cancellations": "customer_id bigint, cancelled_date date",
    "sales_events": (
        "customer_id bigint, stage_name string, event_date string, deal_value double, "
        "received_at timestamp"
    ),
    "sales_payloads": (
        "payload_id bigint, request_date date, fetched_at timestamp, http_status int, body string"
    ),
    "vendor_reports": (
        "vendor_source string, week_ending date, report_date string, category string, "
        "competitor string, gmv double, avg_price double, traffic bigint, inventory bigint"
    ),
    "vendor_payloads": (
        "payload_id bigint, vendor_source string, week_ending date, fetched_at timestamp, "
        "http_status int, body string"
    ),
}

# Reporting dates for the predefined queries: the fiscal year bounds, the end of Q3, and
# the first daily run after year end.
YEAR_START = date(2024, 7, 1)
YEAR_END = date(2025, 6, 30)
THIRD_QUARTER_END = date(2025, 3, 31)
YEAR_END_RUN = datetime(2025, 7, 1, 6)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the columns declared in a raw table's schema, raising if any are missing."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    columns = StructType.fromDDL(SCHEMAS[name]).names
    require_columns(df, columns, name)
    return df.select(*columns)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each of the named tables with `read_table`."""
    return [read_table(spark, data_dir, name) for name in names]
