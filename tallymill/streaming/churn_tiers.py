"""Maintain each customer's churn tier as of the login stream's latest arrival date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import calendar_days_since, utc_date
from tallymill.operators.tiers import with_churn_tier
from tallymill.sinks import KeyedTable, Warehouse
from tallymill.storage import list_names, materialize, write_bytes
from tallymill.streaming.runner import read_landing_stream, run_available_now

LIVE_TIER_TABLE = KeyedTable(
    "live",
    "churn_tiers",
    "customer_id bigint, last_login_date date, days_since_login int, churn_risk_tier string",
    key=("customer_id",),
)


def update_churn_tiers(landing: str, warehouse: Warehouse, checkpoint: str) -> None:
    """Update the churn tier table as of the latest arrival's UTC date.

    Within a day, only customers with new logins are upserted. When the date advances,
    ``days_since_login`` changes for every customer, so the whole table is recomputed from its
    existing rows. Logins dated after their arrival are treated as clock errors and ignored.
    """
    spark = warehouse.spark
    date_markers_dir = f"{checkpoint}/dates"

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = materialize(batch_df)
        (latest_arrival,) = batch_df.agg(F.max("last_arrival")).first()
        if latest_arrival is None:
            return
        as_of_date = max(
            map(date.fromisoformat, list_names(spark, date_markers_dir)),
            default=date.min,
        )
        updates_df = batch_df.select("customer_id", "last_login_date").dropna()
        if latest_arrival <= as_of_date:
            LIVE_TIER_TABLE.upsert(warehouse, _with_tiers(updates_df, as_of_date))
            return
        existing_df = LIVE_TIER_TABLE.read_for_update(warehouse).select(
            *updates_df.columns
        )
        merged_df = existing_df.join(updates_df, "customer_id", "left_anti").union(
            updates_df
        )
        LIVE_TIER_TABLE.replace(warehouse, _with_tiers(merged_df, latest_arrival))
        write_bytes(spark, f"{date_markers_dir}/{latest_arrival}", b"")

    login_date = F.col("login_date")
    arrival_date = utc_date("received_at")
    latest_logins_df = (
        read_landing_stream(spark, landing, "customer_logins")
        .groupBy("customer_id")
        .agg(
            F.max(F.when(login_date <= arrival_date, login_date)).alias(
                "last_login_date"
            ),
            F.max(arrival_date).alias("last_arrival"),
        )
    )
    run_available_now(
        latest_logins_df.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
    )


def _with_tiers(customers_df: DataFrame, as_of_date: date) -> DataFrame:
    days_since_login = calendar_days_since("last_login_date", as_of_date)
    return with_churn_tier(
        customers_df.withColumn("days_since_login", days_since_login)
    )
