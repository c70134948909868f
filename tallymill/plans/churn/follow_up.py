"""CRM exports of at-risk customers: ranked lists per account owner and weekly change sets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import from_cents, to_cents
from tallymill.operators import tiers
from tallymill.operators.accounts import customer_mrr, filter_active
from tallymill.operators.activity import with_current_tier
from tallymill.operators.cleaning import add_constant_columns
from tallymill.operators.ranking import with_position
from tallymill.sinks import KeyedTable, Warehouse
from tallymill.sinks.swap import FolderSwap
from tallymill.sources.json_records import read_records, write_records
from tallymill.storage import exists, materialize

FLAGGED_TABLE = KeyedTable(
    "crm",
    "flagged_customers",
    "customer_id bigint, churn_risk_tier string",
    key=("customer_id",),
)


def follow_up_lists(
    accounts: DataFrame, logins: DataFrame, run_date: date, top: int | None = None
) -> DataFrame:
    """Rank each owner's at-risk active customers by priority, then ID, limited to ``top`` if set.

    Avoids a ranking window because of data skew: a shared queue can own a large share of accounts.
    """
    customers = customer_mrr(filter_active(accounts), by=["csm_owner"])
    priority = from_cents(tiers.priority_score(to_cents("mrr")))
    flagged = _get_flagged_customers(customers, logins, run_date).withColumn(
        "priority_score", priority
    )
    ranked = with_position(
        flagged, [F.desc("priority_score"), "customer_id"], ["csm_owner"]
    )
    if top is not None:
        ranked = ranked.filter(F.col("position") <= top)
    return ranked.select(*flagged.columns, F.col("position").alias("owner_rank"))


def export_follow_up_lists(follow_ups: DataFrame, outbox: str) -> str:
    """Export the follow-up lists as JSON, overwriting the previous export, and return its path.

    The export uses a dedicated subdirectory, so the rest of ``outbox`` is unaffected.
    """
    path = f"{outbox}/follow_up"
    _publish(follow_ups, path)
    return path


def sync_flagged_customers(
    accounts: DataFrame,
    logins: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    outbox: str,
) -> DataFrame:
    """Merge customers flagged on ``run_date`` into the CRM table and return the sync actions.

    Inserts, updates and deletes are exported as JSON to ``<outbox>/changes/<run_date>`` before the
    table is modified, and only changed rows are written to the table. Across reruns, the export
    holds one record per changed customer with the net change since the start of the day. A run
    with no changes writes nothing.
    """
    customers = filter_active(accounts).select("customer_id").distinct()
    old_tier = F.col("old_tier")
    new_tier = F.col("new_tier")
    action = (
        F.when(old_tier.isNull(), "insert")
        .when(new_tier.isNull(), "delete")
        .when(old_tier != new_tier, "update")
        .otherwise("keep")
    )
    flagged = _get_flagged_customers(customers, logins, run_date).withColumnRenamed(
        "churn_risk_tier", "new_tier"
    )
    merged = materialize(
        FLAGGED_TABLE.read_for_update(warehouse)
        .withColumnRenamed("churn_risk_tier", "old_tier")
        .join(flagged, "customer_id", "full")
        .select("customer_id", old_tier, new_tier, action.alias("sync_action"))
    )
    changes = merged.filter(F.col("sync_action") != "keep")
    if changes.isEmpty():
        return merged
    spark = warehouse.spark
    path = f"{outbox}/changes/{run_date}"
    net_changes = changes
    FolderSwap(spark, path).finish()
    if exists(spark, path):
        published_changes = read_records(spark, path, changes.schema)
        net_changes = (
            add_constant_columns(published_changes, turn=0)
            .unionByName(add_constant_columns(merged, turn=1))
            .groupBy("customer_id")
            .agg(
                F.min_by(old_tier, "turn").alias("old_tier"),
                F.max_by(new_tier, "turn").alias("new_tier"),
            )
            .filter(~old_tier.eqNullSafe(new_tier))
            .withColumn("sync_action", action)
        )
    _publish(net_changes, path)
    FLAGGED_TABLE.upsert(
        warehouse,
        changes.withColumns(
            {"churn_risk_tier": new_tier, "deleted": new_tier.isNull()}
        ),
    )
    return merged


def _publish(records: DataFrame, path: str) -> None:
    swap = FolderSwap(records.sparkSession, path)
    with swap.staging() as staging_path:
        write_records(records, staging_path)
        swap.publish(staging_path)


def _get_flagged_customers(
    customers: DataFrame, logins: DataFrame, run_date: date
) -> DataFrame:
    tiered = with_current_tier(customers, logins, run_date)
    return tiered.filter(F.col("churn_risk_tier") != tiers.ACTIVE)
