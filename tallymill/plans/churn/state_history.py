"""SCD Type 2 history of each customer's churn state as of each weekly run.

The scores table keeps only the latest run. This table supports point-in-time queries of what was
known about a customer, so late-arriving logins never change the results of earlier runs.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import DAY_SECONDS, utc_instant
from tallymill.operators import tiers
from tallymill.operators.accounts import first_cancellations
from tallymill.operators.activity import filter_valid_logins
from tallymill.session import estimate_num_partitions
from tallymill.sinks import KeyedTable, Warehouse

RUN_HOUR = 7
CANCELLED = "cancelled"
STATE_HISTORY_TABLE = KeyedTable(
    "analytics_output",
    "churn_state_history",
    "customer_id bigint, valid_from date, valid_to date, churn_state string",
    key=("customer_id", "valid_from"),
)


def update_state_history(
    accounts: DataFrame | str,
    logins: DataFrame | str,
    cancellations: DataFrame | str,
    warehouse: Warehouse,
    first_run: date,
    last_run: date | None = None,
    *,
    thresholds: tiers.Thresholds = tiers.DEFAULT_THRESHOLDS,
    table: KeyedTable = STATE_HISTORY_TABLE,
) -> int:
    """Upsert state changes for one or more weekly runs and return the number of versions written.

    Only new or changed customers are written: a new version is inserted and any previous version
    is closed. Runs must be applied in order; those up to the latest stored change are skipped.
    """
    existing = table.read_for_update(warehouse)
    last_run = last_run or first_run
    (high_watermark,) = table.batches.read(warehouse).agg(F.max("valid_from")).first()
    if high_watermark and high_watermark >= first_run:
        first_run += timedelta(weeks=(high_watermark - first_run).days // 7 + 1)
    if first_run > last_run:
        return 0
    sources = map(warehouse.source, (accounts, logins, cancellations))
    state_changes = weekly_states(
        *sources, first_run, last_run, thresholds, changes_only=True
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    versions = (
        existing.filter(F.col("valid_to").isNull())
        .drop("valid_to")
        .unionByName(state_changes.withColumnRenamed("run_date", "valid_from"))
        .withColumn("before", F.lag("churn_state").over(customer_window))
        .filter(~F.col("churn_state").eqNullSafe(F.col("before")))
        .withColumn(
            "valid_to", F.date_sub(F.lead("valid_from").over(customer_window), 1)
        )
    )
    is_changed = (F.col("valid_from") >= first_run) | F.col("valid_to").isNotNull()
    return table.upsert(warehouse, versions.filter(is_changed))


def weekly_states(
    accounts: DataFrame,
    logins: DataFrame,
    cancellations: DataFrame,
    first_run: date,
    last_run: date,
    thresholds: tiers.Thresholds = tiers.DEFAULT_THRESHOLDS,
    *,
    changes_only: bool = False,
) -> DataFrame:
    """Return ``churn_state`` per ``run_date`` for account holders with a login visible to that run.

    A login is visible if it is dated on or before the run date and received before 07:00 UTC that
    day. Logins are read once and aggregated to one row per customer and first visible run.

    ``changes_only`` omits rows whose state is unchanged from the previous run. They are filtered
    as they are generated, to avoid materializing a row per customer per week.
    """
    num_partitions = estimate_num_partitions(logins.sparkSession, logins.count())

    def repartition_by_customer(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "customer_id")

    def get_state_as_of(as_of_date: Column, last_login: Column) -> Column:
        tier = tiers.churn_tier(F.datediff(as_of_date, last_login), thresholds)
        return F.when(F.col("cancelled_date") <= as_of_date, CANCELLED).otherwise(tier)

    last_week = (last_run - first_run).days // 7
    arrival_offset_seconds = F.unix_seconds("received_at") - F.unix_seconds(
        _run_time(first_run)
    )
    first_visible_week = F.greatest(
        F.ceil(F.datediff("login_date", F.lit(first_run)) / 7),
        F.floor(arrival_offset_seconds / (7 * DAY_SECONDS)) + 1,
        F.lit(0),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("week")
    valid_to_week = F.coalesce(
        F.lead("week").over(customer_window) - 1, F.lit(last_week)
    )
    previous_login = F.max("login_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    weekly_logins = (
        filter_valid_logins(logins)
        .filter(
            (F.col("login_date") <= last_run)
            & (F.col("received_at") < _run_time(last_run))
        )
        .groupBy("customer_id", first_visible_week.cast("int").alias("week"))
        .agg(F.max("login_date").alias("login_date"))
        .filter(F.col("week") <= last_week)
    )
    # Apply the window first so the joins can reuse its sort order.
    states = (
        repartition_by_customer(weekly_logins)
        .withColumns({"earlier": previous_login, "until": valid_to_week})
        .join(
            repartition_by_customer(accounts.select("customer_id").distinct()),
            "customer_id",
        )
        .join(
            repartition_by_customer(first_cancellations(cancellations)),
            "customer_id",
            "left",
        )
        .withColumn("run", F.explode(F.sequence("week", "until")))
        .withColumn("run_date", F.date_add(F.lit(first_run), F.col("run") * 7))
        .withColumn(
            "churn_state",
            get_state_as_of(F.col("run_date"), F.greatest("earlier", "login_date")),
        )
    )
    if changes_only:
        previous_run_login = F.when(F.col("run") > F.col("week"), F.col("login_date"))
        previous_run_login = F.greatest("earlier", previous_run_login)
        previous_state = get_state_as_of(F.date_sub("run_date", 7), previous_run_login)
        states = states.filter(
            previous_run_login.isNull() | (F.col("churn_state") != previous_state)
        )
    return states.select("customer_id", "run_date", "churn_state")


def _run_time(run_date: date) -> Column:
    return utc_instant(F.lit(run_date), RUN_HOUR)
