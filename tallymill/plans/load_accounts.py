"""Run the three main jobs against catalog tables and reconcile the loaded data using SQL."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import zero_if_null, sum_money
from tallymill.operators.joins import join_lookup
from tallymill.plans.churn.weekly_job import SCORES_TABLE, run_churn_job
from tallymill.plans.market.weekly_job import GMV_TABLE, RAW_TABLE, run_competitor_job
from tallymill.plans.sales.daily_job import FUNNEL_TABLE, run_sales_job
from tallymill.sinks import CatalogWarehouse, Table

# Catalog names of the raw customer tables, and the target tables that the jobs write.
CUSTOMER_TABLES = {
    "analytics.customers": "customer_accounts",
    "analytics.logins": "customer_logins",
    "analytics.transactions": "customer_transactions",
}
TARGETS = (FUNNEL_TABLE, SCORES_TABLE, RAW_TABLE, GMV_TABLE)


def load_and_reconcile(
    sales_responses: DataFrame | str,
    vendor_responses: DataFrame | str,
    warehouse: CatalogWarehouse,
    churn_date: date,
    vendors: Sequence[str],
) -> DataFrame:
    """Run the jobs and return each table's row count and measure total per run date and vendor.

    Runs that loaded no rows and ``vendors`` that never responded are listed with zeros, so missing
    data in a dashboard can be distinguished from a day with low activity.
    """
    sales_run = run_sales_job(sales_responses, warehouse, kpi_table=None)
    run_churn_job(*CUSTOMER_TABLES, warehouse, churn_date)
    market_run = run_competitor_job(vendor_responses, warehouse, vendors=vendors)
    days, weeks = ([*run.periods, *run.failed] for run in (sales_run, market_run))
    summaries = [
        _summarize_table_loads(warehouse, FUNNEL_TABLE, "loaded_date", "users", days),
        _summarize_table_loads(
            warehouse, SCORES_TABLE, "scored_date", "priority_score", [churn_date]
        ),
        _summarize_table_loads(
            warehouse, RAW_TABLE, "week_ending", "gmv", weeks, vendors
        ),
        _summarize_table_loads(
            warehouse, GMV_TABLE, "week_ending", "total_gmv", weeks, vendors
        ),
    ]
    return reduce(DataFrame.unionByName, summaries)


def _summarize_table_loads(
    warehouse: CatalogWarehouse,
    table: Table,
    date_col: str,
    measure_col: str,
    run_dates: list[date],
    vendors: Sequence[str] = (),
) -> DataFrame:
    vendor = F.col("vendor_source") if vendors else F.lit(None).cast("string")
    actual_loads = (
        table.read(warehouse)
        .groupBy(F.col(date_col).alias("run_date"), vendor.alias("vendor_source"))
        .agg(
            F.count("*").alias("stored_rows"),
            sum_money(measure_col).alias("measure_total"),
        )
    )
    expected_loads = (
        warehouse.spark.tvf.explode(F.lit(run_dates).cast("array<date>"))
        .toDF("run_date")
        .withColumn(
            "vendor_source", F.explode_outer(F.lit(list(vendors)).cast("array<string>"))
        )
    )
    return join_lookup(expected_loads, actual_loads, expected_loads.columns).select(
        F.lit(table.full_name).alias("table_name"),
        *expected_loads.columns,
        *[zero_if_null(name).alias(name) for name in ("stored_rows", "measure_total")],
    )
