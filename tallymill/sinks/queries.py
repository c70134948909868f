"""Predefined warehouse loads over a directory of raw tables."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import parse_time, utc_date, utc_instant
from tallymill.operators.joins import join_lookup
from tallymill.plans.load_accounts import CUSTOMER_TABLES, TARGETS, load_and_reconcile
from tallymill.session import estimate_num_partitions
from tallymill.sinks import CatalogWarehouse, Table, Warehouse
from tallymill.sinks.compaction import compact_files
from tallymill.sinks.table import get_affected_partitions
from tallymill.sinks.warehouse import Layout, split_name
from tallymill.sources.tables import SCHEMAS, YEAR_END, read_table, read_tables
from tallymill.storage import materialize

EXPECTED_VENDORS = ("vendor_amber", "vendor_birch", "vendor_cobalt", "vendor_dune")
LOGIN_ARCHIVE_TABLE = Table(
    "archive",
    "customer_logins",
    f"{SCHEMAS['customer_logins']}, login_month date",
    partition_by=("login_month",),
    spread_by=("login_date",),
)

# Threads share the catalog and must not use the same table names concurrently.
_CATALOG_LOCK = threading.Lock()


def sink_stringify_temporals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back sales events for a warehouse that needs zoned timestamps as strings."""
    events = read_table(spark, data_dir, "sales_events").select(
        "customer_id",
        "stage_name",
        parse_time("event_date").alias("event_time"),
        "received_at",
    )
    warehouse = Warehouse.temporary(spark)
    warehouse.load(
        events, "export", "sales_events", stringify_temporals=True, skip_empty=False
    )
    return warehouse.read("export", "sales_events")


def warehouse_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three main jobs against catalog tables and reconcile every run and vendor."""
    warehouse = CatalogWarehouse.temporary(spark)
    responses = read_tables(spark, data_dir, "sales_payloads", "vendor_payloads")
    with _temporary_catalog_names(
        spark, [*CUSTOMER_TABLES, *(table.full_name for table in TARGETS)]
    ):
        for name, raw_table in CUSTOMER_TABLES.items():
            layout = Layout(read_table(spark, data_dir, raw_table).schema)
            warehouse.enter(
                *split_name(name), f"{data_dir}/{raw_table}.parquet", layout
            )
        return materialize(
            load_and_reconcile(*responses, warehouse, YEAR_END, EXPECTED_VENDORS)
        )


def warehouse_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append logins by arrival month, compact twice, and return per-partition statistics."""
    logins = read_table(spark, data_dir, "customer_logins")
    warehouse = Warehouse.temporary(spark)
    table = LOGIN_ARCHIVE_TABLE
    received_at = F.col("received_at")
    logins = logins.withColumn("login_month", F.trunc("login_date", "month"))
    months = get_affected_partitions(
        logins.select(F.trunc(utc_date(received_at), "month").alias("month")), "month"
    )
    for month in map(F.lit, sorted(months)):
        start = utc_instant(month)
        end = utc_instant(F.add_months(month, 1))
        table.load(
            warehouse, logins.filter((received_at >= start) & (received_at < end))
        )

    def count_files(output_col: str) -> DataFrame:
        files_df = (
            table.read(warehouse).select("login_month", F.input_file_name()).distinct()
        )
        return materialize(
            files_df.groupBy("login_month").agg(F.count("*").alias(output_col))
        )

    counts_before = count_files("files_before")
    compact_files(warehouse, table.dataset, table.name)
    file_counts = join_lookup(
        counts_before, count_files("files_after"), ["login_month"]
    )
    compact_files(warehouse, table.dataset, table.name)
    stored = table.read(warehouse)
    # Nearly all rows are distinct, so map-side aggregation would hold entire files in memory.
    partition_stats = (
        stored.repartition(
            estimate_num_partitions(spark, stored.count()), *table.column_names
        )
        .groupBy(*table.column_names)
        .count()
        .groupBy("login_month")
        .agg(
            F.sum("count").alias("stored_rows"),
            F.count("*").alias("distinct_rows"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    return join_lookup(partition_stats, file_counts, ["login_month"])


@contextmanager
def _temporary_catalog_names(
    spark: SparkSession, names: Sequence[str]
) -> Iterator[None]:
    """Reserve unused names for external tables; drop the tables on exit but keep their files."""
    with _CATALOG_LOCK:
        if existing_tables := [
            name for name in names if spark.catalog.tableExists(name)
        ]:
            raise ValueError(
                f"This trial load would change the catalog's own tables {existing_tables}"
            )
        try:
            yield
        finally:
            for name in filter(spark.catalog.tableExists, names):
                spark.sql(f"DROP TABLE {name}")
