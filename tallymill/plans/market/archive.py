"""Idempotent, resumable loads from the vendor report archive."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import in_range, parse_date
from tallymill.functions.numbers import sum_money
from tallymill.operators.cleaning import clean_table, clean_values, trim_strings
from tallymill.operators.joins import max_per_key
from tallymill.plans.market.metrics import gmv_by_category
from tallymill.plans.market.weekly_job import DATASET, GMV_TABLE, RAW_TABLE, raw_rows
from tallymill.sinks import KeyedTable, Table, Warehouse
from tallymill.sinks.table import get_affected_partitions
from tallymill.sources.tables import SCHEMAS
from tallymill.storage import stored

DELIVERY_KEY = ["week_ending", "vendor_source"]
REPORT_KEY = ("vendor_source", "report_date", "category", "competitor")
REPORT_VERSION_COLUMNS = ("week_ending", "gmv", "avg_price", "traffic", "inventory")

LATEST_REPORTS_TABLE = KeyedTable(
    DATASET,
    "vendor_reports_latest",
    "vendor_source string, report_date date, category string, competitor string, "
    "week_ending date, gmv double, avg_price double, traffic bigint, inventory bigint, "
    "report_month date",
    key=(*REPORT_KEY, "report_month"),
    partition_by=("report_month",),
)
QUARANTINE_TABLE = Table(
    DATASET,
    "vendor_reports_quarantine",
    f"{SCHEMAS['vendor_reports']}, reason string",
    partition_by=("reason",),
    sort_by=("week_ending",),
)


@dataclass(frozen=True)
class Backfill:
    """A backfill of the raw and GMV tables for the weeks from ``first`` to ``last``.

    Both steps overwrite entire weekly partitions. If interrupted at any point, a rerun with the same
    ``name`` does only the remaining work. Use a new name to reload these weeks or load other ones.
    """

    name: str
    first: date | None = None
    last: date | None = None

    def run(self, reports: DataFrame, warehouse: Warehouse) -> None:
        """Run the steps that have not completed yet."""
        self.load_raw(reports, warehouse)
        self.load_gmv(warehouse)

    def load_raw(self, reports: DataFrame, warehouse: Warehouse) -> int:
        """Clean the archived reports and load them into the raw table (step 1)."""
        cleaned = clean_table(self._own_weeks(reports))
        return RAW_TABLE.replace_once(
            warehouse, raw_rows(cleaned), self.name, self._scope
        )

    def load_gmv(self, warehouse: Warehouse) -> int:
        """Aggregate the stored raw rows into the GMV table (step 2)."""
        raw = self._own_weeks(RAW_TABLE.read(warehouse))
        return GMV_TABLE.replace_once(
            warehouse, gmv_by_category(raw), self.name, self._scope
        )

    @property
    def _scope(self) -> str:
        return (
            f"the weeks from {self.first or 'the first'} to {self.last or 'the last'}"
        )

    def _own_weeks(self, df: DataFrame) -> DataFrame:
        return df.filter(in_range("week_ending", self.first, self.last))


def stored_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts and total GMV per week and vendor to reconcile the raw and GMV tables."""
    gmv_by_delivery = GMV_TABLE.read(warehouse).groupBy(*DELIVERY_KEY)
    totals = gmv_by_delivery.agg(
        F.count("*").alias("gmv_rows"), sum_money("total_gmv").alias("total_gmv")
    )
    raw_counts = _count_rows_per_delivery(RAW_TABLE.read(warehouse), "raw_rows")
    return raw_counts.join(totals, DELIVERY_KEY, "left").fillna(0)


def audit_load(reports: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count extracted, removed and loaded rows per week and vendor (null vendor = weekly total)."""
    extracted = _count_rows_per_delivery(trim_strings(reports), "rows_extracted")
    loaded = _count_rows_per_delivery(RAW_TABLE.read(warehouse), "rows_loaded")
    return (
        extracted.join(loaded, DELIVERY_KEY, "left")
        .fillna(0)
        .groupingSets([DELIVERY_KEY, ["week_ending"]], *DELIVERY_KEY)
        .agg(
            F.sum("rows_extracted").alias("rows_extracted"),
            F.sum(F.col("rows_extracted") - F.col("rows_loaded")).alias(
                "duplicates_removed"
            ),
            F.sum("rows_loaded").alias("rows_loaded"),
            F.count("*").alias("vendor_count"),
        )
    )


def upsert_restatements(deliveries: DataFrame, warehouse: Warehouse) -> int:
    """Upsert the latest version of each report, even if deliveries arrive out of order.

    Only reports that are new or newer than the stored version are written, and only the affected
    month partitions are read. Rows with a missing or invalid key are quarantined unchanged, unless
    they are already in the quarantine table. Returns the number of reports written.
    """
    reason = (
        F.when(F.col("category").isNull(), "no_category")
        .when(F.col("competitor").isNull(), "no_competitor")
        .when(F.col("day").isNull(), "unreadable_date")
    )
    parsed = deliveries.withColumn("day", parse_date("report_date"))
    derived_cols = {"reason": reason, "report_month": F.trunc("day", "month")}
    validated = stored(parsed.withColumns(derived_cols), "deliveries")
    invalid_rows = validated.filter(F.col("reason").isNotNull())
    in_affected_weeks = F.col("week_ending").isin(
        get_affected_partitions(invalid_rows, "week_ending")
    )
    QUARANTINE_TABLE.add_new(warehouse, invalid_rows, in_affected_weeks)

    valid_rows = validated.filter(F.col("reason").isNull()).withColumn(
        "report_date", F.col("day")
    )
    key = LATEST_REPORTS_TABLE.key
    version = F.struct(*REPORT_VERSION_COLUMNS)
    existing_versions = (
        LATEST_REPORTS_TABLE.read_for_update(warehouse)
        .filter(
            F.col("report_month").isin(
                get_affected_partitions(valid_rows, "report_month")
            )
        )
        .select(*key, version.alias("known"))
    )
    updates = (
        max_per_key(clean_values(valid_rows), key, REPORT_VERSION_COLUMNS)
        .join(existing_versions, list(key), "left")
        .filter(F.col("known").isNull() | (version > F.col("known")))
    )
    return LATEST_REPORTS_TABLE.upsert(warehouse, updates)


def _count_rows_per_delivery(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(*DELIVERY_KEY).agg(F.count("*").alias(count_col))
