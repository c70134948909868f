"""Predefined market queries over a directory of raw tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from tallymill.operators import cleaning
from tallymill.plans.market import archive, competitors, metrics, vendors
from tallymill.plans.market.weekly_job import (
    ALL_FIELDS_TABLE,
    GMV_TABLE,
    PRICING_TABLE,
    RAW_TABLE,
    run_all_fields_job,
    run_competitor_job,
)
from tallymill.sinks import Warehouse
from tallymill.sources.feeds import VENDOR_FEED, feed_records
from tallymill.sources.tables import read_table

SECOND_HALF_START = date(2025, 1, 1)


def vendor_raw_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed week of vendor responses into the raw table and return it."""
    warehouse = Warehouse.temporary(spark)
    run_competitor_job(
        read_table(spark, data_dir, "vendor_payloads"), warehouse, gmv_table=None
    )
    return RAW_TABLE.read(warehouse)


def competitor_gmv_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly competitor job on every landed week and return its GMV table."""
    warehouse = Warehouse.temporary(spark)
    run_competitor_job(read_table(spark, data_dir, "vendor_payloads"), warehouse)
    return GMV_TABLE.read(warehouse)


def competitor_pricing_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly competitor job for the pricing table only and return that table."""
    responses = read_table(spark, data_dir, "vendor_payloads")
    warehouse = Warehouse.temporary(spark)
    run_competitor_job(
        responses,
        warehouse,
        raw_table=None,
        gmv_table=None,
        pricing_table=PRICING_TABLE,
    )
    return PRICING_TABLE.read(warehouse)


def vendor_merge_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the vendor responses into a raw table with an inferred schema."""
    responses = read_table(spark, data_dir, "vendor_payloads")
    warehouse = Warehouse.temporary(spark)
    if not run_all_fields_job(responses, warehouse).periods:
        return responses.select(*VENDOR_FEED.delivery).limit(0)
    # Serialize nested values as JSON because few clients support the variant type.
    return cleaning.convert_columns(
        warehouse.source(ALL_FIELDS_TABLE), VariantType, F.to_json
    )


def competitor_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both half-years, interrupting, resuming and rerunning the second, then reconcile."""
    reports = read_table(spark, data_dir, "vendor_reports")
    warehouse = Warehouse.temporary(spark)
    archive.Backfill("first-half", last=SECOND_HALF_START - timedelta(1)).run(
        reports, warehouse
    )
    second_half = archive.Backfill("second-half", first=SECOND_HALF_START)
    second_half.load_raw(reports, warehouse)
    for _ in range(2):
        second_half.run(reports, warehouse)
    return archive.stored_totals(warehouse)


def vendor_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive and reconcile row counts per week and vendor."""
    reports = read_table(spark, data_dir, "vendor_reports")
    warehouse = Warehouse.temporary(spark)
    archive.Backfill("whole-archive").load_raw(reports, warehouse)
    return archive.audit_load(reports, warehouse)


def vendor_restatement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both half-years, replay the first, and return the latest version of each report."""
    reports = read_table(spark, data_dir, "vendor_reports")
    warehouse = Warehouse.temporary(spark)
    is_first_half = F.col("week_ending") < SECOND_HALF_START
    for week_filter in (is_first_half, ~is_first_half, is_first_half):
        archive.upsert_restatements(reports.filter(week_filter), warehouse)
    return archive.LATEST_REPORTS_TABLE.read(warehouse).drop("report_month")


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archived and newly landed vendor records; only the latter have a ``payload_id``."""
    landed = feed_records(read_table(spark, data_dir, "vendor_payloads"), VENDOR_FEED)
    landed = landed.select(
        "payload_id", *VENDOR_FEED.delivery, *VENDOR_FEED.fields.names
    )
    return cleaning.union_feeds([read_table(spark, data_dir, "vendor_reports"), landed])


def gmv_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV per week, category and vendor from the archive."""
    return metrics.gmv_by_category(_read_clean_reports(spark, data_dir))


def pricing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per week and competitor from the archive."""
    return metrics.pricing_index(_read_clean_reports(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p10, p50 and p90 prices per category and month."""
    return metrics.price_bands(_read_clean_reports(spark, data_dir))


def gmv_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly GMV per category and vendor with the week-over-week change."""
    return metrics.gmv_trend(_read_clean_reports(spark, data_dir))


def pricing_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly mean price per competitor with the week-over-week change."""
    return metrics.pricing_trend(_read_clean_reports(spark, data_dir))


def gmv_trend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks in which a category's GMV is an outlier relative to the previous eight weeks."""
    return metrics.gmv_anomalies(_read_clean_reports(spark, data_dir))


def traffic_inventory_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, GMV per visit and stockout rate per week, category and vendor."""
    return metrics.traffic_and_inventory(_read_clean_reports(spark, data_dir))


def competitor_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competitor's market share and rank per week, vendor and category."""
    return competitors.market_shares(_read_clean_reports(spark, data_dir))


def competitor_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three weekly GMV gainers and losers in each category."""
    return competitors.top_movers(_read_clean_reports(spark, data_dir))


def competitor_relative_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competitor's weekly price index relative to the category medians."""
    return competitors.relative_prices(_read_clean_reports(spark, data_dir))


def vendor_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the GMV estimates of each vendor pair where their coverage overlaps."""
    return vendors.compare_vendors(_read_clean_reports(spark, data_dir))


def _read_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_table(read_table(spark, data_dir, "vendor_reports"))
