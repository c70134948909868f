"""Weekly competitor job: load landed vendor responses into the raw, GMV and pricing tables."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from tallymill.functions.dates import parse_date
from tallymill.operators.cleaning import add_date_parts
from tallymill.plans.market.metrics import gmv_by_category, pricing_index
from tallymill.plans.runs import FeedRun, start_run
from tallymill.session import CODEGEN_SETTINGS, spark_settings
from tallymill.sinks import Mode, Table, Warehouse
from tallymill.sinks.warehouse import split_name
from tallymill.sources.feeds import VENDOR_FEED
from tallymill.sources.inference import OTHER_FIELDS, extract_inferred

WEEK = timedelta(weeks=1)
DATASET = "competitive_insights"
ALL_FIELDS_TABLE = f"{DATASET}.vendor_raw_all_fields"
RAW_TABLE = Table(
    DATASET,
    "vendor_raw_weekly",
    "vendor_source string, week_ending date, report_date date, category string, "
    "competitor string, gmv double, avg_price double, traffic bigint, inventory bigint, "
    "report_date_year int, report_date_month int, report_date_quarter int, report_date_week int, "
    "report_date_weekday string",
    partition_by=("week_ending",),
)
GMV_TABLE = Table(
    DATASET,
    "gmv_by_category_weekly",
    "week_ending date, category string, vendor_source string, total_gmv double",
    partition_by=("week_ending",),
    small_partitions=True,
)
PRICING_TABLE = Table(
    DATASET,
    "pricing_index_weekly",
    "week_ending date, competitor string, avg_pricing_index double",
    partition_by=("week_ending",),
)


def run_competitor_job(
    responses: DataFrame | str,
    warehouse: Warehouse,
    first_week: date | None = None,
    last_week: date | None = None,
    *,
    vendors: Sequence[str] | None = None,
    mode: Mode = Mode.APPEND,
    raw_table: Table | str | None = RAW_TABLE,
    gmv_table: Table | str | None = GMV_TABLE,
    pricing_table: Table | str | None = None,
) -> FeedRun:
    """Load one week, a range of weeks, or all landed weeks (the default).

    Vendors that failed or sent no data are reported and skipped; a week fails only if all did.
    If ``vendors`` is given, only those vendors are loaded. A metric is skipped for weeks in which
    one of its required fields was not sent by any vendor. Reruns should pass `Mode.REPLACE_PARTITIONS`.
    Sources and targets can be given as ``dataset.table``; pass None to skip a target.
    """
    responses = warehouse.source(responses)
    reports, run = start_run(
        responses, VENDOR_FEED, first_week, last_week, WEEK, vendors
    )

    def filter_weeks_with(*fields: str) -> DataFrame:
        return reports.filter(F.col("week_ending").isin(run.periods_with(*fields)))

    outputs = [
        (RAW_TABLE, raw_table, raw_rows, ()),
        (GMV_TABLE, gmv_table, gmv_by_category, ("category", "gmv")),
        (PRICING_TABLE, pricing_table, pricing_index, ("competitor", "avg_price")),
    ]
    for default_table, target, transform, fields in outputs:
        if table := default_table.redirected(target):
            run.rows_loaded[table.name] = table.load(
                warehouse, transform(filter_weeks_with(*fields)), mode
            )
    return run


def run_all_fields_job(
    responses: DataFrame | str,
    warehouse: Warehouse,
    first_week: date | None = None,
    last_week: date | None = None,
    *,
    vendors: Sequence[str] | None = None,
    mode: Mode = Mode.APPEND,
    table: str = ALL_FIELDS_TABLE,
) -> FeedRun:
    """Load a raw table like `run_competitor_job`, but keep all vendor fields, declared or not.

    The schema is inferred on the first load and on every `Mode.REPLACE`. Later loads reuse that
    schema and store new fields and values with incompatible types in ``other_fields``.
    """
    (dataset, table_name), schema = split_name(table), None
    date_part_cols = [
        column for column in RAW_TABLE.column_names if column.startswith("report_date_")
    ]
    warehouse.recover(dataset, table_name)
    if mode != Mode.REPLACE and warehouse.exists(dataset, table_name):
        schema = StructType()
        for field in warehouse.layout(dataset, table_name).schema:
            if field.name not in [*VENDOR_FEED.delivery, *date_part_cols, OTHER_FIELDS]:
                source_type = (
                    StringType() if field.dataType == DateType() else field.dataType
                )
                schema.add(field.name, source_type)
    responses = warehouse.source(responses)
    extractor = partial(extract_inferred, fields=schema, reserved=date_part_cols)
    with spark_settings(warehouse.spark, CODEGEN_SETTINGS):
        reports, run = start_run(
            responses, VENDOR_FEED, first_week, last_week, WEEK, vendors, extractor
        )
    if ("report_date", "string") in reports.dtypes:
        reports = raw_rows(reports)
    partition_cols = ["week_ending"]
    run.rows_loaded[table_name] = warehouse.load(
        reports, dataset, table_name, mode, partition_by=partition_cols
    )
    return run


def raw_rows(reports: DataFrame) -> DataFrame:
    """Parse ``report_date`` in cleaned reports and add its date parts to match the raw schema."""
    parsed = reports.withColumn("report_date", parse_date("report_date"))
    with_date_parts = add_date_parts(parsed, "report_date")
    return with_date_parts.withColumn("report_date", F.col("report_date").cast("date"))
