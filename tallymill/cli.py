"""The command line: one command per job, for a scheduler to call.

The exit status is 0 on success, 1 if the job or one of its periods failed, 2 for a usage error and
3 if the churn job raised its alert.
"""

import argparse
import dataclasses
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallymill.catalog import QUERIES
from tallymill.operators import quality
from tallymill.operators.cleaning import SchemaError
from tallymill.operators.tiers import DEFAULT_THRESHOLDS
from tallymill.plans.churn import follow_up
from tallymill.plans.churn.state_history import update_state_history
from tallymill.plans.churn.weekly_job import ChurnRules, run_churn_job
from tallymill.plans.market.archive import Backfill
from tallymill.plans.market.weekly_job import (
    PRICING_TABLE,
    run_all_fields_job,
    run_competitor_job,
)
from tallymill.plans.runs import FeedRun
from tallymill.plans.sales.daily_job import run_sales_job
from tallymill.session import build_session
from tallymill.sinks import (
    CatalogWarehouse,
    LoadNameError,
    Mode,
    TableNotEmptyError,
    UnfinishedLoadError,
    Warehouse,
)
from tallymill.sinks.compaction import TARGET_BYTES, compact_files
from tallymill.sinks.warehouse import split_name
from tallymill.sources import web
from tallymill.sources.feeds import SALES_FEED, VENDOR_FEED, read_responses
from tallymill.sources.queries import source_quality_checks
from tallymill.sources.tables import read_table, read_tables
from tallymill.streaming.churn_tiers import update_churn_tiers
from tallymill.streaming.daily_funnel import update_daily_funnel
from tallymill.streaming.deal_stages import update_deal_stages
from tallymill.streaming.lead_to_win import update_lead_to_win
from tallymill.streaming.login_spells import update_login_spells
from tallymill.streaming.sales_kpis import update_sales_kpis
from tallymill.streaming.vendor_weeks import update_vendor_weeks

log = logging.getLogger(__name__)

SUCCEEDED, FAILED, ALERTED = 0, 1, 3
CHURN_RULE_FIELDS = [field.name for field in dataclasses.fields(ChurnRules)]
HANDLED_ERRORS = (
    AnalysisException,
    LoadNameError,
    quality.QualityError,
    SchemaError,
    TableNotEmptyError,
    UnfinishedLoadError,
)
STREAMS = {
    "daily-funnel": update_daily_funnel,
    "sales-kpis": update_sales_kpis,
    "deal-stages": update_deal_stages,
    "lead-to-win": update_lead_to_win,
    "churn-tiers": update_churn_tiers,
    "login-spells": update_login_spells,
    "vendor-weeks": update_vendor_weeks,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "until", None) and args.date and args.until < args.date:
        parser.error("--until lies before --date")
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{query.__doc__}")
        return SUCCEEDED
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args)
    except HANDLED_ERRORS as error:
        log.error("%s", error)
        return FAILED


def _run_sales(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the daily funnel and KPI tables from landed sales responses."""
    responses = read_responses(spark, args.landing, SALES_FEED, args.format)
    warehouse = _create_warehouse(spark, args)
    result = run_sales_job(
        responses, warehouse, args.date, args.until, strict=args.strict, mode=args.mode
    )
    return FAILED if result.failed else SUCCEEDED


def _run_competitors(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the weekly raw, GMV and pricing tables from landed vendor responses."""
    return _run_vendor_job(
        partial(run_competitor_job, pricing_table=PRICING_TABLE), spark, args
    )


def _run_vendor_fields(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load a weekly raw table with every field that vendors send, declared or not."""
    return _run_vendor_job(run_all_fields_job, spark, args)


def _run_vendor_job(
    job: Callable[..., FeedRun], spark: SparkSession, args: argparse.Namespace
) -> int:
    responses = read_responses(spark, args.landing, VENDOR_FEED, args.format)
    warehouse = _create_warehouse(spark, args)
    result = job(
        responses, warehouse, args.date, args.until, vendors=args.vendor, mode=args.mode
    )
    return FAILED if result.failed else SUCCEEDED


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Backfill the raw and GMV tables from the vendor archive; rerun to resume."""
    reports = read_table(spark, args.data, "vendor_reports")
    Backfill(args.name, args.date, args.until).run(
        reports, _create_warehouse(spark, args)
    )
    return SUCCEEDED


def _run_churn(spark: SparkSession, args: argparse.Namespace) -> int:
    """Score the active accounts and replace the churn scores table."""
    table_names = ("customer_accounts", "customer_logins", "customer_transactions")
    result = run_churn_job(
        *(args.tables or read_tables(spark, args.data, *table_names)),
        _create_warehouse(spark, args),
        args.date,
        thresholds=dict(zip(DEFAULT_THRESHOLDS, args.thresholds)),
        rules=ChurnRules(
            **{
                name: args.corrected or getattr(args, name)
                for name in CHURN_RULE_FIELDS
            }
        ),
    )
    return ALERTED if result.alert else SUCCEEDED


def _run_churn_history(spark: SparkSession, args: argparse.Namespace) -> int:
    """Apply weekly runs to the effective-dated history of each customer's churn state."""
    table_names = ("customer_accounts", "customer_logins", "account_cancellations")
    update_state_history(
        *(args.tables or read_tables(spark, args.data, *table_names)),
        _create_warehouse(spark, args),
        args.date,
        args.until,
        thresholds=dict(zip(DEFAULT_THRESHOLDS, args.thresholds)),
    )
    return SUCCEEDED


def _run_crm_export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export the follow-up lists, and the changes to the flagged customers, for the CRM."""
    sources = read_tables(spark, args.data, "customer_accounts", "customer_logins")
    follow_up_lists = follow_up.follow_up_lists(*sources, args.date)
    follow_up.export_follow_up_lists(follow_up_lists, args.outbox)
    warehouse = _create_warehouse(spark, args)
    follow_up.sync_flagged_customers(*sources, warehouse, args.date, args.outbox)
    return SUCCEEDED


def _run_quality_checks(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run data quality checks on the raw tables and report all failures."""
    quality.enforce(source_quality_checks(spark, args.data))
    return SUCCEEDED


def _run_fetch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Call a feed's web APIs for a range of dates and land the responses."""
    endpoints = [web.Endpoint(*values) for values in args.endpoint]
    api = web.SALES_API if args.feed == "sales" else web.VENDOR_API
    parameters = {**api.parameters, **({"limit": args.limit} if args.limit else {})}
    api = dataclasses.replace(
        api, parameters=parameters, page_parameter=args.page_parameter
    )
    requests = api.requests(spark, endpoints, args.date, args.until or args.date)
    attempts = web.fetch(requests, connections=args.connections)
    truncated_periods = []
    if args.limit and not args.page_parameter:
        truncated_periods = web.periods_at_limit(attempts, api.feed, args.limit)
    for period in truncated_periods:
        log.error(
            "%s reached the limit of %d records and was not landed", period, args.limit
        )
    web.land_attempts(
        attempts.filter(~attempts.period.isin(truncated_periods)),
        api.feed,
        args.landing,
    )
    return FAILED if truncated_periods else SUCCEEDED


def _run_compaction(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compact a stored table's small files, or a keyed table's batches."""
    compact_files(_create_warehouse(spark, args), *args.table, args.target_mb * 2**20)
    return SUCCEEDED


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Incrementally update a streaming table from the files landed since the last run."""
    STREAMS[args.name](args.landing, _create_warehouse(spark, args), args.checkpoint)
    return SUCCEEDED


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run SQL over the warehouse. Without --catalog, write `dataset.table` in backticks."""
    parameters = {name: _parse_parameter_value(text) for name, text in args.param}
    result_df = _create_warehouse(spark, args).query(args.text, parameters, args.output)
    if not args.output:
        result_df.show(args.rows, truncate=False)
    return SUCCEEDED


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a ready-made query over the raw tables."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
    return SUCCEEDED


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return (CatalogWarehouse if args.catalog else Warehouse)(spark, args.warehouse)


def _parse_parameter_value(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    path_help = {
        "data": "folder of raw Parquet tables",
        "landing": "folder in which new files land",
        "warehouse": "folder of the stored tables",
        "checkpoint": "folder that keeps this stream's progress",
        "outbox": "folder that the CRM reads",
    }
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    def add_command(name: str, handler, *path_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, help=path_help[option])
        if "warehouse" in path_options:
            subparser.add_argument(
                "--catalog", action="store_true", help="use the session's catalog"
            )
        return subparser

    sales = add_command("sales", _run_sales, "landing", "warehouse")
    sales.add_argument(
        "--strict", action="store_true", help="fail a date with any bad input"
    )
    competitors = add_command("competitors", _run_competitors, "landing", "warehouse")
    vendor_fields = add_command(
        "vendor-fields", _run_vendor_fields, "landing", "warehouse"
    )
    for job in (competitors, vendor_fields):
        job.add_argument(
            "--vendor", action="append", help="an expected vendor; default: any"
        )
    for job in (sales, competitors, vendor_fields):
        job.add_argument(
            "--date",
            **date_kwargs,
            help="the period to load; default: all that have landed",
        )
        job.add_argument("--until", **date_kwargs, help="the last period of a range")
        job.add_argument("--format", choices=["json", "parquet"], default="json")
        job.add_argument("--mode", type=Mode, choices=list(Mode), default=Mode.APPEND)

    backfill = add_command("backfill", _run_backfill, "data", "warehouse")
    backfill.add_argument("name", help="identifies this load when it is resumed")
    backfill.add_argument(
        "--date", **date_kwargs, help="the first week; default: the archive's"
    )
    backfill.add_argument(
        "--until", **date_kwargs, help="the last week; default: the archive's"
    )

    churn = add_command("churn", _run_churn, "warehouse")
    history = add_command("churn-history", _run_churn_history, "warehouse")
    history.add_argument(
        "--date", **date_kwargs, required=True, help="the first weekly run"
    )
    history.add_argument("--until", **date_kwargs, help="the last run of a range")
    for job, table_metavar in ((churn, "TRANSACTIONS"), (history, "CANCELLATIONS")):
        source_group = job.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--data", help=path_help["data"])
        source_group.add_argument(
            "--tables", nargs=3, metavar=("ACCOUNTS", "LOGINS", table_metavar)
        )
        job.add_argument(
            "--thresholds", nargs=3, type=int, metavar=("HIGH", "MEDIUM", "LOW")
        )
        job.set_defaults(thresholds=DEFAULT_THRESHOLDS.values())
    churn.add_argument(
        "--corrected", action="store_true", help="apply all corrections below"
    )
    for rule_name in CHURN_RULE_FIELDS:
        churn.add_argument(f"--{rule_name.replace('_', '-')}", action="store_true")
    for job in (
        churn,
        add_command("crm", _run_crm_export, "data", "warehouse", "outbox"),
    ):
        job.add_argument(
            "--date",
            **date_kwargs,
            default=datetime.now(UTC).date(),
            help="default: today",
        )

    add_command("check", _run_quality_checks, "data")
    stream = add_command("stream", _run_stream, "landing", "warehouse", "checkpoint")
    stream.add_argument("name", choices=STREAMS)

    fetch = add_command("fetch", _run_fetch, "landing")
    fetch.add_argument("feed", choices=["sales", "vendors"])
    fetch.add_argument(
        "--endpoint",
        nargs=3,
        action="append",
        required=True,
        metavar=("NAME", "URL", "TOKEN_VAR"),
    )
    fetch.add_argument("--date", **date_kwargs, required=True)
    fetch.add_argument("--until", **date_kwargs)
    fetch.add_argument("--connections", type=int, help="requests in flight at a time")
    fetch.add_argument(
        "--limit", type=int, help="records to ask for at once; default: all"
    )
    fetch.add_argument(
        "--page-parameter", help="ask page by page, with this URL parameter"
    )

    compact = add_command("compact", _run_compaction, "warehouse")
    compact.add_argument("table", type=split_name, metavar="DATASET.TABLE")
    compact.add_argument("--target-mb", type=int, default=TARGET_BYTES // 2**20)

    sql = add_command("sql", _run_sql, "warehouse")
    sql.add_argument("text")
    sql.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    query = add_command("query", _run_query, "data")
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    for query_parser in (sql, query):
        query_parser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
        query_parser.add_argument(
            "--rows", type=int, default=20, help="rows to show without --output"
        )
    return parser
