import json
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallymill.operators.quality import QualityError, enforce
from tallymill.plans.sales import daily_job
from tallymill.plans.sales.daily_job import (
    FUNNEL_TABLE,
    KPI_TABLE,
    check_funnel,
    run_sales_job,
)
from tallymill.plans.sales.funnels import (
    EVENT_FUNNEL_TABLE,
    VISITS_TABLE,
    check_daily_funnels,
    refresh_funnel_days,
)
from tallymill.sinks import Mode
from tallymill.sources.feeds import SALES_FEED, land_responses, read_responses
from tallymill.stages import LEAD, WON
from tests.compare import assert_rows, list_data_files

CLEAN, BAD_DATE, BAD_RESPONSE, FAILED, SILENT = (
    date(2025, 7, day) for day in range(1, 6)
)


@pytest.fixture
def responses(table):
    def make_body(event_date):
        record = {
            "customer_id": 1,
            "stage_name": WON,
            "event_date": event_date,
            "deal_value": 5,
        }
        return json.dumps({"records": [record, record]})

    payloads = [
        (CLEAN, 200, make_body("2025-07-01")),
        (BAD_DATE, 200, make_body("TBD")),
        (BAD_RESPONSE, 200, make_body("2025-07-03")),
        (BAD_RESPONSE, 500, ""),
        (FAILED, 500, make_body("2025-07-04")),
    ]
    fetched_at = datetime(2025, 7, 9, tzinfo=UTC)
    rows = [(i, day, fetched_at, *rest) for i, (day, *rest) in enumerate(payloads)]
    return table("sales_payloads", rows)


def test_dates_without_records_fail_without_blocking_other_dates(responses, warehouse):
    result = run_sales_job(responses, warehouse, CLEAN, SILENT)
    assert result.failed == {FAILED: "no records", SILENT: "no records"}
    assert result.rows_loaded == {"sales_funnel_daily": 15, "sales_kpis": 3}
    expected = [(day, 1, 1, 100.0, 5.0, 5.0) for day in (CLEAN, BAD_DATE, BAD_RESPONSE)]
    assert_rows(KPI_TABLE.read(warehouse), expected)


def test_job_reads_only_requested_date_partition(spark, responses, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    land_responses(responses, SALES_FEED, str(landing_dir))
    # Add a corrupt file so that the job fails unless this partition is pruned.
    (landing_dir / f"request_date={BAD_DATE}" / "damaged.json").write_text("{")
    result = run_sales_job(
        read_responses(spark, str(landing_dir), SALES_FEED), warehouse, CLEAN
    )
    assert result.rows_loaded == {"sales_funnel_daily": 5, "sales_kpis": 1}


def test_strict_mode_fails_every_date_with_invalid_input(responses, warehouse):
    result = run_sales_job(responses, warehouse, strict=True)
    assert set(result.failed) == {BAD_DATE, BAD_RESPONSE, FAILED}
    assert_rows(
        FUNNEL_TABLE.read(warehouse).groupBy("loaded_date").count(), [(CLEAN, 5)]
    )


def test_rerun_appends_unless_mode_is_replace_partitions(responses, warehouse):
    run_sales_job(responses, warehouse, CLEAN, BAD_DATE, funnel_table=None)
    run_sales_job(responses, warehouse, CLEAN, BAD_DATE, funnel_table=None)
    run_sales_job(
        responses, warehouse, CLEAN, funnel_table=None, mode=Mode.REPLACE_PARTITIONS
    )
    counts_df = KPI_TABLE.read(warehouse).groupBy("loaded_date").count()
    assert_rows(counts_df, [(CLEAN, 1), (BAD_DATE, 2)])


def test_invalid_funnel_reports_all_failed_checks_and_is_not_written(
    responses, warehouse, table, monkeypatch
):
    invalid_df = table("users int", [(3,), (-1,)])
    monkeypatch.setattr(daily_job, "funnel_conversion", lambda *_: invalid_df)
    with pytest.raises(QualityError) as exc_info:
        run_sales_job(responses, warehouse)
    assert exc_info.value.failed == ["has_stage_col", "no_negative_users"]
    assert not list_data_files(warehouse.root)


def test_funnel_checks_on_missing_rows_columns_and_values(table):
    enforce(check_funnel(table("stage string", [(LEAD,)])))
    with pytest.raises(QualityError, match="checks: not_empty$"):
        enforce(check_funnel(table("stage string, users int")))
    with pytest.raises(QualityError, match="no_negative_users"):
        enforce(check_funnel(table("stage string, users int", [(LEAD, None)])))


def test_late_events_overwrite_only_affected_date_partitions(table, warehouse):
    early, cutoff, late, after_all_events = (
        datetime(2025, 7, day, tzinfo=UTC) for day in (3, 5, 7, 9)
    )
    arrivals = [(1, CLEAN, early), (2, BAD_DATE, early), (3, BAD_DATE, late)]
    events_df = table(
        "sales_events",
        [
            (customer_id, LEAD, str(day), None, received_at)
            for customer_id, day, received_at in arrivals
        ],
    )
    refresh_funnel_days(events_df, warehouse, 1, received_before=cutoff)
    unaffected_files = {
        file for file in list_data_files(warehouse.root) if str(CLEAN) in file
    }
    assert refresh_funnel_days(events_df, warehouse, 2, received_from=cutoff) == 5
    files = list_data_files(warehouse.root)
    assert (
        refresh_funnel_days(events_df, warehouse, 3, received_from=after_all_events)
        == 0
    )
    assert unaffected_files < files == list_data_files(warehouse.root)
    leads_df = EVENT_FUNNEL_TABLE.read(warehouse).filter(F.col("stage") == LEAD)
    expected = [(CLEAN, 1, 1), (BAD_DATE, 2, 2)]
    assert_rows(leads_df.select("loaded_date", "users", "written_by"), expected)


def test_rerun_backfills_missed_events_and_reads_only_affected_months(table, warehouse):
    def make_events(*arrivals):
        august_timestamp = partial(datetime, 2025, 8, tzinfo=UTC)
        return table(
            "sales_events",
            [
                (customer_id, LEAD, event_date, None, august_timestamp(arrival_day))
                for customer_id, event_date, arrival_day in arrivals
            ],
        )

    refresh_funnel_days(
        make_events((1, "2025-06-01", 1), (2, "2025-07-01", 1)), warehouse, 1
    )
    # Corrupt the June partition so that any job reading it fails.
    for file in list_data_files(
        f"{VISITS_TABLE.path(warehouse)}/event_month=2025-06-01"
    ):
        Path(file).write_text("damaged")
    new_events_df = make_events((3, "2025-07-01", 2), (4, "2025-07-01", 9))
    refresh_funnel_days(
        new_events_df, warehouse, 2, received_from=datetime(2025, 8, 5, tzinfo=UTC)
    )
    leads_df = EVENT_FUNNEL_TABLE.read(warehouse).filter(F.col("stage") == LEAD)
    assert_rows(leads_df.select("users", "written_by"), [(1, 1), (3, 2)])


def test_day_without_events_fails_not_empty_check(table):
    events_df = table(
        "sales_events", [(1, LEAD, str(day)) for day in (CLEAN, BAD_RESPONSE)]
    )
    checks_df = check_daily_funnels(events_df)
    assert checks_df.count() == 9
    assert_rows(checks_df.filter("NOT passed"), [(BAD_DATE, "not_empty", 0, 0, False)])
