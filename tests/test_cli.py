import json
from datetime import date
from functools import partial
from urllib.parse import parse_qs, urlparse

import pytest

from tallymill.catalog import QUERIES
from tallymill.cli import ALERTED, FAILED, SUCCEEDED, main
from tallymill.plans.churn.state_history import STATE_HISTORY_TABLE
from tallymill.plans.churn.weekly_job import SCORES_TABLE
from tallymill.plans.market.weekly_job import ALL_FIELDS_TABLE, GMV_TABLE, PRICING_TABLE
from tallymill.plans.sales.daily_job import KPI_TABLE
from tallymill.sources import web
from tallymill.streaming.churn_tiers import LIVE_TIER_TABLE


@pytest.fixture
def run(warehouse):
    return lambda command, *args: main(
        [*command.split(), *args, "--warehouse", warehouse.root]
    )


def test_list_describes_every_query(capsys):
    assert main(["list"]) == SUCCEEDED
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert all(query.__doc__ for query in QUERIES.values())


def test_loaded_date_is_queryable_and_missing_date_fails(run, sample_dir, capsys):
    landing_args = ["--landing", f"{sample_dir}/sales_payloads.parquet"]
    assert run("sales --format parquet --date 2025-07-01", *landing_args) == SUCCEEDED
    assert run("sales --format parquet --date 2020-01-01", *landing_args) == FAILED
    sql = (
        "SELECT stage FROM `analytics_output.sales_funnel_daily` WHERE stage_order = :n"
    )
    assert run("sql --param n 5", sql) == SUCCEEDED
    assert "|Closed Won|" in capsys.readouterr().out


def test_daily_job_loads_fetched_responses(run, warehouse, tmp_path, monkeypatch):
    # The URL, token and response are fake test data.
    response = (200, '{"records": [{"customer_id": 1, "stage_name": "Closed Won"}]}')
    client = web.Client(
        lambda request, headers: response, token=lambda env_var: "made-up"
    )
    monkeypatch.setattr(web, "fetch", partial(web.fetch, client=client))
    common_args = [
        "--date",
        "2025-07-01",
        "--until",
        "2025-07-02",
        "--landing",
        str(tmp_path / "landing"),
    ]
    endpoint_args = ["--endpoint", "sales", "https://sales.invalid", "SALES_TOKEN"]
    assert main(["fetch", "sales", *endpoint_args, *common_args]) == SUCCEEDED
    assert run("sales", *common_args) == SUCCEEDED
    assert [row.closed_won for row in KPI_TABLE.read(warehouse).collect()] == [1, 1]


def test_fetch_returns_all_records_and_fails_if_limit_is_reached(
    run, warehouse, tmp_path, monkeypatch, caplog
):
    # The URL, token and response are fake test data.
    def transport(request, headers):
        (count,) = parse_qs(urlparse(request["url"]).query).get("limit", [12_000])
        return 200, json.dumps(
            {"records": [{"customer_id": n} for n in range(int(count))]}
        )

    monkeypatch.setattr(
        web, "fetch", partial(web.fetch, client=web.Client(transport, str))
    )
    common_args = ["--date", "2025-07-01", "--landing", str(tmp_path / "landing")]
    fetch_args = [
        "fetch",
        "sales",
        "--endpoint",
        "sales",
        "https://sales.invalid",
        "TOKEN",
        *common_args,
    ]
    assert main([*fetch_args, "--limit", "10000"]) == FAILED
    assert "2025-07-01 reached the limit" in caplog.text and not any(
        tmp_path.rglob("*.json")
    )
    assert main(fetch_args) == run("sales", *common_args) == SUCCEEDED
    assert KPI_TABLE.read(warehouse).first().total_leads == 12_000


def test_vendor_fields_loads_selected_vendors(run, sample_dir, warehouse):
    landing_args = [
        "--landing",
        f"{sample_dir}/vendor_payloads.parquet",
        "--vendor",
        "vendor_amber",
    ]
    assert (
        run("vendor-fields --format parquet --date 2025-07-06", *landing_args)
        == SUCCEEDED
    )
    loaded_df = (
        warehouse.source(ALL_FIELDS_TABLE)
        .select("week_ending", "vendor_source")
        .distinct()
    )
    assert loaded_df.collect() == [(date(2025, 7, 6), "vendor_amber")]


def test_churn_history_appends_batches_and_can_be_compacted(run, sample_dir, warehouse):
    for run_date in ("2025-06-23", "2025-06-30"):
        assert run(f"churn-history --date {run_date} --data", sample_dir) == SUCCEEDED
    version_count = STATE_HISTORY_TABLE.read(warehouse).count()
    assert STATE_HISTORY_TABLE.batches.read(warehouse).count() > version_count
    assert run("compact analytics_output.churn_state_history") == SUCCEEDED
    assert STATE_HISTORY_TABLE.batches.read(warehouse).count() == version_count


def test_competitors_command_writes_pricing_table(run, sample_dir, warehouse):
    landing_args = ["--landing", f"{sample_dir}/vendor_payloads.parquet"]
    assert (
        run("competitors --format parquet --date 2025-07-06", *landing_args)
        == SUCCEEDED
    )
    weeks = {row.week_ending for row in PRICING_TABLE.read(warehouse).collect()}
    assert weeks == {date(2025, 7, 6)}


def test_backfill_loads_all_weeks_in_range(run, sample_dir, warehouse):
    assert run("backfill july --until 2024-07-14 --data", sample_dir) == SUCCEEDED
    weeks = {row.week_ending for row in GMV_TABLE.read(warehouse).collect()}
    assert weeks == {date(2024, 7, 7), date(2024, 7, 14)}


def test_invalid_input_reports_error_and_exit_code(run, caplog):
    assert run("sql", "SELECT * FROM absent") == FAILED
    assert "`absent` cannot be found" in caplog.text
    with pytest.raises(SystemExit, match="2"):
        run("sales --landing anywhere --date 2025-07-02 --until 2025-07-01")


def test_churn_alert_returns_distinct_exit_code(run, sample_dir, warehouse):
    assert (
        run("churn --date 2025-06-30 --all-login-history --data", sample_dir) == ALERTED
    )
    assert SCORES_TABLE.read(warehouse).isEmpty()
    lenient_command = (
        "churn --date 2025-06-30 --corrected --thresholds 400 60 30 --data"
    )
    assert run(lenient_command, sample_dir) == SUCCEEDED
    assert not SCORES_TABLE.read(warehouse).isEmpty()


def test_crm_writes_follow_up_and_change_files(run, sample_dir, tmp_path):
    assert (
        run("crm --date 2025-06-30 --data", sample_dir, "--outbox", str(tmp_path))
        == SUCCEEDED
    )
    assert any(tmp_path.glob("follow_up/*.json"))
    assert any(tmp_path.glob("changes/2025-06-30/*.json"))


def test_stream_processes_available_landing_files(
    run, spark, sample_dir, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    checkpoint_dir = str(tmp_path / "checkpoint")
    spark.read.parquet(f"{sample_dir}/customer_logins.parquet").write.parquet(
        landing_dir
    )
    assert (
        run("stream churn-tiers --landing", landing_dir, "--checkpoint", checkpoint_dir)
        == SUCCEEDED
    )
    assert not LIVE_TIER_TABLE.read(warehouse).isEmpty()


def test_check_reports_all_failures_in_one_error(spark, awkward_dir, caplog):
    assert main(["check", "--data", awkward_dir]) == FAILED
    (message,) = [
        record.message for record in caplog.records if record.levelname == "ERROR"
    ]
    assert message.count(".") == 9 and "customer_logins.known_customer" in message


def test_query_writes_full_result(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        main(
            ["query", "funnel_conversion", "--data", sample_dir, "--output", output_dir]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 5
