"""Tests for streaming behaviour across micro-batches and recovery after failures."""

import json
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.catalog import QUERIES, get_expected_sql
from tallymill.session import spark_settings
from tallymill.sinks.compaction import compact_files
from tallymill.stages import LEAD, WON
from tallymill.streaming import lead_to_win, login_spells, queries, runner
from tallymill.streaming.carry import StreamState
from tallymill.streaming.churn_tiers import LIVE_TIER_TABLE, update_churn_tiers
from tallymill.streaming.daily_funnel import CLOSED_FUNNEL_TABLE, update_daily_funnel
from tallymill.streaming.deal_stages import DEAL_STAGE_TABLE, update_deal_stages
from tallymill.streaming.lead_to_win import (
    MATCHES_TABLE,
    read_all_matches,
    update_lead_to_win,
)
from tallymill.streaming.login_spells import (
    CLOSED_SESSIONS_TABLE,
    read_all_sessions,
    update_login_spells,
)
from tallymill.streaming.sales_kpis import (
    EVENT_LOG_TABLE,
    LIVE_KPI_TABLE,
    update_sales_kpis,
)
from tallymill.streaming.vendor_weeks import LIVE_GMV_TABLE, update_vendor_weeks
from tests.compare import query_duckdb, assert_rows, assert_same_table, list_data_files

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"


def day(offset: int) -> date:
    return date(2025, 1, 1) + timedelta(offset)


def utc_datetime(day_offset: int, hour: int = 0) -> datetime:
    return datetime.combine(day(day_offset), time(hour), UTC)


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def deliver(table, warehouse, checkpoint, tmp_path):
    def land_and_update(update_fn, table_name, rows, path_suffix=""):
        landing_dir = str(tmp_path / f"landing{path_suffix}")
        file_format = runner.LANDING_CONFIGS[table_name].format
        if rows:
            table(table_name, rows).coalesce(1).write.save(
                landing_dir, file_format, "append"
            )
        return update_fn(landing_dir, warehouse, checkpoint + path_suffix)

    return land_and_update


def test_arrival_time_watermark_closes_day_and_evicts_state(
    spark, deliver, warehouse, checkpoint
):
    def run_batch(*events):
        rows = [
            (customer_id, LEAD, str(event_date), None, received_at)
            for customer_id, event_date, received_at in events
        ]
        dropped_counts = deliver(update_daily_funnel, "sales_events", rows)
        leads_df = CLOSED_FUNNEL_TABLE.read(warehouse).filter("stage_order = 1")
        return sorted(leads_df.select("event_day", "users").collect()), dropped_counts

    first_result = run_batch(
        (1, day(0), utc_datetime(0, 9)), (2, day(40), utc_datetime(1, 5))
    )
    assert first_result == ([], {"late": 0, "unreadable": 0})
    second_result = run_batch(
        (3, day(0), utc_datetime(1, 5)), (4, "TBD", utc_datetime(1, 6))
    )
    assert second_result == ([(day(0), 2)], {"late": 0, "unreadable": 1})
    assert run_batch((5, day(0), utc_datetime(1, 6))) == (
        [(day(0), 2)],
        {"late": 1, "unreadable": 0},
    )
    state_dfs = [
        spark.read.format("statestore").load(checkpoint, operatorId=n) for n in (0, 1)
    ]
    assert {
        row.key.event_day for state_df in state_dfs for row in state_df.collect()
    } == {day(40)}


def test_inactive_customers_change_tier_as_stream_date_advances(deliver, warehouse):
    deliver(
        update_churn_tiers,
        "customer_logins",
        [(1, day(10), utc_datetime(10)), (1, day(99), utc_datetime(10))],
    )
    assert_rows(LIVE_TIER_TABLE.read(warehouse), [(1, day(10), 0, "active")])
    deliver(
        update_churn_tiers,
        "customer_logins",
        [(1, day(2), utc_datetime(11)), (None, None, utc_datetime(71))],
    )
    assert_rows(LIVE_TIER_TABLE.read(warehouse), [(1, day(10), 61, "medium_risk")])


def test_late_login_merges_sessions_and_closed_sessions_are_evicted(deliver, warehouse):
    def run_batch(*logins):
        rows = [
            (customer_id, day(login_day), utc_datetime(arrival_day))
            for customer_id, login_day, arrival_day in logins
        ]
        deliver(update_login_spells, "customer_logins", rows)
        return read_all_sessions(warehouse)

    assert run_batch((1, 0, 0), (1, 1, 1), (1, 38, 38)).count() == 2
    merged_session = (1, day(0), day(38), 4, 5)
    assert_rows(run_batch((1, 31, 38), (1, 30, 38), (1, 38, 40)), [merged_session])
    assert CLOSED_SESSIONS_TABLE.read(warehouse).isEmpty()
    run_batch((2, 76, 76))
    assert_rows(CLOSED_SESSIONS_TABLE.read(warehouse), [(*merged_session, 2)])
    assert_rows(
        login_spells.OPEN_SESSIONS_STATE.rows(warehouse).select("customer_id"), [(2,)]
    )


def test_failed_batch_is_not_visible_until_retried(deliver, warehouse, monkeypatch):
    def fail_save(*_):
        raise ConnectionError("stopped for the test")

    first_session = (1, day(0), day(0), 1, 1)
    second_session = (2, day(90), day(90), 1, 1)
    deliver(update_login_spells, "customer_logins", [(1, day(0), utc_datetime(0))])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamState, "save", fail_save)
        deliver(
            update_login_spells, "customer_logins", [(2, day(90), utc_datetime(90))]
        )
    assert_rows(read_all_sessions(warehouse), [first_session])
    deliver(update_login_spells, "customer_logins", [])
    assert_rows(read_all_sessions(warehouse), [first_session, second_session])


def test_pending_win_matches_late_leads_and_expired_leads_are_evicted(
    deliver, warehouse
):
    def run_batch(*events):
        rows = [
            (1, stage, str(day(event_day)), None, utc_datetime(arrival_day))
            for stage, event_day, arrival_day in events
        ]
        deliver(update_lead_to_win, "sales_events", rows)
        return [
            row.hours_to_win for row in sorted(read_all_matches(warehouse).collect())
        ]

    assert run_batch((LEAD, 0, 0), (WON, 20, 20)) == [480]
    assert run_batch((LEAD, 19, 26), (WON, 20, 26)) == [24]
    assert MATCHES_TABLE.read(warehouse).isEmpty()
    assert run_batch((WON, 109, 109), (WON, 110, 110), (None, 0, 200)) == [
        24,
        90 * 24,
        None,
    ]
    assert MATCHES_TABLE.read(warehouse).count() == 3
    assert lead_to_win.PENDING_EVENTS_STATE.rows(warehouse).isEmpty()


def test_vendor_stream_writes_only_weeks_with_new_responses(deliver, warehouse):
    def run_batch(*responses):
        bodies = [(week, json.dumps({"data": [record]})) for week, record in responses]
        rows = [(0, "amber", week, utc_datetime(9), 200, body) for week, body in bodies]
        deliver(update_vendor_weeks, "vendor_payloads", rows)
        return list_data_files(warehouse.root)

    files_before = run_batch(
        (day(4), {"category": "Toys", "gmv": 5}), (day(11), {"category": "Toys"})
    )
    first_week = (day(4), "Toys", "amber", 1, 5.0)
    assert_rows(LIVE_GMV_TABLE.read(warehouse), [first_week])
    files_after = run_batch((day(11), {"category": "Toys", "gmv": None}))
    assert_rows(
        LIVE_GMV_TABLE.read(warehouse), [first_week, (day(11), "Toys", "amber", 1, 0.0)]
    )
    assert files_before < files_after and not any(
        "vendor_raw" in file for file in files_after - files_before
    )
    assert not any(str(day(4)) in file for file in files_after - files_before)
    assert run_batch() == files_after


@pytest.mark.parametrize("name", ["stream_daily_funnel", "stream_lead_to_win"])
def test_backlog_is_processed_in_bounded_batches(spark, awkward_dir, monkeypatch, name):
    def replay_as_one_backlog(archive, table, landing, run):
        runner.replay(archive, table, landing, run, deliveries=1)
        commits_dir = (
            Path(landing.removeprefix("file:")).parent / "checkpoint" / "commits"
        )
        assert len(list(commits_dir.glob("[0-9]*"))) >= 5

    monkeypatch.setattr(queries, "replay", replay_as_one_backlog)
    with spark_settings(
        spark, {runner.BATCH_SIZE_SETTING: 1, "spark.sql.shuffle.partitions": 5}
    ):
        result_df = QUERIES[name](spark, awkward_dir)
    assert_same_table(
        result_df, query_duckdb(awkward_dir, get_expected_sql(QUERIES[name]))
    )


def test_on_time_rows_landed_out_of_order_are_counted_and_quarantined(
    deliver, warehouse
):
    def run_batch(*day_pairs):
        logins = [
            (1, day(event_day), utc_datetime(arrival_day))
            for event_day, arrival_day in day_pairs
        ]
        wins = [
            (1, WON, str(day(event_day)), None, utc_datetime(arrival_day))
            for event_day, arrival_day in day_pairs
        ]
        late_login_count = deliver(update_login_spells, "customer_logins", logins)
        return late_login_count, deliver(
            update_lead_to_win, "sales_events", wins, path_suffix="wins"
        )

    assert run_batch((100, 100)) == (0, 0)
    assert run_batch((0, 0), (1, 9), (95, 95)) == (1, 1)
    assert_rows(
        login_spells.LATE_LOGINS_TABLE.read(warehouse).select("login_date"), [(day(0),)]
    )
    late_events_df = lead_to_win.LATE_EVENTS_TABLE.read(warehouse)
    assert_rows(late_events_df.select("event_date"), [(str(day(0)),)])


def test_deal_stage_update_writes_only_changed_customers(deliver, warehouse):
    def run_batch(stage, num_customers):
        rows = [
            (customer_id, stage, str(day(0)), None, utc_datetime(0))
            for customer_id in range(num_customers)
        ]
        deliver(update_deal_stages, "sales_events", rows)
        return list_data_files(warehouse.root)

    assert run_batch(LEAD, 2000) < run_batch(WON, 50)
    assert DEAL_STAGE_TABLE.batches.read(warehouse).count() == 2050
    stage_counts_df = DEAL_STAGE_TABLE.read(warehouse).groupBy("current_stage").count()
    assert_rows(stage_counts_df, [(LEAD, 1950), (WON, 50)])


def test_intraday_tier_update_writes_only_customers_with_new_logins(deliver, warehouse):
    deliver(
        update_churn_tiers,
        "customer_logins",
        [(customer_id, day(0), utc_datetime(40)) for customer_id in range(100)],
    )
    deliver(update_churn_tiers, "customer_logins", [(7, day(40), utc_datetime(40, 9))])
    assert LIVE_TIER_TABLE.batches.read(warehouse).count() == 101
    tier_counts_df = LIVE_TIER_TABLE.read(warehouse).groupBy("churn_risk_tier").count()
    assert_rows(tier_counts_df, [("low_risk", 99), ("active", 1)])


def test_login_rewrites_only_affected_customers_open_session(deliver, warehouse):
    state_table = login_spells.OPEN_SESSIONS_STATE.table
    deliver(
        update_login_spells,
        "customer_logins",
        [(customer_id, day(0), utc_datetime(0)) for customer_id in range(100)],
    )
    deliver(update_login_spells, "customer_logins", [(7, day(9), utc_datetime(9))])
    written_df = state_table.batches.read(warehouse).filter(
        "batch_id = 1 AND customer_id IS NOT NULL"
    )
    assert {row.customer_id for row in written_df.collect()} == {7}
    compact_files(warehouse, state_table.dataset, state_table.name)
    deliver(update_login_spells, "customer_logins", [(None, None, utc_datetime(40))])
    assert CLOSED_SESSIONS_TABLE.read(warehouse).count() == 99
    assert_rows(
        read_all_sessions(warehouse).filter("logins > 1"), [(7, day(0), day(9), 2, 2)]
    )


def test_late_event_reads_only_affected_month_and_writes_only_affected_day(
    deliver, warehouse
):
    def run_batch(*events):
        rows = [
            (customer_id, LEAD, str(day(event_day)), None, utc_datetime(70))
            for customer_id, event_day in events
        ]
        deliver(update_sales_kpis, "sales_events", rows)

    run_batch((1, 0), (1, 1), (1, 40))
    # Corrupt the February partition so that any job reading it fails.
    for file in list_data_files(
        f"{EVENT_LOG_TABLE.path(warehouse)}/event_month=2025-02-01"
    ):
        Path(file).write_text("damaged")
    run_batch((1, 1), (2, 1))
    assert LIVE_KPI_TABLE.batches.read(warehouse).count() == 4
    counts_df = LIVE_KPI_TABLE.read(warehouse).select("event_day", "event_count")
    assert_rows(counts_df, [(day(0), 1), (day(1), 2), (day(40), 1)])
