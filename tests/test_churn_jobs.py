import math
from datetime import UTC, date, datetime, time, timedelta

import pytest

from tallymill import session
from tallymill.operators import tiers
from tallymill.operators.cleaning import SchemaError
from tallymill.plans.churn import follow_up, history
from tallymill.plans.churn.state_history import (
    STATE_HISTORY_TABLE,
    update_state_history,
    weekly_states,
)
from tallymill.plans.churn.weekly_job import (
    CORRECTED_RULES,
    SCORES_TABLE,
    ChurnRules,
    customer_activity,
    run_churn_job,
)
from tallymill.sinks import KeyedTable
from tests.compare import assert_rows, list_data_files

TODAY = date(2025, 6, 30)


def days_ago(days: int) -> date:
    return TODAY - timedelta(days)


@pytest.fixture
def sources(table):
    """Return source tables where customer 1 is active, 2 is inactive for 35 days and 3 for 95."""
    accounts = [
        (customer_id, "Acme", "team", 10.0, "Enterprise", "kim", True)
        for customer_id in (1, 1, 2, 3)
    ]
    logins = [
        (1, days_ago(40)),
        (1, days_ago(2)),
        (1, days_ago(-3)),
        (2, days_ago(35)),
        (3, days_ago(95)),
    ]
    transactions = [
        (1, 1, days_ago(90), 10.0),
        (2, 1, days_ago(0), 20.0),
        (3, 1, days_ago(91), 99.0),
    ]
    return (
        table("customer_accounts", accounts),
        table("customer_logins", logins),
        table("customer_transactions", transactions),
    )


def test_tier_lower_bounds_are_exclusive(table):
    idle_df = table(
        "idle double",
        [(days,) for days in (-1, 30, 31, 60, 61, 90, 91, None, math.nan)],
    )
    expected = ["active"] * 2 + ["low_risk"] * 2 + ["medium_risk"] * 2 + ["high_risk"]
    tiered = tiers.with_churn_tier(idle_df, "idle").collect()
    assert [row.churn_risk_tier for row in tiered] == [*expected, "active", "active"]


def test_custom_thresholds_must_be_complete(table):
    idle_df = table("idle int", [(5,), (10,), (25,), (55,)])
    tiered = tiers.with_churn_tier(
        idle_df, "idle", {"high": 50, "medium": 20, "low": 5}
    ).collect()
    assert [row.churn_risk_tier for row in tiered] == list(reversed(tiers.TIERS))
    with pytest.raises(ValueError, match="'medium', 'low'"):
        tiers.with_churn_tier(idle_df, "idle", {"high": 50})


@pytest.mark.parametrize(
    "high, others, alert", [(5, 95, False), (6, 94, True), (0, 0, False)]
)
def test_alerts_only_when_high_risk_share_exceeds_five_percent(
    table, high, others, alert
):
    scores = table(
        "churn_risk_tier string", [("high_risk",)] * high + [("active",)] * others
    )
    assert tiers.summarize_high_risk(scores).first().alert is alert


@pytest.mark.parametrize(
    "rules, busy, idle_days",
    [
        (ChurnRules(), (-3, 2, 180.0), None),
        (ChurnRules(true_spend=True), (-3, 2, 30.0), None),
        (ChurnRules(ignore_future_rows=True), (2, 2, 120.0), None),
        (CORRECTED_RULES, (2, 2, 30.0), 95),
    ],
)
def test_each_rule_correction_changes_expected_metrics(sources, rules, busy, idle_days):
    active_row, _, idle_row = sorted(
        customer_activity(*sources, TODAY, rules).collect()
    )
    assert (active_row[-3:], idle_row[-3:]) == (busy, (idle_days, 0, None))


def test_alert_preserves_previous_scores_unless_rules_allow_load(sources, warehouse):
    def read_score_counts():
        return SCORES_TABLE.read(warehouse).groupBy("scored_date", "alert").count()

    alerts = []
    for _ in range(2):
        run_churn_job(*sources, warehouse, days_ago(7), on_alert=alerts.append)
    assert alerts == []
    alerting_rules = ChurnRules(all_login_history=True)
    run = run_churn_job(
        *sources, warehouse, TODAY, rules=alerting_rules, on_alert=alerts.append
    )
    assert alerts == [run] and run.rows_loaded == 0
    assert run.accounts_per_tier == {
        "high_risk": 1,
        "medium_risk": 0,
        "low_risk": 1,
        "active": 1,
    }
    assert_rows(read_score_counts(), [(days_ago(7), False, 3)])
    run_churn_job(*sources, warehouse, TODAY, rules=CORRECTED_RULES)
    run_churn_job(sources[0].limit(0), *sources[1:], warehouse, days_ago(-7))
    assert_rows(read_score_counts(), [(TODAY, True, 3)])


def test_job_fails_fast_and_reports_missing_columns(sources, warehouse):
    with pytest.raises(SchemaError, match=r"accounts table lacks .*'mrr', 'is_active'"):
        run_churn_job(
            sources[0].drop("mrr", "is_active"), *sources[1:], warehouse, TODAY
        )


def test_replay_writes_alerts_and_last_loaded_scores(sources, warehouse):
    runs = history.replay_weekly_runs(*sources, warehouse, days_ago(14), days_ago(-7))
    assert [row.stored_scored_date for row in sorted(runs.collect())] == [
        days_ago(14),
        *[days_ago(7)] * 3,
    ]
    assert_rows(runs.select("stored_transactions", "stored_spend"), [(2, 109.0)] * 4)
    alerts = history.ALERTS_TABLE.read(warehouse).select(
        "run_date", "accounts", "high_risk"
    )
    assert_rows(alerts, [(TODAY, 3, 1), (days_ago(-7), 3, 1)])
    scores = history.REPLAYED_SCORES_TABLE.read(warehouse)
    assert_rows(
        scores.select("customer_id", "priority_score", "scored_date"),
        [(1, 10.0, days_ago(7)), (2, 0.0, days_ago(7)), (3, 20.0, days_ago(7))],
    )


def test_export_overwrites_only_previous_export(spark, sources, tmp_path):
    (tmp_path / "other.txt").touch()
    for run_date in (days_ago(7), TODAY):
        follow_up_df = follow_up.follow_up_lists(*sources[:2], run_date)
        output_dir = follow_up.export_follow_up_lists(follow_up_df, str(tmp_path))
    assert (tmp_path / "other.txt").exists()
    assert_rows(
        spark.read.json(output_dir).select("customer_id", "owner_rank"),
        [(3, 1), (2, 2)],
    )


def test_follow_up_list_can_be_limited_to_top_priority(sources):
    assert_rows(
        follow_up.follow_up_lists(*sources[:2], TODAY, top=1).select("customer_id"),
        [(3,)],
    )


def test_sync_is_incremental_and_idempotent(spark, sources, warehouse, tmp_path):
    def sync(run_date, accounts=sources[0]):
        outbox = str(tmp_path / "outbox")
        return follow_up.sync_flagged_customers(
            accounts, sources[1], warehouse, run_date, outbox
        )

    sync(days_ago(7))
    sync(TODAY)
    changes = spark.read.json(str(tmp_path / "outbox" / "changes" / str(TODAY)))
    actions = [(1, "delete"), (2, "insert"), (3, "update")]
    assert_rows(changes.select("customer_id", "sync_action"), actions)
    assert_rows(
        follow_up.FLAGGED_TABLE.read(warehouse), [(2, "low_risk"), (3, "high_risk")]
    )

    files = list_data_files(tmp_path)
    assert {row.sync_action for row in sync(TODAY).collect()} == {"keep"}
    assert list_data_files(tmp_path) == files

    sync(days_ago(-7), sources[0].limit(0))
    assert follow_up.FLAGGED_TABLE.read(warehouse).isEmpty()


def test_sync_retry_after_failed_upsert_creates_no_duplicates(
    spark, sources, warehouse, tmp_path, monkeypatch
):
    def sync(accounts):
        follow_up.sync_flagged_customers(
            accounts, sources[1], warehouse, TODAY, str(tmp_path)
        )

    def failing_upsert(*_):
        raise ConnectionError("stopped for the test")

    sync(sources[0].filter("customer_id = 2"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        sync(sources[0])
    sync(sources[0])
    changes = spark.read.json(str(tmp_path / "changes" / str(TODAY)))
    assert_rows(
        changes.select("customer_id", "sync_action"), [(2, "insert"), (3, "insert")]
    )
    assert follow_up.FLAGGED_TABLE.batches.read(warehouse).count() == 2


def test_state_history_is_point_in_time_and_writes_only_changes(
    table, sources, warehouse
):
    def make_timestamp(days: int, hour: int) -> datetime:
        return datetime.combine(days_ago(days), time(hour), UTC)

    # Customer 1's second login arrives exactly at the start of the previous week's run.
    logins = [
        (1, days_ago(44), make_timestamp(44, 9)),
        (1, days_ago(20), make_timestamp(7, 7)),
        (2, days_ago(14), make_timestamp(14, 6)),
    ]
    inputs = (
        sources[0],
        table(
            "customer_logins",
            [
                *logins,
                (3, days_ago(15), make_timestamp(15, 9)),
                (9, days_ago(20), make_timestamp(20, 9)),
            ],
        ),
        table("account_cancellations", [(2, days_ago(7)), (2, TODAY), (1, None)]),
    )
    date_ranges = [
        (days_ago(21), days_ago(7)),
        (TODAY,),
        (TODAY,),
        (days_ago(21), TODAY),
    ]
    assert [
        update_state_history(*inputs, warehouse, *date_range)
        for date_range in date_ranges
    ] == [5, 2, 0, 0]
    assert_rows(
        STATE_HISTORY_TABLE.read(warehouse),
        [
            (1, days_ago(21), days_ago(8), "active"),
            (1, days_ago(7), days_ago(1), "low_risk"),
            (1, TODAY, None, "active"),
            (2, days_ago(14), days_ago(8), "active"),
            (2, days_ago(7), None, "cancelled"),
            (3, days_ago(14), None, "active"),
        ],
    )


def test_changes_only_omits_weeks_with_unchanged_state(table, sources):
    # (customer ID, days since login, days since arrival). The last event arrives out of order.
    events = [
        (1, 141, 141),
        (1, 15, 15),
        (2, 141, 141),
        (2, 134, 134),
        (3, 50, 50),
        (3, 99, 30),
    ]
    logins = [
        (
            key,
            days_ago(login_age),
            datetime.combine(days_ago(arrival_age), time(9), UTC),
        )
        for key, login_age, arrival_age in events
    ]
    cancellations = table("account_cancellations", [(2, days_ago(120))])
    inputs = (
        sources[0],
        table("customer_logins", logins),
        cancellations,
        days_ago(140),
        TODAY,
    )
    assert weekly_states(*inputs).count() == 21 + 21 + 8
    assert_rows(
        weekly_states(*inputs, changes_only=True),
        [
            (1, days_ago(140), "active"),
            (1, days_ago(105), "low_risk"),
            (1, days_ago(77), "medium_risk"),
            (1, days_ago(49), "high_risk"),
            (1, days_ago(14), "active"),
            (2, days_ago(140), "active"),
            (2, days_ago(119), "cancelled"),
            (3, days_ago(49), "active"),
            (3, days_ago(14), "low_risk"),
        ],
    )


def test_weekly_states_partition_count_scales_with_logins(
    spark, table, sources, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    arrival_time = datetime(2025, 6, 1, tzinfo=UTC)
    logins = table(
        "customer_logins",
        [(key, days_ago(30), arrival_time) for key in range(10 * num_partitions)],
    )
    states = weekly_states(
        sources[0], logins, table("account_cancellations"), days_ago(7), TODAY
    )
    assert states.rdd.getNumPartitions() == num_partitions
