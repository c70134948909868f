"""Edge-case tests for reports, using small synthetic inputs and hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tallymill.catalog import QUERIES
from tallymill.stages import DEAL_STAGES
from tests.awkward_tables import write_tables
from tests.compare import assert_rows

LEAD, DEMO, PROPOSAL, _, WON, LOST = DEAL_STAGES
MONDAY = datetime(2025, 1, 6)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, tables))


def week(offset: int) -> date:
    return date(2025, 1, 5) + timedelta(weeks=offset)


def make_vendor_report(
    week_offset, competitor="A", gmv=None, price=None, vendor="amber", category="Toys"
) -> tuple:
    return vendor, week(week_offset), None, category, competitor, gmv, price


def event(customer_id: int, stage: str, **time_offset) -> tuple:
    return customer_id, stage, str(MONDAY + timedelta(**time_offset))


def test_gmv_week_over_week_compares_only_consecutive_weeks(report):
    rows = [
        make_vendor_report(0, gmv=0.1),
        make_vendor_report(0, gmv=0.2),
        make_vendor_report(0, " A", 0.2),
        make_vendor_report(1, gmv=0.45),
    ]
    rows += [
        make_vendor_report(2, gmv=math.nan),
        make_vendor_report(3, gmv=-5.0),
        make_vendor_report(5, gmv=9.0),
        make_vendor_report(5, category=None),
    ]
    assert_rows(
        report("gmv_week_over_week", vendor_reports=rows).drop(
            "category", "vendor_source"
        ),
        [
            (week(0), 0.3, None, None, None),
            (week(1), 0.45, 0.3, 0.15, 50.0),
            (week(2), 0.0, 0.45, -0.45, -100.0),
            (week(3), -5.0, 0.0, -5.0, None),
            (week(5), 9.0, None, None, None),
        ],
    )


def test_pricing_uses_unweighted_means_and_ignores_floating_point_error(report):
    rows = [
        make_vendor_report(0, price=0.1),
        make_vendor_report(0, price=0.2, vendor="birch"),
        make_vendor_report(1, price=0.15),
    ]
    rows += [
        make_vendor_report(2, price=0.0),
        make_vendor_report(3, price=4.0),
        make_vendor_report(4),
        make_vendor_report(5, price=1.0),
    ]
    changes_df = report("pricing_week_over_week", vendor_reports=rows).drop(
        "competitor"
    )
    assert_rows(
        changes_df,
        [
            (week(0), 0.15, None, None, None),
            (week(1), 0.15, 0.15, 0.0, 0.0),
            (week(2), 0.0, 0.15, -0.15, -100.0),
            (week(3), 4.0, 0.0, 4.0, None),
            (week(4), None, 4.0, None, None),
            (week(5), 1.0, None, None, None),
        ],
    )
    assert changes_df.filter("index_change = 0").count() == 1


def test_anomaly_requires_four_baseline_weeks_within_56_days(report):
    gmv_by_week = {0: 7.0, 2: 11.0, 3: 11.0, 4: 11.0, 8: 17.0, 11: 99.0}
    rows = [
        make_vendor_report(week_offset, gmv=total)
        for week_offset, total in gmv_by_week.items()
    ]
    result_df = report("gmv_trend_anomalies", vendor_reports=rows).filter(
        "total_gmv > 11"
    )
    # The first four totals have mean 10 and sample standard deviation 2.
    assert_rows(
        result_df.drop("category", "vendor_source"),
        [(week(8), 17.0, 4, 10.0, 3.5, True), (week(11), 99.0, 3, 13.0, None, False)],
    )


def test_market_share_ranks_ties_equally_and_excludes_negative_gmv(report):
    competitor_gmv = [
        ("A", 30.0),
        ("A", 10.0),
        ("B", 40.0),
        ("C", 20.0),
        ("D", -5.0),
        (None, 7.0),
    ]
    shares_df = report(
        "competitor_market_share",
        vendor_reports=[make_vendor_report(0, *pair) for pair in competitor_gmv],
    )
    assert_rows(
        shares_df.select("competitor", "share_pct", "gmv_rank", "concentration"),
        [("A", 40.0, 1, 3600.0), ("B", 40.0, 1, 3600.0), ("C", 20.0, 3, 3600.0)],
    )


def test_market_share_handles_duplicate_empty_and_missing_values(report):
    rows = [
        make_vendor_report(0, "A", 30.0),
        make_vendor_report(0, " A", 30.0),
        make_vendor_report(0, "", 10.0),
        make_vendor_report(0, "B", math.nan),
    ]
    rows += [
        make_vendor_report(0, "C", 4.0),
        make_vendor_report(0, "C", -4.0),
        make_vendor_report(0, "D", 9.0, category=None),
    ]
    rows += [make_vendor_report(0, name, 1e20, vendor=None) for name in "AB"]
    assert_rows(
        report("competitor_market_share", vendor_reports=rows).drop(
            "week_ending", "category"
        ),
        [
            ("amber", "A", 30.0, 75.0, 1, 6250.0),
            ("amber", "", 10.0, 25.0, 2, 6250.0),
            (None, "A", 1e20, 50.0, 1, 5000.0),
            (None, "B", 1e20, 50.0, 1, 5000.0),
        ],
    )


@pytest.mark.parametrize("scale", [1.0, 1000.0])
def test_relative_prices_are_invariant_to_category_price_scale(report, scale):
    toy_prices = [("A", 1.0), ("A", 3.0), ("B", 6.0), ("C", 0.0)]
    book_prices = [("A", 8 * scale), ("B", scale), ("C", scale / 4)]
    rows = [make_vendor_report(0, name, price=price) for name, price in toy_prices]
    rows += [
        make_vendor_report(0, name, price=price, category="Books")
        for name, price in book_prices
    ]
    assert_rows(
        report("competitor_relative_price", vendor_reports=rows).drop("week_ending"),
        [("A", 2, 200.0), ("B", 2, 100 * 1.5**0.5), ("C", 1, 25.0)],
    )


def test_vendors_are_compared_only_where_both_report_positive_gmv(report):
    amber_rows = [
        make_vendor_report(0, gmv=5.0),
        make_vendor_report(0, gmv=15.0),
        make_vendor_report(1, gmv=10.0),
        make_vendor_report(2, gmv=1.0),
    ]
    birch_rows = [
        make_vendor_report(week_offset, gmv=gmv, vendor="birch")
        for week_offset, gmv in enumerate([30, 10, 0, 1])
    ]
    assert_rows(
        report("vendor_disagreement", vendor_reports=amber_rows + birch_rows),
        [("Toys", "amber", "birch", 2, 2.0, 50.0, 50.0)],
    )


@pytest.mark.parametrize("lone_vendors", [0, 20])
def test_vendor_disagreement_handles_duplicate_empty_and_missing_values(
    report, lone_vendors
):
    rows = [
        make_vendor_report(0, gmv=gmv, vendor="")
        for gmv in (5.0, 5.0, 15.0, math.nan, -1.0, None)
    ]
    rows += [
        make_vendor_report(0, gmv=30.0, vendor=vendor)
        for vendor in ("amber", " amber", "Amber", None)
    ]
    rows += [
        make_vendor_report(0, "", 1.0),
        make_vendor_report(0, None, 1.0),
        make_vendor_report(0, gmv=1.0, category=None),
    ]
    rows += [
        make_vendor_report(0, str(n), 1.0, vendor=str(n)) for n in range(lone_vendors)
    ]
    assert_rows(
        report("vendor_disagreement", vendor_reports=rows),
        [
            ("Toys", "", "Amber", 1, 3.0, 100.0, 100.0),
            ("Toys", "", "amber", 1, 3.0, 100.0, 50.0),
            ("Toys", "Amber", "amber", 1, 1.0, 0.0, 50.0),
        ],
    )


def test_elasticity_is_within_series_slope_regardless_of_intercepts(report):
    def make_observation(competitor, log_price, log_units, category="Toys"):
        return make_vendor_report(
            0,
            competitor,
            math.exp(log_price + log_units),
            math.exp(log_price),
            category=category,
        )

    rows = [
        make_observation("A", 0, 0),
        make_observation("A", 2, -2),
        make_observation("B", 5, 9),
        make_observation("B", 7, 3),
    ]
    rows += [make_observation("A", 1, 1, "Books"), make_observation("A", 1, 2, "Books")]
    # Slopes of -1 and -3 give four residuals of magnitude 1, with one degree of freedom.
    assert_rows(
        report("category_price_elasticity", vendor_reports=rows),
        [("Toys", 4, 2, -2.0, 1.0), ("Books", 2, 1, None, None)],
    )


def test_attrition_counts_customers_active_at_month_start(report):
    july_end = date(2024, 7, 31)
    august = date(2024, 8, 1)
    september = date(2024, 9, 1)
    attrition_df = report(
        "monthly_attrition",
        customer_accounts=[(1, "", "", 10.0), (1, "", "", 30.0), (2,), (3,), (4,)],
        customer_logins=[(1, july_end), (2, july_end), (3, august), (9, july_end)],
        account_cancellations=[
            (1, august),
            (1, september),
            (2, september),
            (4, august),
        ],
    )
    assert sorted(attrition_df.collect())[:3] == [
        (august, 2, 1, 30.0, 50.0, True),
        (september, 2, 1, 0.0, 50.0, True),
        (date(2024, 10, 1), 1, 0, 0.0, 0.0, False),
    ]


def test_churn_backtest_flags_inactivity_strictly_above_threshold(report):
    cutoff = date(2025, 3, 31)
    inactive_days = {1: 31, 2: 30, 3: 31, 4: 99, 5: -1}
    days_to_cancellation = {1: 90, 2: 1, 3: 91, 4: 0, 5: 5}
    backtest_df = report(
        "churn_threshold_backtest",
        customer_accounts=list(zip(inactive_days)),
        customer_logins=[
            (customer_id, cutoff - timedelta(days))
            for customer_id, days in inactive_days.items()
        ],
        account_cancellations=[
            (customer_id, cutoff + timedelta(days))
            for customer_id, days in days_to_cancellation.items()
        ],
    )
    assert_rows(
        backtest_df.filter("threshold_days BETWEEN 29 AND 31"),
        [
            (29, 3, 2, 0, 200 / 3, 100.0),
            (30, 2, 1, 1, 50.0, 50.0),
            (31, 0, 0, 2, None, 0.0),
        ],
    )


def test_each_revenue_change_maps_to_one_movement_type(report):
    monthly_spend = [(7, 10.0), (8, 15.0), (9, 12.0), (10, 4.0), (10, -9.0), (11, 6.0)]
    rows = [(0, 1, date(2024, month, 28), amount) for month, amount in monthly_spend]
    movements = sorted(
        report("revenue_monthly_movements", customer_transactions=rows).collect()
    )
    assert [row[1:] for row in movements[:6]] == [
        (10, 10, 0, 0, 0, 0),
        (15, 0, 0, 5, 0, 0),
        (12, 0, 0, 0, 3, 0),
        (0, 0, 0, 0, 0, 12),
        (6, 0, 6, 0, 0, 0),
        (0, 0, 0, 0, 0, 6),
    ]


def test_sql_revenue_includes_large_amounts_and_skips_null_and_non_finite(report):
    rows = [
        (0, 1, date(2025, 1, 9), amount)
        for amount in (8.0, 2e16, math.nan, math.inf, None)
    ]
    assert (
        report("warehouse_sql_query", customer_transactions=rows).first().revenue
        == 2e16 + 8
    )


def test_conversion_time_starts_at_first_lead_and_ignores_earlier_wins(report):
    rows = [event(customer_id, LEAD) for customer_id in (1, 2, 3)] + [
        event(4, LEAD, days=7, seconds=-1)
    ]
    rows += [
        event(1, WON, days=30),
        event(2, LEAD, days=20),
        event(2, WON, days=30, seconds=1),
    ]
    rows += [event(3, WON, seconds=-1), event(4, WON, days=200), event(5, WON)]
    assert_rows(
        report("lead_cohort_conversion", sales_events=rows),
        [(MONDAY.date(), 4, 1, 2, 2, 3, 75.0)],
    )


def test_adjacent_stage_durations_use_interpolated_percentiles(report):
    rows = [event(customer_id, LEAD) for customer_id in range(6)] + [
        event(5, PROPOSAL),
        event(0, DEMO, days=9),
    ]
    rows += [
        event(customer_id, DEMO, hours=hours)
        for customer_id, hours in enumerate([0, 1.5, 2.5, 12.5, -1])
    ]
    assert_rows(
        report("funnel_stage_durations", sales_events=rows),
        [(date(2025, 1, 1), LEAD, DEMO, 4, 4.125, 2.0, 9.5)],
    )


def test_win_probability_handles_cycles(report):
    stage_paths = [[LEAD, DEMO, LEAD, DEMO, WON], [LEAD, LOST], [LEAD]]
    rows = [
        event(n, stage, days=offset)
        for n in range(3)
        for offset, stage in enumerate(stage_paths[n])
    ]
    # Half of the leads transition to a demo, which is either won or returns to lead.
    # The win probabilities satisfy lead = demo / 2 and demo = (1 + lead) / 2.
    assert_rows(
        report("stage_win_probability", sales_events=rows * 2),
        [
            (LEAD, 4, 1 / 3, 2.0),
            (DEMO, 2, 2 / 3, 2.0),
            (WON, 1, 1.0, 0.0),
            (LOST, 1, 0.0, 0.0),
        ],
    )


def test_tier_projection_uses_observed_weekly_transitions(report):
    # Customer 1 is active for five Mondays, then low risk; customer 2 has no transitions yet.
    logins = [(1, date(2025, 5, 26)), (2, date(2025, 6, 30))]
    projection_df = report("churn_tier_projection", customer_logins=logins)
    assert_rows(
        projection_df.filter("weeks_ahead = 2").drop("weeks_ahead"),
        [
            ("active", 0.64),
            ("low_risk", 1.36),
            ("medium_risk", 0.0),
            ("high_risk", 0.0),
        ],
    )


def test_catalog_load_reports_every_run_and_expected_vendor(spark, report):
    day = date(2025, 7, 6)
    body = '{"data": [{"category": "Toys", "gmv": 1.5}, {"gmv": 2}]}'
    load_summary = report(
        "warehouse_catalog_load",
        sales_payloads=[(1, day, None, 500, "")],
        vendor_payloads=[
            (1, name, day, None, 200, body) for name in ["vendor_amber"] * 2 + ["x"]
        ],
    ).collect()
    assert len(load_summary) == 1 + 1 + 2 * 4 and not spark.catalog.tableExists(
        "analytics.logins"
    )
    assert sorted(row for row in load_summary if row.stored_rows) == [
        ("competitive_insights.gmv_by_category_weekly", day, "vendor_amber", 1, 1.5),
        ("competitive_insights.vendor_raw_weekly", day, "vendor_amber", 2, 3.5),
    ]
