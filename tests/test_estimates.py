"""Check that approximate queries stay within their error bounds against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallymill.catalog import QUERIES
from tallymill.plans.sales.funnels import (
    SKETCH_TABLE,
    estimate_funnel_users,
    store_funnel_sketches,
)
from tallymill.stages import LEAD
from tests.compare import assert_rows, query_reference_rows


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_are_close(estimates, exact):
    estimates, exact = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimates, exact)
    )
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - count) <= max(0.05 * count, 2)
        for key, count in exact.items()
    )


def test_funnel_users(spark, data_dir):
    exact_sql = """
        SELECT grain, date_trunc(nullif(grain, 'all'), event_day)::DATE, stage,
               count(DISTINCT customer_id)
        FROM timed_events JOIN funnel_stages ON stage_name = stage,
             unnest(['week', 'month', 'all']) AS grains(grain)
        GROUP BY ALL"""
    estimates = QUERIES["approx_funnel_users"](spark, data_dir).collect()
    assert_counts_are_close(estimates, query_reference_rows(data_dir, exact_sql))


def test_stored_sketches_merge_new_events_without_double_counting(table, warehouse):
    for customer_ids in ([1, 2], [2, 3]):
        events = table(
            "sales_events",
            [(customer_id, LEAD, "2025-01-01") for customer_id in customer_ids],
        )
        store_funnel_sketches(events, warehouse)
    sketches = SKETCH_TABLE.read(warehouse)
    assert sketches.count() == 1
    assert_rows(estimate_funnel_users(sketches, ["all"]), [("all", None, LEAD, 3)])


def test_active_customers(spark, data_dir):
    exact_sql = """
        SELECT login_date + age::INT AS seen, segment, count(DISTINCT customer_id)
        FROM (SELECT DISTINCT customer_id, login_date FROM customer_logins)
        LEFT JOIN customer_segments USING (customer_id), range(31) AS ages(age)
        WHERE customer_id IS NOT NULL AND seen BETWEEN '2024-07-01' AND '2025-06-30'
        GROUP BY ALL"""
    estimates = QUERIES["approx_active_customers"](spark, data_dir).collect()
    assert_counts_are_close(estimates, query_reference_rows(data_dir, exact_sql))


def test_heavy_login_customers(spark, data_dir):
    exact_sql = """
        SELECT date_trunc('month', login_date)::DATE AS opened, customer_id, count(*),
               sum(count(*)) OVER (PARTITION BY opened)::BIGINT
        FROM customer_logins WHERE customer_id IS NOT NULL AND login_date IS NOT NULL
        GROUP BY 1, 2"""
    rows = QUERIES["approx_heavy_login_customers"](spark, data_dir).collect()
    heavy_hitters = {row[:2]: row[2:] for row in rows}
    for month, customer_id, logins, total in query_reference_rows(data_dir, exact_sql):
        if (month, customer_id) in heavy_hitters:
            estimate, month_logins = heavy_hitters.pop((month, customer_id))
            assert month_logins == total
            assert abs(estimate - logins) <= 0.001 * total <= logins
        else:
            assert logins < 0.002 * total
    assert rows and not heavy_hitters


def test_price_quantiles(spark, data_dir):
    exact_sql = """
        SELECT category, date_trunc('month', week_ending)::DATE, list(avg_price ORDER BY avg_price)
        FROM clean_reports WHERE category IS NOT NULL AND avg_price IS NOT NULL GROUP BY ALL"""
    prices_by_group = {
        row[:2]: row[2] for row in query_reference_rows(data_dir, exact_sql)
    }
    for row in QUERIES["approx_price_quantiles"](spark, data_dir).collect():
        prices = prices_by_group.pop(row[:2])
        assert row.prices == len(prices) and row.p10 <= row.p50 <= row.p90
        for quantile, value in zip((0.1, 0.5, 0.9), row[3:]):
            assert value in prices
            assert bisect_left(prices, value) <= (quantile + 0.01) * len(prices) + 1
            assert bisect_right(prices, value) >= (quantile - 0.01) * len(prices) - 1
    assert not prices_by_group


def test_rfm_scores(spark, data_dir):
    exact_sql = """
        SELECT customer_id, DATE '2025-06-30' - max(transaction_date), count(*),
               coalesce(sum(cents), 0) / 100
        FROM payments WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1"""
    rows = QUERIES["approx_rfm_scores"](spark, data_dir).collect()
    assert_rows([row[:4] for row in rows], query_reference_rows(data_dir, exact_sql))
    for scored_values in (
        [(row.recency_days, 6 - row.r_score) for row in rows],
        [(row.frequency, row.f_score) for row in rows],
        [(row.monetary, row.m_score) for row in rows],
    ):
        values, quintiles = zip(*sorted(scored_values))
        assert list(quintiles) == sorted(quintiles) and len(set(scored_values)) == len(
            set(values)
        )
        for value, quintile in set(scored_values):
            assert bisect_left(values, value) / len(values) <= quintile / 5 + 0.01
            assert (
                bisect_right(values, value) / len(values) >= (quintile - 1) / 5 - 0.01
            )
