from datetime import datetime

import pytest

from tallymill.operators.funnel import funnel_conversion, ordered_funnel
from tallymill.operators.kpis import sales_kpis, round_kpis
from tallymill.stages import FUNNEL_STAGES
from tests.compare import assert_rows


def compute_funnel_rates(table, counts):
    stages = FUNNEL_STAGES[: len(counts)]
    event_stages = [stage for stage, count in zip(stages, counts) for _ in range(count)]
    events = table("who int, step string", list(enumerate(event_stages)) * 2)
    rows = funnel_conversion(events, "step", "who", stages).collect()
    assert [(row.stage, row.users) for row in rows] == list(zip(stages, counts))
    return [(row.conversion_pct, row.drop_off_pct, row.pct_of_total) for row in rows]


def test_funnel_rates_with_decreasing_counts(table):
    assert compute_funnel_rates(table, [100, 60, 35, 20, 12]) == [
        (100, 0, 100),
        (60, 40, 60),
        (58.3, 41.7, 35),
        (57.1, 42.9, 20),
        (60, 40, 12),
    ]


def test_funnel_rates_with_empty_stages(table):
    expected = [(100, 0, 100), (0, 100, 0), (100, 0, 0), (None, None, 50)]
    assert compute_funnel_rates(table, [4, 0, 0, 2]) == expected
    assert compute_funnel_rates(table, [0, 3]) == [(100, 0, None), (None, None, None)]


def test_funnel_rates_round_half_to_even_and_are_not_clamped(table):
    assert compute_funnel_rates(table, [16, 1, 5])[1:] == [
        (6.2, 93.8, 6.2),
        (500, -400, 31.2),
    ]


@pytest.mark.parametrize("stages", [[], ["a", "a"]])
def test_funnel_rejects_empty_stage_list_and_duplicate_stages(table, stages):
    with pytest.raises(ValueError, match="different stages"):
        funnel_conversion(table("who int, step string"), "step", "who", stages)


def test_ordered_funnel_handles_multi_day_paths_and_tied_timestamps(table):
    paths = {
        1: [("a", 1, 9), ("b", 1, 9), ("c", 1, 9)],
        2: [("b", 1, 8), ("a", 1, 9), ("c", 2, 9), ("b", 3, 9)],
        3: [("b", 1, 9), ("c", 2, 9)],
    }
    rows = [
        (user_id, stage, datetime(2025, 1, day, hour))
        for user_id, path in paths.items()
        for stage, day, hour in path
    ]
    events = table("who int, step string, at timestamp_ntz", rows)
    expected = [("a", 1, 2, 2, None), ("b", 2, 3, 2, 100.0), ("c", 3, 3, 1, 50.0)]
    assert_rows(ordered_funnel(events, "step", "who", "at", "abc"), expected)


def test_kpis_count_distinct_customers_and_include_all_deal_values(table):
    rows = [
        (1, "Lead Created", 10.0),
        (1, "Closed Won", 10.0),
        (2, "x"),
        (3,),
        (None, "x", 0.01),
    ]
    events = table("customer_id int, stage_name string, deal_value double", rows)
    assert_rows(round_kpis(sales_kpis(events)), [(5, 3, 1, 33.33, 6.67, 20.01)])


def test_kpis_distinguish_missing_value_column_from_all_null_column(table):
    events = table("customer_id int, stage_name string, deal_value double", [(1, "x")])
    assert sales_kpis(events).first()[-2:] == (None, 0)
    assert sales_kpis(events.drop("deal_value")).first()[-2:] == (0, 0)
