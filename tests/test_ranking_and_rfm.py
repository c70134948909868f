import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallymill.operators.ranking import quantile, positions_to_ranks, with_position
from tallymill.operators.rfm import rfm_measures, rfm_scores
from tallymill.session import spark_settings
from tests.compare import assert_rows

TODAY = date(2025, 6, 30)


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Disable AQE partition coalescing so that small sorts still span multiple partitions."""
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_positions_ranks_and_quantiles_when_groups_and_ties_span_partitions(table):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["big"] * 6 + ["small", None]),
            rng.choice([5, 5, rng.randrange(40)]),
            key,
        )
        for key in range(600)
    ] + [("single", 1, 600)]
    teams = defaultdict(list)
    for team, value, key in sorted(rows, key=lambda row: row[1:]):
        teams[team].append((value, key))

    scores_df = table("team string, value int, key int", rows)
    positions_df = with_position(scores_df, ["value", "key"], ["team"])
    assert (
        positions_df.where("team = 'big'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 2
    )
    assert_rows(
        positions_df.select("key", "position", "group_size"),
        [
            (key, teams[team].index((value, key)) + 1, len(teams[team]))
            for team, value, key in rows
        ],
    )
    assert_rows(
        positions_to_ranks(positions_df, "value", ["team"]).select("key", "position"),
        [
            (key, 1 + sum(other < value for other, _ in teams[team]))
            for team, value, key in rows
        ],
    )
    probabilities = [0.0, 0.5, 0.9, 1.0]
    assert_rows(
        positions_df.groupBy("team").agg(
            *[quantile("value", p) for p in probabilities]
        ),
        [
            (
                team,
                *np.quantile([value for value, _ in members], probabilities).tolist(),
            )
            for team, members in teams.items()
        ],
    )


def test_explicit_partition_count_is_not_coalesced(spark):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        positions_df = with_position(spark.range(300), [F.desc("id")], tasks=3)
    assert positions_df.select(F.spark_partition_id()).distinct().count() == 3
    assert_rows(positions_df, [(i, 300, 300 - i) for i in range(300)])


def make_transactions(table, customers):
    rows = [
        (
            0,
            customer_id,
            TODAY - timedelta(recency),
            float(monetary) if i == 0 else None,
        )
        for customer_id, (recency, frequency, monetary) in enumerate(customers, 1)
        for i in range(frequency)
    ]
    return table("customer_transactions", rows)


def test_rfm_scores_and_segments_with_ties(table):
    expected_by_measures = {
        (0, 3, 300): (5, 5, 4, 14, "Champion"),
        (10, 1, 50): (5, 1, 1, 7, "At Risk"),
        (20, 2, 500): (4, 4, 5, 13, "Champion"),
        (30, 1, 50): (3, 1, 2, 6, "Lost"),
        (40, 2, 120): (2, 5, 3, 10, "Loyal"),
        (50, 1, 10): (1, 2, 1, 4, "Lost"),
        (60, 1, 700): (1, 3, 5, 9, "At Risk"),
    }
    scores = sorted(
        rfm_scores(make_transactions(table, expected_by_measures), TODAY).collect()
    )
    assert {row[1:4]: row[4:] for row in scores} == expected_by_measures


@pytest.mark.parametrize("size", [2, 3, 6, 11, 203])
def test_rfm_scores_match_interpolated_quintiles(table, size):
    rng = random.Random(size)
    customers = [
        (rng.randrange(150), rng.randint(1, 3), rng.randrange(20)) for _ in range(size)
    ]
    recency, frequency, monetary = (pd.Series(values) for values in zip(*customers))

    def bucketize(values):
        return 1 + np.searchsorted(
            np.percentile(values, [20, 40, 60, 80]).round(9), values
        )

    expected = zip(
        6 - bucketize(recency),
        bucketize(frequency.rank(method="first")),
        bucketize(monetary.rank(method="first")),
    )
    scores = sorted(rfm_scores(make_transactions(table, customers), TODAY).collect())
    assert [row[4:7] for row in scores] == list(expected)


def test_rfm_scores_with_one_dated_customer_and_one_null_date(table):
    rows = [(1, 1, TODAY, 5.0), (2, 2, None, 9.0), (3, None, TODAY, 1.0)]
    expected = [
        (1, 0, 1, 5.0, 5, 5, 1, 11, "Loyal"),
        (2, None, 0, 9.0, None, 1, 5, None, None),
    ]
    assert_rows(rfm_scores(table("customer_transactions", rows), TODAY), expected)


def test_rfm_accepts_custom_column_names_and_string_dates(table):
    orders_df = table(
        "buyer string, at string, paid int", [("a", "2025-01-01 23:00:00", 3)]
    )
    measures_df = rfm_measures(
        orders_df, datetime(2025, 1, 3, 1), "buyer", "at", "paid"
    )
    assert_rows(measures_df, [("a", 1, 1, 3.0)])
    assert rfm_scores(orders_df, None, "buyer", "at", "paid").first().rfm_total == 7
