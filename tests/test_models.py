"""Test models for holdout accuracy, data leakage and agreement with brute-force fits."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallymill.models import market, queries, spend_forecast
from tallymill.models.churn_probability import score_churn, train_churn_model
from tallymill.models.lead_scoring import build_lead_examples
from tallymill.models.rfm_clusters import assign_clusters, train_clusters
from tallymill.models.training import evaluate_classifier
from tallymill.sources.tables import THIRD_QUARTER_END as CUTOFF
from tallymill.sources.tables import read_table
from tallymill.stages import LEAD, WON
from tests.compare import assert_rows, query_reference_rows

WEEK = date(2025, 6, 1)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    margins = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (np.sign(margins).mean() + 1) / 2


def read_table_as_of_cutoff(spark, data_dir, name, date_col):
    return read_table(spark, data_dir, name).where(F.col(date_col) <= CUTOFF)


def test_churn_probabilities_are_accurate_without_data_leakage(
    spark, sample_dir, tmp_path
):
    scored = queries.churn_probability_model(spark, sample_dir)
    population_sql = """
        SELECT customer_id, coalesce(min(cancelled_date) <= '2025-06-29', false)
        FROM customer_accounts LEFT JOIN account_cancellations USING (customer_id)
        SEMI JOIN (FROM customer_logins WHERE login_date <= '2025-03-31') USING (customer_id)
        GROUP BY 1 HAVING coalesce(min(cancelled_date) > '2025-03-31', true)"""
    assert_rows(
        scored.drop("churn_probability"),
        query_reference_rows(sample_dir, population_sql),
    )
    pdf = to_pandas(scored)
    auc = area_under_roc(pdf.cancelled, pdf.churn_probability)
    assert auc >= 0.70
    assert abs(pdf.churn_probability.mean() - pdf.cancelled.mean()) <= 0.03
    metrics = evaluate_classifier(scored, "cancelled", "churn_probability")
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=1e-3)

    cutoff_tables = [
        read_table(spark, sample_dir, "customer_accounts").drop("is_active"),
        read_table_as_of_cutoff(spark, sample_dir, "customer_logins", "login_date"),
        read_table_as_of_cutoff(
            spark, sample_dir, "customer_transactions", "transaction_date"
        ),
        read_table_as_of_cutoff(
            spark, sample_dir, "account_cancellations", "cancelled_date"
        ),
    ]
    train_churn_model(*cutoff_tables, CUTOFF, str(tmp_path / "model"))
    cutoff_scores = score_churn(*cutoff_tables, CUTOFF, str(tmp_path / "model"))
    assert_rows(cutoff_scores.drop("cancelled"), scored.drop("cancelled"))


def test_lead_scores_are_accurate(spark, sample_dir):
    scored = queries.lead_win_model(spark, sample_dir)
    population_sql = """
        SELECT customer_id, led::DATE, 0 < count(*) FILTER (
                 stage_name = 'Closed Won' AND event_time BETWEEN led AND led + INTERVAL 60 DAY)
        FROM (SELECT *, min(event_time) FILTER (stage_name = 'Lead Created')
                OVER (PARTITION BY customer_id) AS led FROM timed_events)
        WHERE led::DATE BETWEEN '2025-01-01' AND '2025-04-30' GROUP BY 1, 2"""
    assert_rows(
        scored.drop("win_probability"), query_reference_rows(sample_dir, population_sql)
    )
    pdf = to_pandas(scored)
    assert area_under_roc(pdf.won, pdf.win_probability) >= 0.70
    assert abs(pdf.win_probability.mean() - pdf.won.mean()) <= 0.08


def test_lead_feature_window_ends_168_hours_after_lead_creation(table):
    leads = [(customer_id, LEAD, "2025-01-01 12:00:00") for customer_id in (1, 2, 3)]
    wins = [(2, WON, "2025-01-08 12:00:01", 9.0), (3, WON, "2025-01-08 12:00:00")]
    logins = table("customer_logins", [(2, date(2025, 1, 9))])
    inactive, after_window, in_window = sorted(
        build_lead_examples(table("sales_events", leads + wins), logins).collect()
    )
    assert (inactive.won, after_window.won) == (False, True)
    assert inactive[3:] == after_window[3:] != in_window[3:]


def test_spend_forecast_beats_naive_baseline_without_data_leakage(
    spark, sample_dir, tmp_path
):
    forecast = queries.customer_spend_forecast(spark, sample_dir)
    population_sql = """
        SELECT customer_id,
          coalesce(sum(cents) FILTER (paid BETWEEN '2025-01-01' AND '2025-03-31'), 0) / 100,
          coalesce(sum(cents) FILTER (paid BETWEEN '2025-04-01' AND '2025-06-29'), 0) / 100
        FROM (SELECT *, transaction_date AS paid FROM payments) WHERE customer_id IS NOT NULL
        GROUP BY 1 HAVING min(paid) <= '2025-03-31'"""
    assert_rows(
        forecast.drop("predicted_spend"),
        query_reference_rows(sample_dir, population_sql),
    )
    pdf = to_pandas(forecast)
    mae = (
        pdf[["predicted_spend", "previous_spend"]]
        .sub(pdf.actual_spend, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_spend < mae.previous_spend
    assert pdf.predicted_spend.sum() == pytest.approx(pdf.actual_spend.sum(), rel=0.25)

    history_df = read_table_as_of_cutoff(
        spark, sample_dir, "customer_transactions", "transaction_date"
    )
    spend_forecast.train_spend_model(history_df, CUTOFF, str(tmp_path / "model"))
    cutoff_forecast = spend_forecast.forecast_spend(
        history_df, CUTOFF, str(tmp_path / "model")
    )
    assert_rows(cutoff_forecast.drop("actual_spend"), forecast.drop("actual_spend"))


@pytest.mark.parametrize(
    "query, highest",
    [
        (queries.churn_probability_model, 1),
        (queries.lead_win_model, 1),
        (queries.customer_spend_forecast, 1e12),
        (queries.rfm_clusters, 4),
    ],
)
def test_predictions_are_in_range_for_edge_case_rows(
    spark, awkward_dir, query, highest
):
    predictions = [row[-1] for row in query(spark, awkward_dir).collect()]
    assert predictions and all(0 <= prediction <= highest for prediction in predictions)


def test_clusters_are_compact_and_ordered_by_spend(spark, sample_dir):
    pdf = to_pandas(queries.rfm_clusters(spark, sample_dir))
    features = np.c_[
        pdf.recency_days, np.log1p(pdf.frequency), np.log1p(pdf.monetary.clip(0))
    ]
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = pdf.cluster_id.to_numpy() - 1
    centroids = np.array([scaled[labels == index].mean(axis=0) for index in range(4)])
    assert ((scaled - centroids[labels]) ** 2).sum() <= 0.36 * (scaled**2).sum()
    assert (
        ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.97
    assert pdf.groupby("cluster_id").monetary.mean().is_monotonic_increasing


def test_new_customers_are_assigned_to_stored_clusters_with_constant_feature(
    table, warehouse
):
    schema = "recency_days int, frequency bigint, monetary double"
    train_clusters(table(schema, [(300, 1, 5.0), (2, 1, 900.0)] * 3), warehouse)
    assignments = assign_clusters(
        table(schema, [(250, 9, -1.0), (0, 1, 2000.0)]), warehouse
    )
    assert [row.cluster_id for row in assignments.collect()] == [1, 2]


def test_identical_customers_form_one_cluster(table, warehouse):
    customers = table(
        "recency_days int, frequency bigint, monetary double", [(3, 1, 5.0)] * 2
    )
    train_clusters(customers, warehouse)
    assert_rows(assign_clusters(customers, warehouse), [(3, 1, 5.0, 1)] * 2)


def test_gmv_forecast_is_accurate(spark, sample_dir):
    pdf = to_pandas(queries.category_gmv_forecast(spark, sample_dir))
    assert set(pdf.groupby(["category", "vendor_source"]).size()) == {4}
    observed = pdf[pdf.actual_gmv > 0]
    assert (
        len(observed) >= 100
        and (observed.forecast_gmv / observed.actual_gmv - 1).abs().median() <= 0.15
    )


def test_gmv_forecast_ignores_outliers_gaps_and_future_data(table):
    def make_series(category, totals):
        weeks = (WEEK - timedelta(weeks=2 * i) for i in range(len(totals)))
        return [
            ("amber", week, None, category, None, gmv)
            for week, gmv in zip(weeks, totals)
        ]

    next_week = WEEK + timedelta(weeks=1)
    rows = make_series("spiky", [900.0] + [10.0] * 25) + make_series(
        "refunds", [-5.0] * 26
    )
    rows += make_series("short", [10.0] * 25 + [None]) + [
        ("amber", next_week, None, "spiky", None, 77.0)
    ]
    expected = [
        ("spiky", "amber", next_week, 77.0, 10.0),
        ("refunds", "amber", next_week, None, 0.0),
    ]
    assert_rows(
        market.forecast_gmv(table("vendor_reports", rows), WEEK, weeks=1), expected
    )


def test_vendor_bias_matches_full_least_squares_fit(spark, awkward_dir):
    sql = """
        SELECT category, vendor_source, week_ending || competitor, avg(gmv) FROM clean_reports
        WHERE category IS NOT NULL AND competitor IS NOT NULL AND gmv > 0 GROUP BY ALL"""
    gmv_pdf = pd.DataFrame(
        query_reference_rows(awkward_dir, sql),
        columns=["name", "vendor", "cell", "gmv"],
    )
    expected = []
    for category, group in gmv_pdf.groupby("name"):
        vendor_dummies = pd.get_dummies(group.vendor)
        design_matrix = np.c_[vendor_dummies, pd.get_dummies(group.cell)].astype(float)
        effects = np.linalg.lstsq(design_matrix, np.log(group.gmv))[0][
            : vendor_dummies.shape[1]
        ]
        for vendor, effect in zip(vendor_dummies, effects - effects.mean()):
            gmv = group.gmv[vendor_dummies[vendor]]
            bias_factor = math.exp(effect)
            expected.append(
                (
                    category,
                    vendor,
                    len(gmv),
                    bias_factor,
                    float(gmv.sum()) / bias_factor,
                )
            )
    assert_rows(queries.vendor_bias_calibration(spark, awkward_dir), expected)


def test_vendor_effects_are_centered_within_each_connected_component(table):
    gmv_by_competitor = {
        "x": {"a": 1, "b": 2},
        "y": {"b": 50, "c": 100},
        "z": {"d": 1, "e": 9},
        "w": {"f": 7},
    }
    rows = [
        (vendor, WEEK, None, "Toys", competitor, float(gmv))
        for competitor, gmv_by_vendor in gmv_by_competitor.items()
        for vendor, gmv in gmv_by_vendor.items()
    ]
    bias = market.estimate_vendor_bias(table("vendor_reports", rows)).select(
        "vendor_source", "bias_factor"
    )
    assert_rows(bias, list(zip("abcdef", [0.5, 1.0, 2.0, 1 / 3, 3.0, 1.0])))
