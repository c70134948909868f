"""Preconfigured models over a directory of raw tables, evaluated on holdout periods."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.models import lead_scoring, market, markov, spend_forecast
from tallymill.models.churn_probability import score_churn, train_churn_model
from tallymill.models.rfm_clusters import assign_clusters, train_clusters
from tallymill.models.training import evaluate_classifier
from tallymill.operators.cleaning import clean_table
from tallymill.operators.rfm import rfm_measures
from tallymill.sinks import Warehouse
from tallymill.sources.tables import (
    THIRD_QUARTER_END,
    YEAR_END,
    YEAR_END_RUN,
    read_table,
    read_tables,
)
from tallymill.storage import materialize, create_scratch_folder

# The first Monday on which the year's history is long enough for every tier to occur.
ALL_TIERS_POSSIBLE = date(2024, 9, 30)
TRAINING_LEADS_BEFORE = date(2024, 11, 1)
SCORED_LEADS = (date(2025, 1, 1), date(2025, 4, 30))
LAST_KNOWN_WEEK = date(2025, 6, 1)


def churn_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability and actual outcome for the last quarter."""
    table_names = [
        "customer_accounts",
        "customer_logins",
        "customer_transactions",
        "account_cancellations",
    ]
    sources = read_tables(spark, data_dir, *table_names)
    model_path = _temp_model_path(spark)
    train_churn_model(*sources, THIRD_QUARTER_END, model_path)
    scores = materialize(score_churn(*sources, THIRD_QUARTER_END, model_path))
    evaluate_classifier(scores, "cancelled", "churn_probability")
    return scores


def lead_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent lead's predicted win probability and actual outcome."""
    sources = read_tables(spark, data_dir, "sales_events", "customer_logins")
    examples = materialize(lead_scoring.build_lead_examples(*sources))
    model_path = _temp_model_path(spark)
    lead_scoring.train_lead_model(examples, TRAINING_LEADS_BEFORE, model_path)
    scores = lead_scoring.score_leads(examples, *SCORED_LEADS, model_path)
    evaluate_classifier(scores, "won", "win_probability")
    return scores


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend for the last quarter."""
    transactions = read_table(spark, data_dir, "customer_transactions")
    model_path = _temp_model_path(spark)
    spend_forecast.train_spend_model(transactions, THIRD_QUARTER_END, model_path)
    forecast = materialize(
        spend_forecast.forecast_spend(transactions, THIRD_QUARTER_END, model_path)
    )
    spend_forecast.evaluate_spend_forecast(forecast)
    return forecast


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM measures and assign each customer to one of four k-means clusters."""
    transactions = read_table(spark, data_dir, "customer_transactions").dropna(
        subset="transaction_date"
    )
    measures = materialize(rfm_measures(transactions, YEAR_END))
    warehouse = Warehouse.temporary(spark)
    train_clusters(measures, warehouse)
    return assign_clusters(measures, warehouse)


def stage_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a deal in each stage is eventually won."""
    return markov.compute_win_probabilities(read_table(spark, data_dir, "sales_events"))


def open_deal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected revenue by stage from deals open at year end."""
    return markov.weighted_open_deals(
        read_table(spark, data_dir, "sales_events"), YEAR_END_RUN
    )


def churn_tier_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the churn tier distribution for the six months after year end."""
    logins = read_table(spark, data_dir, "customer_logins")
    return markov.project_tiers(logins, ALL_TIERS_POSSIBLE, YEAR_END)


def vendor_bias_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's GMV reporting bias per category."""
    return market.estimate_vendor_bias(
        clean_table(read_table(spark, data_dir, "vendor_reports"))
    )


def category_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return market.estimate_price_elasticity(
        clean_table(read_table(spark, data_dir, "vendor_reports"))
    )


def category_gmv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual GMV per category and vendor for the year's last four weeks."""
    reports = clean_table(read_table(spark, data_dir, "vendor_reports"))
    forecast = materialize(market.forecast_gmv(reports, LAST_KNOWN_WEEK))
    market.compute_forecast_error(forecast)
    return forecast


def _temp_model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'model')}/fitted"
