"""Forecast each customer's spend over the next 90 days to estimate the value of retention."""

import logging
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import calendar_days_since
from tallymill.functions.numbers import sum_money
from tallymill.models.training import fit_and_save
from tallymill.storage import materialize

log = logging.getLogger(__name__)

HORIZON_DAYS = 90
# Purchase count at which a customer's previous-period spend and the model get equal weight.
CREDIBLE_PURCHASES = 200


def build_spend_examples(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Build features and subsequent ``actual_spend`` per customer with a purchase by ``cutoff``."""
    age_days = calendar_days_since("transaction_date", cutoff)

    def sum_spend(in_period: Column) -> Column:
        return sum_money(F.when(in_period, F.col("amount")))

    return (
        transactions.filter(F.col("customer_id").isNotNull())
        .filter(F.col("transaction_date") <= cutoff + timedelta(HORIZON_DAYS))
        .groupBy("customer_id")
        .agg(
            F.max(age_days).alias("known_days"),
            F.min(F.when(age_days >= 0, age_days)).alias("idle_days"),
            F.count_if(age_days >= 0).alias("purchases"),
            sum_spend(age_days >= 0).alias("lifetime_spend"),
            sum_spend(age_days.between(0, HORIZON_DAYS - 1)).alias("previous_spend"),
            sum_spend(age_days < 0).alias("actual_spend"),
        )
        .filter(F.col("purchases") > 0)
        .withColumns(_features())
    )


def train_spend_model(transactions: DataFrame, cutoff: date, model_path: str) -> None:
    """Train a model to predict spend in the 90 days up to ``cutoff`` from the earlier history.

    Variance grows with spend, so high-spend customers are down-weighted. One pseudo-observation
    with all features and the label set to 1 keeps the fit well-defined on a short history.
    """
    feature_cols = list(_features())
    history = build_spend_examples(transactions, cutoff - timedelta(HORIZON_DAYS))
    history = history.withColumn("label", F.col("actual_spend") - _baseline_spend())
    columns = [*feature_cols, "label"]
    prior = transactions.sparkSession.range(0, 1, numPartitions=1).select(
        *[F.lit(1.0).alias(name) for name in columns]
    )
    examples = materialize(history.select(*columns).unionByName(prior))
    (typical_spend,) = examples.agg(F.expm1(F.avg(F.log1p("usual_spend")))).first()
    weighted = examples.withColumn(
        "weight", F.pow(F.col("usual_spend") + 2 * typical_spend, -2)
    )
    estimator = LinearRegression(weightCol="weight", solver="normal", regParam=0.01)
    fit_and_save(weighted, feature_cols, estimator, model_path)


def forecast_spend(transactions: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Return the saved model's ``predicted_spend`` with the spend before and after ``cutoff``."""
    scored = PipelineModel.load(model_path).transform(
        build_spend_examples(transactions, cutoff)
    )
    predicted = F.greatest(F.col("prediction") + _baseline_spend(), F.lit(0.0)).alias(
        "predicted_spend"
    )
    return scored.select("customer_id", "previous_spend", "actual_spend", predicted)


def evaluate_spend_forecast(forecast: DataFrame) -> dict[str, float | None]:
    """Log and return the model MAE, naive forecast MAE and ratio of predicted to actual totals."""
    actual = F.col("actual_spend")
    metrics = forecast.agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(F.col("predicted_spend") - actual)).alias("mean_error"),
        F.avg(F.abs(F.col("previous_spend") - actual)).alias("naive_mean_error"),
        F.try_divide(F.sum("predicted_spend"), F.sum(actual)).alias("total_ratio"),
    ).first()
    log.info("Quality of the spend forecast: %s", metrics.asDict())
    return metrics.asDict()


def _credibility_weight() -> Column:
    return F.col("purchases") / (F.col("purchases") + CREDIBLE_PURCHASES)


def _baseline_spend() -> Column:
    """Return credibility-weighted previous-period spend; the model predicts the residual."""
    return _credibility_weight() * F.col("previous_spend")


def _features() -> dict[str, Column]:
    # Every history starts with a purchase, which biases the rate upward. Add 60 days to smooth it.
    smoothed_days = F.col("known_days") + 60
    avg_spend = F.greatest("lifetime_spend", F.lit(0.0)) * HORIZON_DAYS / smoothed_days
    purchases_missed = F.col("idle_days") * F.col("purchases") / smoothed_days
    features = {
        "usual_spend": avg_spend,
        "faded_spend": avg_spend * F.exp(-purchases_missed / 3),
        "recent_spend": F.greatest("previous_spend", F.lit(0.0)),
    }
    return {name: expr * (1 - _credibility_weight()) for name, expr in features.items()}
