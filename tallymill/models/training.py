"""Shared helpers to train, save, load, score and evaluate supervised models."""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_SCORE_BINS = 10_000


def fit_and_save(
    examples: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
    model_path: str,
) -> None:
    """Fit a pipeline on the numeric ``feature_cols`` and save the model to a new directory."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    Pipeline(stages=[assembler, estimator]).fit(examples).save(model_path)


def train_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, model_path: str
) -> None:
    """Fit and save a logistic regression for a boolean ``label_col``.

    As in Laplace smoothing, one pseudo-observation with all-zero features is added per class.
    This keeps the coefficients finite when a short history has only one class, or no rows.
    """
    labelled = examples.select(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    )
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        *[F.lit(0.0).alias(name) for name in feature_cols], F.col("id").alias("label")
    )
    estimator = LogisticRegression(
        family="binomial", regParam=0.002, maxIter=30, tol=1e-4
    )
    fit_and_save(labelled.unionByName(prior), feature_cols, estimator, model_path)


def with_probability(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Add the saved classifier's positive-class probability as ``output_col``."""
    scored = PipelineModel.load(model_path).transform(df)
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def evaluate_classifier(
    scored: DataFrame, label_col: str, probability_col: str
) -> dict[str, float | None]:
    """Log and return the ROC AUC, mean predicted probability and observed positive rate.

    The AUC is computed from a histogram of the probabilities to avoid a global sort.
    """
    bins = (
        scored.groupBy(F.floor(F.col(probability_col) * _SCORE_BINS).alias("bin"))
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
            F.sum(probability_col).alias("expected"),
        )
        .collect()
    )
    positives = negatives = concordant_pairs = 0
    for row in sorted(bins):
        concordant_pairs += row.positives * (negatives + row.negatives / 2)
        positives += row.positives
        negatives += row.negatives
    row_count = positives + negatives
    metrics = {
        "rows": row_count,
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives * negatives
            else None
        ),
        "mean_probability": (
            sum(row.expected for row in bins) / row_count if row_count else None
        ),
        "true_share": positives / row_count if row_count else None,
    }
    log.info("Quality of %s: %s", probability_col, metrics)
    return metrics
