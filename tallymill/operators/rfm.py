"""Recency, frequency and monetary (RFM) scores and segments."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, column
from tallymill.functions.dates import elapsed_days_since
from tallymill.functions.numbers import sum_money
from tallymill.operators.cleaning import parse_timestamps
from tallymill.operators.ranking import quintile, compute_quintile_boundaries
from tallymill.storage import materialize

MEASURES = ("recency_days", "frequency", "monetary")
SCORE_COLUMNS = ("r_score", "f_score", "m_score", "rfm_total", "rfm_segment")

# Maximum total score (inclusive) for each segment.
SEGMENTS = {"Lost": 6, "At Risk": 9, "Loyal": 12, "Champion": 15}


def rfm_measures(
    transactions: DataFrame,
    as_of: date | None = None,
    customer_col: str = "customer_id",
    date_col: str = "transaction_date",
    amount_col: str = "amount",
) -> DataFrame:
    """Compute each customer's recency in whole days, dated transaction count and total amount.

    The date column may contain dates, timestamps or ISO 8601 strings; other strings fail the job.
    ``as_of`` defaults to now.
    """
    as_of = as_of or datetime.now(UTC)
    customer = column(customer_col)
    timestamp = column(date_col)
    return (
        parse_timestamps(transactions.filter(customer.isNotNull()), date_col)
        .groupBy(customer)
        .agg(
            elapsed_days_since(F.max(timestamp), as_of).alias("recency_days"),
            F.count(timestamp).alias("frequency"),
            sum_money(amount_col).alias("monetary"),
        )
    )


def rfm_segment(total: ColumnOrName) -> Column:
    """Map a total RFM score to its segment, or null if the total is null."""
    total = column(total)
    return F.coalesce(
        *[F.when(total <= limit, name) for name, limit in SEGMENTS.items()]
    )


def score_columns(
    boundaries: Mapping[str, Sequence[tuple]],
    key: str | None,
    measures: Sequence[str] = MEASURES,
) -> dict[str, Column]:
    """Build the `SCORE_COLUMNS` expressions from three measures and their quintile boundaries.

    Customers with equal recency share a score. Frequency and monetary ties are broken by ``key``,
    if provided.
    """
    recency, frequency, monetary = measures
    r_score = 6 - quintile(recency, boundaries[recency])
    f_score = quintile(frequency, boundaries[frequency], key)
    m_score = quintile(monetary, boundaries[monetary], key)
    total = r_score + f_score + m_score
    return dict(
        zip(SCORE_COLUMNS, (r_score, f_score, m_score, total, rfm_segment(total)))
    )


def rfm_scores(
    transactions: DataFrame,
    as_of: date | None = None,
    customer_col: str = "customer_id",
    date_col: str = "transaction_date",
    amount_col: str = "amount",
) -> DataFrame:
    """Return `rfm_measures` with exact quintile scores from 1 (worst) to 5, and a segment.

    Customers with no dated transactions get a null recency score, total and segment.
    """
    measures = materialize(
        rfm_measures(transactions, as_of, customer_col, date_col, amount_col)
    )
    boundaries = compute_quintile_boundaries(measures, customer_col, MEASURES)
    return measures.withColumns(score_columns(boundaries, customer_col))


def segment_profiles(scores: DataFrame) -> DataFrame:
    """Summarize `rfm_scores` by segment: customers, mean recency and frequency, and total spend."""
    return scores.groupBy("rfm_segment").agg(
        F.count("*").alias("customers"),
        F.avg("recency_days").alias("mean_recency_days"),
        F.avg("frequency").alias("mean_frequency"),
        sum_money("monetary").alias("total_monetary"),
    )


def approximate_scores(measures: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Score `rfm_measures` using approximate quintile boundaries to avoid a sort.

    Each boundary has a relative rank error of at most ``rank_error``. Equal values share a score.
    """
    measures = materialize(measures)
    quantiles = measures.approxQuantile(
        list(MEASURES), [0.2, 0.4, 0.6, 0.8], rank_error
    )
    boundaries = {
        name: [(q, None) for q in values] for name, values in zip(MEASURES, quantiles)
    }
    return measures.withColumns(score_columns(boundaries, key=None))
