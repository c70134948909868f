"""Views of the accounts table, which can contain duplicate rows and duplicate customer IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import finite, zero_if_null
from tallymill.functions.text import strip
from tallymill.operators.cleaning import nan_as_null

ACCOUNT_COLUMNS = (
    "customer_id",
    "account_name",
    "plan_type",
    "mrr",
    "segment",
    "csm_owner",
)


def filter_active(accounts: DataFrame) -> DataFrame:
    """Return the active rows, treating a null ``is_active`` as inactive."""
    return accounts.filter(F.col("is_active"))


def active_accounts(accounts: DataFrame) -> DataFrame:
    """Deduplicate active accounts without normalizing text, counting the ``copies`` of each."""
    active = nan_as_null(filter_active(accounts))
    return active.groupBy(*ACCOUNT_COLUMNS).agg(F.count("*").alias("copies"))


def customer_mrr(accounts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the maximum ``mrr`` per customer and ``by`` group, treating missing values as 0."""
    return accounts.groupBy(*by, "customer_id").agg(
        F.max(zero_if_null(finite("mrr"))).alias("mrr")
    )


def first_cancellations(cancellations: DataFrame) -> DataFrame:
    """Return each customer's earliest ``cancelled_date``, ignoring later cancellations."""
    return cancellations.groupBy("customer_id").agg(
        F.min("cancelled_date").alias("cancelled_date")
    )


def with_segments(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join each row to every ``segment`` of its customer, or null if it has no account.

    The join fans out, so ``df`` should be pre-aggregated to a bounded row count per customer.
    """
    segments = accounts.select(
        "customer_id", strip("segment").alias("segment")
    ).distinct()
    return df.join(segments, "customer_id", "left")
