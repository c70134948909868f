"""Transformations of raw sales events shared by the sales reports."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import prevent_filter_pushdown
from tallymill.functions.dates import parse_time
from tallymill.operators.cleaning import clean_table, clean_values

RECORD_COLUMNS = ("customer_id", "stage_name", "event_date", "deal_value")


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``event_day``, both null if ``event_date`` cannot be parsed."""
    parsed = events.withColumn(
        "event_time", prevent_filter_pushdown(parse_time("event_date"))
    )
    return parsed.withColumn("event_day", F.col("event_time").cast("date"))


def dated_events(events: DataFrame) -> DataFrame:
    """Return cleaned events with a parseable date, keeping duplicates."""
    return clean_values(with_event_time(events)).filter(F.col("event_time").isNotNull())


def customer_events(events: DataFrame) -> DataFrame:
    """Return the `dated_events` with a non-null ``customer_id``."""
    return dated_events(events.filter(F.col("customer_id").isNotNull()))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return cleaned, deduplicated events with a parseable date."""
    deduplicated = clean_table(events.select(*RECORD_COLUMNS))
    return with_event_time(deduplicated).filter(F.col("event_time").isNotNull())


def event_day_filter(days: Collection[date]) -> Column:
    """Build a filter for ``days`` that includes ``event_month`` to enable partition pruning."""
    months = sorted({day.replace(day=1) for day in days})
    return F.col("event_month").isin(months) & F.col("event_day").isin(sorted(days))
