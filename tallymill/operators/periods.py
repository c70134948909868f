"""Calendars, trailing windows and week-over-week comparisons."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import in_range
from tallymill.functions.numbers import percent, sum_if
from tallymill.operators.day_sets import DaySet, pack_days, unpack_days


def date_sequence(start: date | Column, end: date | Column, step: str) -> Column:
    """Return an array of dates from ``start`` through ``end`` by ``step``, e.g. ``"7 days"``."""
    return F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {step}"))


def build_calendar(
    spark: SparkSession, name: str, start: date, end: date, step: str
) -> DataFrame:
    """Build a date spine with one row per date in `date_sequence`."""
    return spark.tvf.explode(date_sequence(start, end, step)).toDF(name)


def fill_missing_periods(periods: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join ``totals`` onto ``periods``, filling missing numeric values with 0."""
    return periods.join(totals, periods.columns, "left").fillna(0)


def with_periods(df: DataFrame, date_col: str, grains: Sequence[str]) -> DataFrame:
    """Explode each row into one row per ``grain``, with the corresponding ``period_start``.

    Supported grains are week (starting Monday), month, quarter, year and all (null start).
    """
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            (F.lit(None) if grain == "all" else F.trunc(date_col, grain)).alias(
                "period_start"
            ),
        )
        for grain in grains
    ]
    return df.select("*", F.inline(F.array(*periods)))


def filter_trailing_days(
    df: DataFrame,
    date_col: str,
    as_of: date,
    days: int | None,
    *,
    keep_later: bool = True,
) -> DataFrame:
    """Keep rows dated at most ``days`` before ``as_of``; None means no lower bound."""
    start = None if days is None else as_of - timedelta(days)
    return df.filter(in_range(date_col, start, None if keep_later else as_of))


def count_trailing_distinct(
    visits: DataFrame,
    key: str,
    day_col: str,
    windows: Mapping[str, int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count exact distinct keys over trailing windows, for each day with a non-empty window.

    ``windows`` maps each output column to a window size in days, including the current day.
    ``visited`` flags days that have a visit; null keys set this flag but are not counted.

    Each visit covers its key only until the key's next visit, which avoids both double counting
    and replicating visits across windows. Visits are counted by day and gap to the next visit,
    and only that small aggregate is exploded over the days it covers.
    """
    if min(windows.values()) < 1:
        raise ValueError(f"A window must span at least one day: {dict(windows)}")
    days = DaySet.stored()
    blocks = pack_days(visits, [*by, key], day_col).withColumn(
        "_resumed",
        F.lead(days.first()).over(Window.partitionBy(*by, key).orderBy("block_start")),
    )
    next_visit = F.coalesce(days.since(F.date_add(day_col, 1)).first(), "_resumed")
    gap = F.least(F.datediff(next_visit, day_col), F.lit(max(windows.values())))
    grouped_visits = unpack_days(blocks, day_col).groupBy(
        *by, day_col, gap.alias("_gap")
    )
    age = F.col("_age")
    return (
        grouped_visits.agg(F.count(key).alias("_keys"))
        .withColumn("_age", F.explode(F.sequence(F.lit(0), F.col("_gap") - 1)))
        .groupBy(*by, F.date_add(day_col, age).alias(day_col))
        .agg(
            F.bool_or(age == 0).alias("visited"),
            *[
                sum_if(age < size, "_keys").alias(name)
                for name, size in windows.items()
            ],
        )
    )


def previous_week_value(value_col: str, keys: Sequence[str], week_col: str) -> Column:
    """Return the key's value from exactly seven days earlier, or null if that week is missing."""
    window = Window.partitionBy(*keys).orderBy(week_col)
    is_consecutive = F.datediff(week_col, F.lag(week_col).over(window)) == 7
    return F.when(is_consecutive, F.lag(value_col).over(window))


def week_over_week(
    weekly: DataFrame,
    keys: Sequence[str],
    week_col: str,
    value_col: str,
    noise: float = 0.0,
) -> DataFrame:
    """Add ``previous``, ``change`` and ``change_pct`` to a table with one row per key and week.

    Changes with an absolute value below ``noise`` are set to 0.
    """
    change = F.col(value_col) - F.col("previous")
    return (
        weekly.withColumn("previous", previous_week_value(value_col, keys, week_col))
        .withColumn("change", F.when(F.abs(change) < noise, 0).otherwise(change))
        .withColumn("change_pct", percent("change", "previous"))
    )
