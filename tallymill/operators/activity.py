"""Customer login and purchase activity, aggregated per customer before any join.

Automated customers skew the data with millions of logins, so raw logins are never joined or sorted.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions.dates import calendar_days_since
from tallymill.functions.numbers import to_cents
from tallymill.operators.day_sets import (
    EPOCH,
    DaySet,
    block_start,
    day_bit,
    pack_days,
    unpack_days,
)
from tallymill.operators.joins import join_lookup
from tallymill.operators.periods import filter_trailing_days
from tallymill.operators.tiers import DEFAULT_THRESHOLDS, HIGH, Thresholds, churn_tier


def filter_valid_logins(logins: DataFrame) -> DataFrame:
    """Return the logins with a non-null customer ID and date."""
    return logins.filter(
        F.col("customer_id").isNotNull() & F.col("login_date").isNotNull()
    )


def build_login_bitmaps(logins: DataFrame, origin: date = EPOCH) -> DataFrame:
    """Encode each customer's login dates as bitmaps using `pack_days`."""
    return pack_days(filter_valid_logins(logins), ["customer_id"], "login_date", origin)


def login_recency(
    logins: DataFrame,
    as_of: date,
    lookback_days: int | None = None,
    *,
    keep_later: bool = False
) -> DataFrame:
    """Return ``days_since_login`` and ``login_rows`` per customer seen in the lookback window."""
    recent = filter_trailing_days(
        filter_valid_logins(logins),
        "login_date",
        as_of,
        lookback_days,
        keep_later=keep_later,
    )
    return recent.groupBy("customer_id").agg(
        calendar_days_since(F.max("login_date"), as_of).alias("days_since_login"),
        F.count("*").alias("login_rows"),
    )


def recent_purchases(
    transactions: DataFrame,
    as_of: date,
    lookback_days: int,
    *,
    keep_later: bool = False
) -> DataFrame:
    """Count distinct ``transactions`` and sum ``spend_cents`` per customer seen in the window."""
    with_customer_id = transactions.filter(F.col("customer_id").isNotNull())
    recent = filter_trailing_days(
        with_customer_id,
        "transaction_date",
        as_of,
        lookback_days,
        keep_later=keep_later,
    )
    return recent.groupBy("customer_id").agg(
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum(to_cents("amount")).alias("spend_cents"),
    )


def with_current_tier(
    df: DataFrame,
    logins: DataFrame,
    as_of: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add days since login and churn tier as of a date. Customers with no logins are high risk."""
    recency = login_recency(logins, as_of).drop("login_rows")
    tier = churn_tier("days_since_login", thresholds, missing=HIGH)
    return join_lookup(df, recency, ["customer_id"]).withColumn("churn_risk_tier", tier)


def with_last_login(df: DataFrame, logins: DataFrame, day_col: str) -> DataFrame:
    """As-of join: add the customer's ``last_login_date`` on or before each row's ``day_col``.

    Lookup dates are packed into the same bitmap blocks as the login dates and resolved there.
    The results are joined back on customer and date, which spreads hot keys across partitions.
    """
    lookup_keys = df.select("customer_id", day_col).dropna()
    lookup_bits = lookup_keys.select(
        "customer_id", block_start(day_col), day_bit(day_col).alias("asked")
    )
    login_bits = filter_valid_logins(logins).select(
        "customer_id", block_start("login_date"), day_bit("login_date").alias("days")
    )
    blocks = (
        lookup_bits.unionByName(login_bits, allowMissingColumns=True)
        .groupBy("customer_id", "block_start")
        .agg(F.bit_or("asked").alias("asked"), F.bit_or("days").alias("days"))
    )
    lookup_dates = unpack_days(
        _with_previous_login(blocks).dropna(subset="asked"), day_col, "asked"
    )
    last_logins = lookup_dates.select(
        "customer_id",
        day_col,
        _last_login_as_of(F.col(day_col)).alias("last_login_date"),
    )
    return join_lookup(df, last_logins, ["customer_id", day_col])


def weekly_tier_transitions(
    logins: DataFrame,
    first_run: date,
    last_run: date,
    customers: DataFrame | None = None,
    sum_cols: Sequence[str] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count ``customers`` by weekly ``run_date``, previous week's ``from_tier`` and ``to_tier``.

    ``from_tier`` is null in the first run, and when the customer had not yet logged in a week
    earlier. Pass ``customers``, with one row per customer, to count only those customers and
    also sum their ``sum_cols``.

    Logins are scanned once for all runs. Bitmap blocks start on the day after a run, and each
    covers the runs up to the customer's next block.
    """

    def week_index(day: Column) -> Column:
        return F.ceil(F.datediff(day, F.lit(first_run)) / 7).cast("int")

    def days_since_login(day: Column) -> Column:
        return calendar_days_since(_last_login_as_of(day), day)

    blocks = build_login_bitmaps(
        logins.filter(F.col("login_date") <= last_run), first_run + timedelta(1)
    )
    next_block = F.lead("block_start").over(_customer_history_window())
    first_login = F.when(F.col("earlier_login").isNull(), DaySet.stored().first())
    week_ranges = _with_previous_login(blocks).withColumns(
        {
            "first_week": F.greatest(
                week_index(F.coalesce(first_login, "block_start")), F.lit(0)
            ),
            "last_week": F.least(
                week_index(next_block) - 1, F.lit((last_run - first_run).days // 7)
            ),
        }
    )
    if customers is not None:
        week_ranges = week_ranges.join(customers, "customer_id")
    run_date = F.col("run_date")
    return (
        week_ranges.filter(F.col("first_week") <= F.col("last_week"))
        .withColumn("week", F.explode(F.sequence("first_week", "last_week")))
        .withColumn("run_date", F.date_add(F.lit(first_run), F.col("week") * 7))
        .withColumn(
            "idle_before",
            F.when(run_date > first_run, days_since_login(F.date_sub(run_date, 7))),
        )
        .withColumn("idle", days_since_login(run_date))
        .groupBy(
            run_date,
            churn_tier("idle_before", thresholds, missing=None).alias("from_tier"),
            churn_tier("idle", thresholds).alias("to_tier"),
        )
        .agg(
            F.count("*").alias("customers"),
            *[F.sum(name).alias(name) for name in sum_cols]
        )
    )


def _customer_history_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("block_start")


def _with_previous_login(blocks: DataFrame) -> DataFrame:
    earlier_blocks = _customer_history_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    return blocks.withColumn(
        "earlier_login", F.max(DaySet.stored().last()).over(earlier_blocks)
    )


def _last_login_as_of(day: Column) -> Column:
    """Return the last login date on or before ``day``.

    Only valid from the day before the row's block starts up to the customer's next block.
    """
    return F.coalesce(DaySet.stored().up_to(day).last(), "earlier_login")
