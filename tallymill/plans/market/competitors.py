"""Competitor comparisons. All functions expect cleaned, deduplicated reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numbers import from_cents, percent, sum_cents
from tallymill.operators.joins import broadcast_if_small, has_hot_key, join_lookup
from tallymill.operators.periods import week_over_week
from tallymill.operators.ranking import quantile, positions_to_ranks, with_position
from tallymill.storage import materialize, stored

MARKET_KEY = ("week_ending", "vendor_source", "category")


def filter_identified_reports(reports: DataFrame) -> DataFrame:
    """Return the reports with a non-null category and competitor."""
    return reports.filter(
        F.col("category").isNotNull() & F.col("competitor").isNotNull()
    )


def market_shares(reports: DataFrame) -> DataFrame:
    """Compute each competitor's GMV share and rank per week, vendor and category.

    Only positive totals are included. ``concentration`` is the Herfindahl-Hirschman index.
    """
    # A range sort reads its input twice, so store the totals to avoid rescanning and reaggregating.
    totals = stored(_competitor_gmv(reports).filter(F.col("cents") > 0), "sellers")
    # Keep equal totals in one task so it can detect ties, unless they form a hot key that overloads it.
    is_hot_key = has_hot_key(totals, [*MARKET_KEY, "cents"])
    sort_keys = ["cents", F.when(is_hot_key, F.col("competitor"))]
    ascending = with_position(totals, sort_keys, MARKET_KEY, peers=True)
    descending = ascending.withColumn(
        "position", F.col("group_size") + 1 - F.col("position")
    )
    market_totals = descending.groupBy(*MARKET_KEY).agg(
        F.sum("cents").alias("market_cents"),
        (F.sum(F.pow("cents", 2)) / F.pow(from_cents(F.sum("cents")), 2)).alias(
            "concentration"
        ),
    )
    may_tie = is_hot_key | (F.col("peers") > 1)
    ranked = positions_to_ranks(descending, "cents", MARKET_KEY, among=may_tie)
    return join_lookup(ranked, broadcast_if_small(market_totals), MARKET_KEY).select(
        *MARKET_KEY,
        "competitor",
        from_cents("cents").alias("total_gmv"),
        percent("cents", "market_cents").alias("share_pct"),
        F.col("position").cast("int").alias("gmv_rank"),
        "concentration",
    )


def top_movers(reports: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` GMV gainers and losers per week, vendor and category.

    Spark limits each task's candidates to ``top_n`` per group before the shuffle.
    """
    series_key = ["vendor_source", "category", "competitor"]
    changes = week_over_week(
        _competitor_gmv(reports), series_key, "week_ending", "cents"
    )
    window = Window.partitionBy(*MARKET_KEY, "direction").orderBy(
        F.abs("change").desc(), "competitor"
    )
    return (
        changes.filter(F.col("change") != 0)
        .withColumn("direction", F.when(F.col("change") > 0, "up").otherwise("down"))
        .withColumn("mover_rank", F.row_number().over(window))
        .filter(F.col("mover_rank") <= top_n)
        .withColumn("gmv_change", from_cents("change"))
        .select(*MARKET_KEY, "direction", "mover_rank", "competitor", "gmv_change")
    )


def relative_prices(reports: DataFrame) -> DataFrame:
    """Compute a weekly price index per competitor, where 100 is the market level.

    Each price is divided by its category median, so selling in expensive categories does not
    inflate the index. The index is the geometric mean of these ratios.
    """
    group_cols = ["week_ending", "category"]
    # Materialize: a recomputed mean can differ in its last bit and move a row between range partitions.
    prices = materialize(
        filter_identified_reports(reports)
        .filter(F.col("avg_price") > 0)
        .groupBy(*group_cols, "competitor")
        .agg(F.avg("avg_price").alias("price"))
    )
    ranked = with_position(prices, ["price", "competitor"], group_cols)
    medians = ranked.groupBy(*group_cols).agg(
        quantile("price", 0.5).alias("market_price")
    )
    log_ratio = F.log(F.col("price") / F.col("market_price"))
    return (
        join_lookup(ranked, broadcast_if_small(medians), group_cols)
        .groupBy("week_ending", "competitor")
        .agg(
            F.count("*").alias("categories"),
            (100 * F.exp(F.avg(log_ratio))).alias("price_index"),
        )
    )


def _competitor_gmv(reports: DataFrame) -> DataFrame:
    reports_with_gmv = filter_identified_reports(reports).filter(
        F.col("gmv").isNotNull()
    )
    return reports_with_gmv.groupBy(*MARKET_KEY, "competitor").agg(
        sum_cents("gmv").alias("cents")
    )
