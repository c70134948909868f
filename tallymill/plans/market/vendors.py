"""Vendor comparisons. All functions expect cleaned, deduplicated reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import percent
from tallymill.operators.ranking import quantile, with_position
from tallymill.plans.market.competitors import filter_identified_reports
from tallymill.session import get_shuffle_partitions
from tallymill.storage import materialize

COMPARISON_KEY = ("category", "week_ending", "competitor")
# Each avg buffer takes 16 bytes. With more vendors, a pivoted row would be wider than a report row.
MAX_PIVOT_VENDORS = 5


def avg_gmv_by_vendor(reports: DataFrame, *, by_cell: bool = False) -> DataFrame:
    """Compute each vendor's mean positive GMV (``figure``) per cell (category, week, competitor).

    ``by_cell`` eagerly collects the vendors and pivots on them if there are few enough. This
    co-locates a cell's averages in one partition, so they can be grouped without another shuffle,
    while hot keys are still partially aggregated before the shuffle.
    """
    positive_gmv = filter_identified_reports(reports).filter(F.col("gmv") > 0)
    if by_cell:
        vendors = reports.select("vendor_source").distinct().take(MAX_PIVOT_VENDORS + 1)
        if 0 < len(vendors) <= MAX_PIVOT_VENDORS:
            vendor_avgs = F.array(*[_vendor_avg_gmv(vendor) for (vendor,) in vendors])
            cells = positive_gmv.groupBy(*COMPARISON_KEY).agg(
                vendor_avgs.alias("figures")
            )
            return cells.select(*COMPARISON_KEY, F.inline("figures")).filter(
                F.col("figure").isNotNull()
            )
    return positive_gmv.groupBy(*COMPARISON_KEY, "vendor_source").agg(
        F.avg("gmv").alias("figure")
    )


def compare_vendors(reports: DataFrame) -> DataFrame:
    """Compute GMV differences and coverage overlap per category and vendor pair.

    Each cell (category, week, competitor) is aggregated to one value per vendor, so its number of
    comparisons depends only on the number of vendors, not on the number of reports.
    """
    vendor_avgs = F.sort_array(F.collect_list(F.struct("vendor_source", "figure")))
    cells = materialize(
        avg_gmv_by_vendor(reports, by_cell=True)
        .groupBy(*COMPARISON_KEY)
        .agg(vendor_avgs.alias("vendors"))
    )
    remaining_vendors = F.slice("vendors", F.col("index") + 2, F.size("vendors"))
    gmv_a = F.col("first.figure")
    gmv_b = F.col("second.figure")
    comparisons = (
        cells.select("*", F.posexplode("vendors").alias("index", "first"))
        .withColumn("second", F.explode(remaining_vendors))
        .select(
            "category",
            F.col("first.vendor_source").alias("vendor_a"),
            F.col("second.vendor_source").alias("vendor_b"),
            (gmv_b / gmv_a).alias("ratio"),
            (200 * F.abs(gmv_a - gmv_b) / (gmv_a + gmv_b)).alias("gap_pct"),
        )
    )
    pair_key = ["category", "vendor_a", "vendor_b"]
    # Only the median needs a sort. The order of equal ratios does not matter, so the source partition
    # ID is enough of a tiebreaker to spread them across tasks, and is much smaller than the cell key.
    ratios = comparisons.select(
        *pair_key, "ratio", F.spark_partition_id().alias("origin")
    )
    num_partitions = get_shuffle_partitions(reports.sparkSession)
    pair_stats = (
        with_position(ratios, ["ratio", "origin"], pair_key, tasks=num_partitions)
        .unionByName(comparisons.select(*pair_key, "gap_pct"), allowMissingColumns=True)
        .groupBy(*pair_key)
        .agg(
            F.count("position").alias("shared_cells"),
            quantile("ratio", 0.5).alias("median_ratio"),
            F.avg("gap_pct").alias("mean_gap_pct"),
        )
    )
    vendor_cells = cells.select("category", F.inline("vendors"))
    coverage = vendor_cells.groupBy("category", "vendor_source").count()
    union_size = F.col("cells_a") + F.col("cells_b") - F.col("shared_cells")
    return (
        pair_stats.join(
            coverage.toDF("category", "vendor_a", "cells_a"), ["category", "vendor_a"]
        )
        .join(
            coverage.toDF("category", "vendor_b", "cells_b"), ["category", "vendor_b"]
        )
        .select(
            *pair_stats.columns,
            percent("shared_cells", union_size).alias("overlap_pct")
        )
    )


def _vendor_avg_gmv(vendor: str | None) -> Column:
    vendor_name = F.lit(vendor).cast("string")
    vendor_gmv = F.when(F.col("vendor_source").eqNullSafe(vendor_name), F.col("gmv"))
    return F.struct(
        vendor_name.alias("vendor_source"), F.avg(vendor_gmv).alias("figure")
    )
