"""Per-category bias, elasticity and forecast models over cleaned, deduplicated vendor reports."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.operators.periods import date_sequence
from tallymill.plans.market.competitors import filter_identified_reports
from tallymill.plans.market.metrics import SERIES_KEY, WEEKLY_SERIES_KEY, reported_gmv
from tallymill.plans.market.vendors import COMPARISON_KEY, avg_gmv_by_vendor

log = logging.getLogger(__name__)


def estimate_vendor_bias(reports: DataFrame) -> DataFrame:
    """Estimate each vendor's multiplicative GMV bias and bias-corrected GMV per category.

    Log GMV is fitted with fixed effects for cell (``COMPARISON_KEY`` group) and vendor, so that
    covering larger competitors is not mistaken for bias. Demeaning within each cell removes the
    cell effects, and cells with the same vendors can then be aggregated. This leaves a linear
    system per category with one equation per vendor. In its minimum-norm solution, the effects
    sum to 0 within each connected group of vendors.
    """
    cell_window = Window.partitionBy(*COMPARISON_KEY)
    log_gmv = F.log("figure")
    panel_stats = (
        avg_gmv_by_vendor(reports)
        .withColumns(
            {
                "panel": F.sort_array(
                    F.collect_list("vendor_source").over(cell_window)
                ),
                "excess": log_gmv - F.avg(log_gmv).over(cell_window),
            }
        )
        .groupBy("category", "vendor_source", "panel")
        .agg(
            F.count("*").alias("cells"),
            F.sum("excess").alias("excess"),
            F.sum("figure").alias("gmv"),
        )
    )

    def fit_vendor_effects(category_pdf: pd.DataFrame) -> pd.DataFrame:
        vendors = category_pdf.groupby("vendor_source")[
            ["cells", "excess", "gmv"]
        ].sum()
        laplacian = np.zeros((len(vendors), len(vendors)))
        for row in category_pdf.itertuples():
            peer_idx = vendors.index.get_indexer(row.panel)
            laplacian[
                vendors.index.get_loc(row.vendor_source), peer_idx
            ] -= row.cells / len(peer_idx)
        np.fill_diagonal(laplacian, 0)
        np.fill_diagonal(laplacian, -laplacian.sum(axis=1))
        factor = np.exp(np.linalg.lstsq(laplacian, vendors["excess"], rcond=1e-13)[0])
        fitted = vendors[["cells"]].assign(
            bias_factor=factor, calibrated_gmv=vendors.gmv / factor
        )
        return fitted.reset_index().assign(category=category_pdf["category"].iloc[0])

    return panel_stats.groupBy("category").applyInPandas(
        fit_vendor_effects,
        "category string, vendor_source string, cells bigint, bias_factor double, "
        "calibrated_gmv double",
    )


def estimate_price_elasticity(reports: DataFrame) -> DataFrame:
    """Estimate the slope of log units on log price, and its standard error, per category.

    Each vendor-competitor series has its own intercept, so only within-series price variation
    affects the slope. The fit needs only the within-series sums of squares.
    """
    log_price = F.log("avg_price")
    log_units = F.log(F.col("gmv") / F.col("avg_price"))
    series_stats = (
        filter_identified_reports(reports)
        .where((F.col("gmv") > 0) & (F.col("avg_price") > 0))
        .groupBy("category", "vendor_source", "competitor")
        .agg(
            F.count("*").alias("rows"),
            (F.min("avg_price") < F.max("avg_price")).alias("price_changes"),
            F.var_pop(log_price).alias("xx"),
            F.covar_pop(log_price, log_units).alias("xy"),
            F.var_pop(log_units).alias("yy"),
        )
    )
    sxx, sxy, syy = (
        F.sum(F.col("rows") * F.col(moment)) for moment in ("xx", "xy", "yy")
    )
    slope = F.when(F.bool_or("price_changes"), F.try_divide(sxy, sxx))
    residual_dof = F.sum("rows") - F.count("*") - 1
    variance = F.greatest(syy - slope * sxy, F.lit(0.0)) / residual_dof / sxx
    return series_stats.groupBy("category").agg(
        F.sum("rows").alias("observations"),
        F.count("*").alias("series_count"),
        slope.alias("elasticity"),
        F.when(slope.isNotNull() & (residual_dof >= 1), F.sqrt(variance)).alias(
            "std_error"
        ),
    )


def forecast_gmv(
    reports: DataFrame,
    last_known_week: date,
    weeks: int = 4,
    min_history: int = 26,
    window_sizes: Sequence[int] = (5, 8, 13),
) -> DataFrame:
    """Forecast GMV per category and vendor for the next ``weeks``, with actuals where available.

    Weekly totals drift and occasionally double, so the forecast is a trailing median. Each series
    uses the window size with the lowest backtest error on its own history.
    """
    weekly_gmv = reported_gmv(reports)
    total_gmv = F.col("total_gmv")
    window = Window.partitionBy(*SERIES_KEY).orderBy("week_ending")
    medians = {
        f"level_{n}": _moving_median(total_gmv, window.rowsBetween(1 - n, 0))
        for n in window_sizes
    }
    future_median = _moving_median(total_gmv, window.rowsBetween(1, weeks))
    candidates = [
        F.struct(
            F.avg(F.abs(F.col(median_col) - F.col("outcome"))).alias("error"),
            F.max_by(median_col, "week_ending").alias("level"),
        )
        for median_col in medians
    ]
    forecast_dates = date_sequence(
        last_known_week + timedelta(weeks=1),
        last_known_week + timedelta(weeks=weeks),
        "7 days",
    )
    best_forecast = F.greatest(F.array_min(F.array(*candidates))["level"], F.lit(0.0))
    is_historical = F.col("week_ending") <= last_known_week
    return (
        weekly_gmv.where(is_historical)
        .withColumns({**medians, "outcome": future_median})
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("totals"), best_forecast.alias("forecast_gmv"))
        .where(F.col("totals") >= min_history)
        .withColumn("week_ending", F.explode(forecast_dates))
        .join(weekly_gmv.where(~is_historical), list(WEEKLY_SERIES_KEY), "left")
        .select(
            *SERIES_KEY, "week_ending", total_gmv.alias("actual_gmv"), "forecast_gmv"
        )
    )


def compute_forecast_error(forecast: DataFrame) -> float | None:
    """Log and return the median relative error over the weeks with a positive actual GMV."""
    error = F.abs(F.col("forecast_gmv") / F.col("actual_gmv") - 1)
    (median,) = (
        forecast.where(F.col("actual_gmv") > 0)
        .agg(F.percentile_approx(error, 0.5))
        .first()
    )
    log.info("Median relative error of the GMV forecast: %s", median)
    return median


def _moving_median(value: Column, frame: WindowSpec) -> Column:
    """Compute the median over a small window frame, which Spark's ``median`` does not support."""
    values = F.sort_array(F.collect_list(value).over(frame))
    midpoint = (F.size(values) - 1) / 2
    return (F.get(values, F.floor(midpoint)) + F.get(values, F.ceil(midpoint))) / 2
