"""Bounded-memory sketches for approximate distinct counts and heavy hitters."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 registers take 16 kB and have a standard error of 0.8%.
_LOG_REGISTERS = 14


def distinct_sketch(key: str) -> Column:
    """Aggregate keys into a HyperLogLog sketch that can be stored and merged."""
    return F.hll_sketch_agg(key, _LOG_REGISTERS)


def distinct_estimate(sketch_col: str) -> Column:
    """Merge a group's sketches and estimate the number of distinct keys."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def heavy_hitters(
    df: DataFrame, key: str, by: Sequence[str], support: float, error: float
) -> DataFrame:
    """Find keys with a relative frequency of at least ``support`` in their group, in one pass.

    Each key's row count ``estimate`` is accurate to within ``error`` times the exact
    ``group_rows``. Keys with a frequency between ``support - error`` and ``support`` may also be
    returned. Memory per group depends only on ``error``.
    """
    if not 0 < error < support <= 1:
        raise ValueError("The error must be positive and smaller than the share")
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
    # Keeping that below error / 2 allows filtering at the midpoint of the tolerance range.
    num_counters = math.ceil(8 / error)
    k = math.ceil(1 / (support - error))
    top_k = F.call_function(
        "approx_top_k", F.col(key), F.lit(k), F.lit(max(num_counters, k))
    )
    return (
        df.groupBy(*by)
        .agg(top_k.alias("top"), F.count(key).alias("group_rows"))
        .select(*by, F.inline("top").alias(key, "estimate"), "group_rows")
        .filter(F.col("estimate") >= (support - error / 2) * F.col("group_rows"))
    )
