"""Skew-tolerant joins and per-key operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import column
from tallymill.functions.numbers import zero_if_null
from tallymill.session import get_shuffle_partitions
from tallymill.storage import materialize


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``rows`` to ``lookup``, which must have one row per join key.

    Adaptive query execution (AQE) splits skewed partitions only if each side of a join has its own
    shuffle. A plain equi-join would reuse the shuffle of the aggregation that produced ``lookup``,
    whereas null-safe keys force a new one. A lookup that is small at runtime is broadcast instead.
    """
    aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    conditions = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, max_bytes: int = 32 * 2**20) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its estimated size is within ``max_bytes``.

    The estimate assumes no nested columns. AQE alone would detect a small table only after
    shuffling the other side of the join.
    """
    df = materialize(df)
    varlen_cols = [
        column(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    width = sum(
        (zero_if_null(F.octet_length(c)) for c in varlen_cols),
        F.lit(8 * len(df.columns)),
    )
    (size_bytes,) = df.agg(zero_if_null(F.sum(width))).first()
    return F.broadcast(df) if size_bytes <= max_bytes else df


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching every hot key in ``rows``, with possible false positives.

    The threshold is 10% of an average shuffle partition or 0.01% of all rows, whichever is larger.
    Hot keys are detected eagerly, in a single pass that does not shuffle the rows.
    """
    key_hash = F.xxhash64(*keys)
    support = max(0.1 / get_shuffle_partitions(rows.sparkSession), 1e-4)
    (hot_hashes,) = (
        rows.select(key_hash.alias("digest")).freqItems(["digest"], support).first()
    )
    return key_hash.isin(hot_hashes)


def max_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of the ``order`` columns per key, with nulls lowest.

    Unlike a ranking window, this aggregates to one row per key and task before the shuffle. The
    result is partitioned and sorted by ``keys``, so joining on them needs no extra shuffle or sort.
    """
    max_df = rows.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_best"))
    return max_df.select(*keys, "_best.*")


def with_previous(
    rows: DataFrame, key: str, order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` from the key's preceding rows.

    ``order`` must start with a timestamp and be unique within each key. Rows are partitioned and
    sorted by key and day; only one value per day is carried forward between partitions.
    """
    rows = rows.withColumns({"_day": F.col(order[0]).cast("date"), "_value": value})
    daily_window = Window.partitionBy(key).orderBy("_day")
    intraday_window = Window.partitionBy(key, "_day").orderBy(*order)

    def get_previous_value(window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last("_value", ignorenulls=True).over(frame)

    sort_key = F.when(F.col("_value").isNotNull(), F.struct(*order))
    carry_forward_df = (
        rows.groupBy(key, "_day")
        .agg(F.max_by("_value", sort_key).alias("_value"))
        .select(key, "_day", get_previous_value(daily_window).alias("_handed_on"))
    )
    return (
        rows.join(carry_forward_df, [key, "_day"])
        .withColumn(name, F.coalesce(get_previous_value(intraday_window), "_handed_on"))
        .drop("_day", "_value", "_handed_on")
    )
