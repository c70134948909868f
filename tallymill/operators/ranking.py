"""Exact row numbers, ranks and quantiles for groups of any size.

A ranking window sorts a whole group in one task, and ``percentile`` collects it in one buffer.
This module instead range-partitions all groups evenly across the cluster. Each task numbers its
own partition, and partition offsets come from a cumulative sum of the partition row counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, column
from tallymill.operators.joins import broadcast_if_small, join_lookup
from tallymill.storage import materialize


def with_position(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    *,
    peers: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    ``order`` should end with a tiebreaker column, which makes the result deterministic and lets a
    skewed value span several partitions. The sort runs eagerly.

    If ``peers`` is set, a ``peers`` column counts the group's rows with the same ``order`` values;
    ``order`` cannot then use ``asc`` or ``desc``. The sort already co-locates these rows, so
    counting them needs no shuffle.

    ``tasks`` sets the number of partitions. Use it for highly compressible data, where adaptive
    query execution would coalesce too many rows into one task.
    """
    if not by:
        single_group = df.withColumn("_all", F.lit(0))
        return with_position(
            single_group, order, ["_all"], peers=peers, tasks=tasks
        ).drop("_all")
    if tasks is None:
        sorted_df = df.orderBy(*by, *order)
    else:
        sorted_df = df.repartitionByRange(tasks, *by, *order).sortWithinPartitions(
            *by, *order
        )
    numbered = sorted_df.withColumns(
        {"_slice": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    if peers:
        numbered = numbered.withColumn(
            "peers", F.count("*").over(Window.partitionBy(*by, *order))
        )
    numbered = materialize(numbered)
    group_window = Window.partitionBy(*by)
    partition_offsets = (
        numbered.groupBy(*by, "_slice")
        .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(
            *by,
            "_slice",
            (
                F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_last")
            ).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return (
        join_lookup(
            numbered, broadcast_if_small(partition_offsets), [*by, "_slice"], "inner"
        )
        .withColumn("position", F.col("_serial") + F.col("_shift"))
        .drop("_slice", "_serial", "_shift")
    )


def positions_to_ranks(
    df: DataFrame, value: str, by: Sequence[str] = (), *, among: Column | None = None
) -> DataFrame:
    """Convert the output of `with_position` to ranks, where ties share their lowest position.

    ``among`` is a predicate that must match every tied row; only matching rows are shuffled to
    find ties.
    """
    candidates = df if among is None else df.filter(among)
    ties = (
        candidates.groupBy(*by, value)
        .agg(F.min("position").alias("_first"), F.count("*").alias("_tied"))
        .filter(F.col("_tied") > 1)
    )
    return (
        join_lookup(df, broadcast_if_small(ties), [*by, value])
        .withColumn("position", F.coalesce("_first", "position"))
        .drop("_first", "_tied")
    )


def quantile(value: ColumnOrName, probability: float) -> Column:
    """Aggregate a `with_position` group into an exact, linearly interpolated quantile."""
    target = 1 + probability * (F.col("group_size") - 1)
    lower = F.max(F.when(F.col("position") == F.floor(target), column(value)))
    upper = F.max(F.when(F.col("position") == F.ceil(target), column(value)))
    return lower + F.max(target - F.floor(target)) * (upper - lower)


def compute_quintile_boundaries(
    df: DataFrame, key: str, measures: Sequence[str]
) -> Mapping[str, list[tuple]]:
    """Return the ``(value, key)`` upper boundaries of the first four quintiles of each measure.

    Position r of n falls in quintile ceil(5(r - 1) / (n - 1)). This matches binning by interpolated
    percentiles and differs from ``ntile(5)`` for most n. Null values are excluded.
    """
    values = df.unpivot(column(key).alias("key"), list(measures), "measure", "value")
    numbered = with_position(
        values.dropna(subset="value"), ["value", "key"], ["measure"]
    )
    cutoffs = F.array(
        *[F.expr(f"{k} * (group_size - 1) div 5 + 1") for k in range(1, 5)]
    )
    boundary_df = numbered.withColumn("ends", cutoffs).filter(
        "array_contains(ends, position)"
    )
    boundaries = {measure: [] for measure in measures}
    for row in sorted(boundary_df.collect(), key=lambda row: row.position):
        boundaries[row.measure] += [(row.value, row.key)] * row.ends.count(row.position)
    return boundaries


def quintile(
    value: ColumnOrName, boundaries: Sequence[tuple], key: str | None = None
) -> Column:
    """Return a value's quintile (1 to 5). Ties share a quintile unless ``key`` breaks them."""
    value = column(value)
    result = F.when(value.isNotNull(), 1)
    for boundary_value, boundary_key in boundaries:
        exceeds_boundary = value > boundary_value
        if key is not None:
            exceeds_boundary |= (value == boundary_value) & (column(key) > boundary_key)
        result += exceeds_boundary.cast("int")
    return result
