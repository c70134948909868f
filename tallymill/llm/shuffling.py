"""Seeded shuffling and running totals that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.session import get_shuffle_partitions


def with_shuffled_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    weight: Column,
    seed: int,
) -> DataFrame:
    """Shuffle each group and sum ``weight`` over prior rows (``before``) and all rows (``total``).

    Rows are ordered by a hash of ``seed``, ``group_cols`` and ``id_cols``, so the order is
    independent of partitioning. The hash's leading bits split each group into evenly sized buckets,
    roughly one per shuffle partition, and only the bucket totals are combined in a single task.
    ``df`` is read twice.
    """
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    row_hash = F.xxhash64(F.lit(seed), *group_cols, *id_cols)
    bucketed = df.withColumns(
        {
            "_group": F.struct(*group_cols),
            "_slice": F.shiftright(row_hash, 64 - bucket_bits),
            "_draw": row_hash,
        }
    )
    group_window = Window.partitionBy("_group")
    bucket_offsets = (
        bucketed.groupBy("_group", "_slice")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            "_group",
            "_slice",
            (
                F.sum("_weight").over(group_window.orderBy("_slice")) - F.col("_weight")
            ).alias("before"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    cumulative_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy("_draw", *id_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.join(bucket_offsets, ["_group", "_slice"])
        .withColumn(
            "before", F.col("before") + F.sum(weight).over(cumulative_window) - weight
        )
        .drop("_group", "_slice", "_draw")
    )
