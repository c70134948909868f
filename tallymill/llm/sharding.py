"""Stratified sharding that preserves the corpus's source distribution in each shard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import column
from tallymill.llm.documents import document_key, text_bytes, with_documents
from tallymill.llm.shuffling import with_shuffled_offsets
from tallymill.operators.ranking import with_position
from tallymill.storage import stored


def assign_shards(
    docs: DataFrame, num_shards: int, source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Build a manifest of each row's zero-based ``shard`` and ``slot``, text length and checksum.

    Each source is shuffled and spaced evenly over the interval from 0 to 1. Sorting by this
    fractional rank interleaves sources proportionally, so any contiguous range reflects the overall
    source distribution. The sorted rows are split into shards whose row counts differ by at most
    one. Null is treated as a separate source, and each duplicate row gets its own slot.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    metadata = stored(
        docs.select(
            document_key(),
            column(source_col).cast("string").alias("source"),
            F.length(text_bytes()).cast("long").alias("text_bytes"),
            F.crc32(text_bytes()).alias("text_crc32"),
        ),
        "manifest",
    )
    ranked = with_shuffled_offsets(metadata, ["source"], ["key"], F.lit(1), seed)
    # Add per-source jitter so that single-row sources do not all land at the midpoint.
    jitter = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**32)) / 2**32
    fractional_ranks = ranked.select(
        *metadata.columns, ((F.col("before") + jitter) / F.col("total")).alias("at")
    )
    return (
        with_position(fractional_ranks, ["at", "source", "key"])
        .withColumn("shard", F.expr(f"(position - 1) * {num_shards:d} div group_size"))
        .withColumn(
            "first",
            F.expr(f"(shard * group_size + {num_shards:d} - 1) div {num_shards:d} + 1"),
        )
        .select(
            "key.doc_id",
            F.col("shard").cast("int"),
            (F.col("position") - F.col("first")).alias("slot"),
            *metadata.columns,
        )
    )


def write_shards(docs: DataFrame, manifest: DataFrame, folder: str) -> None:
    """Write ``slot`` and the full ``document`` to a new folder, partitioned by ``shard``.

    A large shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    sharded_docs = with_documents(manifest.select("key", "shard", "slot"), docs).drop(
        "key"
    )
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)
