"""Helpers for reading document tables and joining results that omit the text back to full rows."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.session import ship_package

KEY_TYPE = "struct<doc_id: long, text_hash: long>"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches Spark part file names, capturing the task number and the file counter within that task.
_PART_FILE_PATTERN = r"/part-(\d+)-[^/]*-c(\d+)\.[^/]*$"


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return `text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def document_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build a join key from the id and text hash, so null and duplicate ids are supported."""
    # Match the exact type of a key read from Parquet to avoid a cast and an extra shuffle in joins.
    return (
        F.struct(document_id(), F.xxhash64(text_or_empty())).cast(KEY_TYPE).alias("key")
    )


def write_order_key() -> Column:
    """Build a sort key that restores write order for Spark part files, else keeps input order.

    Spark reads the largest files first, so a table's sort order is not preserved on read.
    """
    task_index, file_index = (
        F.regexp_extract(F.input_file_name(), _PART_FILE_PATTERN, group).try_cast(
            "long"
        )
        for group in (1, 2)
    )
    return F.struct(
        task_index,
        file_index,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )


def with_documents(keyed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``keyed_df`` to ``docs`` on ``key``, adding the full row as the struct ``document``.

    Documents are deduplicated by id and text before the join.
    """
    keyed_docs = docs.select(document_key(), F.struct("*").alias("document"))
    return keyed_df.join(keyed_docs.dropDuplicates(["key"]), "key")


def filter_documents_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each matching ``key`` in ``keys_df``."""
    return with_documents(keys_df.select("key").distinct(), docs).select("document.*")


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice Arrow batches to about ``target_bytes`` of ``text`` each, without splitting a text."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        _, starts, counts = np.unique(
            end_offsets // target_bytes, return_index=True, return_counts=True
        )
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)
