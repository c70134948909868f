"""Exact deduplication against a persistent index of SHA-256 digests."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.documents import document_key, filter_documents_by_key, text_or_empty
from tallymill.operators.joins import join_lookup
from tallymill.session import get_shuffle_partitions
from tallymill.storage import (
    exists,
    read_metadata,
    create_scratch_folder,
    sql_location,
    stored,
    write_metadata,
)


class DigestIndex:
    """An index of all distinct texts seen so far, stored as Parquet bucketed and sorted by digest.

    Each batch is shuffled to match the index's buckets and sort-merge joined with them, so the
    index itself is neither shuffled nor rewritten. The number of ``buckets`` is fixed when the
    folder is first used and defaults to the session's shuffle partition count. Concurrent writers
    are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark, self.folder = spark, folder
        layout_path = f"{folder}/_layout.json"
        if (layout := read_metadata(spark, layout_path)) is None:
            write_metadata(
                spark,
                layout_path,
                layout := {"buckets": buckets or get_shuffle_partitions(spark)},
            )
        self.buckets = layout["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"The index in {folder} has {self.buckets} buckets, not {buckets}"
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "DigestIndex":
        """Create an empty index that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "digest-index"))

    def admit(
        self, docs: DataFrame, batch_id: str, content: Column | None = None
    ) -> DataFrame:
        """Eagerly add the batch's new texts to the index and return a ``kept`` flag for every row.

        Texts are compared by ``content``, which defaults to the unmodified text. Each text is kept
        in the first batch that contained it, under its largest id in that batch (``keep_id``);
        null is the smallest id. ``group_size`` counts the batch's rows with that text, including
        duplicate rows, which all get the same result. The operation is idempotent for the same
        batch and ``batch_id``, so an interrupted run can safely be retried.
        """
        content = text_or_empty() if content is None else F.coalesce(content, F.lit(""))
        digest = F.unhex(F.sha2(content, 256)).alias("digest")
        digests = stored(docs.select(document_key(), digest), "digests")
        groups = digests.groupBy("digest").agg(
            F.max("key.doc_id").alias("largest_id"), F.count("*").alias("group_size")
        )
        # Materialize, or Spark may join before aggregating and send all copies of a text to one task.
        groups = stored(groups, "digest-groups").repartition(self.buckets, "digest")
        with self._as_table() as table:
            new_digests = groups.join(
                self.spark.table(table).hint("merge"), "digest", "left_anti"
            )
            new_digests.select(
                "digest", "largest_id", F.lit(batch_id)
            ).write.insertInto(table)
            index_entries = groups.join(self.spark.table(table).hint("merge"), "digest")
        is_kept = F.col("key.doc_id").eqNullSafe(F.col("keep_id")) & (
            F.col("batch") == batch_id
        )
        return join_lookup(digests, index_entries, ["digest"]).select(
            "key.doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "key",
        )

    def drop_copies(self, docs: DataFrame, batch_id: str) -> DataFrame:
        """Index a batch with `admit` and return one row for each text first seen in that batch."""
        return filter_documents_by_key(docs, self.admit(docs, batch_id).filter("kept"))

    def copy_to(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Create a compacted copy with one file per bucket; each batch adds another file."""
        if exists(self.spark, folder):
            raise FileExistsError(folder)
        copy = DigestIndex(self.spark, folder, buckets or self.buckets)
        with self._as_table() as source, copy._as_table() as target:
            self.spark.table(source).repartition(
                copy.buckets, "digest"
            ).write.insertInto(target)
        return copy

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register the index as a table; Spark reads bucketing only from the catalog."""
        table = f"digest_index_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE EXTERNAL TABLE {table} (digest binary, keep_id bigint, batch string) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION {sql_location(self.spark, self.folder)}"
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")
