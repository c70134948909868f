"""Run streaming queries over landed files and replay historical data through them."""

import math
import time
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tallymill.session import get_shuffle_partitions
from tallymill.sinks.swap import FolderSwap
from tallymill.sources.json_records import JSON_OPTIONS
from tallymill.sources.tables import SCHEMAS
from tallymill.storage import list_names, rename

BATCH_SIZE_SETTING = "spark.tallymill.maxBytesPerBatch"
_DEFAULT_BATCH_SIZE = str(16 * 2**30)
_POLL_SECONDS = 2


class LandingConfig(NamedTuple):
    """A table's landing file format and arrival timestamp column."""

    format: str
    arrival: str


LANDING_CONFIGS = {
    "sales_events": LandingConfig("parquet", "received_at"),
    "customer_logins": LandingConfig("parquet", "received_at"),
    "vendor_payloads": LandingConfig("json", "fetched_at"),
}


def read_landing_stream(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Read the files in ``landing`` as a stream, using the raw table's declared schema.

    A backlog is processed oldest file first. Each micro-batch is capped by `BATCH_SIZE_SETTING`
    but includes at least one file.
    """
    batch_size = spark.conf.get(BATCH_SIZE_SETTING, _DEFAULT_BATCH_SIZE)
    reader = spark.readStream.schema(SCHEMAS[table]).format(
        LANDING_CONFIGS[table].format
    )
    return reader.options(mode="FAILFAST", maxBytesPerTrigger=batch_size).load(landing)


def run_available_now(
    writer: DataStreamWriter, checkpoint: str
) -> list[StreamingQueryProgress]:
    """Resume from the checkpoint, process all available data, stop and return per-batch progress."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    progress_by_batch, is_terminated = {}, False
    try:
        # Spark retains only the last 100 progress updates, so collect them while the query runs.
        while not is_terminated:
            is_terminated = query.awaitTermination(_POLL_SECONDS)
            progress_by_batch = {
                progress.batchId: progress for progress in query.recentProgress
            } | progress_by_batch
    finally:
        query.stop()
    return [progress_by_batch[batch_id] for batch_id in sorted(progress_by_batch)]


def replay(
    history_df: DataFrame,
    table: str,
    landing: str,
    run_job: Callable[[], object],
    deliveries: int = 3,
) -> None:
    """Land historical data in ``deliveries`` roughly equal chunks, calling ``run_job`` after each.

    This backfills a stream's tables and state in the original arrival order. The data is staged
    once, range-partitioned by arrival time, and the files are then moved to ``landing`` in order.
    """
    spark, (file_format, arrival_col) = history_df.sparkSession, LANDING_CONFIGS[table]
    with FolderSwap(spark, landing).staging() as staging_dir:
        num_partitions = deliveries * math.ceil(
            get_shuffle_partitions(spark) / deliveries
        )
        history_df.repartitionByRange(num_partitions, arrival_col).write.save(
            staging_dir, file_format, **JSON_OPTIONS
        )
        files, landed_at_ms = list_names(spark, staging_dir), 0
        chunk_boundaries = sorted(
            {len(files) * n // deliveries for n in range(deliveries + 1)}
        )
        for start, end in pairwise(chunk_boundaries):
            for name in files[start:end]:
                landed_at_ms = max(landed_at_ms + 1, time.time_ns() // 10**6)
                rename(
                    spark,
                    f"{staging_dir}/{name}",
                    f"{landing}/{name}",
                    modified=landed_at_ms,
                )
            run_job()
