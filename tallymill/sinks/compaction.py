"""Compaction of the small files produced by appends and late-arriving data."""

import logging
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill import storage
from tallymill.operators.joins import broadcast_if_small
from tallymill.session import clone_session
from tallymill.sinks.keyed import compact_batches
from tallymill.sinks.warehouse import Mode, Warehouse

log = logging.getLogger(__name__)

TARGET_BYTES = 128 * 2**20

# Without concurrent writers, Spark sorts each task's rows by partition before writing. Each task
# here writes a single partition, and the sort would need over ten times the file's size.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def compact_files(
    warehouse: Warehouse, dataset: str, table: str, target_bytes: int = TARGET_BYTES
) -> int:
    """Compact fragmented partitions into files near ``target_bytes``; return the rewritten row count.

    A partition or unpartitioned table is fragmented if it has multiple files averaging less than a
    quarter of the target size. All are rewritten in one Spark job and then swapped in, so a failure
    or restart cannot lose or duplicate rows. Keyed tables are compacted by merging their batches.
    """
    spark = warehouse.spark
    path = warehouse.path(dataset, table)
    if storage.exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(
            f"The files of {dataset}.{table} are listed in a stream's own log"
        )
    warehouse.recover(dataset, table)
    if not warehouse.exists(dataset, table):
        return 0
    layout = warehouse.layout(dataset, table)
    if layout.key:
        return compact_batches(warehouse, dataset, table)
    fragmented_partitions = (
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        .groupBy(_parent_folder_column())
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        .filter(
            (F.col("files") > 1) & (F.col("bytes") / F.col("files") < target_bytes / 4)
        )
        .collect()
    )
    if not fragmented_partitions:
        return 0
    plan, num_tasks = [], 0
    for folder, _, size_bytes in fragmented_partitions:
        num_files = max(1, round(size_bytes / target_bytes))
        plan.append({"_folder": folder, "_first_task": num_tasks, "_files": num_files})
        num_tasks += num_files
    log.info(
        "%s.%s: compacting %d folders into %d files",
        dataset,
        table,
        len(plan),
        num_tasks,
    )

    spark = clone_session(spark, _UNSORTED_WRITES)
    row_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("_draw")
    repartitioned_df = (
        spark.read.schema(layout.schema)
        .option("basePath", path)
        .parquet(*[unquote(entry["_folder"]) for entry in plan])
        .select("*", _parent_folder_column(), row_hash)
        .join(
            broadcast_if_small(spark.createDataFrame(pa.Table.from_pylist(plan))),
            "_folder",
        )
        .repartitionById(
            num_tasks, F.expr("CAST(_first_task + pmod(_draw, _files) AS INT)")
        )
        .drop("_folder", "_draw", "_first_task", "_files")
    )
    mode = Mode.REPLACE_PARTITIONS if layout.partition_by else Mode.REPLACE
    return warehouse.write(
        repartitioned_df, dataset, table, mode, layout, skip_empty=True
    )


def _parent_folder_column() -> Column:
    return F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("_folder")
