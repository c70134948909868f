"""Helpers for intermediate data on shared storage and for Hadoop file system access."""

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER = ".tallymill-checkpoints"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which all executors must be able to access.

    It must be configured on a cluster. Only local mode falls back to a default directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return os.path.abspath(LOCAL_FOLDER)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that executor loss cannot change the result."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet, which is smaller than a checkpoint and allows column pruning."""
    spark = df.sparkSession
    output_dir = f"{create_scratch_folder(spark, purpose)}/rows"
    df.write.parquet(output_dir)
    return spark.read.schema(df.schema).parquet(output_dir)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory on shared storage that is deleted when the application exits."""
    scratch_dir = f"{get_shared_folder(spark)}/tallymill-{purpose}-{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def rename(
    spark: SparkSession, source: str, target: str, modified: int | None = None
) -> None:
    """Rename a file or directory, raising if ``target`` already exists.

    If given, ``modified`` sets the modification time in epoch milliseconds.
    """
    (file_system, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if modified is not None:
        file_system.setTimes(source_path, modified, -1)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Cannot rename {source} to {target}")


def sql_location(spark: SparkSession, location: str) -> str:
    """Return a path as a SQL literal, fully qualified so a catalog cannot resolve it differently."""
    file_system, path = resolve_hadoop_path(spark, location)
    escaped = (
        file_system.makeQualified(path)
        .toString()
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    return f"'{escaped}'"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names in ``folder`` that Spark does not treat as hidden, or [] if it is missing."""
    return sorted(
        entry.getPath().getName() for entry in _iter_visible_entries(spark, folder)
    )


def first_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the relative path of the first data file under ``folder``, avoiding a full listing."""
    for entry in _iter_visible_entries(spark, folder):
        name = entry.getPath().getName()
        if entry.isFile():
            return name
        if nested_path := first_data_file(spark, f"{folder}/{name}"):
            return f"{name}/{nested_path}"
    return None


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write ``content`` to a single small file, overwriting it if it exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_metadata(spark: SparkSession, location: str, note: dict) -> None:
    """Write a small metadata dictionary as a JSON file."""
    write_bytes(spark, location, json.dumps(note).encode())


def read_metadata(spark: SparkSession, location: str) -> dict | None:
    """Read a file written by `write_metadata`, returning None if it is missing or incomplete."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def _iter_visible_entries(spark: SparkSession, folder: str):
    file_system, path = resolve_hadoop_path(spark, folder)
    if file_system.exists(path):
        for entry in file_system.listStatus(path):
            if not entry.getPath().getName().startswith(("_", ".")):
                yield entry


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
