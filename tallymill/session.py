"""Spark session creation, code distribution to executors, and temporary config overrides."""

import io
import math
import threading
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from tallymill.storage import create_scratch_folder, write_bytes

# The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this limit.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds one row per customer, which outgrows the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# This many narrow numeric rows use about 100 MB in a sort or aggregation.
ROWS_PER_TASK = 1_000_000

_PACKAGE_ARCHIVE_NAME = "tallymill-code.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect query results."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("tallymill").config(map=settings).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers once per application, avoiding an install.

    Does nothing if the package was submitted as an archive, since the workers already have it.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if not package_dir.is_dir() or any(
            file.endswith(_PACKAGE_ARCHIVE_NAME) for file in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for file in package_dir.rglob("*.py"):
                archive.write(file, file.relative_to(package_dir.parent))
        archive_path = f"{create_scratch_folder(spark, 'code')}/{_PACKAGE_ARCHIVE_NAME}"
        write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate a partition count that bounds per-task memory for the given number of narrow rows.

    AQE sizes partitions by compressed bytes, but narrow rows are ten times as large in memory.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus overrides, isolated from its other jobs."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


@contextmanager
def spark_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply settings to a session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
