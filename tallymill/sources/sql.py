"""Run user-supplied SQL against named DataFrames."""

import logging
import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Temp views are session-scoped, so concurrent threads could overwrite each other's views.
_TEMP_VIEW_LOCK = threading.Lock()


def run_sql(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Run a Spark SQL query against ``tables``, preserving the session's existing temp views.

    ``parameters`` are bound to ``:name`` markers, never interpolated into the query. If given,
    ``output_path`` must not exist; the result is written there eagerly and its row count logged.
    """
    with _TEMP_VIEW_LOCK, ExitStack() as stack:
        for name, df in tables.items():
            stack.enter_context(_scoped_temp_view(spark, name, df))
        result_df = spark.sql(sql, args=dict(parameters or {}))
    if output_path is None:
        return result_df
    observation = Observation()
    result_df.observe(observation, F.count("*").alias("rows")).write.parquet(
        output_path
    )
    log.info("SQL query: %d rows returned", observation.get["rows"])
    return spark.read.schema(result_df.schema).parquet(output_path)


@contextmanager
def _scoped_temp_view(
    spark: SparkSession, name: str, rows: DataFrame
) -> Iterator[None]:
    view_exists = (
        spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
    )
    shadowed_df = spark.table(name) if view_exists else None
    rows.createOrReplaceTempView(name)
    try:
        yield
    finally:
        spark.sql(f"DROP VIEW {name}")
        if shadowed_df is not None:
            shadowed_df.createTempView(name)
