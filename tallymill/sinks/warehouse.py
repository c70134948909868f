"""A warehouse of Parquet tables at ``<root>/<dataset>/<table>`` on any Hadoop file system."""

import logging
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tallymill import storage
from tallymill.functions.columns import column
from tallymill.functions.dates import utc_text
from tallymill.operators.cleaning import SchemaError, convert_columns
from tallymill.sinks.swap import FolderSwap
from tallymill.sources.sql import run_sql

log = logging.getLogger(__name__)

_VALID_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_]*")
_LAYOUT_FILE = "_layout.json"


class Mode(StrEnum):
    """Write mode: how a load handles existing rows in the target table."""

    APPEND = "append"
    REPLACE = "replace"
    IF_EMPTY = "if_empty"
    REPLACE_PARTITIONS = "replace_partitions"


class TableNotEmptyError(RuntimeError):
    """Raised when a write-if-empty load finds rows in the target table."""


class UnfinishedLoadError(RuntimeError):
    """Raised when reading a table whose directory swap is in progress or was interrupted."""


@dataclass(frozen=True)
class Layout:
    """A table's schema, partition columns and sort columns.

    A table with a ``key`` is stored as batches of changes; see `KeyedTable`.
    """

    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    key: Sequence[str] = ()


@dataclass(frozen=True)
class Warehouse:
    """Loads, lists, reads and queries tables under a root path. Assumes one writer per table."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse that lasts until the application ends."""
        return cls(spark, storage.create_scratch_folder(spark, "warehouse"))

    def path(self, dataset: str, table: str) -> str:
        """Return the table's path, validating both names to prevent path traversal."""
        for name in (dataset, table):
            if not _VALID_NAME_PATTERN.fullmatch(name):
                raise ValueError(f"Not a valid dataset or table name: {name!r}")
        return f"{self.root}/{dataset}/{table}"

    def exists(self, dataset: str, table: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        path = self.path(dataset, table)
        has_files = storage.first_data_file(self.spark, path) is not None
        return has_files or FolderSwap(self.spark, path).is_unfinished

    def create(self, dataset: str, table: str, schema: StructType | str) -> None:
        """Create an empty, unpartitioned table; fail if it already contains rows."""
        self.load(
            empty_table(self.spark, schema),
            dataset,
            table,
            Mode.IF_EMPTY,
            skip_empty=False,
        )

    def layout(self, dataset: str, table: str) -> Layout:
        """Read the layout from table metadata, or infer it for an externally written table."""
        path = self.path(dataset, table)
        if metadata := storage.read_metadata(self.spark, f"{path}/{_LAYOUT_FILE}"):
            return Layout(
                **metadata | {"schema": StructType.fromJson(metadata["schema"])}
            )
        schema = self.spark.read.parquet(path).schema
        partition_folders = storage.first_data_file(self.spark, path).split("/")[:-1]
        return Layout(schema, [folder.split("=")[0] for folder in partition_folders])

    def read(self, dataset: str, table: str, *, by_key: bool = False) -> DataFrame:
        """Read the table's current snapshot, using the schema it was written with.

        A keyed table is shuffled to find the latest row per key, except for partitions written by
        a single batch. ``by_key`` shuffles those too, so a later join on the key avoids a shuffle.
        """
        df = self.read_stored(dataset, table)
        layout = self.layout(dataset, table)
        if not layout.key:
            return df
        is_single_batch = None if by_key else self._written_once(dataset, table, layout)
        if is_single_batch is None:
            latest_df = _latest_per_key(df, layout.key)
        else:
            deduplicated_df = _latest_per_key(df.filter(~is_single_batch), layout.key)
            latest_df = df.filter(is_single_batch).unionByName(deduplicated_df)
        return latest_df.filter("NOT deleted").drop("deleted", "batch_id")

    def read_stored(self, dataset: str, table: str) -> DataFrame:
        """Read all stored rows. Unlike `read`, this includes every batch of a keyed table."""
        path = self.path(dataset, table)
        if FolderSwap(self.spark, path).is_unfinished:
            raise UnfinishedLoadError(
                f"A load of {dataset}.{table} is running or must be repeated"
            )
        schema = self.layout(dataset, table).schema
        return (
            self.spark.read.schema(schema)
            .parquet(path)
            .select(*map(column, schema.names))
        )

    def source(self, df_or_name: DataFrame | str) -> DataFrame:
        """Resolve a job input given as either a DataFrame or a ``dataset.table`` name."""
        return (
            self.read(*split_name(df_or_name))
            if isinstance(df_or_name, str)
            else df_or_name
        )

    def tables(self) -> list[tuple[str, str]]:
        """List all tables as ``(dataset, table)`` pairs."""
        return [
            (dataset, table)
            for dataset in storage.list_names(self.spark, self.root)
            for table in storage.list_names(self.spark, f"{self.root}/{dataset}")
            if _VALID_NAME_PATTERN.fullmatch(dataset + table)
            and self.exists(dataset, table)
        ]

    def query(
        self,
        sql: str,
        parameters: Mapping[str, object] | None = None,
        output: str | None = None,
    ) -> DataFrame:
        """Query the warehouse with `run_sql`. Reference tables as dataset.table, in backticks."""
        catalog = {
            f"`{dataset}.{table}`": (dataset, table) for dataset, table in self.tables()
        }
        inputs = {
            name: self.read(*catalog[name])
            for name in catalog
            if name.lower() in sql.lower()
        }
        return run_sql(self.spark, sql, inputs, parameters, output)

    def recover(self, dataset: str, table: str) -> None:
        """Complete an interrupted directory swap. Called at the start of every load."""
        FolderSwap(self.spark, self.path(dataset, table)).finish()

    def load(
        self,
        df: DataFrame,
        dataset: str,
        table: str,
        mode: Mode | str = Mode.APPEND,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        key: Sequence[str] = (),
        small_partitions: bool = False,
        spread_by: Sequence[str] = (),
        stringify_temporals: bool = False,
        skip_empty: bool = True,
    ) -> int:
        """Write ``df``, creating the table if needed, and return the number of rows written.

        A failed load leaves the table unchanged. With ``skip_empty``, an empty load neither creates
        nor modifies a table, in any mode. Unless the whole table is replaced, it keeps its layout:
        columns are matched by name, missing ones are filled with null and unknown ones fail the
        load. Empty strings in a partition column also fail it, because partition paths cannot
        distinguish them from null.

        Set ``small_partitions`` when each partition has few rows, so that many can be written in
        parallel. For loads into a few large partitions, ``spread_by`` lists the columns used to
        distribute each one across tasks. ``stringify_temporals`` stores timezone-aware timestamps
        as UTC strings.
        """
        mode, name = Mode(mode), f"{dataset}.{table}"
        self.recover(dataset, table)
        if stringify_temporals:
            df = convert_columns(df, TimestampType, utc_text)
        if self._keeps_layout(mode) and self.exists(dataset, table):
            layout = self.layout(dataset, table)
            # An empty partitioned write is a no-op, so skip isEmpty() to avoid evaluating df twice.
            noop_if_empty = layout.partition_by and mode is not Mode.IF_EMPTY
            if skip_empty and not noop_if_empty and df.isEmpty():
                log.warning("%s: no rows, load skipped", name)
                return 0
            if mode is Mode.IF_EMPTY and not self.read(dataset, table).isEmpty():
                raise TableNotEmptyError(f"{name} already holds rows")
            df = _align_to_schema(df, layout.schema, name)
        else:
            layout = Layout(df.schema.toNullable(), partition_by, sort_by, key)
        if mode is Mode.REPLACE_PARTITIONS and not layout.partition_by:
            raise ValueError(f"{name} has no partitions to replace")
        df = _repartition_for_write(df, layout, small_partitions, spread_by)
        return self.write(df, dataset, table, mode, layout, skip_empty)

    def write(
        self,
        df: DataFrame,
        dataset: str,
        table: str,
        mode: Mode,
        layout: Layout,
        skip_empty: bool,
    ) -> int:
        """Write an already validated and repartitioned DataFrame; the final step of `load`."""
        swap = FolderSwap(self.spark, self.path(dataset, table))
        exists = self.exists(dataset, table)
        if exists and mode in (Mode.APPEND, Mode.IF_EMPTY):
            row_count = _append_files(df, swap.folder, layout)
        else:
            with swap.staging() as staging_path:
                row_count = _append_files(df, staging_path, layout)
                if skip_empty and not row_count:
                    log.warning("%s.%s: no rows, load skipped", dataset, table)
                    return 0
                if exists and mode is Mode.REPLACE_PARTITIONS:
                    swap.publish(staging_path, len(layout.partition_by))
                else:
                    metadata = vars(layout) | {"schema": layout.schema.jsonValue()}
                    storage.write_metadata(
                        self.spark, f"{staging_path}/{_LAYOUT_FILE}", metadata
                    )
                    swap.publish(staging_path)
        log.info("%s.%s: %d rows loaded (%s)", dataset, table, row_count, mode)
        return row_count

    def _keeps_layout(self, mode: Mode) -> bool:
        return mode is not Mode.REPLACE

    def _written_once(self, dataset: str, table: str, layout: Layout) -> Column | None:
        """Return a predicate for a keyed table's single-batch partitions, if it has any."""
        if len(layout.partition_by) < 2 or layout.partition_by[1] not in layout.key:
            return None
        path = self.path(dataset, table)
        partition_col = column(layout.partition_by[1])
        batch_counts = Counter(
            unquote(folder.partition("=")[2])
            for batch in storage.list_names(self.spark, path)
            for folder in storage.list_names(self.spark, f"{path}/{batch}")
        )
        values = [value for value, count in batch_counts.items() if count == 1]
        return (
            partition_col.isNotNull() & partition_col.cast("string").isin(values)
            if values
            else None
        )


def split_name(name: str) -> tuple[str, str]:
    """Split ``dataset.table`` into its dataset and table names."""
    if name.count(".") != 1:
        raise ValueError(f"Not a name of the form dataset.table: {name!r}")
    dataset, table = name.split(".")
    return dataset, table


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognises as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*null_cols).limit(0)


def _latest_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(F.desc("batch_id"))
    )
    # A batch has one row per key, so sorting whole files before the shuffle would gain little.
    return (
        df.repartition(*key)
        .withColumn("_age", row_number)
        .filter("_age = 1")
        .drop("_age")
    )


def _align_to_schema(df: DataFrame, target_schema: StructType, name: str) -> DataFrame:
    input_cols = df.columns
    if unknown_cols := [
        col_name for col_name in input_cols if col_name not in target_schema.names
    ]:
        raise SchemaError(f"{name} has no columns named {unknown_cols}")
    types = {field.name: field.dataType for field in target_schema}
    missing_cols = {
        col_name: F.lit(None).cast(types[col_name])
        for col_name in types.keys() - set(input_cols)
    }
    return df.withColumns(missing_cols).to(
        StructType([StructField(*item) for item in types.items()])
    )


def _repartition_for_write(
    df: DataFrame, layout: Layout, small_partitions: bool, spread_by: Sequence[str]
) -> DataFrame:
    """Co-locate each partition's rows to avoid small files, splitting large partitions."""
    if not layout.partition_by:
        return df
    for name in layout.partition_by:
        if isinstance(layout.schema[name].dataType, StringType):
            error = F.raise_error(f"The partition column {name} cannot hold empty text")
            df = df.withColumn(
                name, F.when(column(name) == "", error).otherwise(column(name))
            )
    if small_partitions:
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *layout.partition_by
        )
    return df.hint("rebalance", *layout.partition_by, *layout.sort_by, *spread_by)


def _append_files(df: DataFrame, folder: str, layout: Layout) -> int:
    observation = Observation()
    df = df.observe(observation, F.count("*").alias("rows"))
    if layout.sort_by:
        df = df.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
    df.write.mode("append").partitionBy(*layout.partition_by).parquet(folder)
    return observation.get["rows"]
