"""Output table definitions: name, schema and partitioning in one place."""

import dataclasses
import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.sinks.swap import FolderSwap
from tallymill.sinks.warehouse import Mode, Warehouse, empty_table, split_name
from tallymill.storage import read_metadata, write_metadata

log = logging.getLogger(__name__)


class LoadNameError(ValueError):
    """Raised when a load name is reused with a different scope."""


@dataclass(frozen=True)
class Table:
    """A table that a job maintains. ``columns`` is its schema as a DDL string."""

    dataset: str
    name: str
    columns: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    small_partitions: bool = False
    spread_by: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        """The column names in schema order."""
        return StructType.fromDDL(self.columns).names

    @property
    def full_name(self) -> str:
        """The qualified name, ``dataset.table``."""
        return f"{self.dataset}.{self.name}"

    def redirected(self, target: Self | str | None) -> Self | None:
        """Return a renamed copy if ``target`` is a ``dataset.table`` string, else ``target``."""
        if not isinstance(target, str):
            return target
        dataset, name = split_name(target)
        return dataclasses.replace(self, dataset=dataset, name=name)

    def path(self, warehouse: Warehouse) -> str:
        """Return the table's storage path."""
        return warehouse.path(self.dataset, self.name)

    def note_path(self, warehouse: Warehouse, name: str) -> str:
        """Return the path of a metadata file for tracking a job's progress on this table."""
        side_folder = FolderSwap(warehouse.spark, self.path(warehouse)).side_folder
        return f"{side_folder}/notes/{quote(name, safe='')}.json"

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the stored rows, or an empty DataFrame if the table does not exist yet."""
        if not warehouse.exists(self.dataset, self.name):
            return empty_table(warehouse.spark, self.columns)
        return warehouse.read_stored(self.dataset, self.name).select(*self.column_names)

    def read_for_update(self, warehouse: Warehouse) -> DataFrame:
        """Recover any interrupted load, then `read` the table. For the table's writer only."""
        warehouse.recover(self.dataset, self.name)
        return self.read(warehouse)

    def load(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        mode: Mode = Mode.APPEND,
        skip_empty: bool = True,
    ) -> int:
        """Conform ``df`` to the declared schema and load it; see `Warehouse.load`."""
        return warehouse.load(
            df.select(*self.column_names).to(StructType.fromDDL(self.columns)),
            self.dataset,
            self.name,
            mode,
            partition_by=self.partition_by,
            sort_by=self.sort_by,
            key=self.key,
            small_partitions=self.small_partitions,
            spread_by=self.spread_by,
            skip_empty=skip_empty,
        )

    def replace_once(
        self, warehouse: Warehouse, df: DataFrame, load_name: str, scope: str
    ) -> int:
        """Overwrite the partitions in ``df``, unless a load with this name has already completed.

        ``scope`` identifies the rows the load covers and must not change between runs. The
        completion marker is written last, so a load interrupted before then is redone on retry.
        """
        marker_path = self.note_path(warehouse, f"load {load_name}")
        if marker := read_metadata(warehouse.spark, marker_path):
            if marker["scope"] != scope:
                raise LoadNameError(
                    f"The load {load_name} covered {marker['scope']}, not {scope}"
                )
            log.info("%s: load %s had finished before", self.full_name, load_name)
            return 0
        row_count = self.load(warehouse, df, Mode.REPLACE_PARTITIONS)
        write_metadata(
            warehouse.spark, marker_path, {"rows": row_count, "scope": scope}
        )
        return row_count

    def add_new(self, warehouse: Warehouse, df: DataFrame, predicate: Column) -> int:
        """Idempotently append the distinct rows that are not already in the table.

        Every row of ``df`` must satisfy ``predicate``; only the matching part of the table is read.
        """
        existing_df = self.read_for_update(warehouse).filter(predicate)
        return self.load(warehouse, df.select(*self.column_names).subtract(existing_df))

    def merge(
        self,
        warehouse: Warehouse,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> int:
        """Overwrite only the affected partitions with ``merge_fn(affected_df, changes_df)``.

        Intended for small summary tables; use `KeyedTable` for large keyed tables.
        ``changes_df`` is evaluated twice, so it must be deterministic.
        """
        (partition_col,) = self.partition_by
        changes_df = changes_df.select(*self.column_names)
        existing_df = self.read_for_update(warehouse)
        affected_df = existing_df.filter(
            F.col(partition_col).isin(
                get_affected_partitions(changes_df, partition_col)
            )
        )
        return self.load(
            warehouse, merge_fn(affected_df, changes_df), Mode.REPLACE_PARTITIONS
        )


def get_affected_partitions(changes_df: DataFrame, partition_col: str) -> list:
    """Return the distinct partition values in ``changes_df``, for partition pruning."""
    values = [
        value for (value,) in changes_df.select(partition_col).distinct().collect()
    ]
    if None in values:
        raise ValueError(f"The partition column {partition_col} must be filled")
    return values
