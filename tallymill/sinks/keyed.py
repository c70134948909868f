"""Merge-on-read tables with one row per key, where upsert cost scales with the changed rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymill.operators.cleaning import has_columns, add_constant_columns
from tallymill.sinks.table import Table
from tallymill.sinks.warehouse import Mode, Warehouse, empty_table
from tallymill.storage import list_names

_BASE_BATCH_ID = -1


@dataclass(frozen=True)
class KeyedTable:
    """Table that appends changes as numbered batches and resolves the latest row per key on read.

    The caller decides when to compact the batches into one. ``partition_by`` may list key columns
    to enable partition pruning when readers filter on them.
    """

    dataset: str
    name: str
    columns: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()

    @property
    def batches(self) -> Table:
        """The underlying physical table, partitioned by batch ID."""
        columns = f"{self.columns}, deleted boolean, batch_id bigint"
        partition_cols = ("batch_id", *self.partition_by)
        spread_by = () if self.partition_by else self.key
        return Table(
            self.dataset,
            self.name,
            columns,
            partition_cols,
            key=self.key,
            spread_by=spread_by,
        )

    def read(self, warehouse: Warehouse, *, by_key: bool = False) -> DataFrame:
        """Read the current rows; empty if the table does not exist yet. See `Warehouse.read`."""
        if not warehouse.exists(self.dataset, self.name):
            return empty_table(warehouse.spark, self.columns)
        return warehouse.read(self.dataset, self.name, by_key=by_key)

    def read_for_update(self, warehouse: Warehouse) -> DataFrame:
        """Recover any interrupted load, then `read`. Intended for the table's writer."""
        warehouse.recover(self.dataset, self.name)
        return self.read(warehouse, by_key=True)

    def upsert(self, warehouse: Warehouse, changes: DataFrame) -> int:
        """Upsert ``changes`` (at most one row per key), deleting keys where ``deleted`` is true.

        Retrying the most recent upsert is idempotent.
        """
        warehouse.recover(self.dataset, self.name)
        batch_dirs = list_names(warehouse.spark, self.batches.path(warehouse))
        last_batch_id = max(
            (int(name.split("=")[1]) for name in batch_dirs), default=_BASE_BATCH_ID
        )
        if not has_columns(changes, "deleted"):
            changes = add_constant_columns(changes, deleted=False)
        batch = add_constant_columns(changes, batch_id=last_batch_id + 1)
        return self.batches.load(warehouse, batch, Mode.REPLACE_PARTITIONS)

    def replace(self, warehouse: Warehouse, df: DataFrame) -> int:
        """Overwrite the entire table with ``df``."""
        df = add_constant_columns(df, deleted=False, batch_id=_BASE_BATCH_ID)
        return self.batches.load(warehouse, df, Mode.REPLACE, skip_empty=False)


def compact_batches(warehouse: Warehouse, dataset: str, table: str) -> int:
    """Compact a keyed table's batches into one, dropping superseded and deleted rows."""
    if len(list_names(warehouse.spark, warehouse.path(dataset, table))) < 2:
        return 0
    current_df = warehouse.read(dataset, table)
    layout = warehouse.layout(dataset, table)
    keyed_table = KeyedTable(
        dataset, table, current_df.schema.toDDL(), layout.key, layout.partition_by[1:]
    )
    return keyed_table.replace(warehouse, current_df)
