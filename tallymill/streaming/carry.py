"""Table-backed state persisted between micro-batches.

Spark's stateful operators send all rows for a key to one task and do not expose pending results.
State stored in a keyed table can instead be combined with a batch using regular, skew-safe
operators, and queried between runs.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.cleaning import add_constant_columns
from tallymill.operators.joins import broadcast_if_small
from tallymill.sinks import KeyedTable, Mode, Table, Warehouse

log = logging.getLogger(__name__)

_PROGRESS_COLUMNS = ("last_batch", "clock")


@dataclass(frozen=True)
class StreamState:
    """A stream's per-customer state and its clock (the latest arrival time seen).

    A commit marker row with a null ``customer_id`` holds the last batch ID and the clock. It is
    written together with each batch's changes, so every batch commits atomically.
    """

    name: str
    columns: str
    key: tuple[str, ...]

    @property
    def table(self) -> KeyedTable:
        """The keyed table that stores the state."""
        columns = f"{self.columns}, last_batch bigint, clock bigint"
        return KeyedTable("live", self.name, columns, self.key)

    def rows(self, warehouse: Warehouse) -> DataFrame:
        """Return the state rows as of the last committed batch."""
        return (
            self.table.read(warehouse)
            .filter("customer_id IS NOT NULL")
            .drop(*_PROGRESS_COLUMNS)
        )

    def progress(self, warehouse: Warehouse) -> tuple[int, int | None]:
        """Return the last committed batch ID (-1 if none) and the clock in epoch microseconds.

        Readers should ignore output from a later, uncommitted batch, as it is still in `rows`.
        """
        markers_df = self.table.batches.read(warehouse).filter("customer_id IS NULL")
        return tuple(
            max(markers_df.select(*_PROGRESS_COLUMNS).collect(), default=(-1, None))
        )

    def resume(self, warehouse: Warehouse, batch_id: int) -> tuple[bool, int | None]:
        """Recover the state table; return whether the batch is already committed, and the clock."""
        warehouse.recover(self.table.dataset, self.name)
        last_batch_id, clock = self.progress(warehouse)
        if batch_id - last_batch_id not in (0, 1):
            raise RuntimeError(f"live.{self.name} was written under another checkpoint")
        return batch_id == last_batch_id, clock

    def concerned(
        self, warehouse: Warehouse, incoming_df: DataFrame, is_newly_expired: Column
    ) -> DataFrame:
        """Return the state rows for only those customers with new data or a newly expired row."""
        if not warehouse.exists(self.table.dataset, self.name):
            return self.rows(warehouse)
        expired_df = (
            self.table.batches.read(warehouse)
            .filter(is_newly_expired)
            .select("customer_id")
        )
        customers_df = broadcast_if_small(
            incoming_df.select("customer_id").union(expired_df).distinct()
        )
        return self.rows(warehouse).join(customers_df, "customer_id", "left_semi")

    def save(
        self,
        warehouse: Warehouse,
        old: DataFrame,
        new: DataFrame,
        batch_id: int,
        clock: int | None,
    ) -> None:
        """Replace the ``old`` state rows with the ``new`` ones and commit the batch."""
        tombstones_df = add_constant_columns(
            old.select(*self.key).join(new, list(self.key), "left_anti"), deleted=True
        )
        marker_df = add_constant_columns(
            warehouse.spark.range(0, 1, 1, 1), last_batch=batch_id, clock=clock
        )
        upserts_df = add_constant_columns(
            new.unionByName(marker_df, allowMissingColumns=True), deleted=False
        )
        self.table.upsert(
            warehouse, upserts_df.unionByName(tombstones_df, allowMissingColumns=True)
        )


def quarantine_late_rows(
    batch_df: DataFrame,
    batch_id: int,
    clock: int | None,
    is_late: Column,
    quarantine_table: Table,
    warehouse: Warehouse,
) -> tuple[int | None, int]:
    """Quarantine the rows matching ``is_late``; return the updated clock and the late row count.

    These rows were received on time but landed after the watermark had passed them.
    """
    latest_arrival = F.greatest(F.max(F.unix_micros("received_at")), F.lit(clock))
    clock, late_count = batch_df.agg(latest_arrival, F.count_if(is_late)).first()
    if late_count:
        log.warning(
            "%d rows landed out of turn and go to %s",
            late_count,
            quarantine_table.full_name,
        )
        late_df = add_constant_columns(batch_df.filter(is_late), batch_id=batch_id)
        quarantine_table.load(warehouse, late_df, Mode.REPLACE_PARTITIONS)
    return clock, late_count
