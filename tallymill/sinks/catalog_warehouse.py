"""A catalog-backed warehouse whose tables can be queried in Spark SQL as ``dataset.table``."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tallymill.sinks.swap import FolderSwap
from tallymill.sinks.warehouse import Layout, Mode, Warehouse
from tallymill.sources.sql import run_sql
from tallymill.storage import sql_location


@dataclass(frozen=True)
class CatalogWarehouse(Warehouse):
    """Warehouse that reads any table or view in the session catalog and writes its Parquet tables.

    New tables are written under ``root`` and registered as external tables, creating the database
    if needed. Catalog entries are never dropped, so a table keeps its schema in every write mode.
    Keyed tables are not registered, since plain SQL would also return their superseded rows.
    """

    def path(self, dataset: str, table: str) -> str:
        """Return the table's catalog location, or its path under ``root`` if unregistered."""
        default_path = super().path(dataset, table)
        if not self._is_entered(dataset, table):
            return default_path
        describe_rows = self.spark.sql(
            f"DESCRIBE EXTENDED {_quote_identifier(dataset, table)}"
        ).collect()
        details = {row.col_name: row.data_type for row in describe_rows}
        if details.get("Provider", "").lower() != "parquet" or "Num Buckets" in details:
            raise ValueError(f"{dataset}.{table} is not a plain Parquet table")
        return details["Location"].rstrip("/")

    def exists(self, dataset: str, table: str) -> bool:
        """Return whether the table is in the catalog or under ``root`` from an earlier session."""
        return self._is_entered(dataset, table) or super().exists(dataset, table)

    def layout(self, dataset: str, table: str) -> Layout:
        """Return the table's schema and partition columns, from the catalog if registered."""
        if not self._is_entered(dataset, table):
            return super().layout(dataset, table)
        columns = self.spark.catalog.listColumns(_quote_identifier(dataset, table))
        partition_by = [column.name for column in columns if column.isPartition]
        return Layout(self.read_stored(dataset, table).schema, partition_by)

    def read_stored(self, dataset: str, table: str) -> DataFrame:
        """Read all rows of a table or view."""
        if not self._is_entered(dataset, table):
            return super().read_stored(dataset, table)
        return self.spark.sql(f"SELECT * FROM {_quote_identifier(dataset, table)}")

    def query(
        self,
        sql: str,
        parameters: Mapping[str, object] | None = None,
        output: str | None = None,
    ) -> DataFrame:
        """Register tables written by earlier sessions, then call `run_sql` against the catalog."""
        for dataset, table in self.tables():
            if not self._is_entered(dataset, table):
                self._enter_own(dataset, table, self.layout(dataset, table))
        return run_sql(self.spark, sql, {}, parameters, output)

    def recover(self, dataset: str, table: str) -> None:
        """Finish an interrupted load's pending renames and sync its partitions to the catalog."""
        swap = FolderSwap(self.spark, self.path(dataset, table))
        if swap.is_unfinished:
            swap.finish()
            if self._is_entered(dataset, table):
                self._refresh(dataset, table, self.layout(dataset, table))

    def write(
        self,
        df: DataFrame,
        dataset: str,
        table: str,
        mode: Mode,
        layout: Layout,
        skip_empty: bool,
    ) -> int:
        """Write the data files first, then register or refresh the table in the catalog."""
        rows_written = super().write(df, dataset, table, mode, layout, skip_empty)
        if self._is_entered(dataset, table):
            self._refresh(dataset, table, layout)
        elif rows_written or not skip_empty:
            self._enter_own(dataset, table, layout)
        return rows_written

    def enter(self, dataset: str, table: str, location: str, layout: Layout) -> None:
        """Register Parquet files in place as an external table; fail if the table exists."""
        schema = StructType(
            [StructField(field.name, field.dataType) for field in layout.schema]
        )
        partition_cols = ", ".join(map(_quote_identifier, layout.partition_by))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(dataset)}")
        self.spark.sql(
            f"CREATE EXTERNAL TABLE {_quote_identifier(dataset, table)} ({schema.toDDL()}) USING parquet "
            f"{partition_cols and f'PARTITIONED BY ({partition_cols})'} "
            f"LOCATION {sql_location(self.spark, location)}"
        )
        self._refresh(dataset, table, layout)

    def _enter_own(self, dataset: str, table: str, layout: Layout) -> None:
        if not layout.key:
            self.enter(dataset, table, self.path(dataset, table), layout)

    def _refresh(self, dataset: str, table: str, layout: Layout) -> None:
        if layout.partition_by:
            self.spark.sql(
                f"REPAIR TABLE {_quote_identifier(dataset, table)} SYNC PARTITIONS"
            )
        self.spark.catalog.refreshTable(_quote_identifier(dataset, table))

    def _is_entered(self, dataset: str, table: str) -> bool:
        return self.spark.catalog.tableExists(_quote_identifier(dataset, table))

    def _keeps_layout(self, mode: Mode) -> bool:
        return True


def _quote_identifier(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)
