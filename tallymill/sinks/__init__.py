"""Warehouse and table sinks for persisting results."""

from tallymill.sinks.catalog_warehouse import CatalogWarehouse
from tallymill.sinks.keyed import KeyedTable
from tallymill.sinks.table import LoadNameError, Table
from tallymill.sinks.warehouse import (
    Mode,
    TableNotEmptyError,
    UnfinishedLoadError,
    Warehouse,
)

__all__ = [
    "CatalogWarehouse",
    "KeyedTable",
    "LoadNameError",
    "Mode",
    "Table",
    "TableNotEmptyError",
    "UnfinishedLoadError",
    "Warehouse",
]
