"""The star schema and its derived tables, stored as Parquet tables in the Spark catalog."""

from pulseloom.warehouse.merged import MergedTable
from pulseloom.warehouse.store import Warehouse
from pulseloom.warehouse.table import Partition, Table

__all__ = ["MergedTable", "Partition", "Table", "Warehouse"]
