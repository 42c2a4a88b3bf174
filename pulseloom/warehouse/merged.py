"""Merge-on-read tables: small changes are appended, then merged into one row per key at read time."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from pulseloom.warehouse.store import Warehouse
from pulseloom.warehouse.table import Table


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table backed by the append-only ``parts`` table.

    Each batch appends its rows with its ``batch_id``, so write cost depends only on the batch size.
    The merge key is ``parts.sort_by``. Rows with the same key are combined using the ``totals`` aggregates;
    without them, the row from the latest batch is kept. ``present`` transforms the merged rows for readers.
    """

    name: str
    parts: Table
    totals: Callable[[], list[Column]] | None = None
    present: Callable[[DataFrame], DataFrame] = lambda df: df

    def merge(self, parts: DataFrame) -> DataFrame:
        """Merge ``parts`` into one row per key."""
        key_columns = self.parts.sort_by
        if self.totals:
            return parts.groupBy(*key_columns).agg(
                *self.totals(), F.max("batch_id").alias("batch_id")
            )
        value_columns = [
            name
            for name in self.parts.schema.names
            if name not in (*key_columns, "batch_id")
        ]
        return (
            parts.groupBy(*key_columns)
            .agg(F.max(struct("batch_id", *value_columns)).alias("last"))
            .select(*key_columns, "last.*")
        )

    def current(self, parts: DataFrame) -> DataFrame:
        """Return the current state of each key in ``parts``, which must include all rows for those keys."""
        return self.present(self.merge(parts).drop("batch_id"))

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.current(warehouse.scan(self.parts))
