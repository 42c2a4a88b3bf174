"""Helpers for micro-batch stream processing with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from pulseloom.plans.scratch import materialize, scratch_scope
from pulseloom.sources.literals import create_dataframe
from pulseloom.warehouse import Table, Warehouse


@dataclass(frozen=True)
class Batch:
    """A micro-batch's ID, and whether a previous run started it and may have written partial output."""

    number: int
    replayed: bool


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Batch], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. "1 minute"). If omitted, process available data and stop.

    The checkpoint is stored in the warehouse because its batch IDs must stay in sync with those in the tables.
    """
    checkpoint = warehouse.root / f"_checkpoints/{name}"
    started_batch_ids = {
        str(path).rpartition("/")[2] for path in (checkpoint / "offsets").children()
    }

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, Batch(batch_id, str(batch_id) in started_batch_ids))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
        .queryName(f"{warehouse.database}_{name}")
        .option("checkpointLocation", str(checkpoint))
        .trigger(**trigger)
        .start()
    )


def append_batch(
    warehouse: Warehouse, table: Table, df: DataFrame, batch: Batch
) -> None:
    """Append ``df`` with its batch ID. The table is read only on replay, to delete rows from the earlier attempt."""
    if batch.replayed:
        df = materialize(df)
        warehouse.remove(
            table,
            create_dataframe(warehouse.spark, [(batch.number,)], "batch_id BIGINT"),
        )
    warehouse.append(table, df.withColumn("batch_id", lit(batch.number).cast("long")))
