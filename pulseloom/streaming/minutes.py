"""Streaming per-minute aggregates of skin conductance, temperature and heart rate."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulseloom.operators.minute_totals import (
    merged_totals,
    minute_figures,
    totals_of_samples,
)
from pulseloom.operators.stress import MINUTE_KEY, minute_samples
from pulseloom.streaming.batches import Batch, append_batch, start_stream
from pulseloom.warehouse import MergedTable, Partition, Table, Warehouse
from pulseloom.warehouse.derived_tables import MINUTE_TOTAL_COLUMNS, SESSION_COLUMNS


def build_minute_table(name: str) -> MergedTable:
    """Define a table of stress signals per session and minute. Batch IDs are per stream, so each needs its own."""
    parts_table = Table(
        f"{name}_parts",
        "The totals of the stress signals that each batch brought, per session and minute",
        f"{SESSION_COLUMNS}, time_window TIMESTAMP, {MINUTE_TOTAL_COLUMNS}, batch_id BIGINT",
        Partition.by_date("minute_date", "time_window"),
        sort_by=MINUTE_KEY,
        time="time_window",
    )
    return MergedTable(name, parts_table, merged_totals, minute_figures)


LIVE_MINUTES = build_minute_table("live_minute_signals")


def select_minute_samples(measurements: DataFrame) -> DataFrame:
    """Select the rows and columns needed for per-minute aggregation.

    Apply this to the stream, since filters on a micro-batch are not pushed down to the scan.
    """
    return minute_samples(measurements).select(*MINUTE_KEY, "signal_type", "value")


def aggregate_minute_totals(samples: DataFrame) -> DataFrame:
    """Aggregate a micro-batch from ``select_minute_samples`` into totals per session and minute."""
    return samples.groupBy(*MINUTE_KEY).agg(*totals_of_samples())


def stream_minute_signals(
    warehouse: Warehouse, measurements: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that keeps ``LIVE_MINUTES`` equal to ``minute_signals`` over all data received so far."""

    def process_batch(samples: DataFrame, batch: Batch) -> None:
        append_batch(
            warehouse, LIVE_MINUTES.parts, aggregate_minute_totals(samples), batch
        )

    return start_stream(
        warehouse,
        "minute_signals",
        select_minute_samples(measurements),
        process_batch,
        trigger_interval,
    )
