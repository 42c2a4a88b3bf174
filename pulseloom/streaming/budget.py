"""Streaming job that tracks monthly query volume against the quota."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseloom.operators.usage import (
    MONTHLY_QUOTA_TB,
    budget_history,
    charges_by_block,
    find_threshold_crossings,
    query_charges,
)
from pulseloom.plans.scratch import materialize
from pulseloom.streaming.batches import Batch, append_batch, start_stream
from pulseloom.warehouse import MergedTable, Partition, Table, Warehouse

QUERY_CHARGES = Table(
    "live_query_charges",
    "Time and bytes billed of every query that has been logged",
    "month_start DATE, creation_time TIMESTAMP, total_bytes_billed BIGINT, batch_id BIGINT",
    Partition.by_date("charge_date", "creation_time"),
    sort_by=("creation_time",),
    time="creation_time",
)

CHARGE_BLOCKS = MergedTable(
    "live_charge_blocks",
    Table(
        "live_charge_block_parts",
        "The queries and bytes billed that each batch brought, per block of time",
        "month_start DATE, block TIMESTAMP, query_count BIGINT, total_bytes_billed DECIMAL(38, 0), batch_id BIGINT",
        Partition("month_start"),
        sort_by=("month_start", "block"),
    ),
    lambda: [F.sum(name).alias(name) for name in ("query_count", "total_bytes_billed")],
)

LIVE_BUDGET = Table(
    "live_budget_status",
    "Query volume per month, and when it reached the warning level and the quota",
    """month_start DATE, query_count BIGINT, tb_billed DOUBLE, status STRING, warning_at TIMESTAMP,
    alert_at TIMESTAMP""",
    Partition("month_start"),
)


def stream_budget_status(
    warehouse: Warehouse,
    jobs: DataFrame,
    quota_tb: float = MONTHLY_QUOTA_TB,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``LIVE_BUDGET``.

    A late-arriving job can change when a threshold was crossed. The month's totals per time block identify the
    block that now contains the crossing, so only that block's charges are sorted.
    """

    def process_batch(charges: DataFrame, batch: Batch) -> None:
        charges = materialize(charges)
        append_batch(warehouse, QUERY_CHARGES, charges, batch)
        append_batch(warehouse, CHARGE_BLOCKS.parts, charges_by_block(charges), batch)
        blocks = CHARGE_BLOCKS.current(
            warehouse.scan(
                CHARGE_BLOCKS.parts, LIVE_BUDGET.partition.values_in(charges)
            )
        )
        crossings = materialize(find_threshold_crossings(blocks, quota_tb))
        partition_dates = QUERY_CHARGES.partition.values_in(
            crossings.withColumnRenamed("block", "creation_time")
        )
        history = budget_history(
            blocks, crossings, warehouse.scan(QUERY_CHARGES, partition_dates), quota_tb
        )
        warehouse.overwrite_partitions(LIVE_BUDGET, history)

    return start_stream(
        warehouse, "budget_status", query_charges(jobs), process_batch, interval
    )
