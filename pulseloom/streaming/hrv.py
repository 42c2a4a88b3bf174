"""Streaming job that computes heart-rate variability (HRV).

A late-arriving beat falls between two existing beats, so it cannot be merged into running totals and the
individual beats must be stored. An index of the time blocks in which each session has beats locates the
beats adjacent to new ones, regardless of the gap between them. Only those blocks are re-read.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, lag, lead
from pyspark.sql.streaming import StreamingQuery

from pulseloom.domain import SESSION_KEY, TIMESTAMP
from pulseloom.operators.hrv import (
    BEAT_SERIES_KEY,
    hrv_windows,
    filter_valid_beats,
    with_hrv_labels,
)
from pulseloom.plans.scratch import materialize
from pulseloom.plans.skew import make_key_filter, time_block
from pulseloom.streaming.batches import Batch, append_batch, start_stream
from pulseloom.warehouse import MergedTable, Partition, Table, Warehouse
from pulseloom.warehouse.derived_tables import HRV, SESSION_COLUMNS

BEATS = Table(
    "live_beats",
    "Every plausible beat that has arrived",
    f"{SESSION_COLUMNS}, measurement_timestamp TIMESTAMP, ibi_ms DOUBLE, batch_id BIGINT",
    Partition.by_date("beat_date", TIMESTAMP),
    sort_by=(*BEAT_SERIES_KEY, TIMESTAMP),
    time=TIMESTAMP,
)

BEAT_BLOCKS = MergedTable(
    "live_beat_blocks",
    Table(
        "live_beat_block_parts",
        "The blocks of time in which each batch brought beats of a session",
        "subject_id STRING, session_id STRING, block TIMESTAMP, batch_id BIGINT",
        Partition.by_subject(),
        sort_by=(*BEAT_SERIES_KEY, "block"),
        time="block",
    ),
)

LIVE_HRV = MergedTable(
    "live_hrv_metrics",
    replace(
        HRV,
        name="live_hrv_metric_parts",
        columns=f"{HRV.columns}, batch_id BIGINT",
        sort_by=(*SESSION_KEY, "window_start"),
    ),
)

_BLOCK_KEY = [*BEAT_SERIES_KEY, "block"]


def _get_blocks_to_read(block_index: DataFrame, batch_id: int) -> DataFrame:
    """Return blocks with new beats and their neighbours. Updated blocks and their successors are marked ``stale``."""
    is_new = col("batch_id") == batch_id
    updated_sessions = block_index.filter(is_new).select(*BEAT_SERIES_KEY).distinct()
    block_window = Window.partitionBy(*BEAT_SERIES_KEY).orderBy("block")
    return (
        block_index.groupBy(*_BLOCK_KEY)
        .agg(bool_or(is_new).alias("touched"))
        .join(updated_sessions, list(BEAT_SERIES_KEY), "left_semi")
        .select(
            *_BLOCK_KEY,
            (col("touched") | lag("touched", 1, False).over(block_window)).alias(
                "stale"
            ),
            lead("touched", 1, False).over(block_window).alias("precedes"),
        )
        .filter(col("stale") | col("precedes"))
    )


def _filter_to_blocks(df: DataFrame, time_column: str, blocks: DataFrame) -> DataFrame:
    return (
        df.withColumn("block", time_block(time_column))
        .join(blocks, _BLOCK_KEY, "left_semi")
        .drop("block")
    )


def stream_hrv_metrics(
    warehouse: Warehouse, measurements: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``LIVE_HRV`` to match ``hrv_metrics`` computed over all data received so far."""

    def process_batch(beats: DataFrame, batch: Batch) -> None:
        beats = materialize(beats)
        index_table = BEAT_BLOCKS.parts
        batch_blocks = materialize(
            beats.select(
                *BEAT_SERIES_KEY, time_block(TIMESTAMP).alias("block")
            ).distinct()
        )
        append_batch(warehouse, BEATS, beats, batch)
        append_batch(warehouse, index_table, batch_blocks, batch)

        filter_subjects = make_key_filter(batch_blocks.select("subject_id"))
        block_index = filter_subjects(
            warehouse.scan(index_table, index_table.partition.values_in(batch_blocks)),
            "block",
        )
        blocks = materialize(_get_blocks_to_read(block_index, batch.number))
        partition_dates = BEATS.partition.values_in(
            blocks.withColumnRenamed("block", TIMESTAMP)
        )
        block_beats = _filter_to_blocks(
            filter_subjects(warehouse.scan(BEATS, partition_dates), TIMESTAMP),
            TIMESTAMP,
            blocks,
        )
        updated_hrv = _filter_to_blocks(
            with_hrv_labels(hrv_windows(block_beats)),
            "window_start",
            blocks.filter("stale"),
        )
        append_batch(warehouse, LIVE_HRV.parts, updated_hrv, batch)

    return start_stream(
        warehouse,
        "hrv_metrics",
        filter_valid_beats(measurements),
        process_batch,
        interval,
    )
