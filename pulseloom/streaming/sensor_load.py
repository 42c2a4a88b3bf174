"""Streaming ingestion of sensor files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pulseloom.domain import SERIES_KEY
from pulseloom.jobs import feed
from pulseloom.jobs.loading import prepare_upload_batch
from pulseloom.jobs.refresh import refresh_stress_indicators
from pulseloom.operators.samples import (
    list_series_in_files,
    expand_samples,
    file_time_ranges,
    build_session_rows,
)
from pulseloom.plans.scratch import materialize
from pulseloom.plans.skew import filter_by_keys
from pulseloom.streaming.batches import Batch, start_stream
from pulseloom.warehouse import Partition, Table, Warehouse
from pulseloom.warehouse.base_tables import MEASUREMENTS, SESSIONS

LIVE_REJECTED_FILES = Table(
    "live_rejected_files",
    "The arriving sensor files that could not be read, with the reason",
    "path STRING, session_type STRING, subject_id STRING, signal STRING, modified_at TIMESTAMP, status STRING",
    Partition("status", "STRING"),
)


def _upsert_sessions(warehouse: Warehouse, files: DataFrame, issues: DataFrame) -> None:
    """Upsert one row per session in ``files``, extending any stored time range to cover the new files."""
    new_ranges = file_time_ranges(files)
    session_ids = new_ranges.select("session_id")
    renames = {"session_start_time": "first_time", "session_end_time": "last_time"}
    existing_ranges = (
        filter_by_keys(warehouse.read(SESSIONS), session_ids)
        .withColumnsRenamed(renames)
        .select(new_ranges.columns)
    )
    warehouse.upsert(
        SESSIONS,
        materialize(build_session_rows(new_ranges.union(existing_ranges), issues)),
        session_ids,
    )


def stream_sensor_load(
    warehouse: Warehouse,
    uploads: DataFrame,
    issues: DataFrame,
    trigger_interval: str | None = None,
    score: bool = False,
) -> StreamingQuery:
    """Filter, validate, load and register each file on arrival, without waiting for the rest of its session.

    Rows carry their file's arrival time, so a replayed batch can find and replace its earlier partial writes.
    If ``score`` is set, stress scores are refreshed at startup and after each batch.
    """

    def refresh_scores() -> None:
        if score and warehouse.exists(MEASUREMENTS):
            refresh_stress_indicators(
                warehouse, warehouse.scan(MEASUREMENTS), warehouse.read(SESSIONS)
            )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        files = prepare_upload_batch(batch_df, issues).files
        rejected = files.filter(col("status") != "OK")
        samples = expand_samples(files, counted=True)
        if batch.replayed:
            warehouse.remove(LIVE_REJECTED_FILES, rejected.select("path"))
            warehouse.remove(
                MEASUREMENTS,
                list_series_in_files(files, col("modified_at").alias("loaded_at")),
            )
        warehouse.append(LIVE_REJECTED_FILES, rejected)
        warehouse.append(MEASUREMENTS, samples, gathered=True)
        feed.publish(
            warehouse, samples, (*SERIES_KEY, "loaded_at") if batch.replayed else ()
        )
        _upsert_sessions(warehouse, files, issues)
        refresh_scores()

    refresh_scores()
    return start_stream(
        warehouse, "sensor_load", uploads, process_batch, trigger_interval
    )
