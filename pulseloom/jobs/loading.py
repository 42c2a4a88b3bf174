"""Load uploaded sensor files into the fact table.

A session's row in the sessions table is its commit marker, written only after its measurements. If an incoming
session has fact rows but no marker, those rows were left by an interrupted load and are replaced.
A plain append skips this check.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pulseloom.domain import FOLDER_KEY, SERIES_KEY
from pulseloom.functions.rules import first_match, session_id
from pulseloom.jobs import feed
from pulseloom.operators import inventory
from pulseloom.operators.samples import (
    list_series_in_files,
    expand_samples,
    file_time_ranges,
    build_session_rows,
)
from pulseloom.operators.sensor_files import validate_files, sensor_file_status
from pulseloom.operators.timeseries import series_overview
from pulseloom.plans.bulk import aggregate_by_member
from pulseloom.plans.concurrency import run_concurrently
from pulseloom.plans.scratch import materialize
from pulseloom.warehouse import Table, Warehouse
from pulseloom.warehouse.base_tables import MEASUREMENTS, SESSIONS

log = logging.getLogger(__name__)

REJECTED_FILES = Table(
    "rejected_files",
    "The files that the latest job on the upload folder found missing or unreadable",
    "session_type STRING, subject_id STRING, signal STRING, status STRING",
)


@dataclass(frozen=True)
class UploadBatch:
    """Filtered and validated uploads. ``files`` is a snapshot, so the load sees exactly the data that was validated."""

    folders: DataFrame
    admitted: DataFrame
    files: DataFrame


def prepare_upload_batch(
    uploads: DataFrame,
    issues: DataFrame,
    include_problematic: bool = False,
    keep_first_beat: bool = False,
) -> UploadBatch:
    """Filter session folders by their known issues and validate the files in the admitted folders."""
    admissions = materialize(
        inventory.session_admission(inventory.session_folders(uploads), issues)
    )
    admitted = inventory.admitted(admissions, include_problematic)
    admitted_files = inventory.filter_session_files(uploads).join(
        admitted, list(FOLDER_KEY), "left_semi"
    )
    files = materialize(validate_files(admitted_files, keep_first_beat=keep_first_beat))
    return UploadBatch(admissions.select(*FOLDER_KEY), admitted, files)


def report_rejected_files(warehouse: Warehouse, statuses: DataFrame) -> None:
    """Overwrite the rejected files table with the files whose status is not OK, and log the count per status."""
    rejected = warehouse.replace(REJECTED_FILES, statuses.filter(col("status") != "OK"))
    if counts := dict(rejected.groupBy("status").count().collect()):
        log.warning(
            "Files skipped: %s. They are listed in %s.",
            counts,
            warehouse.root / REJECTED_FILES.name,
        )


def _audit_batch(
    warehouse: Warehouse, batch: UploadBatch, loaded_files: DataFrame
) -> list[Row]:
    """Report rejected files and return the loaded and skipped session counts per session type."""
    report_rejected_files(warehouse, sensor_file_status(batch.admitted, batch.files))
    return inventory.load_summary(batch.folders, loaded_files).collect()


def _log_counts(counts: list[Row]) -> None:
    for row in counts:
        log.info(
            "%s: %d sessions loaded, %d skipped.",
            row.session_type,
            row.loaded,
            row.skipped,
        )


def _write_and_register_sessions(
    warehouse: Warehouse,
    batch: UploadBatch,
    files: DataFrame,
    fed_once_per: Sequence[str] = (),
) -> None:
    samples = expand_samples(files, counted=True)
    _, sessions, counts = run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(MEASUREMENTS, samples, gathered=True),
        lambda: materialize(
            build_session_rows(file_time_ranges(files), batch.admitted)
        ),
        lambda: _audit_batch(warehouse, batch, files),
    )
    feed.publish(warehouse, samples, fed_once_per)
    warehouse.append(SESSIONS, sessions)
    _log_counts(counts)


def load_sessions(warehouse: Warehouse, batch: UploadBatch) -> DataFrame:
    """Load and register the batch's sessions that are not yet in the sessions table, and return their files."""
    pending = materialize(
        batch.files.filter(col("sample_count") > 0)
        .select(*FOLDER_KEY, session_id().alias("session_id"))
        .distinct()
        .join(
            warehouse.read(SESSIONS).select("session_id").distinct(),
            "session_id",
            "left_anti",
        )
    )
    files = batch.files.join(pending, list(FOLDER_KEY), "left_semi")
    warehouse.remove(MEASUREMENTS, pending.select("session_id"))
    _write_and_register_sessions(warehouse, batch, files, fed_once_per=["session_id"])
    return files


def append_sessions(warehouse: Warehouse, batch: UploadBatch) -> None:
    """Append all of the batch's samples and one row per session, without checking for existing data."""
    _write_and_register_sessions(warehouse, batch, batch.files)


def _count_rows_per_session(
    warehouse: Warehouse, table: Table, count_col: str, *extra_aggs: Column
) -> DataFrame:
    return (
        warehouse.read(table)
        .groupBy("session_id")
        .agg(count("*").alias(count_col), *extra_aggs)
    )


def append_load(warehouse: Warehouse, batch: UploadBatch) -> DataFrame:
    """Run ``append_sessions`` and return each session's fact row counts before and after, and sessions table totals."""
    before = materialize(
        _count_rows_per_session(warehouse, MEASUREMENTS, "rows_before")
    )
    append_sessions(warehouse, batch)
    ids = aggregate_by_member(
        warehouse.read(MEASUREMENTS),
        "session_id",
        "measurement_id",
        count("*").alias("copies"),
    )
    after = ids.groupBy("session_id").agg(
        F.sum("copies").alias("rows_after"), count("*").alias("distinct_ids")
    )
    total_minutes = F.sum("duration_minutes").alias("registered_minutes")
    return (
        before.join(after, "session_id", "full")
        .join(
            _count_rows_per_session(
                warehouse, SESSIONS, "register_rows", total_minutes
            ),
            "session_id",
            "full",
        )
        .fillna(0, ["rows_before", "rows_after", "distinct_ids", "register_rows"])
    )


def resume_load(warehouse: Warehouse, batch: UploadBatch) -> DataFrame:
    """Run ``load_sessions`` and return the action taken and row counts for each incoming or existing session."""

    def flag_sessions(files: DataFrame, flag_col: str) -> DataFrame:
        return (
            list_series_in_files(files)
            .select("session_id", lit(True).alias(flag_col))
            .distinct()
        )

    before = materialize(
        _count_rows_per_session(warehouse, MEASUREMENTS, "rows_before")
    )
    loaded_files = load_sessions(warehouse, batch)
    actions = [
        (col("taken") & (col("rows_before") > 0), "REPAIRED"),
        (col("taken"), "LOADED"),
        (col("offered"), "SKIPPED"),
    ]
    return (
        before.join(flag_sessions(batch.files, "offered"), "session_id", "full")
        .join(flag_sessions(loaded_files, "taken"), "session_id", "left")
        .join(
            _count_rows_per_session(warehouse, MEASUREMENTS, "rows_after"),
            "session_id",
            "left",
        )
        .join(
            _count_rows_per_session(warehouse, SESSIONS, "register_rows"),
            "session_id",
            "left",
        )
        .fillna(0)
        .select(
            "session_id",
            first_match(actions, "KEPT").alias("action"),
            "rows_before",
            "rows_after",
            "register_rows",
        )
    )


def upsert_series(warehouse: Warehouse, batch: UploadBatch) -> DataFrame:
    """Upsert the batch's series, replacing existing ones in full, and return an overview of all stored series."""
    incoming_keys = list_series_in_files(batch.files)
    samples = expand_samples(batch.files, counted=True)
    replaced_keys, counts = run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(MEASUREMENTS, samples, incoming_keys, gathered=True),
        lambda: _audit_batch(warehouse, batch, batch.files),
    )
    feed.publish(warehouse, samples, SERIES_KEY)
    _log_counts(counts)
    overview = series_overview(warehouse.read(MEASUREMENTS))
    action = first_match(
        [(col("replaced"), "REPLACED"), (col("delivered"), "INSERTED")], "KEPT"
    )
    return (
        overview.join(
            incoming_keys.withColumn("delivered", lit(True)), list(SERIES_KEY), "left"
        )
        .join(replaced_keys.withColumn("replaced", lit(True)), list(SERIES_KEY), "left")
        .select(
            *SERIES_KEY, action.alias("action"), *overview.drop(*SERIES_KEY).columns
        )
    )
