"""Streaming job that tracks the effort points and training zone of each exercise session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from pulseloom.domain import SESSION_KEY, TIMESTAMP
from pulseloom.functions.time import MINUTE
from pulseloom.operators.zones import exercise_samples, with_zones
from pulseloom.streaming.batches import Batch, append_batch, start_stream
from pulseloom.warehouse import MergedTable, Partition, Table, Warehouse
from pulseloom.warehouse.derived_tables import SESSION_COLUMNS


def _aggregate_effort_totals(samples_with_zones: DataFrame) -> DataFrame:
    return samples_with_zones.groupBy(*SESSION_KEY).agg(
        count("*").alias("active_seconds"),
        F.sum("effort_points_per_minute").alias("point_seconds"),
        F.max(
            struct(
                col(TIMESTAMP).alias("last_sample_time"), "current_hr", "training_zone"
            )
        ).alias("latest"),
    )


def _merge_effort_aggregates() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in ("active_seconds", "point_seconds")),
        F.max("latest").alias("latest"),
    ]


def _compute_session_effort(totals: DataFrame) -> DataFrame:
    points = (col("point_seconds") / MINUTE).alias("total_meps")
    return totals.select(*SESSION_KEY, "active_seconds", points, "latest.*")


LIVE_EFFORT = MergedTable(
    "live_session_effort",
    Table(
        "live_session_effort_parts",
        "The effort and the latest sample that each batch brought, per exercise session",
        f"""{SESSION_COLUMNS}, active_seconds BIGINT, point_seconds BIGINT,
        latest STRUCT<last_sample_time: TIMESTAMP, current_hr: DOUBLE, training_zone: STRING>, batch_id BIGINT""",
        Partition.by_subject(),
        sort_by=SESSION_KEY,
    ),
    _merge_effort_aggregates,
    _compute_session_effort,
)


def stream_effort_points(
    warehouse: Warehouse,
    measurements: DataFrame,
    subjects: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``LIVE_EFFORT``. The latest sample is chosen by timestamp, then by highest heart rate."""

    def process_batch(samples: DataFrame, batch: Batch) -> None:
        append_batch(
            warehouse,
            LIVE_EFFORT.parts,
            _aggregate_effort_totals(with_zones(samples, subjects)),
            batch,
        )

    return start_stream(
        warehouse,
        "effort_points",
        exercise_samples(measurements),
        process_batch,
        interval,
    )
