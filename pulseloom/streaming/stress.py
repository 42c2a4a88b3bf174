"""Streaming stress alerts and stress probabilities, scored against precomputed baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, sequence
from pyspark.sql.streaming import StreamingQuery

from pulseloom.domain import SESSION_KEY, STRESS
from pulseloom.functions.time import MINUTE, add_seconds, utc_date
from pulseloom.ml import registry, stress_classifier
from pulseloom.operators.stress import MINUTE_KEY, stress_indicators
from pulseloom.operators.stress_alerts import stress_alerts
from pulseloom.plans.scratch import materialize
from pulseloom.plans.skew import filter_by_keys
from pulseloom.streaming.batches import Batch, append_batch, start_stream
from pulseloom.streaming.minutes import (
    aggregate_minute_totals,
    build_minute_table,
    select_minute_samples,
)
from pulseloom.warehouse import MergedTable, Partition, Table, Warehouse
from pulseloom.warehouse.derived_tables import SESSION_COLUMNS

BASELINES = Table(
    "subject_baselines",
    "The resting levels that the stress streams score against",
    "subject_id STRING, baseline_eda DOUBLE, baseline_temp DOUBLE, baseline_hr DOUBLE, baseline_hr_std DOUBLE",
)

ALERT_MINUTES = build_minute_table("live_alert_minutes")
SCORE_MINUTES = build_minute_table("live_score_minutes")

LIVE_ALERTS = MergedTable(
    "live_stress_alerts",
    Table(
        "live_stress_alert_parts",
        "The unbroken runs of stressed minutes as each batch left them; one without an end is withdrawn",
        f"""{SESSION_COLUMNS}, alert_start TIMESTAMP, alert_end TIMESTAMP, stressed_minutes BIGINT,
        peak_stress_index DOUBLE, batch_id BIGINT""",
        Partition.by_date("alert_date", "alert_start"),
        sort_by=(*SESSION_KEY, "alert_start"),
        time="alert_start",
    ),
    present=lambda alerts: alerts.dropna(subset="alert_end"),
)

LIVE_SCORES = MergedTable(
    "live_stress_scores",
    Table(
        "live_stress_score_parts",
        "The scores of the minutes of stress sessions that have an index, as each batch left them",
        f"""{SESSION_COLUMNS}, time_window TIMESTAMP, stress_index DOUBLE, stress_probability DOUBLE,
        predicted BOOLEAN, batch_id BIGINT""",
        Partition.by_date("minute_date", "time_window"),
        sort_by=MINUTE_KEY,
        time="time_window",
    ),
)

_DAY_KEY = [*SESSION_KEY, "day"]


def _explode_alert_days() -> Column:
    """Explode an alert into the days where a change can affect it: its time range plus one minute on each side."""
    return explode(
        sequence(utc_date(add_seconds("alert_start", -MINUTE)), utc_date("alert_end"))
    )


def _filter_alerts_by_days(alerts: DataFrame, days: DataFrame) -> DataFrame:
    return (
        alerts.withColumn("day", _explode_alert_days())
        .join(days, _DAY_KEY, "left_semi")
        .drop("day")
        .distinct()
    )


def _read_minute_parts(
    warehouse: Warehouse, table: MergedTable, days: DataFrame
) -> DataFrame:
    """Read the partial aggregates for every subject in ``days``, across all dates in ``days``."""
    parts = warehouse.scan(
        table.parts, Partition("day").values_in(days)
    ).withColumnRenamed("minute_date", "day")
    return filter_by_keys(parts, days.select("subject_id"), "time_window")


def _get_session_days(minutes: DataFrame) -> DataFrame:
    return minutes.select(*SESSION_KEY, utc_date("time_window").alias("day")).distinct()


def _compute_alert_changes(
    warehouse: Warehouse, changed_days: DataFrame, batch: Batch
) -> DataFrame:
    """Retract and recompute the alerts that touch a changed session day, reading only the affected days' minutes."""
    previous_parts = warehouse.scan(LIVE_ALERTS.parts).filter(
        col("batch_id") < batch.number
    )
    existing_alerts = LIVE_ALERTS.current(
        filter_by_keys(previous_parts, changed_days.select("subject_id"), "alert_start")
    )
    stale_alerts = materialize(_filter_alerts_by_days(existing_alerts, changed_days))
    days = changed_days.union(stale_alerts.select(*SESSION_KEY, _explode_alert_days()))
    minutes = ALERT_MINUTES.current(
        _read_minute_parts(warehouse, ALERT_MINUTES, days).join(
            days, _DAY_KEY, "left_semi"
        )
    )
    new_alerts = _filter_alerts_by_days(
        stress_alerts(stress_indicators(minutes, warehouse.read(BASELINES))),
        changed_days,
    )
    # Within a batch, a populated row takes precedence over a tombstone, so a still-valid alert is not retracted.
    return new_alerts.unionByName(
        stale_alerts.select(*LIVE_ALERTS.parts.sort_by), allowMissingColumns=True
    )


def stream_stress_alerts(
    warehouse: Warehouse, measurements: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``LIVE_ALERTS``. Late data may extend, merge, split or retract alerts."""

    def process_batch(samples: DataFrame, batch: Batch) -> None:
        totals = materialize(aggregate_minute_totals(samples))
        append_batch(warehouse, ALERT_MINUTES.parts, totals, batch)
        append_batch(
            warehouse,
            LIVE_ALERTS.parts,
            _compute_alert_changes(warehouse, _get_session_days(totals), batch),
            batch,
        )

    return start_stream(
        warehouse,
        "stress_alerts",
        select_minute_samples(measurements),
        process_batch,
        trigger_interval,
    )


def stream_stress_scoring(
    warehouse: Warehouse, measurements: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``LIVE_SCORES`` using the latest stress model saved before startup."""
    model = registry.load_model(warehouse, stress_classifier.NAME)

    def process_batch(samples: DataFrame, batch: Batch) -> None:
        totals = materialize(aggregate_minute_totals(samples))
        append_batch(warehouse, SCORE_MINUTES.parts, totals, batch)
        parts = _read_minute_parts(
            warehouse, SCORE_MINUTES, _get_session_days(totals)
        ).join(totals, list(MINUTE_KEY), "left_semi")
        minutes = stress_indicators(
            SCORE_MINUTES.current(parts), warehouse.read(BASELINES)
        )
        scores = stress_classifier.score(model, minutes.dropna(subset="stress_index"))
        append_batch(warehouse, LIVE_SCORES.parts, scores, batch)

    samples = select_minute_samples(measurements.filter(col("session_type") == STRESS))
    return start_stream(
        warehouse, "stress_scoring", samples, process_batch, trigger_interval
    )
