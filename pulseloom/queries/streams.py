"""Entry points for the streaming jobs.

Each job processes new data since its last checkpoint in the warehouse and returns its output table.
Given a trigger ``interval`` such as "1 minute", it runs until stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.jobs.feed import stream_measurements
from pulseloom.ml import registry, stress_classifier
from pulseloom.operators import stress as scores
from pulseloom.operators.timeseries import series_overview
from pulseloom.plans.study import Study
from pulseloom.sources.inputs import (
    read_known_issues,
    read_table,
    stream_sensor_files,
    stream_table,
)
from pulseloom.streaming import budget, effort, hrv, minutes, sensor_load, stress
from pulseloom.warehouse import Warehouse
from pulseloom.warehouse.base_tables import MEASUREMENTS, SESSIONS
from pulseloom.warehouse.derived_tables import STRESS_INDICATORS


def stream_sensor_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest sensor files as they arrive and return an overview of the time series in the fact table."""
    warehouse = Warehouse(spark, warehouse_dir)
    uploads = stream_sensor_files(spark, data_dir)
    issues = read_known_issues(spark, data_dir)
    sensor_load.stream_sensor_load(
        warehouse, uploads, issues, interval
    ).awaitTermination()
    return series_overview(warehouse.read(MEASUREMENTS))


def stream_uploads_to_stress(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest new sensor files, update stress scores and return a stress summary for each registered session."""
    warehouse = Warehouse(spark, warehouse_dir)
    uploads = stream_sensor_files(spark, data_dir)
    issues = read_known_issues(spark, data_dir)
    sensor_load.stream_sensor_load(
        warehouse, uploads, issues, interval, score=True
    ).awaitTermination()
    return scores.session_stress(
        *map(warehouse.read, (SESSIONS, MEASUREMENTS, STRESS_INDICATORS))
    )


def stream_minute_signals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally aggregate skin conductance, temperature and heart rate per session and minute."""
    warehouse = Warehouse(spark, warehouse_dir)
    measurements = stream_measurements(spark, data_dir)
    minutes.stream_minute_signals(warehouse, measurements, interval).awaitTermination()
    return minutes.LIVE_MINUTES.read(warehouse)


def stream_hrv_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update per-minute heart-rate variability, handling late and out-of-order beats."""
    warehouse = Warehouse(spark, warehouse_dir)
    measurements = stream_measurements(spark, data_dir)
    hrv.stream_hrv_metrics(warehouse, measurements, interval).awaitTermination()
    return hrv.LIVE_HRV.read(warehouse)


def stream_effort_points(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the effort points and training zone of each exercise session."""
    warehouse = Warehouse(spark, warehouse_dir)
    measurements = stream_measurements(spark, data_dir)
    subjects = read_table(spark, data_dir, "dim_subjects")
    effort.stream_effort_points(
        warehouse, measurements, subjects, interval
    ).awaitTermination()
    return effort.LIVE_EFFORT.read(warehouse)


def stream_stress_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Store the baselines on the first run, then maintain one alert per sequence of consecutive stressed minutes."""
    warehouse = Warehouse(spark, warehouse_dir)
    study = Study(spark, data_dir)
    baselines = scores.subject_baselines(
        scores.minute_signals(study.measurements), study.sessions
    )
    warehouse.fill_once(stress.BASELINES, baselines)
    stress.stream_stress_alerts(
        warehouse, stream_measurements(spark, data_dir), interval
    ).awaitTermination()
    return stress.LIVE_ALERTS.read(warehouse)


def stream_stress_scoring(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Store the baselines and the stress model on the first run, then incrementally update per-minute scores."""
    warehouse = Warehouse(spark, warehouse_dir)
    study = Study(spark, data_dir)
    if warehouse.needs_fill(stress.BASELINES):
        warehouse.fill_once(stress.BASELINES, study.baselines)
    if not registry.has_model(warehouse, stress_classifier.NAME):
        labelled_minutes = stress_classifier.label_minutes(
            *study.together("rated_stages", "stress")
        )
        stress_classifier.train(warehouse, labelled_minutes)
    stress.stream_stress_scoring(
        warehouse, stream_measurements(spark, data_dir), interval
    ).awaitTermination()
    return stress.LIVE_SCORES.read(warehouse).drop("session_type")


def stream_budget_status(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update monthly query volume and the times it reached the warning and alert thresholds."""
    warehouse = Warehouse(spark, warehouse_dir)
    jobs = stream_table(spark, data_dir, "job_log")
    budget.stream_budget_status(warehouse, jobs, interval=interval).awaitTermination()
    return warehouse.read(budget.LIVE_BUDGET)
