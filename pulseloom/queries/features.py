"""Features derived from the measurements: heart rate variability (HRV), stress, zones and protocol stages."""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.jobs.rebuild import store_stage_metrics
from pulseloom.operators import hrv, stage_metrics, stress
from pulseloom.operators import stress_alerts as alerts
from pulseloom.plans.concurrency import run_concurrently
from pulseloom.plans.study import Study
from pulseloom.warehouse import Warehouse, derived_tables

_STAGE_KEY_COLUMNS = ("subject_id", "session_type", "stage_order")
_STAGE_METRIC_COLUMNS = (
    "stage_name",
    "stage_start_time",
    "stage_end_time",
    "avg_hr",
    "max_hr",
    "min_hr",
    "hr_std",
    "hrv_sdnn",
    "hrv_rmssd",
    "hrv_pnn50",
    "avg_eda",
    "max_eda",
    "avg_temp",
    "temp_change_from_baseline",
    "stress_index",
    "self_reported_stress",
)


def beat_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each valid inter-beat interval with the previous one, for use in a Poincaré plot."""
    return hrv.beat_pairs(hrv.filter_valid_beats(Study(spark, data_dir).measurements))


def hrv_windows(spark: SparkSession, data_dir: str, minutes: int = 1) -> DataFrame:
    """Return unlabelled HRV metrics per session and time window of length ``minutes``."""
    return hrv.hrv_windows(
        hrv.filter_valid_beats(Study(spark, data_dir).measurements), minutes
    )


def hrv_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of HRV metrics and recovery labels per session and minute."""
    return Warehouse(spark, warehouse_dir).replace(
        derived_tables.HRV, Study(spark, data_dir).hrv
    )


def minute_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample skin conductance (EDA), temperature and heart rate to one-minute intervals per session."""
    return stress.minute_signals(Study(spark, data_dir).measurements)


def subject_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's resting baselines from the first minutes of their sessions."""
    return stress.subject_baselines(
        minute_signals(spark, data_dir), Study(spark, data_dir).sessions
    )


def stress_indicators(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of stress scores per session and minute."""
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse.replace(
        derived_tables.STRESS_INDICATORS, Study(spark, data_dir).stress
    )


def stress_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive stressed minutes in the stored measurements."""
    return alerts.stress_alerts(Study(spark, data_dir).stress)


def exercise_zones(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of zones and effort points per exercise heart rate sample."""
    return Warehouse(spark, warehouse_dir).replace(
        derived_tables.ZONES, Study(spark, data_dir).zones
    )


def session_zone_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of duration, effort and heart rate per session and training zone."""
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse.replace(
        derived_tables.ZONE_SUMMARY, Study(spark, data_dir).zone_summary
    )


def session_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each session into protocol stages at its button-press markers and add the planned durations."""
    return Study(spark, data_dir).stages


def _compute_stage_metrics(
    study: Study, *extra_signals: str
) -> tuple[DataFrame, DataFrame]:
    """Return physiological and stress metrics per stage, and the samples assigned to those stages."""
    signals = (*stage_metrics.PHYSIOLOGICAL_SIGNALS, *extra_signals)
    samples_df, stress_df = run_concurrently(
        study.spark,
        lambda: stage_metrics.assign_samples_to_stages(
            study.rated_stages, study.measurements, *signals
        ),
        lambda: study.stress,
    )
    return (
        stage_metrics.session_stage_metrics(
            study.rated_stages, stress_df, samples_df, study.baselines
        ),
        samples_df,
    )


def session_stage_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the stage-level fact table with physiological and stress metrics and the self-reported rating."""
    metrics_df, _ = _compute_stage_metrics(Study(spark, data_dir))
    return store_stage_metrics(Warehouse(spark, warehouse_dir), metrics_df).select(
        *_STAGE_KEY_COLUMNS, *_STAGE_METRIC_COLUMNS
    )


def stage_eda_and_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return EDA peak count, EDA area under the curve and wrist movement per protocol stage."""
    study = Study(spark, data_dir)
    samples_df = stage_metrics.assign_samples_to_stages(
        study.stage_bounds, study.measurements, *stage_metrics.RESPONSE_SIGNALS
    )
    metrics_df = stage_metrics.stage_eda_and_movement(study.stage_bounds, samples_df)
    return metrics_df.select(
        *_STAGE_KEY_COLUMNS,
        "eda_auc",
        "eda_peaks_count",
        "total_movement_magnitude",
        "avg_acceleration"
    )


def full_stage_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the stage-level fact table with all metrics, including EDA responses, movement and exertion level."""
    study = Study(spark, data_dir)
    metrics_df = stage_metrics.stage_eda_and_movement(
        *_compute_stage_metrics(study, *stage_metrics.RESPONSE_SIGNALS)
    )
    metrics_df = stage_metrics.with_exertion_level(metrics_df, study.subjects)
    return store_stage_metrics(Warehouse(spark, warehouse_dir), metrics_df)


def stress_index_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the stress index and self-reported stress, per protocol version and overall."""
    return stage_metrics.stress_index_validation(
        *Study(spark, data_dir).together("rated_stages", "stress")
    )
