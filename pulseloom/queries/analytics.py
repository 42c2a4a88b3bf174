"""Analytics tables and the reports built on them."""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.operators import (
    cohorts,
    hrv,
    performance,
    recovery,
    segments,
    stress,
    zones,
)
from pulseloom.operators import stress_patterns as patterns
from pulseloom.plans.study import Study
from pulseloom.warehouse import Warehouse, derived_tables


def exercise_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak heart rate and last high-intensity timestamp of each exercise session."""
    return recovery.exercise_peaks(Study(spark, data_dir).zones)


def recovery_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exercise session's heart rate samples from its last high-intensity timestamp onward."""
    return Study(spark, data_dir).recovery_timeline


def recovery_time(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of heart rate recovery times per high-intensity session."""
    return Warehouse(spark, warehouse_dir).replace(
        derived_tables.RECOVERY, Study(spark, data_dir).recovery
    )


def recovery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean recovery metrics per exercise session type."""
    return recovery.recovery_summary(Study(spark, data_dir).recovery)


def fastest_recoverers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five subjects whose heart rate halves fastest after high-intensity exercise."""
    return recovery.fastest_recoverers(Study(spark, data_dir).recovery)


def slow_recoverers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subjects whose heart rate takes over ten minutes to halve on average."""
    return recovery.slow_recoverers(Study(spark, data_dir).recovery)


def recovery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions where slow recovery indicates a need for rest."""
    return recovery.recovery_alerts(Study(spark, data_dir).recovery)


def stress_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored minute of a stress session with its elapsed time and phase."""
    return Study(spark, data_dir).stress_timeline


def stress_patterns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of stress response and reactor type per subject."""
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse.replace(
        derived_tables.STRESS_PATTERNS, Study(spark, data_dir).stress_patterns
    )


def stress_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject count and mean stress response per reactor type."""
    return patterns.stress_profile_summary(Study(spark, data_dir).stress_patterns)


def high_reactors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subjects with high peak stress, who may need an intervention."""
    return patterns.high_reactors(Study(spark, data_dir).stress_patterns)


def stress_feature_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly stressed subjects who do not yet use the stress-management feature."""
    study = Study(spark, data_dir)
    return patterns.stress_feature_candidates(
        study.stress_patterns, study.table("stress_feature_users")
    )


def top_stress_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stressed minutes by stress index."""
    return stress.top_stress_moments(Study(spark, data_dir).stress)


def subject_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exercise, recovery and stress metrics into one profile per subject."""
    return Study(spark, data_dir).profiles.drop(*segments.DEMOGRAPHIC_COLUMNS)


def user_segments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of each subject's segment and recommended features."""
    return Warehouse(spark, warehouse_dir).replace(
        derived_tables.SEGMENTS, Study(spark, data_dir).segments
    )


def recommended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule-based product feature recommendations for each subject."""
    return segments.recommended_features(Study(spark, data_dir).profiles)


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject count and mean profile metrics per segment."""
    return segments.segment_distribution(Study(spark, data_dir).segments)


def segment_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects per segment and combination of recommended features."""
    return segments.segment_feature_counts(Study(spark, data_dir).segments)


def cohort_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subject and session counts, data volume and signal proportions per protocol cohort."""
    study = Study(spark, data_dir)
    return cohorts.cohort_coverage(
        cohorts.session_volumes(study.measurements), study.subjects
    )


def cohort_comparison(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the table comparing cohorts by data volume, stress response and HRV."""
    return Warehouse(spark, warehouse_dir).replace(
        derived_tables.COHORTS, Study(spark, data_dir).cohorts
    )


def session_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of heart rate, effort, stress and HRV metrics and a performance score per session."""
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse.replace(
        derived_tables.PERFORMANCE, Study(spark, data_dir).performance
    )


def top_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sessions by performance score."""
    return performance.top_sessions(Study(spark, data_dir).performance)


def effort_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all subjects by lifetime effort points."""
    return performance.effort_leaderboard(Study(spark, data_dir).registered_effort)


def session_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return effort points and active minutes per exercise session."""
    return zones.session_effort(Study(spark, data_dir).zone_summary)


def exercise_hrv_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each subject's HRV during exercise by category and recovery status."""
    return hrv.exercise_hrv_breakdown(Study(spark, data_dir).hrv)
