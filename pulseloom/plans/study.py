"""The DAG of DataFrames derived from the measurements fact table and the subject and session dimensions."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from pulseloom.operators import (
    cohorts,
    hrv,
    performance,
    recovery,
    segments,
    signal_totals,
    stages,
    stress,
    zones,
)
from pulseloom.operators.minute_totals import minute_figures
from pulseloom.operators.stress_patterns import stress_patterns, stress_timeline
from pulseloom.plans.concurrency import run_concurrently
from pulseloom.plans.scratch import materialize
from pulseloom.sources.inputs import read_table


class Study:
    """DataFrames for one data directory. Each is built lazily from only the inputs it needs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def together(self, *names: str) -> list[DataFrame]:
        """Build the named DataFrames concurrently. They must not depend on each other."""
        return run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in names)
        )

    @cached_property
    def measurements(self) -> DataFrame:
        return self.table("measurements")

    @cached_property
    def subjects(self) -> DataFrame:
        return self.table("dim_subjects")

    @cached_property
    def sessions(self) -> DataFrame:
        return self.table("dim_sessions")

    @cached_property
    def hrv(self) -> DataFrame:
        return hrv.hrv_metrics(self.measurements)

    @cached_property
    def minutes(self) -> DataFrame:
        """Per-minute signals, materialized so that baselines and stress scores share one fact table scan."""
        return materialize(stress.minute_signals(self.measurements))

    @cached_property
    def baselines(self) -> DataFrame:
        return stress.subject_baselines(self.minutes, self.sessions)

    @cached_property
    def stress(self) -> DataFrame:
        return stress.stress_indicators(self.minutes, self.baselines)

    @cached_property
    def stress_timeline(self) -> DataFrame:
        return stress_timeline(self.stress)

    @cached_property
    def stress_patterns(self) -> DataFrame:
        return stress_patterns(self.stress_timeline, self.subjects)

    @cached_property
    def zones(self) -> DataFrame:
        return zones.exercise_zones(self.measurements, self.subjects)

    @cached_property
    def zone_summary(self) -> DataFrame:
        return zones.session_zone_summary(self.zones)

    @cached_property
    def peaked_samples(self) -> DataFrame:
        return recovery.with_peaks(
            zones.exercise_samples(self.measurements),
            recovery.exercise_peaks(self.zones),
        )

    @cached_property
    def recovery_timeline(self) -> DataFrame:
        return recovery.recovery_timeline(self.peaked_samples)

    @cached_property
    def recovery(self) -> DataFrame:
        return recovery.recovery_time(self.recovery_timeline)

    @cached_property
    def totals(self) -> DataFrame:
        """Signal totals, materialized so multi-feature queries scan the fact table once for these and once for beats."""
        return materialize(
            signal_totals.signal_totals(self.measurements, self.subjects)
        )

    @cached_property
    def stress_from_totals(self) -> DataFrame:
        return stress.stress_scores(minute_figures(self.totals), self.sessions)

    @cached_property
    def profiles(self) -> DataFrame:
        hrv_df, stress_df = self.together("hrv", "stress_from_totals")
        return segments.subject_profiles(
            self.subjects, signal_totals.zone_summary(self.totals), hrv_df, stress_df
        )

    @cached_property
    def segments(self) -> DataFrame:
        return segments.user_segments(self.profiles)

    @cached_property
    def cohorts(self) -> DataFrame:
        volumes_df = cohorts.session_volumes(self.measurements)
        return cohorts.cohort_comparison(
            volumes_df, self.subjects, *self.together("stress", "hrv")
        )

    @cached_property
    def registered_effort(self) -> DataFrame:
        return performance.registered_effort(
            self.sessions, self.subjects, self.zone_summary
        )

    @cached_property
    def performance(self) -> DataFrame:
        stress_df, hrv_df = self.together("stress_from_totals", "hrv")
        effort_df = performance.registered_effort(
            self.sessions, self.subjects, signal_totals.zone_summary(self.totals)
        )
        heart_rate_df = signal_totals.session_heart_rate(self.totals)
        return performance.session_performance(
            effort_df, stress_df, hrv_df, heart_rate_df
        )

    @cached_property
    def stage_bounds(self) -> DataFrame:
        return materialize(stages.stage_bounds(self.table("markers")))

    @cached_property
    def stages(self) -> DataFrame:
        return stages.session_stages(
            self.table("markers"), self.table("protocol_stages")
        )

    @cached_property
    def rated_stages(self) -> DataFrame:
        """Stages with stress ratings, materialized because stage assignment reads them more than once."""
        return materialize(
            stages.with_ratings(self.stages, self.table("stress_reports"))
        )
