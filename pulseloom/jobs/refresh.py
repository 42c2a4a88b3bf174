"""Incremental refresh of summaries and derived tables, recomputing only the subjects that changed.

A subject's fingerprint covers their samples, session dimension rows and roster row. If it differs from the stored
fingerprint, the subject's rows are recomputed and written as a revision. Fingerprints are written last, so an
interrupted refresh can simply be rerun. Every ``fact`` argument is a ``Warehouse.scan`` of the measurements table.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_xor, count, expr, isnull, xxhash64

from pulseloom.domain import TIMESTAMP
from pulseloom.jobs.rebuild import derive_tables, replace_cohorts
from pulseloom.jobs.rollups import (
    DAILY_SUMMARIES,
    FIRST_VALID_DAY,
    MINUTE_TOTALS,
    SESSION_DAYS,
    Rollup,
    catch_up,
)
from pulseloom.operators.stress import stress_scores
from pulseloom.plans.concurrency import run_concurrently
from pulseloom.plans.scratch import materialize, scratch_scope
from pulseloom.plans.skew import make_key_filter
from pulseloom.warehouse import Table, Warehouse
from pulseloom.warehouse import derived_tables as derived
from pulseloom.warehouse.base_tables import MEASUREMENTS, SESSIONS, SUBJECTS

SUMMARY_LOOKBACK_DAYS = 90

DERIVED_FINGERPRINTS = Table(
    "derived_subject_fingerprints",
    "A fingerprint of the inputs from which the stored rows of each subject were derived",
    "subject_id STRING, fingerprint BIGINT",
)
STRESS_FINGERPRINTS = replace(DERIVED_FINGERPRINTS, name="stress_scored_subjects")


@dataclass(frozen=True)
class ChangeSet:
    """The changed ``subjects`` to recompute, plus the session ``days`` of all subjects.

    ``first`` marks the initial build, in which every subject counts as changed.
    """

    warehouse: Warehouse
    subjects: DataFrame
    days: DataFrame
    first: bool

    @cached_property
    def _theirs(self) -> Callable[..., DataFrame]:
        return make_key_filter(self.subjects.select("subject_id"))

    @cached_property
    def dates(self) -> list[date]:
        """The dates on which the changed subjects have measurements."""
        return MEASUREMENTS.partition.values_in(
            self.days if self.first else self._theirs(self.days)
        )

    def own(self, df: DataFrame, time_col: str | None = None) -> DataFrame:
        """Filter ``df`` to the changed subjects, pruning date-partitioned tables to their measurement dates."""
        if self.first:
            return df
        if MEASUREMENTS.partition.name in df.columns:
            df = df.filter(MEASUREMENTS.partition.is_in(self.dates))
        return self._theirs(df, time_col)

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the changed subjects' rows in ``table`` with ``df`` and read them back.

        Per-sample rows come from the fact table's files, so they are already clustered by date.
        """
        if self.first:
            return self.warehouse.replace(table, df, gathered=table.per_sample)
        return self.warehouse.revise(table, df, self.subjects)


def _compute_subject_fingerprints(*dfs: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hashed_dfs = (
        df.select(
            "subject_id", xxhash64(*df.columns, *map(isnull, df.columns)).alias("hash")
        )
        for df in dfs
    )
    return (
        reduce(DataFrame.union, hashed_dfs)
        .distinct()
        .groupBy("subject_id")
        .agg(bit_xor("hash").alias("fingerprint"))
    )


def _expand_by_shared_sessions(
    subjects: DataFrame, *session_dfs: DataFrame
) -> DataFrame:
    """Add all subjects transitively linked to ``subjects`` by a session id, since they share its start time."""
    edges = reduce(
        DataFrame.union, (df.select("subject_id", "session_id") for df in session_dfs)
    )
    shared_sessions = (
        edges.groupBy("session_id")
        .agg(expr("min(subject_id) < max(subject_id) AS shared"))
        .filter("shared")
    )
    if shared_sessions.isEmpty():
        return subjects
    edges = materialize(
        edges.join(shared_sessions, "session_id", "left_semi").distinct()
    )
    while True:
        neighbours = edges.join(
            edges.join(subjects, "subject_id").select("session_id"),
            "session_id",
            "left_semi",
        )
        expanded = materialize(
            subjects.union(neighbours.select("subject_id")).distinct()
        )
        if expanded.count() == subjects.count():
            return expanded
        subjects = expanded


def _process_changed_subjects(
    warehouse: Warehouse,
    fingerprint_table: Table,
    derive: Callable[..., None],
    fact: DataFrame,
    *dimensions: DataFrame,
    rollups: Mapping[Rollup, date] | None = None,
) -> None:
    """Call ``derive`` if any subject's fingerprint differs from ``fingerprint_table``, then store the new fingerprints.

    ``derive`` receives the ``ChangeSet`` and the same snapshots of ``dimensions`` that were fingerprinted. The session
    dimension must come first. Any ``rollups`` are updated from their start dates in the pass that fingerprints the
    new samples.
    """

    def refresh_session_days() -> DataFrame:
        catch_up(warehouse, fact, {SESSION_DAYS: FIRST_VALID_DAY, **(rollups or {})})
        return materialize(SESSION_DAYS.table.read(warehouse))

    with scratch_scope():
        session_days, *dimensions = run_concurrently(
            warehouse.spark,
            refresh_session_days,
            *(partial(materialize, d) for d in dimensions),
        )
        subjects = fingerprints = materialize(
            _compute_subject_fingerprints(session_days, *dimensions)
        )
        if not (is_initial_build := warehouse.needs_fill(fingerprint_table)):
            joined_df = fingerprints.join(
                warehouse.read(fingerprint_table).toDF("subject_id", "known"),
                "subject_id",
                "full",
            )
            subjects = materialize(
                joined_df.filter("NOT fingerprint <=> known").select("subject_id")
            )
            if subjects.isEmpty():
                return
            subjects = _expand_by_shared_sessions(subjects, session_days, dimensions[0])
        changes = ChangeSet(warehouse, subjects, session_days, is_initial_build)
        derive(changes, *dimensions)
        changes.store(fingerprint_table, changes.own(fingerprints))


def _subtract_days(as_of: datetime, days: int) -> date:
    return as_of.astimezone(UTC).date() - timedelta(days=days)


def refresh_daily_summaries(
    warehouse: Warehouse,
    fact: DataFrame,
    as_of: datetime,
    lookback_days: int = SUMMARY_LOOKBACK_DAYS,
) -> DataFrame:
    """Build or update and return the daily summaries, covering whole days from ``lookback_days`` before ``as_of``."""
    DAILY_SUMMARIES.catch_up(warehouse, fact, _subtract_days(as_of, lookback_days))
    return DAILY_SUMMARIES.table.read(warehouse)


def refresh_stress_indicators(
    warehouse: Warehouse, fact: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Build or update only the stress scores and return them.

    Late-arriving data for a session's opening minutes, or a newly registered session, shifts a baseline and thus all
    of a subject's scores. Such subjects are fully rescored from stored per-minute aggregates rather than raw samples.
    """

    def rescore(changes: ChangeSet, sessions_snapshot: DataFrame) -> None:
        MINUTE_TOTALS.catch_up(warehouse, fact)
        totals_table = MINUTE_TOTALS.table
        minute_signals_df = totals_table.current(
            changes.own(warehouse.scan(totals_table.parts), "time_window")
        )
        changes.store(
            derived.STRESS_INDICATORS,
            stress_scores(materialize(minute_signals_df), sessions_snapshot),
        )

    _process_changed_subjects(warehouse, STRESS_FINGERPRINTS, rescore, fact, sessions)
    return warehouse.read(derived.STRESS_INDICATORS)


def refresh_derived_tables(
    warehouse: Warehouse, rollups: Mapping[Rollup, date] | None = None
) -> None:
    """Build or update the nine derived tables, and any ``rollups``, from the warehouse's star schema.

    The small cohort table aggregates across all subjects, so it is fully recomputed from stored session totals and
    per-minute metrics.
    """
    fact = warehouse.scan(MEASUREMENTS)

    def derive(changes: ChangeSet, sessions: DataFrame, subjects: DataFrame) -> None:
        compare_cohorts = partial(replace_cohorts, warehouse, changes.days, subjects)
        samples_by_file = changes.own(
            warehouse.scan_by_file(MEASUREMENTS, changes.dates), TIMESTAMP
        )
        samples = changes.own(fact, TIMESTAMP)
        derive_tables(
            samples,
            changes.own(subjects),
            sessions,
            changes.store,
            compare_cohorts,
            samples_by_file,
        )

    dimensions = warehouse.read(SESSIONS), warehouse.read(SUBJECTS)
    _process_changed_subjects(
        warehouse, DERIVED_FINGERPRINTS, derive, fact, *dimensions, rollups=rollups
    )


def refresh_warehouse(warehouse: Warehouse, as_of: datetime) -> None:
    """Incrementally refresh the derived tables and the daily summaries."""
    refresh_derived_tables(
        warehouse, {DAILY_SUMMARIES: _subtract_days(as_of, SUMMARY_LOOKBACK_DAYS)}
    )


def subject_overview(warehouse: Warehouse) -> DataFrame:
    """Return each subject's segment, stress profile, session counts and summarised row count from the stored tables."""
    segment_columns = ("user_segment", "total_meps", "avg_rmssd", "avg_stress_level")
    avg_score = avg("performance_score").alias("avg_performance_score")
    summarised_rows = F.sum("measurement_count").alias("summarised_rows")
    subject_dfs = (
        warehouse.read(SUBJECTS).select("subject_id"),
        warehouse.read(derived.SEGMENTS).select("subject_id", *segment_columns),
        warehouse.read(derived.STRESS_PATTERNS).select(
            "subject_id", "stress_profile_type"
        ),
        warehouse.read(derived.PERFORMANCE)
        .groupBy("subject_id")
        .agg(count("*").alias("sessions"), avg_score),
        warehouse.read(derived.RECOVERY)
        .groupBy("subject_id")
        .agg(count("*").alias("recovery_sessions")),
        DAILY_SUMMARIES.table.read(warehouse)
        .groupBy("subject_id")
        .agg(summarised_rows),
    )
    overview = reduce(lambda acc, df: acc.join(df, "subject_id", "left"), subject_dfs)
    return overview.fillna(0, ["sessions", "recovery_sessions", "summarised_rows"])
