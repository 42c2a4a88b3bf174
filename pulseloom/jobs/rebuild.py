"""Full rebuilds of the derived tables, and the end-to-end warehouse build from raw files."""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count, count_distinct, lit

from pulseloom.functions.rules import session_id
from pulseloom.jobs.loading import load_sessions, prepare_upload_batch
from pulseloom.jobs.star_schema import create_star_schema, load_roster
from pulseloom.operators import recovery, segments, stress, zones
from pulseloom.operators.cohorts import cohort_comparison, session_volumes
from pulseloom.operators.hrv import hrv_metrics
from pulseloom.operators.performance import (
    registered_effort,
    session_heart_rate,
    session_performance,
)
from pulseloom.operators.quality import quality_report_sql
from pulseloom.operators.stress_patterns import stress_patterns, stress_timeline
from pulseloom.plans.concurrency import run_concurrently
from pulseloom.plans.scratch import materialize, scratch_scope
from pulseloom.sources.literals import create_dataframe
from pulseloom.warehouse import Table, Warehouse
from pulseloom.warehouse import derived_tables as derived
from pulseloom.warehouse.base_tables import (
    BASE_TABLES,
    MEASUREMENTS,
    SESSIONS,
    STAGE_METRICS,
    SUBJECTS,
)

log = logging.getLogger(__name__)


def create_quality_view(warehouse: Warehouse, fact_name: str) -> DataFrame:
    """Create or replace the data quality view over the catalog table ``fact_name``, evaluated at query time."""
    query = quality_report_sql(warehouse.spark.table(fact_name), fact_name)
    return warehouse.create_view(derived.QUALITY_VIEW, query)


def replace_cohorts(
    warehouse: Warehouse, volumes: DataFrame, subjects: DataFrame
) -> None:
    """Recompute the cohort comparison across all subjects from session volumes and the stored per-minute metrics."""
    minute_dfs = map(warehouse.read, (derived.STRESS_INDICATORS, derived.HRV))
    warehouse.replace(
        derived.COHORTS, cohort_comparison(volumes, subjects, *minute_dfs)
    )


def derive_tables(
    fact: DataFrame,
    subjects: DataFrame,
    sessions: DataFrame,
    write_table: Callable[[Table, DataFrame], DataFrame],
    compare_cohorts: Callable[[], None],
    fact_by_file: DataFrame | None = None,
) -> None:
    """Derive the four feature tables and then the five analytics tables, for some or all subjects.

    ``write_table`` writes those subjects' rows to a table and reads them back. The zones table has one row per sample,
    so it is built from ``fact_by_file`` if provided: the same rows as ``fact``, in partitions small enough to write.
    """

    def score_stress() -> DataFrame:
        minute_signals_df = materialize(stress.minute_signals(fact))
        return write_table(
            derived.STRESS_INDICATORS, stress.stress_scores(minute_signals_df, sessions)
        )

    def assign_zones() -> tuple[DataFrame, DataFrame]:
        samples = write_table(
            derived.ZONES,
            zones.exercise_zones(
                fact if fact_by_file is None else fact_by_file, subjects
            ),
        )
        return samples, write_table(
            derived.ZONE_SUMMARY, zones.session_zone_summary(samples)
        )

    stress_df, (zones_df, zone_summary_df), hrv_df = run_concurrently(
        fact.sparkSession,
        score_stress,
        assign_zones,
        lambda: write_table(derived.HRV, hrv_metrics(fact)),
    )
    builders = {
        derived.RECOVERY: lambda: recovery.recovery_time(
            recovery.recovery_timeline(
                recovery.with_peaks(zones_df, recovery.exercise_peaks(zones_df))
            )
        ),
        derived.STRESS_PATTERNS: lambda: stress_patterns(
            stress_timeline(stress_df), subjects
        ),
        derived.SEGMENTS: lambda: segments.user_segments(
            segments.subject_profiles(subjects, zone_summary_df, hrv_df, stress_df)
        ),
        derived.PERFORMANCE: lambda: session_performance(
            registered_effort(sessions, subjects, zone_summary_df),
            stress_df,
            hrv_df,
            session_heart_rate(fact),
        ),
    }
    run_concurrently(
        fact.sparkSession,
        compare_cohorts,
        *(lambda t=table: write_table(t, builders[t]()) for table in builders),
    )


def rebuild_from_fact(
    warehouse: Warehouse, fact_name: str, subjects: DataFrame, sessions: DataFrame
) -> None:
    """Rebuild the four feature tables, the five downstream analytics tables and the quality view.

    The fact table is passed by catalog name because the view definition references it.
    """
    fact = warehouse.spark.table(fact_name)
    with scratch_scope():
        compare_cohorts = partial(
            replace_cohorts, warehouse, session_volumes(fact), subjects
        )
        derive_tables(fact, subjects, sessions, warehouse.replace, compare_cohorts)
    create_quality_view(warehouse, fact_name)


def rebuild_derived_tables(warehouse: Warehouse) -> None:
    """Rebuild all derived tables and the quality view from the warehouse's star schema."""
    warehouse.create(MEASUREMENTS)
    fact_name = warehouse.qualified(MEASUREMENTS.name)
    warehouse.spark.catalog.refreshTable(fact_name)
    rebuild_from_fact(
        warehouse, fact_name, warehouse.read(SUBJECTS), warehouse.read(SESSIONS)
    )


def count_derived_rows(warehouse: Warehouse) -> DataFrame:
    """Return row and subject counts for each derived table and the quality view, logging a warning if any is empty."""

    def get_counts(name: str) -> DataFrame:
        df = warehouse.spark.table(warehouse.qualified(name))
        subject_count = (
            count_distinct("subject_id") if "subject_id" in df.columns else lit(None)
        )
        return df.agg(lit(name), count("*"), subject_count)

    names = [*(table.name for table in derived.DERIVED_TABLES), derived.QUALITY_VIEW]
    report = reduce(DataFrame.union, map(get_counts, names)).collect()
    if empty_tables := [name for name, row_count, _ in report if row_count == 0]:
        log.warning("These came out empty: %s.", ", ".join(empty_tables))
    return create_dataframe(
        warehouse.spark,
        report,
        "table_name STRING, row_count BIGINT, subject_count BIGINT",
    )


def verify_build(warehouse: Warehouse) -> dict[str, int]:
    """Check that the six base and nine derived tables exist, then log and return their row counts."""
    tables = (*BASE_TABLES, *derived.DERIVED_TABLES)
    if missing_tables := [
        table.name for table in tables if not warehouse.exists(table)
    ]:
        raise FileNotFoundError(
            f"Tables missing from {warehouse.root}: {', '.join(missing_tables)}."
        )
    count_dfs = (
        warehouse.scan(table).agg(lit(table.name), count("*")) for table in tables
    )
    row_counts = dict(reduce(DataFrame.union, count_dfs).collect())
    for name, row_count in row_counts.items():
        log.info("%s: %d rows.", name, row_count)
    return row_counts


def build_from_raw_files(
    warehouse: Warehouse, roster: DataFrame, uploads: DataFrame, issues: DataFrame
) -> dict[str, int]:
    """Run the full pipeline from raw inputs to all fifteen tables and return their row counts."""
    create_star_schema(warehouse)
    with scratch_scope():
        run_concurrently(
            warehouse.spark,
            lambda: load_roster(warehouse, roster),
            lambda: load_sessions(warehouse, prepare_upload_batch(uploads, issues)),
        )
    rebuild_derived_tables(warehouse)
    return verify_build(warehouse)


def store_stage_metrics(warehouse: Warehouse, metrics: DataFrame) -> DataFrame:
    """Overwrite the stage-level fact table. Columns missing from ``metrics`` are stored as null."""
    id_columns = {
        "session_id": session_id(),
        "metric_id": concat_ws("_", session_id(), "stage_order"),
    }
    missing_columns = {
        column.name: lit(None).cast(column.dataType)
        for column in STAGE_METRICS.schema
        if column.name not in metrics.columns
    }
    return warehouse.replace(
        STAGE_METRICS,
        materialize(metrics).withColumns({**missing_columns, **id_columns}),
    )
