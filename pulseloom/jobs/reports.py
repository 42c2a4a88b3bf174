"""Reports built from a warehouse's derived tables, without scanning the fact table."""

from pyspark.sql import DataFrame

from pulseloom.operators import (
    hrv,
    performance,
    recovery,
    segments,
    stress,
    stress_patterns,
    zones,
)
from pulseloom.warehouse import Warehouse
from pulseloom.warehouse import derived_tables as derived

# Maps each report name to its builder function and source table.
REPORTS = {
    "effort_leaderboard": (performance.effort_leaderboard, derived.PERFORMANCE),
    "exercise_hrv_breakdown": (hrv.exercise_hrv_breakdown, derived.HRV),
    "fastest_recoverers": (recovery.fastest_recoverers, derived.RECOVERY),
    "high_reactors": (stress_patterns.high_reactors, derived.STRESS_PATTERNS),
    "recovery_alerts": (recovery.recovery_alerts, derived.RECOVERY),
    "recovery_summary": (recovery.recovery_summary, derived.RECOVERY),
    "segment_distribution": (segments.segment_distribution, derived.SEGMENTS),
    "segment_feature_counts": (segments.segment_feature_counts, derived.SEGMENTS),
    "session_effort": (zones.session_effort, derived.ZONE_SUMMARY),
    "slow_recoverers": (recovery.slow_recoverers, derived.RECOVERY),
    "stress_profile_summary": (
        stress_patterns.stress_profile_summary,
        derived.STRESS_PATTERNS,
    ),
    "top_sessions": (performance.top_sessions, derived.PERFORMANCE),
    "top_stress_moments": (stress.top_stress_moments, derived.STRESS_INDICATORS),
}


def read_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the named report from ``REPORTS``, as of the last rebuild or refresh."""
    if name not in REPORTS:
        raise ValueError(
            f"There is no report {name!r}. Choose from: {', '.join(REPORTS)}."
        )
    build_report, table = REPORTS[name]
    return build_report(warehouse.read(table))
