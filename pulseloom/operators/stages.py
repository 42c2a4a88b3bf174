"""Protocol stages: the intervals between consecutive event markers (button presses) in a session."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, min_by, try_subtract, when

from pulseloom.domain import STRESS
from pulseloom.functions.rules import protocol_version
from pulseloom.functions.time import whole_seconds_between
from pulseloom.plans.skew import (
    join_lookup,
    time_block,
    as_of_join,
    with_lag_and_lead,
    with_running_total,
)

RECORDING_KEY = ("subject_id", "session_type")
STAGE_KEY = (*RECORDING_KEY, "stage_start_time")
RATING_SCALE = (1, 10)


def stage_bounds(markers: DataFrame) -> DataFrame:
    """Split each session into stages at its event markers, numbered from 1.

    Stage starts are inclusive and ends are exclusive. Double and missed button presses are not corrected.
    """
    start_col = "stage_start_time"
    boundaries = (
        markers.select(*RECORDING_KEY, col("marker_time").alias(start_col))
        .dropna()
        .distinct()
    )
    numbered = with_running_total(
        boundaries,
        RECORDING_KEY,
        start_col,
        time_block(start_col),
        lit(1),
        "stage_order",
    )
    return (
        with_lag_and_lead(numbered, RECORDING_KEY, [start_col])
        .select(
            *RECORDING_KEY,
            "stage_order",
            start_col,
            col("following")[start_col].alias("stage_end_time"),
        )
        .dropna(subset="stage_end_time")
    )


def session_stages(markers: DataFrame, protocol: DataFrame) -> DataFrame:
    """Join observed stages to planned stages by order, deduplicating planned stages by lowest ``stage_id``."""
    stages = stage_bounds(markers).withColumn("protocol_version", protocol_version())
    join_keys = ["session_type", "protocol_version", "stage_order"]
    planned_stages = protocol.groupBy(*join_keys).agg(
        *(
            min_by(name, "stage_id").alias(name)
            for name in ("stage_name", "expected_duration_seconds")
        )
    )
    duration = whole_seconds_between("stage_start_time", "stage_end_time")
    return join_lookup(
        stages, planned_stages, join_keys, "stage_start_time", "left"
    ).select(
        *RECORDING_KEY,
        "stage_order",
        "stage_name",
        "stage_start_time",
        "stage_end_time",
        duration.alias("duration_seconds"),
        "expected_duration_seconds",
        try_subtract(duration, "expected_duration_seconds").alias("overrun_seconds"),
    )


def with_ratings(stages: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``self_reported_stress``: the subject's highest valid rating of the stage, for stress sessions only."""
    ratings = (
        reports.filter(col("self_reported_stress").between(*RATING_SCALE))
        .groupBy("subject_id", "stage_name")
        .agg(F.max("self_reported_stress").alias("self_reported_stress"))
    )
    return join_lookup(
        stages, ratings, ["subject_id", "stage_name"], "stage_start_time", "left"
    ).withColumn(
        "self_reported_stress",
        when(col("session_type") == STRESS, col("self_reported_stress")),
    )


def with_stage_start(df: DataFrame, stages: DataFrame, time_col: str) -> DataFrame:
    """Add ``stage_start_time``: the latest marker at or before ``time_col``, or null if there is none.

    The final marker does not start a stage, so rows after it have no match when joined on ``STAGE_KEY``.
    """
    bounds = explode(array("stage_start_time", "stage_end_time")).alias(
        "stage_start_time"
    )
    return as_of_join(
        df,
        stages.select(*RECORDING_KEY, bounds),
        RECORDING_KEY,
        time_col,
        "stage_start_time",
    )


def with_stage_aggregates(
    stages: DataFrame, assigned_df: DataFrame, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Add aggregates over the rows assigned to each stage by ``with_stage_start``; null for stages with no rows."""
    return stages.join(
        assigned_df.groupBy(*STAGE_KEY).agg(*agg_exprs), list(STAGE_KEY), "left"
    )
