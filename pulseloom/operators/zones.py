"""Training zones and effort points from exercise heart rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, try_divide, when

from pulseloom.domain import EXERCISE_TYPES, SESSION_KEY, TIMESTAMP
from pulseloom.functions.numeric import exact_sum, percentage
from pulseloom.functions.rules import age_predicted_max_hr, bucketize
from pulseloom.functions.time import MINUTE
from pulseloom.operators.timeseries import filter_since
from pulseloom.plans.skew import join_lookup

VALID_HR_RANGE = (40, 220)

# Upper bound of each training zone, as a fraction of maximum heart rate. Zone n earns n + 1 points per minute.
TRAINING_ZONES = {
    "ZONE_0_RECOVERY": 0.5,
    "ZONE_1_EASY": 0.6,
    "ZONE_2_MODERATE": 0.7,
    "ZONE_3_HARD": 0.8,
    "ZONE_4_VERY_HARD": 0.9,
}
TOP_ZONE = "ZONE_5_MAXIMUM"
HIGH_INTENSITY_ZONES = ("ZONE_4_VERY_HARD", TOP_ZONE)

# Upper bound of each metabolic zone, as a percentage of maximum heart rate. Anything higher is ANAEROBIC.
METABOLIC_ZONES = {"AEROBIC_LOW": 70, "AEROBIC_MODERATE": 85, "AEROBIC_HIGH": 90}


def intensity() -> Column:
    """Return heart rate as a fraction of the subject's estimated maximum, or null if the maximum is unknown."""
    return try_divide("current_hr", "estimated_max_hr")


def training_zone() -> Column:
    """Bucket ``intensity`` into a training zone. A null intensity matches no bound and defaults to the top zone."""
    return bucketize(intensity(), TRAINING_ZONES, TOP_ZONE)


def is_exercise_sample() -> Column:
    """Check whether a measurement is a heart rate in the valid range from an exercise session."""
    is_valid_hr = (col("signal_type") == "HR") & col("value").between(*VALID_HR_RANGE)
    return is_valid_hr & col("session_type").isin(*EXERCISE_TYPES)


def exercise_samples(measurements: DataFrame) -> DataFrame:
    """Return valid heart-rate samples from exercise sessions, with ``value`` renamed to ``current_hr``."""
    samples = filter_since(measurements).filter(is_exercise_sample())
    return samples.select(*SESSION_KEY, TIMESTAMP, col("value").alias("current_hr"))


def with_zones(samples: DataFrame, subjects: DataFrame) -> DataFrame:
    """Assign zones to the exercise samples of known subjects. A null age defaults to the top zones."""
    max_hr_lookup = subjects.select(
        "subject_id", "age", age_predicted_max_hr().alias("estimated_max_hr")
    )
    hr_percentage = percentage(col("current_hr"), "estimated_max_hr")
    effort_bounds = dict(enumerate(TRAINING_ZONES.values(), start=1))
    return join_lookup(samples, max_hr_lookup, ["subject_id"], TIMESTAMP).select(
        *SESSION_KEY,
        TIMESTAMP,
        "current_hr",
        "estimated_max_hr",
        "age",
        hr_percentage.alias("hr_percentage"),
        training_zone().alias("training_zone"),
        bucketize(intensity(), effort_bounds, len(effort_bounds) + 1)
        .cast("long")
        .alias("effort_points_per_minute"),
        bucketize(hr_percentage, METABOLIC_ZONES, "ANAEROBIC").alias("metabolic_zone"),
    )


def exercise_zones(measurements: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute the training zone, effort points and metabolic zone of each exercise heart-rate sample."""
    return with_zones(exercise_samples(measurements), subjects)


def session_zone_summary(zones: DataFrame) -> DataFrame:
    """Aggregate time, effort and mean heart rate per session and training zone. Each sample counts as one second."""
    return zones.groupBy(*SESSION_KEY, "training_zone").agg(
        count("*").alias("seconds_in_zone"),
        F.round(count("*") / MINUTE, 2).alias("minutes_in_zone"),
        (F.sum("effort_points_per_minute") / MINUTE).alias("total_effort_points"),
        avg("current_hr").alias("avg_hr_in_zone"),
        avg("hr_percentage").alias("avg_hr_pct_in_zone"),
    )


def total_effort_points() -> Column:
    """Sum the effort points of zone summary rows."""
    return exact_sum(col("total_effort_points"), MINUTE)


def total_minutes(condition: Column | None = None) -> Column:
    """Sum the rounded minutes of zone summary rows, optionally filtered by ``condition``."""
    minutes = col("minutes_in_zone")
    return exact_sum(minutes if condition is None else when(condition, minutes), 100)


def session_effort(zone_summary: DataFrame) -> DataFrame:
    """Return the total effort points and active minutes per session, highest effort first."""
    return (
        zone_summary.groupBy("session_id")
        .agg(
            total_effort_points().alias("total_meps"),
            total_minutes().alias("total_minutes"),
        )
        .orderBy(desc("total_meps"))
    )
