"""Domain constants for the study: session types, signals and key columns."""

from datetime import UTC, datetime
from typing import NamedTuple

STRESS = "STRESS"
EXERCISE_TYPES = ("AEROBIC", "ANAEROBIC")
SESSION_TYPES = (STRESS, *EXERCISE_TYPES)

SESSION_KEY = ("subject_id", "session_id", "session_type")
SERIES_KEY = ("session_id", "signal_type")
FOLDER_KEY = ("session_type", "subject_id")
TIMESTAMP = "measurement_timestamp"

# Earlier timestamps come from wristbands whose clock was reset; features and analytics ignore them.
EARLIEST_VALID_TIME = datetime(2010, 1, 1, tzinfo=UTC)


class Signal(NamedTuple):
    """A row of the signal dimension."""

    signal_type: str
    signal_name: str
    unit: str
    sample_rate_hz: float | None
    normal_range_min: float | None
    normal_range_max: float | None
    description: str


# Signals recorded by the wristband, with their units, nominal sample rates and normal ranges.
SIGNALS = (
    Signal(
        "BVP", "Blood Volume Pulse", "unitless", 64.0, None, None, "Optical pulse wave"
    ),
    Signal(
        "EDA",
        "Electrodermal Activity",
        "microsiemens",
        4.0,
        0.01,
        25.0,
        "Conductance of the skin",
    ),
    Signal(
        "TEMP",
        "Skin Temperature",
        "celsius",
        4.0,
        20.0,
        40.0,
        "Temperature under the band",
    ),
    Signal(
        "ACC_X",
        "Acceleration X-axis",
        "g",
        32.0,
        -2.0,
        2.0,
        "Wrist acceleration along x",
    ),
    Signal(
        "ACC_Y",
        "Acceleration Y-axis",
        "g",
        32.0,
        -2.0,
        2.0,
        "Wrist acceleration along y",
    ),
    Signal(
        "ACC_Z",
        "Acceleration Z-axis",
        "g",
        32.0,
        -2.0,
        2.0,
        "Wrist acceleration along z",
    ),
    Signal(
        "HR",
        "Heart Rate",
        "bpm",
        1.0,
        40.0,
        200.0,
        "Beats a minute, from the pulse wave",
    ),
    Signal(
        "IBI",
        "Inter-Beat Interval",
        "seconds",
        None,
        0.3,
        2.0,
        "Seconds from one beat to the next",
    ),
)
ACCELERATION_AXES = ("ACC_X", "ACC_Y", "ACC_Z")
NOMINAL_RATES_HZ = {
    s.signal_type: s.sample_rate_hz for s in SIGNALS if s.sample_rate_hz is not None
}
