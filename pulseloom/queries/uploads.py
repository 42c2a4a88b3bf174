"""Queries for profiling the upload folder and the roster before ingestion."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulseloom.domain import FOLDER_KEY
from pulseloom.jobs.loading import report_rejected_files
from pulseloom.operators import inventory, roster, samples, sensor_files
from pulseloom.operators.timeseries import SAMPLE_COLUMNS
from pulseloom.plans.scratch import materialize
from pulseloom.sources.inputs import (
    list_sensor_files,
    read_known_issues,
    read_roster,
    read_sensor_files,
)
from pulseloom.sources.inventory_json import read_inventory, write_inventory
from pulseloom.sources.paths import unique_name
from pulseloom.warehouse import Warehouse


def _build_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.dataset_inventory(
        list_sensor_files(spark, data_dir), read_known_issues(spark, data_dir)
    )


def scan_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every sensor file with its size and the keys parsed from its path."""
    files = sensor_files.filter_signal_files(
        list_sensor_files(spark, data_dir), sensor_files.FILE_SIGNALS
    )
    return files.select("path", *FOLDER_KEY, "signal", "size_bytes")


def dataset_inventory(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build an inventory of all session folders, export it as JSON and read it back."""
    export_path = str(
        Warehouse(spark, warehouse_dir).root / f"exports/inventory/{unique_name()}"
    )
    write_inventory(_build_inventory(spark, data_dir), export_path)
    return read_inventory(spark, export_path)


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of good, problematic and incomplete session folders and their size, per session type."""
    return inventory.inventory_summary(_build_inventory(spark, data_dir))


def session_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each session folder is loaded, skipped or excluded based on its known issue."""
    folders = inventory.session_folders(list_sensor_files(spark, data_dir))
    return inventory.session_admission(folders, read_known_issues(spark, data_dir))


def sensor_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time and sample rate of every sensor file."""
    return sensor_files.sensor_headers(read_sensor_files(spark, data_dir))


def sensor_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each expected sensor file exists and is readable, along with its sample count."""
    files = read_sensor_files(spark, data_dir)
    return sensor_files.sensor_file_status(
        inventory.session_folders(files), sensor_files.validate_files(files)
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the default load and report subjects loaded, subjects skipped and rows loaded per session type."""
    admissions = session_admission(spark, data_dir)
    counts = sensor_files.validate_files(read_sensor_files(spark, data_dir)).select(
        *FOLDER_KEY, "sample_count"
    )
    return inventory.load_summary(
        admissions, counts.join(inventory.admitted(admissions), list(FOLDER_KEY))
    )


def signal_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return sample rate, length and value statistics per single-value file. Unreadable files are reported."""
    files = read_sensor_files(spark, data_dir)
    validated_files = materialize(
        sensor_files.validate_files(files, sensor_files.SINGLE_VALUE_SIGNALS)
    )
    report_rejected_files(Warehouse(spark, warehouse_dir), validated_files)
    return samples.signal_summary(validated_files)


def event_markers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each session's button presses with sequence numbers and offsets. Unreadable tag files are reported."""
    validated_files = materialize(
        sensor_files.validate_tag_files(read_sensor_files(spark, data_dir))
    )
    report_rejected_files(Warehouse(spark, warehouse_dir), validated_files)
    return sensor_files.event_markers(validated_files)


def _expand_signal_files(
    spark: SparkSession, data_dir: str, signals: Sequence[str]
) -> DataFrame:
    validated_files = sensor_files.validate_files(
        read_sensor_files(spark, data_dir), signals
    )
    return samples.expand_samples(validated_files).select(*SAMPLE_COLUMNS)


def expand_fixed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timestamped samples from all valid pulse, skin-conductance, temperature and heart-rate files."""
    return _expand_signal_files(spark, data_dir, sensor_files.SINGLE_VALUE_SIGNALS)


def expand_accelerometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples from all valid accelerometer files, one row per axis, in units of g."""
    return _expand_signal_files(spark, data_dir, ["ACC"])


def expand_beat_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return beats from all valid inter-beat interval files, each timestamped using its own offset."""
    return _expand_signal_files(spark, data_dir, ["IBI"])


def recover_headerless_files(
    spark: SparkSession, data_dir: str, fallback_start: datetime | None = None
) -> DataFrame:
    """Return samples from headerless files, with the assumed sample rate and the source of the start time."""
    metadata_columns = ("sample_rate_hz", "start_source")
    files = sensor_files.infer_missing_headers(
        read_sensor_files(spark, data_dir), fallback_start
    )
    return samples.expand_samples(files, keep=metadata_columns).select(
        *SAMPLE_COLUMNS, *metadata_columns
    )


def headerless_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return length and value statistics for headerless single-value files, assuming nominal sample rates."""
    files = sensor_files.infer_missing_headers(read_sensor_files(spark, data_dir))
    return samples.signal_summary(
        files.filter(files.signal.isin(*sensor_files.SINGLE_VALUE_SIGNALS))
    )


def subject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort and gender counts and the range and mean of age and BMI for the cleaned roster."""
    return roster.subject_summary(roster.clean_roster(read_roster(spark, data_dir)))


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of age in the cleaned roster."""
    return roster.age_distribution(roster.clean_roster(read_roster(spark, data_dir)))
