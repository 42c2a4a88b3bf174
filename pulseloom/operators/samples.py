"""Expand validated sensor files into timestamped samples and build the session dimension."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    explode,
    explode_outer,
    lit,
    posexplode,
    stddev_samp,
    when,
)

from pulseloom.domain import ACCELERATION_AXES, FOLDER_KEY, TIMESTAMP
from pulseloom.functions.rules import protocol_version, session_id
from pulseloom.functions.text import (
    field,
    line_chunks,
    parse_checked_number,
    split_lines,
)
from pulseloom.functions.time import MINUTE, seconds_between, try_add_seconds, utc_date
from pulseloom.operators.sensor_files import LINES_PER_CHUNK
from pulseloom.plans.bulk import TASK_COLUMN, with_write_task
from pulseloom.plans.sizing import rebalance_by, is_broadcastable

ACCELERATION_STEPS_PER_G = 64


def _split_into_chunks(files: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Split ``data`` into chunks, indexed by ``chunk``, so a large file can be processed in parallel."""
    chunks = posexplode(line_chunks("data", lines_per_chunk)).alias("chunk", "data")
    return files.select(*(name for name in files.columns if name != "data"), chunks)


def _partition_chunks_by_date(
    files: DataFrame, lines_per_chunk: int, counted: bool
) -> DataFrame:
    dated_files = files.withColumn("start_date", utc_date("start_time"))
    chunks = _split_into_chunks(dated_files, lines_per_chunk)
    if not counted or is_broadcastable(files):
        return rebalance_by(chunks, "start_date", "chunk")
    sample_counts = dated_files.groupBy("start_date").agg(F.sum("sample_count"))
    assigned_chunks, num_tasks = with_write_task(
        chunks, "start_date", [*FOLDER_KEY, "signal", "chunk"], sample_counts
    )
    return assigned_chunks.repartitionById(num_tasks, TASK_COLUMN)


def signal_types() -> Column:
    """Return an array of the signal types in a file, in field order."""
    return when(col("signal") == "ACC", lit(list(ACCELERATION_AXES))).otherwise(
        array("signal")
    )


def expand_samples(
    files: DataFrame,
    keep: Sequence[str] = (),
    lines_per_chunk: int = LINES_PER_CHUNK,
    counted: bool = False,
) -> DataFrame:
    """Explode validated files into one fact row per sample, passing through the columns in ``keep``.

    Sample ``i`` is timestamped ``i / rate`` seconds after the start; IBI samples carry their own offset.
    ``loaded_at`` is the file's modification time, so reloading a file produces identical rows.

    The text is shuffled by date before exploding, while it is about 20x smaller than the resulting rows, so the
    output can be written by date without another shuffle. Writes sort each task's rows, so set ``counted``
    before a write to size tasks by ``sample_count``, at the cost of an extra pass over the files.
    """
    line = col("line")
    index = col("chunk") * lines_per_chunk + col("place")
    signal = col("signal")
    is_ibi = signal == "IBI"
    offset = when(is_ibi, parse_checked_number(field(line, 1))).otherwise(
        index / col("sample_rate_hz")
    )
    raw_value = parse_checked_number(
        field(line, when(is_ibi, 2).otherwise(col("axis") + 1))
    )
    return (
        _partition_chunks_by_date(files, lines_per_chunk, counted)
        .withColumn("session_id", session_id())
        .select("*", posexplode(signal_types()).alias("axis", "signal_type"))
        .select("*", posexplode(split_lines("data")).alias("place", "line"))
        # Without the explode, a timestamp filter would inline the offset and re-parse it for every reference.
        .withColumn("offset", explode(array(offset)))
        .withColumn(TIMESTAMP, try_add_seconds("start_time", col("offset")))
        .select(
            concat_ws("_", "session_id", "signal_type", index.cast("string")).alias(
                "measurement_id"
            ),
            "subject_id",
            "session_id",
            TIMESTAMP,
            "signal_type",
            (
                raw_value / when(signal == "ACC", ACCELERATION_STEPS_PER_G).otherwise(1)
            ).alias("value"),
            "session_type",
            lit("VALID").alias("data_quality_flag"),
            col("modified_at").alias("loaded_at"),
            *keep,
        )
    )


def list_series_in_files(files: DataFrame, *columns: Column) -> DataFrame:
    """Return ``session_id``, ``signal_type`` and any extra ``columns`` for each series in non-empty validated files."""
    return files.filter(col("sample_count") > 0).select(
        session_id().alias("session_id"),
        explode(signal_types()).alias("signal_type"),
        *columns,
    )


def signal_summary(files: DataFrame) -> DataFrame:
    """Summarize the sample rate, length and values of each valid file. Expects validated single-value files."""
    valid_files = files.filter(col("status") == "OK").withColumnRenamed(
        "signal", "signal_type"
    )
    file_key = [*FOLDER_KEY, "signal_type", "sample_rate_hz"]
    chunks = rebalance_by(
        _split_into_chunks(valid_files.select(*file_key, "data"), LINES_PER_CHUNK),
        *file_key,
        "chunk",
    )
    return (
        chunks.select(*file_key, explode_outer(split_lines("data")).alias("line"))
        .withColumn("value", parse_checked_number(field(col("line"), 1)))
        .groupBy(*file_key)
        .agg(
            count("line").alias("total_samples"),
            (count("line") / col("sample_rate_hz") / MINUTE).alias("duration_minutes"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("stddev_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def file_time_ranges(files: DataFrame) -> DataFrame:
    """Return the session, ``first_time`` and ``last_time`` of each non-empty validated file without exploding it."""
    non_empty_files = files.filter(col("sample_count") > 0)
    return non_empty_files.select(
        session_id().alias("session_id"), *FOLDER_KEY, "first_time", "last_time"
    )


def session_dimension(measurements: DataFrame, issues: DataFrame) -> DataFrame:
    """Build the session dimension from measurements using ``build_session_rows``."""
    return build_session_rows(
        measurements.withColumns(
            dict.fromkeys(("first_time", "last_time"), col(TIMESTAMP))
        ),
        issues,
    )


def build_session_rows(time_ranges: DataFrame, issues: DataFrame) -> DataFrame:
    """Build one dimension row per session with its overall time range, protocol version and data quality issue.

    ``time_ranges`` can have several rows per session, such as the output of ``file_time_ranges``.
    """
    session_ranges = time_ranges.groupBy("session_id", *FOLDER_KEY).agg(
        F.min("first_time").alias("session_start_time"),
        F.max("last_time").alias("session_end_time"),
    )
    return session_ranges.join(issues, list(FOLDER_KEY), "left").select(
        "session_id",
        "subject_id",
        "session_type",
        protocol_version().alias("protocol_version"),
        utc_date("session_start_time").alias("session_date"),
        "session_start_time",
        "session_end_time",
        (seconds_between("session_start_time", "session_end_time") / MINUTE).alias(
            "duration_minutes"
        ),
        col("issue").alias("data_quality_notes"),
    )
