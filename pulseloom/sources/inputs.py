"""Readers for a data folder, where each input table is a file or folder named ``<name>.parquet``.

Raw inputs may also be stored in their original format: sensor files in their session folders,
the roster as ``subject-info.csv`` and the known issues as ``known_issues.csv``. A warehouse root
can also be used as a data folder to read its star schema tables.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, octet_length, split

from pulseloom.domain import SESSION_TYPES
from pulseloom.sources import uploads
from pulseloom.sources.literals import create_dataframe
from pulseloom.sources.paths import SharedPath, escape_glob
from pulseloom.sources.roster_csv import read_roster_sheet
from pulseloom.sources.schemas import SCHEMAS

STREAM_OPTIONS = {
    # Process a backlog in micro-batches of about this size so that an interruption loses little work.
    "maxBytesPerTrigger": str(64 * 2**30),
    # By default, Spark silently ignores new files whose modification time is over a week old.
    "maxFileAge": "36500d",
}

_MAX_PUSHED_PREFIXES = 100
_WAREHOUSE_TABLE_NAMES = {
    "measurements": "fact_physiological_measurements",
    "protocol_stages": "dim_protocol_stages",
}


def _table_path(spark: SparkSession, data_dir: str, table_name: str) -> SharedPath:
    export_path = SharedPath(spark, f"{data_dir}/{table_name}.parquet")
    if export_path.exists():
        return export_path
    warehouse_path = export_path.parent / _WAREHOUSE_TABLE_NAMES.get(
        table_name, table_name
    )
    return warehouse_path if warehouse_path.exists() else export_path


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the input table exists in the data folder."""
    return _table_path(spark, data_dir, table_name).exists()


def sql_identifier(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the Spark SQL identifier of an input table, for use in view definitions."""
    return "parquet.`{}`".format(
        str(_table_path(spark, data_dir, table_name)).replace("`", "``")
    )


def empty_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema, as a placeholder for an optional input."""
    return create_dataframe(spark, [], SCHEMAS[table_name])


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        str(_table_path(spark, data_dir, table_name))
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table's files as a streaming DataFrame."""
    if not SharedPath(spark, f"{data_dir}/{table_name}.parquet").exists():
        raise FileNotFoundError(f"{data_dir} has no {table_name}.parquet to stream.")
    # The file source requires a folder or a glob; the braces create a glob that also matches a single file.
    pattern = f"{escape_glob(data_dir)}/{{{table_name}}}.parquet"
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**STREAM_OPTIONS)
        .parquet(pattern)
    )


def read_sensor_files(
    spark: SparkSession,
    data_dir: str,
    session_types: Sequence[str] | None = None,
    subjects: Sequence[str] | None = None,
) -> DataFrame:
    """Read uploads as ``path``, ``modified_at`` and ``content``, optionally filtered by session type and subject."""
    if not has_table(spark, data_dir, "sensor_files"):
        return uploads.read_uploads(spark, data_dir, session_types, subjects)
    files = read_table(spark, data_dir, "sensor_files")
    prefixes = [
        f"{type_name}/{subject}"
        for type_name in session_types or SESSION_TYPES
        for subject in subjects or [""]
    ]
    if (session_types or subjects) and len(prefixes) <= _MAX_PUSHED_PREFIXES:
        # Unlike the exact match below, a prefix filter can be pushed down to skip Parquet row groups.
        files = files.filter(reduce(or_, map(col("path").startswith, prefixes)))
    for depth, allowed_values in enumerate((session_types, subjects)):
        if allowed_values:
            files = files.filter(get(split("path", "/"), depth).isin(*allowed_values))
    return files


def list_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List uploaded files as ``path`` and ``size_bytes``."""
    if has_table(spark, data_dir, "sensor_files"):
        size = octet_length("content").cast("long")
        return read_table(spark, data_dir, "sensor_files").select(
            "path", size.alias("size_bytes")
        )
    return uploads.list_uploads(spark, data_dir)


def stream_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded files as a streaming DataFrame."""
    if has_table(spark, data_dir, "sensor_files"):
        return stream_table(spark, data_dir, "sensor_files")
    return uploads.stream_uploads(spark, data_dir, **STREAM_OPTIONS)


def read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw roster, leaving field values as entered."""
    if has_table(spark, data_dir, "subject_info"):
        return read_table(spark, data_dir, "subject_info")
    return read_roster_sheet(spark, f"{data_dir}/subject-info.csv")


def read_known_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the known issues recorded by staff, at most one per session folder."""
    if has_table(spark, data_dir, "known_issues"):
        return read_table(spark, data_dir, "known_issues")
    path = f"{data_dir}/known_issues.csv"
    return spark.read.csv(
        path, SCHEMAS["known_issues"], header=True, enforceSchema=False, mode="FAILFAST"
    )
