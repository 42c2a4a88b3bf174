"""Read the upload folder as a DataFrame. Files are stored at ``<root>/<session type>/<subject>/<name>``.

Sample timestamps are derived from line numbers, so each file is read whole into a single row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, regexp_replace

from pulseloom.domain import SESSION_TYPES
from pulseloom.sources.listing import list_files
from pulseloom.sources.paths import SharedPath, escape_glob

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def _relative_path(spark: SparkSession, root: str, path: Column) -> Column:
    depth = SharedPath(spark, root).depth
    return regexp_replace(
        path, rf"\A[^:/]+:(?://[^/]*)?+(?:/[^/]+){{{depth}}}/", ""
    ).alias("path")


def _decode_files(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    text = make_valid_utf8(col("content").cast("string"))
    return files.select(
        _relative_path(spark, root, col("path")),
        col("modificationTime").alias("modified_at"),
        regexp_replace(text, "^\N{BYTE ORDER MARK}", "").alias("content"),
    )


def _list_session_folders(
    spark: SparkSession,
    root: str,
    session_types: Sequence[str] | None = None,
    subjects: Sequence[str] | None = None,
) -> list[str]:
    """Return the requested folders that exist under ``root``, without listing or reading any others."""
    types = session_types or SESSION_TYPES
    requested = (
        {f"{type_name}/{subject}" for type_name in types for subject in subjects}
        if subjects
        else set(types)
    )
    if folders := sorted(
        folder for folder in requested if SharedPath(spark, f"{root}/{folder}").exists()
    ):
        return folders
    raise FileNotFoundError(f"{root} holds none of the wanted session folders.")


def list_uploads(spark: SparkSession, root: str) -> DataFrame:
    """List ``path`` and ``size_bytes`` for all uploaded files, including empty ones, without opening them."""
    return list_files(spark, root, _list_session_folders(spark, root)).select(
        "path", "size_bytes"
    )


def read_uploads(
    spark: SparkSession,
    root: str,
    session_types: Sequence[str] | None = None,
    subjects: Sequence[str] | None = None,
) -> DataFrame:
    """Read uploads as ``path``, ``modified_at`` and ``content``, optionally filtered by session type and subject.

    Spark's reader skips empty files, so they are added from a file listing.
    """
    folders = _list_session_folders(spark, root, session_types, subjects)
    patterns = [escape_glob(f"{root}/{folder}") for folder in folders]
    files = (
        spark.read.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(patterns, recursiveFileLookup=True)
    )
    empty_files = list_files(spark, root, folders).filter(col("size_bytes") == 0)
    return _decode_files(spark, root, files).unionByName(
        empty_files.select("path", "modified_at", lit("").alias("content"))
    )


def stream_uploads(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Stream non-empty files as they arrive. Each file must be fully written before it becomes visible."""
    if not SharedPath(spark, root).exists():
        raise FileNotFoundError(f"There is no upload folder {root}.")
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    pattern = escape_glob(root) + "/{" + ",".join(SESSION_TYPES) + "}"
    return _decode_files(
        spark, root, reader.load(pattern, recursiveFileLookup=True, **options)
    )
