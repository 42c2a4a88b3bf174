"""Distributed file listing. Runs on the executors so that paths are never collected in a single process."""

from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from pulseloom.sources.literals import create_dataframe
from pulseloom.sources.paths import SharedPath

_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_ENTRY_DDL_SCHEMA = "path STRING, size_bytes BIGINT, modified_at TIMESTAMP"

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _opened(entries: DataFrame, root_uri: str, recursive: bool) -> DataFrame:
    """Replace each folder in ``entries``, identified by a null size, with its contents."""

    def expand_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(root_uri)
        for batch in batches:
            yield batch.filter(batch["size_bytes"].is_valid()).cast(_ENTRY_ARROW_SCHEMA)
            for folder in (
                batch["path"].filter(batch["size_bytes"].is_null()).to_pylist()
            ):
                listing = file_system.get_file_info(
                    FileSelector(f"{root}/{folder}", recursive=recursive)
                )
                selected = [
                    info
                    for info in listing
                    if info.is_file or info.type == FileType.Directory and not recursive
                ]
                paths = [info.path.removeprefix(f"{root}/") for info in selected]
                yield pa.record_batch(
                    [
                        paths,
                        [info.size for info in selected],
                        [info.mtime for info in selected],
                    ],
                    _ENTRY_ARROW_SCHEMA,
                )

    return entries.mapInArrow(expand_folders, _ENTRY_DDL_SCHEMA)


def list_files(spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
    """Recursively list files in ``folders`` as ``path`` (relative to ``root``), ``size_bytes`` and ``modified_at``.

    Subfolders are distributed across tasks, each of which walks one subfolder at a time. Names that start with
    a dot or an underscore are ignored, as they are by Spark's readers.
    """
    scheme, location = str(SharedPath(spark, root)).split(":", 1)
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    top_level = create_dataframe(
        spark, [(folder, None, None) for folder in folders], _ENTRY_DDL_SCHEMA
    )
    subfolders = _opened(top_level, root_uri, recursive=False).repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return _opened(subfolders, root_uri, recursive=True).filter(
        "NOT path RLIKE '/[._]'"
    )
