"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage and has a known size.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pulseloom.sources.paths import ManagedFolder, SharedPath

_current_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``. A local session without one uses its catalog's folder."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return SharedPath(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return SharedPath(spark, spark.conf.get("spark.sql.warehouse.dir")) / "checkpoints"


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create an empty folder that is removed when the enclosing ``scratch_scope`` exits, or else at application exit."""
    folder = ManagedFolder(get_scratch_root(spark) / "scratch")
    scope = _current_scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` once by writing it to a scratch folder as Parquet and reading it back."""
    path = str(create_scratch_folder(rows.sparkSession))
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove tables materialized inside the block on exit, so they do not accumulate in streaming jobs."""
    folders: list[ManagedFolder] = []
    token = _current_scope.set(folders)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for folder in folders:
            folder.remove()
