"""Shuffle and write helpers for DataFrames with one row per sample.

Spark sizes tasks by compressed bytes. A sample takes a few bytes on disk but about 200 in memory, so a default-sized
task spills when sorting or aggregating. These helpers size tasks by row count instead.
"""

from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

from pulseloom.plans.scratch import materialize
from pulseloom.plans.sizing import is_broadcastable
from pulseloom.sources.literals import create_dataframe

ROWS_PER_TASK_KEY = "spark.pulseloom.rowsPerTask"
TASK_COLUMN = "_task"

_DEFAULT_ROWS_PER_TASK = 1_000_000
_SHUFFLED_BYTES_PER_ROW = 16
# Slices (salt buckets) are hash-partitioned, so each task needs several to balance the load.
_SLICES_PER_TASK = 8
_BULK_SETTINGS = {
    # Parquet v2 delta-encodes IDs and timestamps. INT96 timestamps do not support delta encoding.
    "parquet.writer.version": "v2",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
    # Set the file open cost to a full partition, so each write task's output is read back by one task.
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.files.openCostInBytes": "128m",
}


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or aggregate."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(_DEFAULT_ROWS_PER_TASK)))


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows, with at least one per core."""
    return max(
        ceil(row_count / rows_per_task(spark)), spark.sparkContext.defaultParallelism
    )


def create_bulk_session(spark: SparkSession) -> SparkSession:
    """Create a session tuned for compact writes and one file per read task, without modifying ``spark``."""
    session = spark.newSession()
    inherited_conf = {
        name: value
        for name, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(name)
    }
    for name, value in (inherited_conf | _BULK_SETTINGS).items():
        session.conf.set(name, value)
    session.conf.set(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        rows_per_task(spark) * _SHUFFLED_BYTES_PER_ROW,
    )
    return session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind ``df`` to another ``session`` in the same application, so shuffles and writes use that session's config."""
    view_name = f"rows_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def with_write_task(
    df: DataFrame,
    partition_col: str,
    hash_cols: list[Column | str],
    row_counts: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Assign each row a write task ID in ``TASK_COLUMN``, and return the DataFrame and the number of tasks.

    Small partitions are bin-packed into shared tasks and produce one file each. Large partitions are split by the
    hash of ``hash_cols`` across as many tasks as they need. ``row_counts`` holds each partition value and its row
    count; if omitted, it is computed in an extra pass. Partitions are dates or buckets, so their number is bounded
    and the counts are safe to collect.
    """
    row_counts = (
        df.groupBy(partition_col).count() if row_counts is None else row_counts
    ).toDF(partition_col, "rows")
    partition_sizes = (
        row_counts.filter(col("rows") > 0)
        .select(xxhash64(partition_col), "rows")
        .collect()
    )
    total_rows = sum(count for _, count in partition_sizes)
    capacity = ceil(total_rows / task_count(df.sparkSession, total_rows))
    task_ranges, num_tasks, remaining = {}, 0, 0
    for key_hash, count in sorted(partition_sizes, key=lambda row: (-row[1], row[0])):
        if count <= remaining:
            task_ranges[key_hash], remaining = (num_tasks - 1, 1), remaining - count
        else:
            splits = ceil(count / capacity)
            task_ranges[key_hash], num_tasks, remaining = (
                (num_tasks, splits),
                num_tasks + splits,
                capacity - count,
            )
    lookup_rows = [
        (key_hash, *task_range) for key_hash, task_range in task_ranges.items()
    ]
    lookup = create_dataframe(
        df.sparkSession, lookup_rows, "_partition BIGINT, _first INT, _needed INT"
    )
    joined = df.join(
        broadcast(lookup), xxhash64(partition_col) == col("_partition"), "left"
    )
    task_id = coalesce(col("_first") + pmod(F.hash(*hash_cols), "_needed"), lit(0))
    return joined.select(*df.columns, task_id.alias(TASK_COLUMN)), max(num_tasks, 1)


def aggregate_by_member(
    df: DataFrame, group_col: str, member_col: str, *agg_exprs: Column
) -> DataFrame:
    """Compute ``df.groupBy(group_col, member_col).agg(*agg_exprs)``, optimized for mostly unique member keys.

    Map-side aggregation of such keys reduces nothing and spills every row. Rows are instead shuffled unaggregated
    by group, which co-locates similar rows for better compression. Large groups are salted with a hash of the
    member key. There can be only a few large groups per task, so their lookup table is broadcast.
    """
    if is_broadcastable(df):
        return df.groupBy(group_col, member_col).agg(*agg_exprs)
    spark = df.sparkSession
    group_counts = materialize(df.groupBy(group_col).count())
    num_tasks = task_count(spark, group_counts.agg(F.sum("count")).first()[0] or 0)
    num_slices = F.ceil(col("count") * _SLICES_PER_TASK / rows_per_task(spark)).alias(
        "_slices"
    )
    return (
        df.join(
            broadcast(group_counts.select(group_col, num_slices).filter("_slices > 1")),
            group_col,
            "left",
        )
        .withColumn("_slice", pmod(xxhash64(member_col), coalesce("_slices", lit(1))))
        .repartition(num_tasks, group_col, "_slice")
        .groupBy(group_col, member_col, "_slice")
        .agg(*agg_exprs)
        .drop("_slice")
    )
