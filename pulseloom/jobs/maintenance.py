"""Table maintenance: deduplication, small-file compaction and archival."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    xxhash64,
)

from pulseloom.operators.timeseries import latest_versions
from pulseloom.plans.bulk import TASK_COLUMN
from pulseloom.plans.scratch import materialize
from pulseloom.plans.sizing import is_broadcastable
from pulseloom.warehouse import MergedTable, Table, Warehouse
from pulseloom.warehouse.base_tables import ARCHIVE, MEASUREMENTS

SMALL_FILE_BYTES = 4 * 2**20


def _deduplicate_across_tasks(df: DataFrame, num_tasks: int) -> DataFrame:
    """Deduplicate ids whose rows span multiple write tasks, e.g. when a resent sample has a different timestamp.

    Candidates are found by id hash. A collision only adds a candidate, since deduplication compares the actual ids.
    """
    hashed = df.withColumn("id_hash", xxhash64("measurement_id"))
    by_hash = (
        hashed.select("id_hash", TASK_COLUMN)
        .repartition(num_tasks, "id_hash")
        .groupBy("id_hash")
    )
    cross_task = by_hash.agg(
        (F.min(TASK_COLUMN) < F.max(TASK_COLUMN)).alias("scattered")
    ).filter("scattered")
    candidate_hashes = materialize(cross_task.select("id_hash").hint("rebalance"))
    if candidate_hashes.isEmpty():
        return df
    if not is_broadcastable(candidate_hashes):
        return latest_versions(df.repartition(num_tasks, "measurement_id"))
    rest, candidates = (
        hashed.join(broadcast(candidate_hashes), "id_hash", how)
        for how in ("left_anti", "left_semi")
    )
    return rest.unionByName(latest_versions(candidates)).drop("id_hash")


def deduplicate_measurements(measurements: DataFrame) -> DataFrame:
    """Return the latest version of each measurement, repartitioned for writing.

    Duplicates with the same series and timestamp share a write task, so one shuffle serves both dedup and the write.
    """
    with_task_id, num_tasks = MEASUREMENTS.with_write_task(measurements)
    repartitioned = _deduplicate_across_tasks(with_task_id, num_tasks).repartitionById(
        num_tasks, TASK_COLUMN
    )
    return latest_versions(repartitioned, within=[TASK_COLUMN]).drop(TASK_COLUMN)


def compact_fact(warehouse: Warehouse) -> None:
    """Keep only the latest version of each measurement. Only date partitions with duplicate ids are rewritten."""
    duplicates = (
        warehouse.scan(MEASUREMENTS)
        .groupBy("measurement_id")
        .agg(count("*").alias("copies"), collect_set("measurement_date").alias("dates"))
        .filter(col("copies") > 1)
    )
    if dates := MEASUREMENTS.partition.values_in(
        duplicates.select(explode("dates").alias("measurement_date"))
    ):
        warehouse.rewrite(
            MEASUREMENTS,
            deduplicate_measurements(warehouse.scan(MEASUREMENTS, dates)),
            dates,
            gathered=True,
        )


def _find_fragmented_partitions(
    warehouse: Warehouse, table: Table, tolerated: int
) -> list:
    partition = table.partition
    files = (
        warehouse.scan(table)
        .filter("_metadata.row_index = 0")
        .select(partition.name, "_metadata.file_size")
    )
    n_small = count_if(col("file_size") < SMALL_FILE_BYTES)
    flags = files.groupBy(partition.name).agg(
        ((n_small > tolerated) & (2 * n_small > count("*"))).alias("fragmented")
    )
    return partition.values_in(flags.filter("fragmented"))


def compact_small_files(warehouse: Warehouse, table: Table, tolerated: int = 8) -> None:
    """Rewrite partitions in which small files are the majority and number more than ``tolerated``."""
    if fragmented := _find_fragmented_partitions(warehouse, table, tolerated):
        warehouse.rewrite(table, warehouse.scan(table, fragmented))


def merge_partial_aggregates(
    warehouse: Warehouse, table: MergedTable, tolerated: int = 8
) -> None:
    """Compact fragmented partitions and merge each key's partial aggregates.

    The latest batch is left unmerged because it may still be replayed.
    """
    if fragmented := _find_fragmented_partitions(warehouse, table.parts, tolerated):
        partials = warehouse.scan(table.parts, fragmented).selectExpr(
            *table.parts.schema.names
        )
        is_final = col("batch_id") < partials.agg(F.max("batch_id")).first()[0]
        warehouse.rewrite(
            table.parts,
            table.merge(partials.filter(is_final)).unionByName(
                partials.filter(~is_final)
            ),
        )


def merge_revisions(warehouse: Warehouse, table: Table) -> None:
    """Rewrite a table with its revisions applied, so that reads no longer need a join."""
    if warehouse.last_revision(table):
        warehouse.replace(table, warehouse.read(table))


def _subtract_years(day: date, years: int) -> date:
    """Subtract ``years`` from ``day``. 29 February becomes 1 March if the target year is not a leap year."""
    return day.replace(year=day.year - years, day=1) + timedelta(days=day.day - 1)


def archive_old_measurements(
    warehouse: Warehouse, as_of: datetime, years: int = 2
) -> None:
    """Copy date partitions more than ``years`` before ``as_of`` to the archive, then drop them from the fact table.

    Rows already archived by an interrupted run are excluded with ``exceptAll``, which preserves duplicate counts.
    """
    is_expired = col("measurement_date") < _subtract_years(
        as_of.astimezone(UTC).date(), years
    )
    dates = MEASUREMENTS.partition.values_in(
        warehouse.scan(MEASUREMENTS).filter(is_expired)
    )
    if not dates:
        return
    expired = warehouse.scan(MEASUREMENTS, dates)
    archived = warehouse.scan(ARCHIVE, dates)
    warehouse.append(
        ARCHIVE, expired if archived.isEmpty() else expired.exceptAll(archived)
    )
    warehouse.drop_partitions(MEASUREMENTS, dates)


def summarize_storage_tiers(warehouse: Warehouse) -> DataFrame:
    """Count rows and sessions per date in the LIVE (fact table) and ARCHIVE tiers."""
    live = warehouse.scan(MEASUREMENTS).withColumn("tier", lit("LIVE"))
    archived = warehouse.scan(ARCHIVE).withColumn("tier", lit("ARCHIVE"))
    return (
        live.union(archived)
        .groupBy("tier", "measurement_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("session_id").alias("sessions"),
        )
    )
