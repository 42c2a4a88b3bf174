"""Append-only feed of the samples ingested into a warehouse, used as a streaming source.

Streams cannot read the fact table directly, since they would double-count every rewritten partition. The feed is
bootstrapped from the fact table when the first stream requests it, which should happen while no load is running.
After that, each load appends its samples. Rows are never retracted, so a re-exported series keeps its first version.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pulseloom.plans.skew import join_lookup
from pulseloom.sources.inputs import STREAM_OPTIONS, stream_table
from pulseloom.sources.paths import SharedPath, escape_glob, unique_name
from pulseloom.sources.schemas import SCHEMAS
from pulseloom.warehouse import Partition, Warehouse
from pulseloom.warehouse.base_tables import MEASUREMENTS

FEED = replace(
    MEASUREMENTS,
    name="feed_measurements",
    description="Every sample that has entered the fact, by the delivery that brought it",
    columns=f"{MEASUREMENTS.columns}, delivery STRING",
    partition=Partition("delivery", "STRING"),
    sort_by=(),
)


def publish(
    warehouse: Warehouse, samples: DataFrame, dedup_keys: Sequence[str] = ()
) -> None:
    """Atomically append ``samples`` to the feed if it exists, skipping rows whose ``dedup_keys`` are already in it."""
    if warehouse.exists(FEED):
        if dedup_keys:
            published_keys = warehouse.scan(FEED).select(*dedup_keys).distinct()
            samples = join_lookup(
                samples, published_keys, dedup_keys, FEED.time, "left_anti"
            )
        warehouse.overwrite_partitions(
            FEED, samples.withColumn("delivery", lit(unique_name())), gathered=True
        )


def stream_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the measurements table in ``data_dir``, or the feed if ``data_dir`` is a warehouse."""
    if not (SharedPath(spark, data_dir) / MEASUREMENTS.name).exists():
        return stream_table(spark, data_dir, "measurements")
    warehouse = Warehouse(spark, data_dir)
    warehouse.fill_once(
        FEED,
        warehouse.read(MEASUREMENTS).withColumn("delivery", lit("first")),
        gathered=True,
    )
    reader = spark.readStream.schema(SCHEMAS["measurements"]).options(**STREAM_OPTIONS)
    return reader.parquet(
        escape_glob(str(warehouse.root / FEED.name)), recursiveFileLookup=True
    )
