"""Shuffle a corpus into shards with equal row counts using a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second loads each
bucket, permutes it with Fisher-Yates and writes it. The concatenated buckets form a uniform permutation of the
corpus, which is then split into shards. Only built-in Spark functions are used, and the result depends only on
the input rows and parameters, so task retries are deterministic.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from pulseloom.llm.expressions import (
    powers_of_two_below,
    null_safe_key,
    index_range,
    let,
    null_to_empty,
)
from pulseloom.llm.tasks import MEGABYTE
from pulseloom.plans.scratch import materialize
from pulseloom.plans.skew import join_lookup, with_running_total

_ID_BYTES = 8
# Per-record memory overhead in a task, excluding the text.
_OVERHEAD_BYTES = 400
# Long sequences of buckets or duplicate rows are processed in blocks of this size.
_BLOCK_SIZE = 4096


def record_size() -> Column:
    """Return the record size in bytes: the UTF-8 length of its text (0 if null) plus its ID."""
    return octet_length(null_to_empty("text")).cast("long") + _ID_BYTES


def swap_target(step: Column, seed: Column) -> Column:
    """Return the index in [0, ``step``] that Fisher-Yates swaps with index ``step``."""
    return pmod(xxhash64(seed, step), step + 1).cast("int")


def fisher_yates(count: Column, seed: Column) -> Column:
    """Return the final positions of ``count`` items after swapping each index, in order, with its ``swap_target``.

    Spark arrays are immutable, so the swaps are traced rather than applied. Step i puts item i at its target. The
    next step k with the same target moves it to index k, the first later step that targets k moves it again,
    and so on. Sorting the steps by target makes each move adjacent to the step that causes it, and pointer
    doubling resolves the chains. This takes O(n log n) steps and exactly matches the sequential algorithm.
    """

    def make_event(position: Column, step: Column, displaced: bool) -> Column:
        return struct(
            position.alias("place"),
            step.alias("step"),
            lit(displaced).alias("displaced"),
        )

    def with_next_move(events: Column) -> Column:
        def link_to_next(event: Column, index: Column) -> Column:
            next_event = get(events, index + 1)
            return event.withField(
                "moves_to",
                when(next_event["place"] == event["place"], next_event["step"]),
            )

        return transform(events, link_to_next)

    def compute_final_positions(events: Column) -> Column:
        displaced = F.filter(events, lambda event: event["displaced"])
        pointers = transform(
            displaced, lambda event: coalesce(event["moves_to"], event["place"])
        )
        resolved = aggregate(
            powers_of_two_below(count),
            pointers,
            lambda acc, _: transform(acc, lambda i: get(acc, i)),
        )

        def assign_positions(chain_ends: Column) -> Column:
            def resolve_position(event: Column) -> Column:
                position = coalesce(get(chain_ends, event["moves_to"]), event["place"])
                return struct(event["step"].alias("item"), position.alias("place"))

            return transform(
                F.filter(events, lambda event: ~event["displaced"]), resolve_position
            )

        return sort_array(let(resolved, assign_positions))["place"]

    swaps = transform(
        index_range(count),
        lambda step: array(
            make_event(swap_target(step, seed), step, False),
            make_event(step, step, True),
        ),
    )
    return let(let(sort_array(flatten(swaps)), with_next_move), compute_final_positions)


def _with_shuffle_key(docs: DataFrame, seed: Column) -> DataFrame:
    """Wrap each row in a ``record`` struct and add its shuffle ``key``, the seeded hash of its ID.

    Rows with duplicate IDs are hashed on all columns plus a copy number, so even identical rows get distinct keys.
    """
    records = docs.select(
        struct("*").alias("record"), null_safe_key("doc_id").alias("id")
    )
    id_hash = xxhash64(seed, "id").alias("key")
    duplicate_counts = docs.groupBy("doc_id").count().filter(col("count") > 1)
    duplicate_ids = materialize(
        duplicate_counts.select(null_safe_key("doc_id").alias("id"), "count")
    )
    if duplicate_ids.isEmpty():
        return records.select("record", id_hash)
    flagged = join_lookup(records, duplicate_ids, ["id"], None, "left")
    duplicates = (
        flagged.filter(col("count").isNotNull())
        .groupBy("record")
        .count()
        .withColumn("block", explode(index_range(ceil(col("count") / _BLOCK_SIZE))))
        .repartition("record.doc_id", "record.text", "block")
        .withColumn(
            "copy",
            explode(
                index_range(
                    least(col("count") - col("block") * _BLOCK_SIZE, lit(_BLOCK_SIZE))
                )
            ),
        )
        .select(
            "record", xxhash64(seed, to_json("record"), "block", "copy").alias("key")
        )
    )
    return (
        flagged.filter(col("count").isNull())
        .select("record", id_hash)
        .unionByName(materialize(duplicates))
    )


def _compare_keys(first: Column, second: Column) -> Column:
    return (
        when(first["key"] < second["key"], -1)
        .when(first["key"] > second["key"], 1)
        .otherwise(0)
    )


def shuffle(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = 32 * MEGABYTE
) -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` and a ``slot`` within it, numbered consecutively from 0.

    Shard sizes differ by at most one row; with fewer rows than shards, some are empty. Null IDs, null texts and
    duplicate rows are assigned like any other row. Existing ``shard`` or ``slot`` columns are replaced. Each task
    holds one bucket and needs several times ``bucket_bytes`` of memory.
    """
    if n_shards < 1 or bucket_bytes < 1:
        raise ValueError("n_shards and bucket_bytes must be positive.")
    seed_col = lit(seed).cast("long")
    n_rows, n_bytes = docs.agg(
        F.count("*"), F.sum(record_size() + _OVERHEAD_BYTES)
    ).first()
    n_buckets = max(math.ceil((n_bytes or 0) / bucket_bytes), n_shards)
    bucketed = _with_shuffle_key(docs.drop("shard", "slot"), seed_col).withColumn(
        "bucket", pmod("key", lit(n_buckets))
    )

    bucket_sizes = materialize(bucketed.groupBy("bucket").count())
    end_offsets = with_running_total(
        bucket_sizes,
        [],
        "bucket",
        floor(col("bucket") / _BLOCK_SIZE),
        col("count"),
        "end",
    )
    # Union each bucket's start offset with its records as an extra row to avoid a join.
    start_offsets = end_offsets.select(
        "bucket", (col("end") - col("count")).alias("start")
    )
    buckets = (
        bucketed.select("bucket", struct("key", "record").alias("item"))
        .unionByName(start_offsets, allowMissingColumns=True)
        .withColumn("bucket", col("bucket").cast("int"))
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .agg(F.max("start").alias("start"), collect_list("item").alias("items"))
    )
    # Records arrive in arbitrary order; sort them first to make the permutation deterministic.
    sorted_items = array_sort("items", _compare_keys)
    positions = fisher_yates(size("items"), xxhash64(seed_col, "bucket"))
    permuted = buckets.select(
        "start",
        inline(arrays_zip(sorted_items.alias("item"), positions.alias("place"))),
    )
    shard = expr(f"cast((start + place) * {n_shards} div {max(n_rows, 1)} as int)")
    slot = expr(
        f"start + place - (bigint(shard) * {n_rows} + {n_shards - 1}) div {n_shards}"
    )
    return permuted.withColumn("shard", shard).select(
        "item.record.*", "shard", slot.alias("slot")
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 * MEGABYTE,
) -> DataFrame:
    """Shuffle ``docs``, write them to a new ``output_dir`` as ``shard=<n>/*.parquet``, and return the written data.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    shuffled = shuffle(docs, n_shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return docs.sparkSession.read.schema(shuffled.schema).parquet(output_dir)
