"""Skew-resistant joins and ordered window functions with exact results.

A shared account can hold a third of the fact table, so nothing here shuffles rows by key alone. Each
key's rows are split into time blocks that are processed in parallel. Cross-block state takes only one or
two rows per block, so its size is bounded by the time range rather than the data volume.

Key columns must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pulseloom.functions.time import MINUTE, floor_time
from pulseloom.plans.scratch import materialize
from pulseloom.plans.sizing import estimate_input_bytes, is_broadcastable

BLOCK_SECONDS = 10 * MINUTE
_BLOCK, _SALT = "_block", "_salt"
_MIN_SALT_BUCKETS = 64
# Salt buckets are hash-partitioned, so an even distribution needs several buckets per partition.
_SALT_BUCKETS_PER_PARTITION = 16
_MAX_FILTER_VALUES = 1000


def time_block(time_col: Column | str) -> Column:
    """Return the start of the time block containing ``time_col``. Blocks align to minute boundaries."""
    return floor_time(time_col, BLOCK_SECONDS)


def _salt_buckets_by_weight(
    lookup_df: DataFrame, keys: Sequence[str], weight: str, total_buckets: int
) -> Column:
    """Return each key's salt bucket count: its share of ``total_buckets`` by ``weight``, rounded up to a power of two.

    Fewer than ``total_buckets`` keys can need more than one bucket, so their hashes can be inlined in the expression.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    total_weight = lookup_df.agg(F.sum(weight)).first()[0] or 1
    log2_buckets = ceil(log2(col(weight) / total_weight * total_buckets))
    hot_keys_df = (
        lookup_df.filter(log2_buckets > 0)
        .groupBy(log2_buckets)
        .agg(expr(f"listagg(string({key_hash}), ', ')"))
    )
    cases = (
        when(expr(f"{key_hash} IN ({hashes})"), 1 << exponent)
        for exponent, hashes in hot_keys_df.collect()
    )
    return coalesce(*cases, lit(1))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str | None,
    how: str = "inner",
    weight: str | None = None,
) -> DataFrame:
    """Join ``df``, which is scanned once, to ``lookup_df``, which must have at most one row per key.

    The lookup is broadcast only if it is small enough. If its size estimate is too high, it is materialized
    to measure its actual size. Larger lookups use a salted join: lookup rows are replicated across salt
    buckets and ``df`` is distributed by a hash of ``salt_by``. Pass ``salt_by=None`` if every key has few rows.

    ``weight`` names a lookup column that grows with the key's row count. When it is set, only hot keys are
    replicated, and both sides must have the same key types. Otherwise all keys are replicated, with a
    bucket count chosen to keep the replicas a small part of the shuffle.
    """
    if not is_broadcastable(lookup_df):
        lookup_df = materialize(lookup_df)
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    if salt_by is None:
        return df.join(lookup_df, list(keys), how)
    max_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    if weight is None:
        bucket_budget = estimate_input_bytes(df) // (
            4 * estimate_input_bytes(lookup_df) + 1
        )
        num_buckets = lit(min(max(bucket_budget, _MIN_SALT_BUCKETS), max_buckets))
    else:
        num_buckets = _salt_buckets_by_weight(lookup_df, keys, weight, max_buckets)
    salted_df = df.withColumn(_SALT, pmod(xxhash64(salt_by), num_buckets))
    replicated_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0).cast("long"), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def make_key_filter(keys_df: DataFrame) -> Callable[..., DataFrame]:
    """Return a function of ``df`` and ``salt_by`` that keeps rows whose key is in the single-column ``keys_df``.

    Up to 1,000 keys become an IN predicate, which enables row group skipping in files sorted on that column.
    """
    (key_col,), keys_df = keys_df.columns, keys_df.distinct()
    values = [value for (value,) in keys_df.limit(_MAX_FILTER_VALUES + 1).collect()]
    if len(values) > _MAX_FILTER_VALUES:
        return lambda df, salt_by=None: join_lookup(
            df, keys_df, [key_col], salt_by, "left_semi"
        )
    predicate = col(key_col).isin(values)
    return lambda df, salt_by=None: df.filter(predicate)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, salt_by: str | None = None
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df``. Use ``make_key_filter`` for a reusable filter."""
    return make_key_filter(keys_df)(df, salt_by)


def with_lag_and_lead(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``following`` structs holding the ``order_cols`` of the adjacent rows with the same key.

    Equivalent to ``lag`` and ``lead`` partitioned by key. The first of ``order_cols`` must be a timestamp.
    """
    order_struct = struct(*order_cols)
    block_window = Window.partitionBy(_BLOCK, *keys).orderBy(*order_cols)
    lag_lead_df = df.withColumn(_BLOCK, time_block(order_cols[0])).withColumns(
        {
            "previous": lag(order_struct).over(block_window),
            "following": lead(order_struct).over(block_window),
        }
    )
    is_first_in_block = col("previous").isNull()
    is_boundary = is_first_in_block | col("following").isNull()
    cross_block_window = Window.partitionBy(*keys).orderBy(
        _BLOCK, is_first_in_block.desc()
    )
    boundary_df = lag_lead_df.filter(is_boundary).withColumns(
        {
            "previous": coalesce(
                "previous", lag(order_struct).over(cross_block_window)
            ),
            "following": coalesce(
                "following", lead(order_struct).over(cross_block_window)
            ),
        }
    )
    return lag_lead_df.filter(~is_boundary).unionByName(boundary_df).drop(_BLOCK)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``amount`` per key up to and including the row's ``order_col`` value.

    ``block`` partitions ``order_col`` into ranges and must be non-decreasing in ``order_col``.
    """
    blocked_df = df.withColumn(_BLOCK, block)
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets_df = (
        blocked_df.groupBy(*keys, _BLOCK)
        .agg(F.sum(amount).alias("_carried"))
        .withColumn(
            "_carried", coalesce(F.sum("_carried").over(prior_blocks_window), lit(0))
        )
    )
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(order_col)
    return (
        blocked_df.join(block_offsets_df.hint("merge"), [*keys, _BLOCK])
        .withColumn(output_col, col("_carried") + F.sum(amount).over(block_window))
        .drop(_BLOCK, "_carried")
    )


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Add the key's latest ``event_time_col`` at or before each row's ``time_col``, or null if there is none.

    Rows and events are unioned and sorted, so the cost depends on neither the number of matching events per
    row nor the time between events. A separate pass finds the blocks that contain rows.
    """
    block_events_df = events_df.select(
        *keys, time_block(event_time_col).alias(_BLOCK), event_time_col
    )
    row_blocks_df = df.select(*keys, time_block(time_col).alias(_BLOCK))
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_events_df = (
        row_blocks_df.unionByName(block_events_df, allowMissingColumns=True)
        .groupBy(*keys, _BLOCK)
        .agg(F.max(event_time_col).alias(event_time_col))
        .withColumn(event_time_col, F.max(event_time_col).over(prior_blocks_window))
    )
    running_window = (
        Window.partitionBy(_BLOCK, *keys)
        .orderBy(coalesce(time_col, event_time_col), col(time_col).isNotNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn(_BLOCK, time_block(time_col))
        .unionByName(
            block_events_df.unionByName(prior_events_df), allowMissingColumns=True
        )
        .withColumn(event_time_col, F.max(event_time_col).over(running_window))
        .filter(col(time_col).isNotNull())
        .drop(_BLOCK)
    )
