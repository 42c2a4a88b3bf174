"""Exact top-k maximum inner product search using one ball tree per shard.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, and each task searches one
shard for one block. Neither side is broadcast. Shards are searched in rounds of increasing size. Each query's k-th
best result becomes a lower bound for the next round, which prunes the trees and limits the number of hits.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    desc,
    explode,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from pulseloom.llm.ball_tree import BallTree, TopKCandidates
from pulseloom.llm.tasks import concat_ranges
from pulseloom.plans.scratch import materialize
from pulseloom.sources.literals import create_dataframe

_ROUND_GROWTH_FACTOR = 8
_QUERY_KEY = ["query_id", "variant"]
_HIT_SCHEMA = "query_id long, variant long, vec_id long, score double"


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return typed.filter(
        col("vec_id").isNotNull() & forall("embedding", lambda x: F.abs(x) < math.inf)
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Convert ``vectors`` to a matrix, zero-padding or truncating each row to ``width`` (default: the longest)."""
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), max(lengths.max(), width or 0)))
    matrix.flat[
        concat_ranges(np.arange(len(list_array)) * matrix.shape[1], lengths)
    ] = list_array.flatten().to_numpy()
    return matrix[:, :width]


def _build_tree(shard: pa.Table) -> pa.Table:
    tree = BallTree.build(
        shard["vec_id"].to_numpy(), _to_padded_matrix(shard["embedding"])
    )
    return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    top_k = TopKCandidates(
        k, block["floor_score"].to_numpy(), block["floor_id"].to_numpy()
    )
    if len(block) and len(shard):
        tree = BallTree.from_bytes(shard["tree"][0].as_py())
        tree.search(
            block["query_id"].to_numpy(),
            _to_padded_matrix(block["embedding"], tree.vectors.shape[1]),
            top_k,
        )
    query_indices, ids, scores = top_k.found()
    return (
        block.select(_QUERY_KEY)
        .take(query_indices)
        .append_column("vec_id", [ids])
        .append_column("score", [scores])
    )


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]).cast("long"), lit(values[-1])))


def _build_shard_trees(candidates: DataFrame, k: int, n_shards: int) -> DataFrame:
    """Build one ball tree row per shard. Duplicate rows are capped at k copies, since no result can hold more."""
    copy_counts = candidates.groupBy("vec_id", "embedding").agg(
        least(count("*"), lit(k)).cast("int").alias("copies")
    )
    capped = copy_counts.select(
        explode(array_repeat("vec_id", col("copies"))).alias("vec_id"), "embedding"
    )
    sharded = capped.withColumn(
        "shard", pmod(xxhash64("vec_id", "embedding"), lit(n_shards))
    )
    return sharded.groupBy("shard").applyInArrow(_build_tree, "shard long, tree binary")


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 2048,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for up to k best candidates per query.

    Both inputs must have ``vec_id`` and ``embedding`` columns. Ties are broken by the smaller ID, and candidates
    with the query's own ID are excluded. Rows with a null ID, a null vector, or a null or non-finite component are
    ignored. Shorter vectors are zero-padded. Duplicate candidates are returned once per occurrence; a duplicated
    query ID is searched once per distinct vector. Scores are doubles, exact for integers below 2^53.
    """
    if min(k, shard_rows, block_rows) < 1:
        raise ValueError("k, shard_rows and block_rows must be positive.")
    queries = _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
    candidates = _filter_valid_vectors(candidates)
    n_blocks = math.ceil(queries.count() / block_rows) or 1
    n_shards = math.ceil(candidates.count() / shard_rows) or 1
    trees = _build_shard_trees(candidates, k, n_shards)
    queries = queries.distinct().withColumn("variant", xxhash64("embedding"))
    queries = queries.withColumn("block", pmod(xxhash64(*_QUERY_KEY), lit(n_blocks)))
    trees = materialize(trees).withColumn("block", _explode_range(range(n_blocks)))

    top_hits = create_dataframe(queries.sparkSession, [], f"{_HIT_SCHEMA}, rank int")
    rank = row_number().over(
        Window.partitionBy(_QUERY_KEY).orderBy(desc("score"), "vec_id")
    )
    shard_range = range(1)
    while shard_range:
        lower_bounds = top_hits.filter(col("rank") == k).withColumnsRenamed(
            {"score": "floor_score", "vec_id": "floor_id"}
        )
        bounded_queries = queries.join(lower_bounds, _QUERY_KEY, "left").fillna(
            {"floor_score": -math.inf, "floor_id": 0}
        )
        inputs = bounded_queries.withColumn(
            "shard", _explode_range(shard_range)
        ), trees.filter(col("shard").between(shard_range[0], shard_range[-1]))
        # The search is far more expensive than its input size suggests, so the partitions must not be coalesced.
        n_tasks = min(
            2 * n_blocks * len(shard_range),
            int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        blocks, shards = (
            df.repartition(n_tasks, "shard", "block").groupBy("shard", "block")
            for df in inputs
        )
        hits = blocks.cogroup(shards).applyInArrow(
            lambda block, shard: _search_shard(block, shard, k), _HIT_SCHEMA
        )
        top_hits = materialize(
            hits.unionByName(top_hits.drop("rank"))
            .withColumn("rank", rank)
            .filter(col("rank") <= k)
        )
        shard_range = range(
            shard_range.stop, min(shard_range.stop * _ROUND_GROWTH_FACTOR, n_shards)
        )
    return top_hits.select("query_id", "rank", "vec_id", "score")
