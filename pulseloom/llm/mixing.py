"""Mix sources to target weights, with a cap on the number of epochs per source.

Water-filling converts the weights into a target word count per source. Each document is repeated for its source's
whole epochs, and seeded hash sampling covers the remaining fractional epoch. Documents are assigned to buckets
(``ticket``) by hash (``lot``), and buckets are selected in order until the target is reached. The boundary bucket is
resolved per document, so the mix misses the target by at most half a document. Sampling shuffles only per-bucket
totals and the document sizes in the boundary bucket, and the sources are never collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pulseloom.llm.expressions import (
    WORD_PATTERN,
    null_safe_key,
    index_range,
    null_to_empty,
)
from pulseloom.llm.tasks import ensure_parallelism
from pulseloom.plans.scratch import materialize
from pulseloom.plans.skew import join_lookup, with_running_total

NUM_SAMPLING_BUCKETS = 1 << 14


def _sampling_hash(doc_id: Column | str, seed: Column) -> Column:
    """Return the seeded hash that determines a document's sampling bucket and its order within that bucket."""
    return xxhash64(seed, doc_id)


def _sampling_bucket(doc_hash: Column) -> Column:
    return pmod(doc_hash, lit(NUM_SAMPLING_BUCKETS))


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` (word count) for each document. Null text has size 0."""
    size = regexp_count(null_to_empty("text"), lit(WORD_PATTERN)).cast("long")
    return ensure_parallelism(docs.select("doc_id", "source", "text")).select(
        "doc_id", "source", size.alias("size")
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("key", null_safe_key("source"))
    )
    partitioned = materialize(
        sources.repartitionByRange("key").withColumn("range", spark_partition_id())
    )
    numbered = with_running_total(
        partitioned, [], "key", col("range"), lit(1), "number"
    )
    weight_index = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source",
        get(lit([float(weight) for weight in cycle]), weight_index).alias("weight"),
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column to ``sources``, which must have ``source_size`` and ``weight`` columns.

    ``budget`` times the total size is allocated in proportion to weight. Targets above ``max_epochs`` times the
    source's size are clamped and the excess is redistributed, until no target exceeds its cap. Each iteration runs
    one aggregation. If every source is clamped, the targets sum to less than the budget.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, n_clamped = 0.0, -1
    while True:
        is_clamped = weight * level > cap
        stats = sources.agg(
            count_if(is_clamped).alias("n_clamped"),
            (
                budget * F.sum("source_size")
                - F.sum(when(is_clamped, cap).otherwise(0))
            ).alias("to_share"),
            F.sum(when(~is_clamped, weight)).alias("open_weight"),
        ).first()
        if stats.n_clamped <= n_clamped or not stats.open_weight:
            return sources.withColumn("target", least(weight * level, cap))
        level = stats.to_share / stats.open_weight
        n_clamped = stats.n_clamped


def _resolve_boundary_bucket(plan: DataFrame, hashed_docs: DataFrame) -> DataFrame:
    """Add ``last_lot``, the hash cutoff in the boundary bucket that best matches the remaining words (``owed``)."""
    boundary_buckets = plan.select("key", col("last_ticket").alias("ticket"), "owed")
    boundary_docs = join_lookup(hashed_docs, boundary_buckets, ["key", "ticket"], None)
    boundary_docs = materialize(
        boundary_docs.groupBy("key", "owed", "lot").agg(F.sum("size").alias("size"))
    )
    hash_cutoffs = (
        with_running_total(
            boundary_docs, ["key"], "lot", shiftright("lot", 57), col("size"), "so_far"
        )
        .filter(col("so_far") - col("size") / 2 < col("owed"))
        .groupBy("key")
        .agg(F.max("lot").alias("last_lot"))
    )
    return plan.join(hash_cutoffs, "key", "left")


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return each source's ``source_size``, ``weight``, ``target``, ``whole_epochs`` and sampling cutoffs.

    The sample is every bucket before ``last_ticket``, plus that bucket's hashes up to ``last_lot`` (none if null).

    ``weights`` has ``source`` and ``weight`` columns; weights for the same source are summed. Null is a valid source.
    A source with no words or no positive weight gets a target of zero. ``sizes`` is read twice.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs must not be negative.")
    key = null_safe_key("source").alias("key")
    seed_col = lit(seed).cast("long")
    doc_hash = _sampling_hash("doc_id", seed_col)
    hashed_docs = sizes.select(
        "source",
        _sampling_bucket(doc_hash).alias("ticket"),
        doc_hash.alias("lot"),
        "size",
    )
    bucket_sizes = hashed_docs.groupBy("source", "ticket").agg(
        F.sum("size").alias("size")
    )
    bucket_sizes = materialize(bucket_sizes.select(key, "ticket", "size"))
    source_weights = (
        weights.filter(col("weight") > 0)
        .groupBy(key)
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = (
        bucket_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
    )
    whole_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = water_fill(materialize(sources.fillna({"weight": 0})), budget, max_epochs)
    targets = targets.withColumn("whole_epochs", whole_epochs)

    running_totals = with_running_total(
        bucket_sizes, ["key"], "ticket", shiftright("ticket", 7), col("size"), "so_far"
    )
    sample_target = col("target") - col("whole_epochs") * col("source_size")
    remaining = sample_target - (col("so_far") - col("size"))
    plan = materialize(
        join_lookup(running_totals, targets, ["key"], "ticket", weight="source_size")
        .groupBy(*targets.columns)
        .agg(
            F.max(when(remaining > 0, col("ticket")).otherwise(-1)).alias(
                "last_ticket"
            ),
            F.min(when(remaining > 0, remaining)).alias("owed"),
        )
    )
    resolved_plan = _resolve_boundary_bucket(
        plan, hashed_docs.select(key, "ticket", "lot", "size")
    )
    return materialize(
        resolved_plan.withColumns({"source": col("key.value"), "seed": seed_col}).drop(
            "key", "owed"
        )
    )


def _with_repeat_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Wrap each row in a ``record`` struct, join it to its source's plan and add its ``repeats`` count."""
    records = df.select(
        struct("*").alias("record"), null_safe_key("source").alias("key")
    )
    lookup = plan.withColumn("key", null_safe_key("source"))
    doc_hash = _sampling_hash("record.doc_id", col("seed"))
    is_boundary_sample = (_sampling_bucket(doc_hash) == col("last_ticket")) & coalesce(
        doc_hash <= col("last_lot"), lit(False)
    )
    is_sampled = (_sampling_bucket(doc_hash) < col("last_ticket")) | is_boundary_sample
    joined = join_lookup(
        records, lookup, ["key"], "record.doc_id", weight="source_size"
    )
    return joined.withColumn("repeats", col("whole_epochs") + is_sampled.cast("long"))


def compute_mix_usage(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Report each row's usage in ``mix_corpus``: ``size``, ``repeats`` (possibly 0) and total words (``taken``)."""
    sizes = materialize(document_sizes(docs))
    words_used = col("repeats") * col("record.size")
    return _with_repeat_counts(
        sizes, plan_mix(sizes, weights, budget, max_epochs, seed)
    ).select(
        "record.doc_id",
        "record.size",
        "source_size",
        "target",
        words_used.alias("taken"),
        "record.source",
        "repeats",
    )


def mix_corpus(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, repeating or dropping rows of ``docs`` to match ``weights`` and keeping all columns.

    The result is deterministic for the same rows and seed. Rows with the same ``doc_id``, including null, each count
    towards their source's size but are sampled as one document. Empty texts are repeated like any other.
    """
    plan = plan_mix(
        materialize(document_sizes(docs)), weights, budget, max_epochs, seed
    )
    return (
        _with_repeat_counts(docs, plan)
        .select("record", explode(index_range(col("repeats"))))
        .select("record.*")
    )
