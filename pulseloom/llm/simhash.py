"""SimHash near-duplicate detection: documents are clustered into connected components of similar fingerprints.

Fingerprints are deduplicated before the search, so a large group of exact duplicates costs no more than one document.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    row_number,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from pulseloom.llm import components, hamming
from pulseloom.llm.expressions import null_safe_key, null_to_empty
from pulseloom.llm.tasks import map_batches, ensure_parallelism
from pulseloom.plans.scratch import materialize
from pulseloom.plans.skew import join_lookup

HASH_SEED = 42


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _row_hash() -> Column:
    """Return a hash that, combined with the ID, distinguishes rows even when IDs are duplicated or null."""
    return xxhash64(isnull("doc_id"), "text").alias("row_hash")


def _id_key(id_col: str) -> Column:
    return zeroifnull(col(id_col).cast("long")).alias("id")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``row_hash`` and the 64-bit SimHash ``fingerprint`` for each row.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A bit is set if it is set in more than half
    of the XXH64 shingle hashes, including duplicates. A text shorter than ``shingle_words`` forms a single shingle.
    Null texts and texts with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive.")

    def fingerprint_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        fingerprint_bytes = b"".join(
            _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", np.frombuffer(fingerprint_bytes, np.int64)
        )

    texts = ensure_parallelism(docs.select(col("doc_id").cast("long"), "text"))
    texts = texts.withColumns(
        {"row_hash": _row_hash(), "text": null_to_empty("text").cast("binary")}
    )
    return map_batches(
        texts, fingerprint_batch, "doc_id long, row_hash long, fingerprint long"
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``n_rows``, its ``first`` row key and its component ``root``."""
    row_key = struct(null_safe_key("doc_id").alias("id"), "row_hash")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            count("*").alias("n_rows"), F.min(row_key).alias("first")
        )
    )
    edges = hamming.find_spanning_edges(distinct.select("fingerprint"), max_distance)
    roots = components.find_component_roots(edges).withColumnRenamed(
        "node", "fingerprint"
    )
    return distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ID in the component) for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; texts with no words get no
    special treatment. Duplicate rows are preserved. Clustering depends only on text, not on IDs, and a
    component whose IDs are all null has a null ``component_id``.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    clustered = materialize(
        _cluster_fingerprints(fingerprints, max_distance).select(
            "fingerprint", "n_rows", "root", "first.id.value"
        )
    )
    component_ids = clustered.groupBy("root").agg(
        F.min("value").alias("component_id"), count("*").alias("n_classes")
    )
    labels = join_lookup(
        clustered, component_ids, ["root"], "fingerprint", weight="n_classes"
    )
    labels = labels.select("fingerprint", "n_rows", "component_id")
    labelled = join_lookup(
        fingerprints, labels, ["fingerprint"], "doc_id", weight="n_rows"
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row per component: the one with the smallest ID, even if that row is duplicated."""
    clustered = _cluster_fingerprints(
        compute_fingerprints(docs, shingle_words), max_distance
    )
    representatives = clustered.groupBy("root").agg(F.min("first").alias("first"))
    representative_keys = materialize(
        representatives.select(_id_key("first.id.value"), "first.row_hash")
    )
    # The window and the join use the same keys, so the texts are shuffled only once.
    dedup_window = Window.partitionBy("id", "row_hash").orderBy(
        to_json(col("record").dropFields("text"))
    )
    deduplicated = (
        docs.select(struct("*").alias("record"), _id_key("doc_id"), _row_hash())
        .withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") == 1)
    )
    return deduplicated.join(representative_keys, ["id", "row_hash"]).select("record.*")
