"""Connect all 64-bit fingerprints that are within a given Hamming distance of each other.

Each fingerprint is indexed in one bucket per bit partition and probes the buckets within its own thresholds.
The bucket key is a bit ``mask`` and the ``value`` of the masked bits. Each task verifies probes against bucket
entries and emits only enough edges to preserve connectivity, rather than all matching pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_count,
    col,
    collect_list,
    isnotnull,
    isnull,
    when,
)

from pulseloom.llm.components import EDGE_SCHEMA, build_star_edges
from pulseloom.llm.pigeonhole import (
    FINGERPRINT_BITS,
    SearchPlan,
    enumerate_flip_masks,
    build_bit_mask,
    plan_search,
)
from pulseloom.llm.tasks import map_batches, chunk_slices, concat_ranges
from pulseloom.plans.scratch import materialize
from pulseloom.plans.skew import join_lookup

_BUCKET_KEY = ["mask", "value"]
_MEMBER_SCHEMA = (
    "mask long, value long, fingerprint long, is_entry boolean, is_probe boolean"
)
_CHUNK_SIZE = 1 << 19


def _build_member_batch(*columns: np.ndarray | int | bool) -> pa.RecordBatch:
    names = [*_BUCKET_KEY, "fingerprint", "is_entry", "is_probe"]
    return pa.record_batch(
        [column.flatten() for column in np.broadcast_arrays(*columns)], names
    )


def _emit_entries_and_probes(
    fingerprints: np.ndarray, plan: SearchPlan
) -> Iterator[pa.RecordBatch]:
    for bits, thresholds in zip(plan.partitions, plan.thresholds(fingerprints).T):
        mask = build_bit_mask(bits)
        yield _build_member_batch(
            mask, fingerprints & mask, fingerprints, True, thresholds >= 0
        )
        for threshold in np.unique(thresholds[thresholds > 0]):
            probes = fingerprints[thresholds == threshold, None]
            flip_masks = enumerate_flip_masks(bits, threshold)[1:]
            for chunk in chunk_slices(
                np.full(len(probes), len(flip_masks)), _CHUNK_SIZE
            ):
                yield _build_member_batch(
                    mask, probes[chunk] & mask ^ flip_masks, probes[chunk], False, True
                )


def _split_buckets(members: pa.RecordBatch, distance: int) -> Iterator[pa.RecordBatch]:
    """Split buckets on ``distance + 1`` disjoint groups of unmasked bits. Neighbours match on at least one group."""
    masks, *columns = (
        column.to_numpy(zero_copy_only=False) for column in members.columns
    )
    for mask in np.unique(masks).tolist():
        values, fingerprints, is_entry, is_probe = (
            column[masks == mask] for column in columns
        )
        unmasked_bits = [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
        for group_mask in (
            build_bit_mask(unmasked_bits[offset :: distance + 1])
            for offset in range(distance + 1)
        ):
            yield _build_member_batch(
                mask | group_mask,
                values | fingerprints & group_mask,
                fingerprints,
                is_entry,
                is_probe,
            )


def _split_oversized_buckets(
    members: DataFrame, distance: int, max_bucket_size: int
) -> DataFrame:
    """Recursively split oversized buckets without losing pairs. Those with few unmasked bits are inherently small."""
    counts = members.groupBy(_BUCKET_KEY).count()
    oversized = materialize(
        counts.filter(
            (col("count") > max_bucket_size)
            & (FINGERPRINT_BITS - bit_count("mask") > distance)
        )
    )
    if oversized.count() == 0:
        return members
    joined = join_lookup(
        members, oversized, _BUCKET_KEY, "fingerprint", "left", weight="count"
    )
    unsplit, to_split = (
        joined.filter(condition).drop("count")
        for condition in (isnull("count"), isnotnull("count"))
    )
    split_members = materialize(
        map_batches(
            to_split, lambda batch: _split_buckets(batch, distance), _MEMBER_SCHEMA
        )
    )
    return unsplit.unionByName(
        _split_oversized_buckets(split_members, distance, max_bucket_size)
    )


def _verify_candidates(
    buckets: pa.RecordBatch, distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with its bucket's entries. Both endpoints find an edge, so only the larger one emits it."""
    entries = buckets["entries"].values.to_numpy()
    offsets = buckets["entries"].offsets.to_numpy()
    probes = buckets["probes"].flatten().to_numpy()
    bucket_indices = buckets["probes"].value_parent_indices().to_numpy()
    starts = offsets[bucket_indices]
    sizes = np.diff(offsets)[bucket_indices]
    nodes = parents = np.empty(0, np.int64)
    for chunk in chunk_slices(sizes, _CHUNK_SIZE):
        probe = np.repeat(probes[chunk], sizes[chunk])
        entry = entries[concat_ranges(starts[chunk], sizes[chunk])]
        is_match = (probe > entry) & (
            np.bitwise_count((probe ^ entry).view(np.uint64)) <= distance
        )
        nodes, parents = build_star_edges(
            np.append(nodes, probe[is_match]), np.append(parents, entry[is_match])
        )
    yield pa.record_batch({"node": nodes, "parent": parents})


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, max_bucket_size: int = 4096
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``parent`` that span each connected component of near fingerprints.

    ``fingerprints`` must have a single ``fingerprint`` column with no nulls or duplicates. ``max_bucket_size``
    limits the size of the bucket a task compares at once and does not affect the result.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError("distance must be from 0 to 63.")
    plan = plan_search(fingerprints, distance)
    members = map_batches(
        fingerprints,
        lambda batch: _emit_entries_and_probes(batch[0].to_numpy(), plan),
        _MEMBER_SCHEMA,
    )
    buckets = (
        _split_oversized_buckets(members, distance, max_bucket_size)
        .groupBy(_BUCKET_KEY)
        .agg(
            collect_list(when(col("is_entry"), col("fingerprint"))).alias("entries"),
            collect_list(when(col("is_probe"), col("fingerprint"))).alias("probes"),
        )
        .filter(array_max("probes") > array_min("entries"))
    )
    return map_batches(
        buckets.select("entries", "probes"),
        lambda batch: _verify_candidates(batch, distance),
        EDGE_SCHEMA,
    )
