"""Aggregate per-passage page counts across the shards of each host.

There is about one passage per word, so counts are packed for the shuffle, with one row per shard and bucket. A bucket
is a hash range. Each host has as many buckets as shards, so a bucket holds about one shard's worth of data regardless
of host size.
"""

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulseloom.llm.tasks import sizes_to_offsets, find_run_starts

COUNT_SCHEMA_DDL = (
    "host string, host_pages long, shard long, bucket long, counts binary"
)
_COUNT_ARROW_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "host_pages": pa.int64(),
        "shard": pa.int64(),
        "bucket": pa.int64(),
        "counts": pa.binary(),
    }
)


def _pack_row(hashes: np.ndarray, page_counts: np.ndarray) -> bytes:
    """Delta-encode the sorted hashes and compress them together with their page counts.

    Deltas and counts are small, so byte-shuffling groups their high bytes into runs that compress well.
    """
    values = np.stack(
        [np.diff(hashes, prepend=0), page_counts.astype(np.int64)], axis=1
    )
    return zlib.compress(values.view(np.uint8).T.tobytes())


def _unpack_row(row: bytes) -> np.ndarray:
    values = (
        np.frombuffer(zlib.decompress(row), np.uint8)
        .reshape(16, -1)
        .T.copy()
        .view(np.int64)
    )
    values[:, 0] = values[:, 0].cumsum()
    return values


def pack_counts(
    shard: pa.Table, hashes: np.ndarray, page_counts: np.ndarray
) -> pa.Table:
    """Pack the passage ``hashes`` and ``page_counts`` of ``shard`` into one row per non-empty bucket."""
    metadata = shard.select(["host", "host_pages", "shard"]).slice(0, 1).to_pylist()[0]
    metadata["host_pages"] = metadata["host_pages"] or len(shard["page_key"].unique())
    order = hashes.argsort()
    hashes, page_counts = hashes[order], page_counts[order]
    buckets = ((hashes >> 32) + (1 << 31)) * shard["n_shards"][0].as_py() >> 32
    rows = [
        metadata
        | {
            "bucket": buckets[start],
            "counts": _pack_row(hashes[start:end], page_counts[start:end]),
        }
        for start, end in pairwise([*find_run_starts(buckets).tolist(), len(buckets)])
    ]
    return pa.Table.from_pylist(rows, _COUNT_ARROW_SCHEMA)


def unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated hashes and page counts of ``rows``, and the number of entries in each row."""
    unpacked = [_unpack_row(row) for row in rows["counts"].to_pylist()]
    hashes, page_counts = np.concatenate([np.empty((0, 2), np.int64), *unpacked]).T
    return hashes, page_counts, np.fromiter(map(len, unpacked), np.int64)


def aggregate_host_counts(counts: DataFrame, min_pages: int) -> DataFrame:
    """Replace each shard's ``counts`` with host-wide totals, keeping hashes found on at least ``min_pages`` pages."""

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        hashes, page_counts, sizes = unpack_counts(bucket)
        hash_indices = pa.array(hashes).dictionary_encode().indices.to_numpy()
        totals = np.bincount(hash_indices, page_counts)[hash_indices]
        is_frequent = totals >= min_pages
        hashes, totals, offsets = (
            hashes[is_frequent],
            totals[is_frequent],
            sizes_to_offsets(is_frequent)[sizes_to_offsets(sizes)],
        )
        rows = [
            _pack_row(hashes[start:end], totals[start:end])
            for start, end in pairwise(offsets)
            if end > start
        ]
        metadata = bucket.drop_columns("counts").filter(np.diff(offsets) > 0)
        return metadata.append_column("counts", pa.array(rows, pa.binary()))

    return counts.groupBy("host", "bucket").applyInArrow(
        aggregate_bucket, COUNT_SCHEMA_DDL
    )
