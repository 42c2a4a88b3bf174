"""Helpers for running NumPy and Arrow code inside Spark tasks with bounded memory."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

from pulseloom.llm.expressions import null_to_empty
from pulseloom.plans.sizing import estimate_input_bytes

MEGABYTE = 1 << 20

# Pickle task code by value, so executors need NumPy, Arrow and xxhash installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input so that expensive work uses every core. Larger inputs are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if estimate_input_bytes(df) < n_cores * 4 * MEGABYTE
        else df
    )


def sanitize_text(text: Column | str) -> Column:
    """Return an Arrow-safe column aliased as ``text``, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(null_to_empty(text)).alias("text")


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Flat-map ``func`` over the Arrow batches of ``df``. No state is kept, so failed tasks can be retried safely."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch)
            # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose ``sizes`` sum to less than ``limit``, excluding each slice's last item."""
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def chunk_text_batch(batch: pa.RecordBatch, limit: int) -> list[pa.RecordBatch]:
    """Split ``batch`` into chunks of about ``limit`` bytes of ``text`` each. Individual texts are never split."""
    return [
        batch[chunk_slice]
        for chunk_slice in chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), limit
        )
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given ``sizes``, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start.nonzero()[0]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the data buffer of ``strings`` and the offsets that delimit each string."""
    _, offsets, data = (strings := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from ``data`` and byte ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
