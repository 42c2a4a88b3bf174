"""Vectorised BPE merging over many pre-tokens, using an inverted index from token pairs to positions."""

from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pulseloom.llm.tasks import bytes_and_offsets, find_run_starts
from pulseloom.llm.vocabulary import NO_RANK, Vocabulary

_REMOVED = -1
_INDEX_CHUNK_SIZE = 1 << 19


class PairIndex:
    """Stores each pre-token as a doubly linked list of tokens and indexes pair positions by merge rank.

    A merge only creates pairs of a higher rank, so processing the indexed ranks in ascending order gives the
    same tokens as encoding each pre-token separately. Deletion is lazy: entries made stale by an adjacent
    merge stay in the index and are filtered out when their rank is processed.
    """

    def __init__(self, pretokens: pa.BinaryArray, vocabulary: Vocabulary):
        data, self._offsets = bytes_and_offsets(pretokens)
        self._vocabulary = vocabulary
        # The extra trailing position is a sentinel node that terminates both ends of every linked list.
        sentinel = len(data)
        self._tokens = np.append(vocabulary.byte_ids[data], np.int32(_REMOVED))
        self._after = np.arange(1, sentinel + 2, dtype=np.int32)
        self._before = np.arange(-1, sentinel, dtype=np.int32)
        self._after[self._offsets - 1] = self._before[self._offsets] = sentinel
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, sentinel, _INDEX_CHUNK_SIZE):
            self._file(np.arange(start, min(start + _INDEX_CHUNK_SIZE, sentinel)))

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs that start at ``positions`` by merge rank."""
        ranks = self._vocabulary.ranks(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        entries = (ranks << 32 | positions)[ranks != NO_RANK]
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = find_run_starts(ranks)
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs by keeping every other pair, from the left, in each run of identical tokens."""
        positions = np.unique(positions)
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._after[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _apply(self, rank: int) -> None:
        left, right, merged = self._vocabulary.merges[rank].tolist()
        positions = np.concatenate(self._positions.pop(rank), dtype=np.intp)
        positions = positions[
            (self._tokens[positions] == left)
            & (self._tokens[self._after[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(positions)
        right_positions = self._after[positions]
        next_positions = self._after[right_positions]
        self._tokens[positions], self._tokens[right_positions] = merged, _REMOVED
        self._after[positions], self._before[next_positions] = next_positions, positions
        self._file(np.concatenate([self._before[positions], positions]))

    def merge_all(self) -> pa.ListArray:
        """Apply all pending merges in rank order and return the token ids of each pre-token."""
        while self._active_ranks:
            self._apply(heappop(self._active_ranks))
        remaining = (self._tokens != _REMOVED).nonzero()[0]
        return pa.ListArray.from_arrays(
            remaining.searchsorted(self._offsets).astype(np.int32),
            self._tokens[remaining],
        )
