"""Exact maximum inner-product search in one shard, by branch and bound over a ball tree (Ram and Gray, 2012).

For a query q, the score of any vector within radius r of a centre c is at most q.c + |q| r. Queries traverse the
tree in batches, so bounds and scores are computed as matrix products. A subtree is pruned for any query whose
current k-th best score exceeds the subtree's upper bound.
"""

import io
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from pulseloom.llm.tasks import find_run_starts

# Relative tolerance added to the bounds so that floating-point error never prunes a true result.
_TOLERANCE = 1e-9


class TopKCandidates:
    """The running top-k candidates for each query, ordered by descending score and then ascending id.

    Each query starts with k placeholders set to its threshold, the k-th best result found elsewhere. Only
    candidates that rank above the threshold can replace a placeholder.
    """

    def __init__(self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray):
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)
        self._floor = threshold_scores[:, None], threshold_ids[:, None]

    def offer(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Merge the ``scores`` selected by ``mask`` into the top k. Rows are ``query_indices``; columns are ``ids``."""
        k = self.ids.shape[1]
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        rows, columns = (
            mask & ((scores > kth_score) | (scores == kth_score) & (ids < kth_id))
        ).nonzero()
        updated_queries = query_indices[rows[find_run_starts(rows)]]
        all_queries = np.append(np.repeat(updated_queries, k), query_indices[rows])
        all_scores = np.append(self.scores[updated_queries], scores[rows, columns])
        all_ids = np.append(self.ids[updated_queries], ids[columns])
        order = np.lexsort((all_ids, -all_scores, all_queries))
        top_indices = order[find_run_starts(all_queries[order])[:, None] + np.arange(k)]
        self.scores[updated_queries], self.ids[updated_queries] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, ids and scores of all results, excluding placeholders."""
        is_result = (self.scores != self._floor[0]) | (self.ids != self._floor[1])
        return is_result.nonzero()[0], self.ids[is_result], self.scores[is_result]


@dataclass(frozen=True, eq=False)
class BallTree:
    """A balanced ball tree. Node n has children 2n + 1 and 2n + 2 and covers rows ``spans[n]`` of ``vectors``."""

    ids: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 128
    ) -> "BallTree":
        """Build the tree by splitting each node at the median along the axis between two distant pivots."""
        ids, vectors = ids.copy(), vectors.copy()
        n_internal = (1 << (len(ids) // max(leaf_size, 2)).bit_length()) - 1
        spans, centres, radii = [(0, len(ids))], [], []
        for node in range(2 * n_internal + 1):
            start, end = spans[node]
            node_vectors = vectors[start:end]
            centres.append(node_vectors.mean(axis=0))
            distances = np.linalg.norm(node_vectors - centres[-1], axis=1)
            radii.append(
                distances.max()
                + _TOLERANCE * (distances.max() + np.linalg.norm(centres[-1]))
            )
            if node < n_internal:
                left_pivot = node_vectors[distances.argmax()]
                right_pivot = node_vectors[
                    np.linalg.norm(node_vectors - left_pivot, axis=1).argmax()
                ]
                order = np.lexsort(
                    (ids[start:end], node_vectors @ (right_pivot - left_pivot))
                )
                ids[start:end], vectors[start:end] = (
                    ids[start:end][order],
                    node_vectors[order],
                )
                spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
        return cls(ids, vectors, np.array(spans), np.array(centres), np.array(radii))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, packed: bytes) -> "BallTree":
        return cls(**np.load(io.BytesIO(packed)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKCandidates
    ) -> int:
        """Update ``top_k`` with this tree's matches, excluding self-matches. Return the number of scores computed.

        The search is best-first: the node with the highest bound is the most likely to raise the k-th best scores.
        """
        query_norms = np.linalg.norm(queries, axis=1)
        heap: list[tuple[float, int, np.ndarray, np.ndarray]] = []

        def push_node(node: int, active: np.ndarray, query_vectors: np.ndarray) -> None:
            bounds = (
                query_vectors @ self.centres[node]
                + query_norms[active] * self.radii[node]
            )
            heappush(heap, (-bounds.max(), node, active, bounds))

        push_node(0, np.arange(len(queries)), queries)
        n_scores = 0
        while heap:
            _, node, active, bounds = heappop(heap)
            active = active[~(bounds < top_k.scores[active, -1])]
            if not len(active):
                continue
            query_vectors = queries[active]
            if 2 * node + 1 < len(self.spans):
                push_node(2 * node + 1, active, query_vectors)
                push_node(2 * node + 2, active, query_vectors)
            else:
                leaf = slice(*self.spans[node])
                scores = query_vectors @ self.vectors[leaf].T
                top_k.offer(
                    active,
                    self.ids[leaf],
                    scores,
                    query_ids[active, None] != self.ids[leaf],
                )
                n_scores += scores.size
        return n_scores
