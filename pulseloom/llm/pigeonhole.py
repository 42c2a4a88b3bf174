"""Plan a Hamming distance search using the generalised pigeonhole principle (Qin et al., 2018).

The bits are split into m partitions, each with a threshold of at least -1, such that the thresholds sum to
``distance - m + 1``. Any two fingerprints within ``distance`` are then within the threshold in at least one
partition; a threshold of -1 skips the partition. Every such allocation finds all neighbours, so each fingerprint
uses the one with the fewest estimated candidates. Estimates come from bounded-size histograms and affect only
cost, not correctness.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulseloom.llm.tasks import map_batches

FINGERPRINT_BITS = 64
# Each probe shuffles one row, which costs about as much as this many candidate comparisons.
PROBE_COST = 32
_HISTOGRAM_BITS = 12


def build_bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only ``bits`` set."""
    return int(np.uint64(sum(1 << int(bit) for bit in bits)).astype(np.int64))


def enumerate_flip_masks(bits: Sequence[int], threshold: int) -> np.ndarray:
    """Return a mask for every subset of ``bits`` with at most ``threshold`` elements."""
    return np.array(
        [
            build_bit_mask(subset)
            for n in range(threshold + 1)
            for subset in combinations(bits, n)
        ],
        np.int64,
    )


def _to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _extract_bit_values(matrix: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return matrix[:, bits] @ (1 << np.arange(len(bits)))


def _hamming_ball_sizes(width: int, distance: int) -> np.ndarray:
    return np.cumsum([float(math.comb(width, n)) for n in range(distance + 1)])


def optimize_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost valid thresholds per fingerprint and partition, and each fingerprint's total cost.

    ``costs[f, p, t]`` is the cost of searching partition p with threshold t for fingerprint f. Dynamic programming
    allocates a budget of exactly ``distance + 1`` units, where a threshold of t uses t + 1 units.
    """
    n_rows, n_partitions, budget = costs.shape
    costs = np.pad(costs, ((0, 0), (0, 0), (1, 0)))
    min_costs = np.full((n_rows, budget + 1), np.inf)
    min_costs[:, 0] = 0
    choices = np.zeros((n_partitions, n_rows, budget + 1), int)
    for partition in range(n_partitions):
        for used in range(budget, -1, -1):
            option_costs = min_costs[:, used::-1] + costs[:, partition, : used + 1]
            choices[partition, :, used], min_costs[:, used] = option_costs.argmin(
                axis=1
            ), option_costs.min(axis=1)
    thresholds = np.empty((n_rows, n_partitions), int)
    remaining = np.full(n_rows, budget)
    for partition in reversed(range(n_partitions)):
        allocated = choices[partition, np.arange(n_rows), remaining]
        thresholds[:, partition], remaining = allocated - 1, remaining - allocated
    return thresholds, min_costs[:, budget]


def choose_partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the partition count with the lowest estimated cost, assuming uniformly distributed fingerprints.

    Larger datasets favour fewer, wider partitions.
    """

    def estimate_cost(n_partitions: int) -> float:
        threshold_costs = _hamming_ball_sizes(
            FINGERPRINT_BITS // n_partitions, distance
        ) * (PROBE_COST + n_fingerprints / 2 ** (FINGERPRINT_BITS // n_partitions))
        return optimize_thresholds(np.tile(threshold_costs, (1, n_partitions, 1)))[1][0]

    return min(range(1, min(distance + 1, FINGERPRINT_BITS) + 1), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_partitions: int
) -> list[np.ndarray]:
    """Split the bits into ``n_partitions`` of near-equal width, greedily adding the most correlated bit to each.

    ``cooccurrence[a, b]`` counts the fingerprints with both bits set. Grouping correlated bits concentrates skew
    in a few partitions, which the affected fingerprints can skip.
    """
    joint_probs = cooccurrence / max(n_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-9
    correlation = np.abs(covariance / np.outer(stddev, stddev)) * (
        1 - np.eye(FINGERPRINT_BITS)
    )
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in map(len, np.array_split(unassigned, n_partitions)):
        bits: list[int] = []
        for _ in range(width):
            bits.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, bits or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(np.array(bits))
    return partitions


def _split_histogram_slices(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))


@dataclass(frozen=True, eq=False)
class SearchPlan:
    """Bit partitions and the statistics used to choose their search thresholds.

    ``histograms[p, s, v]`` is the fraction of fingerprints with value v in bit slice s of partition p.
    """

    distance: int
    n_fingerprints: int
    partitions: list[np.ndarray]
    histograms: np.ndarray

    def _candidates(self, matrix: np.ndarray, partition: int) -> np.ndarray:
        """Estimate the candidate count per fingerprint and threshold, assuming independent slices."""
        counts = np.zeros((len(matrix), self.distance + 1))
        counts[:, 0] = self.n_fingerprints
        for bits, histogram in zip(
            _split_histogram_slices(self.partitions[partition]),
            self.histograms[partition],
        ):
            values = _extract_bit_values(matrix, bits)
            prev_counts = counts
            counts = np.zeros_like(counts)
            for flip_mask in enumerate_flip_masks(
                range(len(bits)), self.distance
            ).tolist():
                n_flips = flip_mask.bit_count()
                counts[:, n_flips:] += (
                    prev_counts[:, : self.distance + 1 - n_flips]
                    * histogram[values ^ flip_mask, None]
                )
        return counts.cumsum(axis=1)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the search threshold for each fingerprint and partition."""
        matrix = _to_bit_matrix(fingerprints)
        costs = [
            self._candidates(matrix, partition)
            + PROBE_COST * _hamming_ball_sizes(len(bits), self.distance)
            for partition, bits in enumerate(self.partitions)
        ]
        return optimize_thresholds(np.stack(costs, axis=1))[0]


def _sum_batch_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``count_fn`` to each batch's bit matrix and sum the resulting arrays of the given ``shape``."""

    def emit_nonzero_counts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts = count_fn(_to_bit_matrix(batch["fingerprint"].to_numpy())).ravel()
        yield pa.record_batch(
            {"cell": counts.nonzero()[0], "count": counts[counts != 0]}
        )

    sums = (
        map_batches(fingerprints, emit_nonzero_counts, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def plan_search(fingerprints: DataFrame, distance: int) -> SearchPlan:
    """Collect statistics on the distinct ``fingerprint`` values given and choose their bit partitions."""
    n_fingerprints = fingerprints.count()
    cooccurrence = _sum_batch_counts(
        fingerprints,
        lambda matrix: matrix.T @ matrix.astype(float),
        (FINGERPRINT_BITS, FINGERPRINT_BITS),
    )
    partitions = group_correlated_bits(
        cooccurrence, n_fingerprints, choose_partition_count(n_fingerprints, distance)
    )
    shape = (
        len(partitions),
        len(_split_histogram_slices(partitions[0])),
        1 << _HISTOGRAM_BITS,
    )

    def build_histograms(matrix: np.ndarray) -> np.ndarray:
        counts = np.zeros(shape)
        for partition, bits in enumerate(partitions):
            for slice_idx, slice_bits in enumerate(_split_histogram_slices(bits)):
                counts[partition, slice_idx] = np.bincount(
                    _extract_bit_values(matrix, slice_bits), minlength=shape[2]
                )
        return counts

    histograms = _sum_batch_counts(fingerprints, build_histograms, shape) / max(
        n_fingerprints, 1
    )
    return SearchPlan(distance, n_fingerprints, partitions, histograms)
