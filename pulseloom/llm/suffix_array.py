"""Suffix array construction and repeated substring detection over token streams."""

import numpy as np

from pulseloom.llm.tasks import find_run_starts


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of ``tokens`` in lexicographic order.

    Uses prefix doubling: suffixes that share their first h tokens are ordered by the rank of the suffix at offset h.
    Only suffixes that are still tied are re-sorted, so later passes process only repeated substrings.
    """
    suffix_array = np.arange(len(tokens))
    ranks = np.zeros(len(tokens) + 1, np.int64)
    tied = suffix_array.copy()
    keys = tokens
    prefix_length = 1
    while len(tied):
        sort_order = keys.argsort()
        suffix_array[tied] = suffixes = suffix_array[tied[sort_order]]
        run_starts = find_run_starts(keys[sort_order])
        run_lengths = np.diff(run_starts, append=len(tied))
        ranks[suffixes] = np.repeat(tied[run_starts] + 1, run_lengths)
        still_tied = np.repeat(run_lengths > 1, run_lengths)
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = (
            ranks[suffixes] * len(ranks)
            + ranks[np.minimum(suffixes + prefix_length, len(tokens))]
        )
        prefix_length *= 2
    return suffix_array


def count_substring_owners(
    tokens: np.ndarray, owners: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a start position and the number of distinct ``owners`` for each distinct substring of ``length`` tokens.

    A substring's occurrences form a suffix array interval whose adjacent entries share a prefix of that length.
    Trailing suffixes shorter than ``length`` are each returned as a separate entry.
    """
    suffix_array = build_suffix_array(tokens)
    matching_pairs = (
        np.maximum(suffix_array[:-1], suffix_array[1:]) + length <= len(tokens)
    ).nonzero()[0]
    for offset in reversed(range(length)):
        matching_pairs = matching_pairs[
            tokens[suffix_array[matching_pairs] + offset]
            == tokens[suffix_array[matching_pairs + 1] + offset]
        ]
    is_interval_start = np.ones(len(tokens), bool)
    is_interval_start[matching_pairs + 1] = False
    interval_owner_keys = (is_interval_start.cumsum() - 1) << 32 | owners[suffix_array]
    interval_owner_keys.sort()
    return suffix_array[is_interval_start], np.bincount(
        interval_owner_keys[find_run_starts(interval_owner_keys)] >> 32
    )
