"""Concatenate the token streams of pages from one host and remove repeated boilerplate from their text."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from pulseloom.llm.html_blocks import ARTICLE, UNDECLARED
from pulseloom.llm.suffix_array import count_substring_owners
from pulseloom.llm.tasks import sizes_to_offsets

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Weight of recurring text when locating the article: low, but enough for a duplicated article to outweigh an advert.
_RECURRING_WEIGHT = 0.25


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for classifying a passage of ``min_tokens`` tokens as boilerplate by its distinct page count per host.

    Outside the article, a passage on at least ``recurring_pages`` pages is removed regardless of host size. Articles
    quote and copy each other, so inside the article only the site template, found on nearly all pages, is removed.
    """

    min_tokens: int = 6
    recurring_pages: int = 2
    template_pages: int = 5
    template_share: float = 0.8


class HostTokenStreams:
    """Concatenated token streams: each block is a tag token plus its words, and each page ends in a unique sentinel.

    A passage is an n-gram of ``passage_length`` tokens within a page, identified across tasks by its 64-bit hash.
    A longer repeated substring is the union of the passages it contains.
    """

    def __init__(self, pages: pa.Table, passage_length: int):
        blocks_by_page = pages["blocks"].combine_chunks()
        self._blocks = blocks_by_page.flatten()
        self._length = passage_length
        self._first_blocks = sizes_to_offsets(blocks_by_page.value_lengths().to_numpy())
        lines = pc.binary_join_element_wise(
            "<", self._blocks.field("tag"), "> ", self._blocks.field("text"), ""
        )
        tokens_by_block = pc.split_pattern(lines, " ")
        encoded = tokens_by_block.values.dictionary_encode()
        self._block_sizes = tokens_by_block.value_lengths().to_numpy()
        block_starts = sizes_to_offsets(self._block_sizes)
        self._block_starts = (
            block_starts[:-1] + blocks_by_page.value_parent_indices().to_numpy()
        )

        page_ends = block_starts[self._first_blocks[1:]]
        page_indices = np.arange(len(pages), dtype=np.int32)
        self._tokens = np.insert(
            encoded.indices.to_numpy(),
            page_ends,
            len(encoded.dictionary) + page_indices,
        )
        distinct_page_ids = np.unique(
            pages["page_key"].to_numpy(), return_inverse=True
        )[1].astype(np.int32)
        self._owners = np.repeat(distinct_page_ids, np.diff(page_ends, prepend=0) + 1)
        self._passages = self._hash_passages(
            encoded.dictionary, page_ends + page_indices
        )

    def _hash_passages(
        self, vocabulary: pa.Array, page_ends: np.ndarray
    ) -> pa.Int64Array:
        """Return the hash of the passage starting at each token, or null if it would cross a page boundary."""
        token_hashes = np.fromiter(
            map(xxh64_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.uint64
        )
        token_hashes = np.pad(
            np.pad(token_hashes, (0, len(page_ends)))[self._tokens], (0, self._length)
        )
        hashes = np.zeros(len(self._tokens), np.uint64)
        is_truncated = np.zeros(len(self._tokens), bool)
        for offset in range(self._length):
            hashes *= _HASH_FACTOR
            hashes += token_hashes[offset : offset + len(hashes)]
            is_truncated[np.maximum(page_ends - offset, 0)] = True
        return pa.array(hashes.view(np.int64), mask=is_truncated)

    def count_pages(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct passage hash and its distinct page count, computed with a suffix array."""
        starts, n_pages = count_substring_owners(
            self._tokens, self._owners, self._length
        )
        passages = self._passages.take(starts)
        return (
            passages.drop_null().to_numpy(),
            n_pages[passages.is_valid().to_numpy(zero_copy_only=False)],
        )

    def _locate(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset of every occurrence of ``passages`` and the index of the matching passage."""
        passage_indices = (
            pc.index_in(self._passages, pa.array(passages)).fill_null(-1).to_numpy()
        )
        starts = (passage_indices >= 0).nonzero()[0]
        return starts, passage_indices[starts].astype(np.int64)

    def _covered_blocks(self, starts: np.ndarray) -> np.ndarray:
        """Return a mask of blocks whose words are mostly covered by the passages beginning at ``starts``."""
        covered = np.zeros(len(self._tokens), bool)
        for offset in range(self._length):
            covered[starts + offset] = True
        prefix_sums = sizes_to_offsets(covered)
        n_covered = (
            prefix_sums[self._block_starts + self._block_sizes]
            - prefix_sums[self._block_starts + 1]
        )
        return 2 * n_covered >= self._block_sizes

    def main_texts(self, passages: np.ndarray, is_template: np.ndarray) -> pa.Table:
        """Return each page's main ``text``, ``n_blocks`` and the number of blocks covered by recurring ``passages``."""
        starts, passage_indices = self._locate(passages)
        recurring_mask = self._covered_blocks(starts)
        template_mask = self._covered_blocks(starts[is_template[passage_indices]])
        zones, containers = (
            self._blocks.field(name).to_numpy() for name in ("zone", "container")
        )
        is_content = np.zeros(len(self._blocks), bool)
        sizes = self._block_sizes
        for page in (
            slice(start, end)
            for start, end in pairwise(self._first_blocks.tolist())
            if end > start
        ):
            is_content[page] = _select_content_blocks(
                zones[page],
                containers[page],
                sizes[page],
                recurring_mask[page],
                template_mask[page],
            )
        lines = pa.ListArray.from_arrays(
            sizes_to_offsets(is_content)[self._first_blocks],
            self._blocks.field("text").filter(is_content),
        )
        return pa.table(
            {
                "text": pc.binary_join(lines, "\n"),
                "n_blocks": np.diff(self._first_blocks),
                "n_recurring_blocks": np.diff(
                    sizes_to_offsets(recurring_mask)[self._first_blocks]
                ),
            }
        )


def _select_content_blocks(
    zones: np.ndarray,
    containers: np.ndarray,
    sizes: np.ndarray,
    is_recurring: np.ndarray,
    is_template: np.ndarray,
) -> np.ndarray:
    """Return a mask of the main content blocks of one page.

    Only blocks in the page's highest-priority zone are eligible. Unique blocks are kept, and recurring blocks only
    inside the article. If the markup declares no article, the container with the most text is used. A page that is
    entirely template is treated as a duplicate on a host of duplicate pages, so its article is kept.
    """
    eligible = zones == max(zones.max(), UNDECLARED)
    if (eligible & ~is_template).any():
        eligible &= ~is_template
    if zones.max() == ARTICLE:
        return eligible
    article_container = np.bincount(
        containers, sizes * eligible * np.where(is_recurring, _RECURRING_WEIGHT, 1)
    ).argmax()
    return eligible & (~is_recurring | (containers == article_container))
