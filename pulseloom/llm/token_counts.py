"""Exact token counting with a fast path that skips merging for pre-tokens known to encode as a single token.

A string in the vocabulary does not necessarily encode as a single token, since the merges may segment it differently.
Each vocabulary string is therefore encoded up front, and only those that yield one token use the fast path.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pulseloom.llm.pair_index import PairIndex
from pulseloom.llm.tasks import (
    MEGABYTE,
    map_batches,
    sizes_to_offsets,
    ensure_parallelism,
    sanitize_text,
    chunk_text_batch,
)
from pulseloom.llm.vocabulary import Vocabulary


def prove_whole_tokens(vocabulary: Vocabulary) -> pa.BinaryArray:
    """Return the vocabulary strings that encode as a single token. The result is corpus-independent and cacheable."""
    lengths = PairIndex(vocabulary.tokens, vocabulary).merge_all().value_lengths()
    return vocabulary.tokens.filter(
        pc.or_(
            pc.equal(lengths, 1), vocabulary.special_id(vocabulary.tokens).is_valid()
        )
    )


def _count_chunk_tokens(
    chunk: pa.RecordBatch, vocabulary: Vocabulary, whole_tokens: pa.BinaryArray
) -> pa.RecordBatch:
    pretokens = vocabulary.pretokens(chunk["text"])
    dict_encoded = pretokens.values.dictionary_encode()
    is_whole = pc.is_in(dict_encoded.dictionary, whole_tokens).to_numpy(
        zero_copy_only=False
    )
    token_counts = np.ones(len(is_whole), np.int32)
    token_counts[~is_whole] = (
        PairIndex(dict_encoded.dictionary.filter(~is_whole), vocabulary)
        .merge_all()
        .value_lengths()
    )

    def sum_per_text(pretoken_values: np.ndarray) -> np.ndarray:
        return np.diff(
            sizes_to_offsets(pretoken_values[dict_encoded.indices.to_numpy()])[
                pretokens.offsets.to_numpy()
            ]
        )

    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
            "n_tokens": sum_per_text(token_counts),
            "n_whole_tokens": sum_per_text(is_whole),
        }
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    whole_tokens: pa.BinaryArray | None = None,
    portion_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, including duplicates. Null text counts as empty.

    ``n_whole_tokens`` is the number of tokens counted by the fast path. ``whole_tokens`` is a precomputed result of
    ``prove_whole_tokens``. Each task processes ``portion_bytes`` of text at a time, or a single text if it is longer.
    """
    fast_path_tokens = (
        prove_whole_tokens(vocabulary) if whole_tokens is None else whole_tokens
    )

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (
            _count_chunk_tokens(chunk, vocabulary, fast_path_tokens)
            for chunk in chunk_text_batch(batch, portion_bytes)
        )

    texts = ensure_parallelism(
        docs.select(col("doc_id").cast("long"), sanitize_text("text"))
    )
    return map_batches(
        texts,
        count_batch,
        "doc_id long, n_bytes long, n_tokens long, n_whole_tokens long",
    )
