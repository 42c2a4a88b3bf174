"""Byte-level BPE encoding and decoding of whole texts, without a shuffle.

Each task processes its partition in chunks of bounded size. A chunk's distinct pre-tokens are loaded into a single
pair occurrence index, which applies each merge to all of its positions at once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pulseloom.llm.pair_index import PairIndex
from pulseloom.llm.tasks import (
    MEGABYTE,
    binary_array,
    bytes_and_offsets,
    map_batches,
    chunk_slices,
    ensure_parallelism,
    sanitize_text,
    chunk_text_batch,
)
from pulseloom.llm.vocabulary import Vocabulary

INDEX_BYTES = 8 * MEGABYTE
_PACKED_ID_DTYPE = np.dtype("<u4")


def _encode_pretokens(
    pretokens: pa.BinaryArray, vocabulary: Vocabulary
) -> pa.ListArray:
    special_ids = vocabulary.special_id(pretokens)
    special_id_lists = pa.ListArray.from_arrays(
        np.arange(len(pretokens) + 1, dtype=np.int32), special_ids.fill_null(0)
    )
    return pc.if_else(
        special_ids.is_valid(),
        special_id_lists,
        PairIndex(pretokens, vocabulary).merge_all(),
    )


def _encode_chunk(
    chunk: pa.RecordBatch, vocabulary: Vocabulary, packed: bool
) -> Iterator[pa.RecordBatch]:
    sub_batches = chunk_text_batch(chunk, MEGABYTE)
    pretoken_arrays = [
        vocabulary.pretokens(sub_batch["text"]) for sub_batch in sub_batches
    ]
    dict_encoded = (
        pa.chunked_array([pretokens.values for pretokens in pretoken_arrays])
        .dictionary_encode()
        .combine_chunks()
    )
    ids_by_dict_index = _encode_pretokens(dict_encoded.dictionary, vocabulary)
    start = 0
    for sub_batch, pretokens in zip(sub_batches, pretoken_arrays):
        ids_by_pretoken = ids_by_dict_index.take(
            dict_encoded.indices.slice(start, len(pretokens.values))
        )
        start += len(pretokens.values)
        offsets = ids_by_pretoken.offsets.take(pretokens.offsets)
        if packed:
            ids = binary_array(
                ids_by_pretoken.values.to_numpy().astype(_PACKED_ID_DTYPE),
                offsets.to_numpy() * _PACKED_ID_DTYPE.itemsize,
            )
        else:
            ids = pa.ListArray.from_arrays(offsets, ids_by_pretoken.values)
        yield pa.record_batch({"doc_id": sub_batch["doc_id"], "token_ids": ids})


def _encode_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, packed: bool, index_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batch(batch, index_bytes):
        yield from _encode_chunk(chunk, vocabulary, packed)


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return ensure_parallelism(
        docs.select(col("doc_id").cast("long"), sanitize_text("text"))
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, including duplicates. No ids are added, truncated or padded.

    The ids are an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers. Null and
    empty texts yield no ids. Each pair index covers ``index_bytes`` of text, or a single text if that is longer;
    this setting trades memory for speed and does not affect the result.
    """
    encode_fn = partial(
        _encode_batch, vocabulary=vocabulary, packed=packed, index_bytes=index_bytes
    )
    return map_batches(
        _prepare_documents(docs),
        encode_fn,
        f"doc_id long, token_ids {'binary' if packed else 'array<int>'}",
    )


def _unpack_token_ids(ids: pa.Array) -> pa.ListArray:
    if pa.types.is_list(ids.type):
        return ids.fill_null([])
    data, offsets = bytes_and_offsets(ids.fill_null(b""))
    if (offsets % _PACKED_ID_DTYPE.itemsize).any():
        raise ValueError("Packed token ids must have four bytes each.")
    return pa.ListArray.from_arrays(
        (offsets // _PACKED_ID_DTYPE.itemsize).astype(np.int32),
        data.view(_PACKED_ID_DTYPE),
    )


def _decode_token_ids(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.StringArray:
    flat_ids = ids.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
    data, offsets = bytes_and_offsets(
        tokens.take(pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens))))
    )
    row_offsets = ids.offsets.to_numpy()
    text_bytes = binary_array(data, offsets[row_offsets - row_offsets[0]])
    return pa.array(
        [text.decode(errors="replace") for text in text_bytes.to_pylist()], pa.string()
    )


def _decode_batch(
    batch: pa.RecordBatch, tokens: pa.BinaryArray
) -> Iterator[pa.RecordBatch]:
    ids = _unpack_token_ids(batch["token_ids"])
    for row_slice in chunk_slices(ids.value_lengths().to_numpy(), MEGABYTE // 4):
        yield batch[row_slice].append_column(
            "text", _decode_token_ids(ids[row_slice], tokens)
        )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the decoded ``text``, including special tokens. The ids may be packed.

    Null and unknown ids are skipped, a null sequence decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    sequences = encoded_df.select("doc_id", "token_ids")
    decode_fn = partial(_decode_batch, tokens=vocabulary.tokens)
    return map_batches(sequences, decode_fn, f"{sequences.schema.toDDL()}, text string")


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Run a packed ``encode`` followed by ``decode``, using one Python process per task instead of two."""

    def round_trip_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for encoded_batch in _encode_batch(batch, vocabulary, True, index_bytes):
            yield from _decode_batch(encoded_batch, vocabulary.tokens)

    return map_batches(
        _prepare_documents(docs),
        round_trip_batch,
        "doc_id long, token_ids binary, text string",
    )
