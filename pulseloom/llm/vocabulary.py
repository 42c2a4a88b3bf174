"""A byte-level BPE vocabulary, read from a ``tokenizer.json`` file into a few flat arrays."""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulseloom.llm.pretokens import character_kinds, split

NO_RANK = -1

# Bytes that the file encodes as the code point of the same value. The rest map to 256, 257, ... in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """BPE lookup tables. ``tokens`` maps ids to bytes; ``merges`` maps ranks to left, right and merged ids."""

    tokens: pa.BinaryArray
    merges: np.ndarray
    byte_ids: np.ndarray
    special_ids: pa.Int32Array
    sorted_pairs: np.ndarray
    sorted_pair_ranks: np.ndarray
    character_kinds: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``NO_RANK`` if the pair has no merge rule."""
        keys = _pack_pair_keys(left, right)
        indices = self.sorted_pairs.searchsorted(keys)
        return np.where(
            self.sorted_pairs[indices] == keys, self.sorted_pair_ranks[indices], NO_RANK
        )

    def pretokens(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens."""
        return split(
            texts, self.character_kinds, self.tokens.take(self.special_ids).to_pylist()
        )

    def special_id(self, pretokens: pa.BinaryArray) -> pa.Int32Array:
        """Return the special token id of each pre-token, or null if it is not a special token."""
        return self.special_ids.take(
            pc.index_in(pretokens, self.tokens.take(self.special_ids))
        )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported, without normaliser, affixes, dropout or stripping."
        )


def load_vocabulary(path: str | Path, special_tokens: bool = True) -> Vocabulary:
    """Load the vocabulary at ``path``. If ``special_tokens`` is false, special tokens are encoded as ordinary text."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(config)
    vocab = config["model"]["vocab"]
    unprintable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(unprintable_bytes, 256)
    )
    added_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    tokens = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in vocab.items()
    } | added_tokens

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = np.array(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        np.int32,
    ).reshape(-1, 3)
    ranks = np.arange(len(merges))
    rank_by_token_id = np.full(max(tokens) + 1, NO_RANK)
    rank_by_token_id[merges[:, 2]] = ranks
    if (rank_by_token_id[merges[:, :2]] >= ranks[:, None]).any():
        raise ValueError(
            "Every merge must rank after the merges that make its two parts."
        )

    keys = _pack_pair_keys(merges[:, 0], merges[:, 1])
    return Vocabulary(
        tokens=pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.binary(),
        ),
        merges=merges,
        byte_ids=np.array(
            [
                vocab[chr(code_point)]
                for code_point in sorted(byte_decoder, key=byte_decoder.get)
            ],
            np.int32,
        ),
        special_ids=pa.array(list(added_tokens) if special_tokens else [], pa.int32()),
        # Append a sentinel larger than any pair key so that searchsorted never returns an out-of-bounds index.
        sorted_pairs=np.append(np.sort(keys), np.iinfo(np.int64).max),
        sorted_pair_ranks=np.append(keys.argsort(), NO_RANK),
        character_kinds=character_kinds(),
    )
