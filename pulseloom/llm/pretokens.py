"""Split texts into pre-tokens, the segments within which byte-level BPE applies merges.

Pre-tokens are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
Whether a pre-token starts at a character depends only on the neighbouring characters, so all boundaries in a
batch are found with vectorised operations, and the result is a zero-copy view of the batch's bytes.
"""

import re
import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from pulseloom.llm.tasks import binary_array, bytes_and_offsets, concat_ranges

OTHER, LETTER, NUMBER, SPACE = range(4)

# English contraction suffixes that, with their leading apostrophe, form separate pre-tokens.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@cache
def character_kinds() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses the Unicode version of ``tokenizers``, the library that defines the tokeniser file format.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    all_chars = code_points.tobytes().decode("utf-32-le")
    char_classes = np.full(len(code_points), OTHER, np.uint8)
    for run, (start, end) in Split(
        Regex(r"[^\p{L}\p{N}\s]+"), "removed"
    ).pre_tokenize_str(all_chars):
        char_classes[start:end] = LETTER
        for char_class, negated_pattern in ((NUMBER, r"\P{N}+"), (SPACE, r"\S+")):
            for _, (sub_start, sub_end) in Split(
                Regex(negated_pattern), "removed"
            ).pre_tokenize_str(run):
                char_classes[start + sub_start : start + sub_end] = char_class
    return char_classes


def _classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Label each byte of UTF-8 ``data`` with the class of the character it belongs to."""
    byte_classes = char_classes[:256].take(data)
    non_ascii = (data >= 0x80).nonzero()[0]
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_classes[non_ascii] = np.repeat(
        char_classes[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return byte_classes


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    """Return the start and end offsets of the special tokens in each text, using leftmost-longest matching."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or b"(?!)"
    )
    text_bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist())
    return np.array(
        [
            match.span()
            for bounds in text_bounds
            for match in pattern.finditer(data, *bounds)
        ],
        int,
    ).reshape(-1, 2)


def _split_contractions(
    data: np.ndarray, is_start: np.ndarray, is_boundary: np.ndarray
) -> None:
    """Update ``is_start`` in place so that each contraction is a separate pre-token.

    An apostrophe only begins a contraction if it already starts a pre-token.
    """
    apostrophes = ((data == ord("'")) & is_start[:-1]).nonzero()[0]
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True


def split(
    texts: pa.Array, char_classes: np.ndarray, special_tokens: Sequence[bytes]
) -> pa.ListArray:
    """Split each text into pre-tokens. Special tokens are kept whole and act as hard boundaries."""
    data, offsets = bytes_and_offsets(texts)
    special_spans = _find_special_token_spans(data, offsets, special_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[special_spans] = True

    byte_classes = _classify_bytes(data, char_classes)
    is_start = is_boundary.copy()
    is_start[1:-1] |= (byte_classes[1:] != byte_classes[:-1]) & (data[:-1] != ord(" "))
    # Split off the last character of a whitespace run that precedes non-whitespace: an ASCII space prefixes the
    # next pre-token, while any other whitespace character becomes a separate pre-token.
    is_last_space = (
        (byte_classes[:-1] == SPACE) & (byte_classes[1:] != SPACE) & ~is_boundary[1:-1]
    )
    multibyte_ends = (is_last_space & (data[:-1] >= 0x80)).nonzero()[0]
    is_last_space[multibyte_ends] = False
    is_last_space[multibyte_ends - np.where(data[multibyte_ends - 1] >= 0xC0, 1, 2)] = (
        True
    )
    is_start[: len(is_last_space)] |= is_last_space

    _split_contractions(data, is_start, is_boundary)
    is_start[
        concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False
    split_offsets = is_start.nonzero()[0]
    return pa.ListArray.from_arrays(
        split_offsets.searchsorted(offsets).astype(np.int32),
        binary_array(data, split_offsets),
    )
