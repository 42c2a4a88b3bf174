"""Word and prefix features for text classification.

Words are lowercased runs of letters and digits. Prefixes end in a hyphen, as in ``idio-``, and let a model
generalise to unseen forms of a word. Both are called terms. A term that occurs more than once in a text
yields a second feature, as in ``idio-+``, which distinguishes repeated use from an incidental match.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulseloom.llm.tasks import sizes_to_offsets, concat_ranges, find_run_starts

PREFIX_LENGTHS = (4, 5, 6, 7)
REPEATED = "+"


def _extract_token_terms(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract all terms from the whitespace-free ``tokens``, returning (source token indices, terms)."""
    words_by_token = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM\pN]+")
    words = words_by_token.flatten()
    token_indices = words_by_token.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    chunks = [(token_indices[lengths > 0], words.filter(lengths > 0))]
    for length in PREFIX_LENGTHS:
        prefixes = pc.utf8_replace_slice(
            words.filter(lengths >= length), length, np.iinfo(np.int32).max, "-"
        )
        chunks.append((token_indices[lengths >= length], prefixes))
    return np.concatenate([indices for indices, _ in chunks]), pa.concat_arrays(
        [terms for _, terms in chunks]
    )


def _pack_term_occurrences(
    tokens_by_text: pa.ListArray,
    tokens: pa.DictionaryArray,
    token_indices: np.ndarray,
    term_ids: np.ndarray,
) -> np.ndarray:
    """Return all term occurrences as sorted ``text_index << 32 | term_id`` keys.

    Token ``token_indices[i]`` contains term ``term_ids[i]``. Entries with a term id of -1 are ignored.
    """
    token_indices = token_indices[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    term_counts = np.bincount(token_indices, minlength=len(tokens.dictionary))
    tokens = tokens.indices.to_numpy()
    matched_positions = term_counts.astype(bool)[tokens].nonzero()[0]
    tokens = tokens[matched_positions]
    text_indices = (
        sizes_to_offsets(tokens_by_text.value_lengths()).searchsorted(
            matched_positions, "right"
        )
        - 1
    )
    term_ids_by_token = term_ids[token_indices.argsort(kind="stable")]
    occurrences = (
        np.repeat(text_indices << 32, term_counts[tokens])
        | term_ids_by_token[
            concat_ranges(sizes_to_offsets(term_counts)[tokens], term_counts[tokens])
        ]
    )
    occurrences.sort()
    return occurrences


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def expand_with_prefixes(words: Sequence[str]) -> pa.Array:
    """Return the words and their prefixes, deduplicated."""
    return _extract_token_terms(pa.array(words, pa.string()))[1].unique()


def find_feature_occurrences(
    texts: pa.Array, features: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the distinct (text, feature) pairs as two index arrays, followed by the feature names.

    Uses ``features`` if given, otherwise all features found in ``texts``. Each distinct token is analysed once.
    """
    tokens_by_text = pc.ascii_split_whitespace(texts)
    tokens = tokens_by_text.flatten().dictionary_encode()
    token_indices, token_terms = _extract_token_terms(tokens.dictionary)
    terms = (
        token_terms if features is None else pc.utf8_rtrim(features, REPEATED)
    ).unique()
    occurrences = _pack_term_occurrences(
        tokens_by_text, tokens, token_indices, _lookup_indices(token_terms, terms)
    )
    run_starts = find_run_starts(occurrences)
    distinct_keys = occurrences[run_starts]
    repeated_keys = occurrences[
        run_starts[np.diff(run_starts, append=len(occurrences)) > 1]
    ]

    repeated_term_ids, repeated_indices = np.unique(
        repeated_keys.astype(np.int32), return_inverse=True
    )
    feature_names = pa.concat_arrays(
        [
            terms,
            pc.binary_join_element_wise(terms.take(repeated_term_ids), REPEATED, ""),
        ]
    )
    text_indices = np.concatenate([distinct_keys, repeated_keys]) >> 32
    feature_ids = np.concatenate(
        [distinct_keys.astype(np.int32), repeated_indices.astype(np.int32) + len(terms)]
    )
    if features is None:
        return text_indices, feature_ids, feature_names
    feature_ids = _lookup_indices(feature_names, features)[feature_ids]
    return text_indices[feature_ids >= 0], feature_ids[feature_ids >= 0], features
