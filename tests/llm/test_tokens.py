"""Test BPE encoding, decoding and token counts against the tokenizers library."""

import json
import os
import struct
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pulseloom.llm import bpe, queries, token_counts
from pulseloom.llm.pair_index import PairIndex
from pulseloom.llm.vocabulary import load_vocabulary
from pulseloom.sources.literals import create_dataframe
from tests.builders import collect_as_map
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    count_rows_by,
    make_doc,
    create_documents_df,
    make_edge_case_docs,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

FRAGMENTS = [*"'''   \n\tstmdarevl1².!é😀中\u00a0\u2003\u0085\x1c\u0301"]
FRAGMENTS += ["'re", "'ll", "'S", "<|endoftext|>", "<|end", "oftext|>"]
TEXTS = [
    "It's  done,\n\n they'll say<|endoftext|> 12,5 €  ",
    "a" * 20_001,
    " " * 999 + "=" * 777,
]
# Special tokens and contractions must not match across document boundaries.
TEXTS += ["x<|end", "oftext|>'", "s"]
ROWS = [
    *(make_doc(*id_and_text) for id_and_text in enumerate(TEXTS)),
    *make_edge_case_docs(),
]


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def vocabulary():
    return queries.read_vocabulary()


def encode_token_ids(tokenizer, text):
    return tuple(tokenizer.encode(text or "", add_special_tokens=False).ids)


@settings(deadline=None, max_examples=500, database=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=5,
    )
)
def test_pretokens_and_merges_match_reference(library, vocabulary, texts):
    for text, pretokens in zip(
        texts, vocabulary.pretokens(pa.array(["skipped", *texts])[1:]), strict=True
    ):
        regular_pretokens = pretokens.values.filter(
            vocabulary.special_id(pretokens.values).is_null()
        )
        parts = text.split("<|endoftext|>")
        expected = [
            part[start:end].encode()
            for part in parts
            for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(part)
        ]
        assert (
            regular_pretokens.to_pylist() == expected
            and len(pretokens) - len(regular_pretokens) == len(parts) - 1
        )
        merged_ids = (
            PairIndex(regular_pretokens, vocabulary).merge_all().flatten().to_pylist()
        )
        assert merged_ids == [
            token_id for part in parts for token_id in encode_token_ids(library, part)
        ]


def test_pretokenization_matches_reference_across_code_points(library, vocabulary):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), 0x10FFFF]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}." for code_point in code_points
    )
    expected = [
        len(pretoken) for pretoken, _ in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert list(map(len, vocabulary.pretokens(pa.array([text]))[0].as_py())) == expected


@pytest.mark.parametrize("index_bytes", [50, 2**23])
def test_edge_case_encodings_match_reference_and_round_trip(
    spark, library, vocabulary, index_bytes
):
    encoded_df = bpe.encode(
        with_conflicting_columns(create_documents_df(spark, ROWS)),
        vocabulary,
        index_bytes=index_bytes,
    )
    actual = Counter(
        (doc_id, tuple(ids), text)
        for doc_id, ids, text in bpe.decode(encoded_df, vocabulary).collect()
    )
    assert actual == Counter(
        (row[0], encode_token_ids(library, row[1]), row[1] or "") for row in ROWS
    )


def test_decoding_packed_ids_matches_encode_and_decode(spark, vocabulary):
    docs_df = create_documents_df(spark, ROWS)
    two_step_df = bpe.decode(bpe.encode(docs_df, vocabulary, packed=True), vocabulary)
    assert_same_rows(two_step_df, bpe.encode_and_decode(docs_df, vocabulary))


def test_decoding_skips_unknown_ids_and_replaces_truncated_utf8(
    spark, library, vocabulary
):
    truncated_ids = list(encode_token_ids(library, "a😀"))[:-1]
    rows = [(1, truncated_ids), (2, [64, None, -1, 99_999, 65]), (3, None), (4, [])]
    decoded_df = bpe.decode(
        create_dataframe(spark, rows, "doc_id LONG, token_ids ARRAY<INT>"), vocabulary
    )
    assert collect_as_map(decoded_df, "doc_id", "text") == {
        1: library.decode(truncated_ids),
        2: "ab",
        3: "",
        4: "",
    }


def test_invalid_utf8_is_encoded_as_replacement_character(spark, library, vocabulary):
    corrupted_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert collect_as_map(
        bpe.encode(corrupted_df, vocabulary), "doc_id", "token_ids"
    ) == {1: list(encode_token_ids(library, "a\ufffdb"))}


def test_edge_case_token_counts_match_reference(spark, library, vocabulary):
    counts_df = token_counts.count_tokens(
        with_conflicting_columns(create_documents_df(spark, ROWS)),
        vocabulary,
        portion_bytes=500,
    )
    expected = Counter(
        (doc_id, len((text or "").encode()), len(encode_token_ids(library, text)))
        for doc_id, text, *_ in ROWS
    )
    assert count_rows_by(counts_df, "doc_id", "n_bytes", "n_tokens") == expected


def test_whole_token_fast_path_excludes_tokens_unreachable_by_merges(
    spark, path, tmp_path
):
    spec = json.loads(path.read_text(encoding="utf-8"))
    byte_vocab = {
        token: token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token_id < 256
    }
    spec["added_tokens"] = []
    spec["model"] |= {
        "vocab": byte_vocab | {"ab": 256, "bc": 257, "abc": 258},
        "merges": ["a b", "b c", "a bc"],
    }
    (tokenizer_file := tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    small_vocabulary = load_vocabulary(tokenizer_file)
    assert [
        token
        for token in token_counts.prove_whole_tokens(small_vocabulary).to_pylist()
        if len(token) > 1
    ] == [b"ab", b"bc"]
    counts_df = token_counts.count_tokens(
        create_documents_df(spark, [make_doc(1, "abc.bc")]), small_vocabulary
    )
    assert count_rows_by(counts_df, "n_tokens", "n_whole_tokens") == {
        (
            len(encode_token_ids(Tokenizer.from_file(str(tokenizer_file)), "abc.bc")),
            2,
        ): 1
    }


def test_special_tokens_can_be_disabled_and_unsupported_tokenizers_are_rejected(path):
    pretokens = load_vocabulary(path, special_tokens=False).pretokens(
        pa.array(["<|endoftext|>"])
    )
    assert pretokens.to_pylist() == [[b"<|", b"endoftext", b"|>"]]
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(path.with_name("word_bpe_49k.json"))


def test_token_queries_match_reference_for_every_document(spark, library, study_dir):
    texts = collect_as_map(
        queries.read_table(spark, study_dir, "documents"), "doc_id", "text"
    )
    reference_rows = [
        (doc_id, text.encode(), encode_token_ids(library, text))
        for doc_id, text in texts.items()
    ]
    assert count_rows_by(queries.bpe_round_trip(spark, study_dir)) == Counter(
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(text).hexdigest(),
        )
        for doc_id, text, ids in reference_rows
    )
    counts_df = queries.document_tokens(spark, study_dir).drop("n_whole_tokens")
    assert count_rows_by(counts_df) == Counter(
        (doc_id, len(text), len(ids), len(ids) > 1024)
        for doc_id, text, ids in reference_rows
    )
