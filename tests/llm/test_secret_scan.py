"""Test the trigram-indexed secret scan against a full regex scan. All credentials in this module are fake."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulseloom.llm import queries, secret_scan, trigrams
from pulseloom.llm.secret_scan import RULES, SecretRule
from tests.builders import collect_as_map
from tests.llm.corpus import (
    count_rows_by,
    make_doc,
    create_documents_df,
    make_edge_case_docs,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

# Fake credentials in the formats that the rules detect, plus near misses.
TEXTS = [
    "é😀 Token = \"0123456789abcdef0123\" and API_KEY:'made/up+value=', apikey=short",
    "token=secret = madeupmadeupmadeup passwd=elevenchars pAssWord=twelve_chars",
    f"AKIA{'X' * 13} AKIA{'X' * 14} secret={'AKIA' + 'Q' * 16} akia{'X' * 16} toKen=madeupmadeupmadeup",
    f"{'f' * 15} {'f' * 16}g{'0' * 17}",
    f"ghp_{'x' * 36} xoxb-made-up-for-a-test sk_live_{'x' * 24} AIza{'x' * 35} eyJmadeupxx.eyJmadeupxx.sig",
    "-----BEGIN MADE UP PRIVATE KEY-----\nbWFkZSB1cA==\n-----END MADE UP PRIVATE KEY----- db://me:madeup@host/x",
    "the password is not here, nor is a token",
    f"{'ab' * 10} " * 5000,
]
ROWS = [
    *(make_doc(i * 37 - 70, text) for i, text in enumerate(TEXTS)),
    *make_edge_case_docs(),
    make_doc(None, TEXTS[0]),
]


def find_reference_spans(text, rules=RULES):
    spans = [
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple((start, end, kind) for start, _, end, kind in sorted(spans))


def collect_spans(spans_df):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans))) for row in spans_df.collect()
    )


def matches_term(term, text):
    if isinstance(term, str):
        return term in text.lower()
    return (all if term.needs_all else any)(
        matches_term(subterm, text) for subterm in term.terms
    )


# Hypothesis cannot generate matches for possessive quantifiers.
PATTERNS = [rule.pattern for rule in RULES if not re.search(r"[+*}]\+", rule.pattern)]
PATTERNS += r"ab(cd)?ef a(bc|de)+f[gh]i (abc){2,}x{3}y{0,2}z abc|d ab[^c]def.ghi [a-c][d-f][g-i]jk aéb".split()


@settings(deadline=None, max_examples=300, database=None)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(data):
    pattern = data.draw(st.sampled_from(PATTERNS))
    assert matches_term(
        trigrams.build_trigram_query(pattern),
        data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True)),
    )


def test_queries_are_selective_when_trigrams_are_required():
    query = trigrams.build_trigram_query("(?i)api_?key|token")
    assert (
        matches_term(query, "APIKEY")
        and matches_term(query, "tok oke ken")
        and not matches_term(query, "api key tok ken")
    )
    assert (
        trigrams.build_trigram_query("[0-9a-f]{16,}")
        == trigrams.build_trigram_query("abc|d")
        == trigrams.MATCH_ALL
    )
    with pytest.raises(ValueError, match="without taking a character"):
        trigrams.build_trigram_query("(abc)*")


def test_only_documents_with_required_trigrams_are_candidates(spark):
    texts = {0: "a TOKEN", 1: "tok ken", 3: "toke oken", 127: "secret", 200: "tok"}
    docs_df = create_documents_df(
        spark, [make_doc(*id_and_text) for id_and_text in texts.items()]
    )
    trigram_queries = [
        trigrams.build_trigram_query("token"),
        trigrams.build_trigram_query("secret"),
    ]
    assert collect_as_map(
        trigrams.find_candidates(trigrams.build_index(docs_df), trigram_queries),
        "block",
        "candidates",
    ) == {
        0: [0b1001, 0],
        1: [0, -(2**63)],
    }


@pytest.mark.parametrize("size", ["small", "large"])
def test_spans_match_full_scan(sessions, size):
    docs_df = with_conflicting_columns(create_documents_df(sessions[size], ROWS))
    assert collect_spans(secret_scan.find_secrets(docs_df)) == Counter(
        (row[0], find_reference_spans(row[1])) for row in ROWS
    )
    assert {kind for text in TEXTS for *_, kind in find_reference_spans(text)} == {
        rule.kind for rule in RULES
    }


@pytest.mark.parametrize("pattern", ["made-?up", r"\d{5}"])
def test_new_rule_finds_same_spans_with_or_without_prebuilt_index(spark, pattern):
    docs_df = create_documents_df(spark, ROWS[:7])
    rules = [SecretRule("new", pattern)]
    expected = Counter(
        (row[0], find_reference_spans(row[1], rules)) for row in ROWS[:7]
    )
    for index in (trigrams.build_index(docs_df), None):
        assert (
            collect_spans(secret_scan.find_secrets(docs_df, rules, index)) == expected
        )


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_data(spark):
    redactions = {
        f"\ufeff😀 token={'a1' * 10}\ufeff, {'b' * 16}": "\ufeff😀 [REDACTED]\ufeff, [REDACTED]",
        TEXTS[-1]: "[REDACTED] " * 5000,
    }
    input_rows, expected_rows = (
        [*make_edge_case_docs(), *(make_doc(1, text) for text in texts)]
        for texts in (redactions, redactions.values())
    )
    docs_df, expected_df = (
        with_conflicting_columns(create_documents_df(spark, rows))
        for rows in (input_rows, expected_rows)
    )
    redacted_df = secret_scan.redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes and count_rows_by(
        redacted_df
    ) == count_rows_by(expected_df)


def test_secret_spans_query_lists_spans_for_every_document(spark, study_dir):
    texts = collect_as_map(
        queries.read_table(spark, study_dir, "documents"), "doc_id", "text"
    )
    expected = {
        doc_id: ",".join(
            "{2}:{0}:{1}".format(*span) for span in find_reference_spans(text)
        )
        for doc_id, text in texts.items()
    }
    assert collect_as_map(
        queries.secret_spans(spark, study_dir), "doc_id", "spans"
    ) == expected and any(expected.values())
