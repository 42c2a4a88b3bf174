"""An inverted trigram index and the translation of regular expressions into Boolean queries over it.

A text can only match ``secret|token`` if it contains sec, ecr, cre and ret, or tok, oke and ken. Queries may return
false positives but never false negatives. Trigrams are ASCII-only and case-insensitive.
"""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    lit,
    lower,
    map_from_entries,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
)

from pulseloom.llm.expressions import null_to_empty
from pulseloom.llm.tasks import ensure_parallelism

# A subpattern that matches more strings than this is approximated by a query, which may match anything.
_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class Query:
    """A Boolean query over ``terms``: AND if ``needs_all``, otherwise OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, ())


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Iterable[Query]) -> Query:
    terms = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _as_query(known: set[str] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(known)
    )


def _analyze_concatenation(parts: Iterable[set[str] | Query]) -> set[str] | Query:
    """Concatenate the exact strings of adjacent parts up to the size limit, since trigrams may span part boundaries."""
    conjuncts, exact_strings = [], {""}
    for part in parts:
        if isinstance(part, Query):
            conjuncts, exact_strings = [*conjuncts, exact_strings, part], {""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            conjuncts, exact_strings = [*conjuncts, exact_strings], part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_alternation(parts: list[set[str] | Query]) -> set[str] | Query:
    if (
        all(isinstance(part, set) for part in parts)
        and len(exact_strings := set().union(*parts)) <= _MAX_EXACT_STRINGS
    ):
        return exact_strings
    return _any_of(map(_as_query, parts))


def _analyze_node(node: tuple) -> set[str] | Query:
    """Return the exact set of strings a parsed regex node matches if it is small, or else a query all matches satisfy."""
    match node:
        case (syntax.LITERAL, code) if code < 128:
            return {chr(code).lower()}
        case (syntax.RANGE, (first, last)) if last - first < _MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [
                    _analyze_node((syntax.LITERAL, code))
                    for code in range(first, last + 1)
                ]
            )
        case (syntax.IN, members):
            return _analyze_alternation([_analyze_node(member) for member in members])
        case (syntax.BRANCH, (_, branches)):
            return _analyze_alternation(
                [
                    _analyze_concatenation(map(_analyze_node, branch))
                    for branch in branches
                ]
            )
        case (syntax.SUBPATTERN, (*_, subpattern)) | (syntax.ATOMIC_GROUP, subpattern):
            return _analyze_concatenation(map(_analyze_node, subpattern))
        case (
            syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT,
            (min_count, max_count, subpattern),
        ):
            body = _analyze_concatenation(map(_analyze_node, subpattern))
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([{""}, body])
            return _analyze_concatenation(
                [body] * min_count
                if min_count == max_count <= 3
                else [*[body] * min(min_count, 3), MATCH_ALL]
            )
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _):
            return {""}
    return MATCH_ALL


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that matches ``pattern``, or ``MATCH_ALL`` if no trigram is required."""
    parsed = syntax.parse(pattern)
    if parsed.getwidth()[0] == 0:
        raise ValueError(
            f"The pattern {pattern!r} can match without taking a character."
        )
    return _as_query(_analyze_concatenation(map(_analyze_node, parsed)))


def _build_character_class(characters: Iterable[str]) -> str:
    return (
        "["
        + "".join(rf"\x{ord(character):02x}" for character in sorted(set(characters)))
        + "]"
    )


def _build_trie_pattern(strings: Iterable[str]) -> str:
    branches = []
    for first_char, group in groupby(sorted(strings), key=operator.itemgetter(0)):
        suffixes = [string[1:] for string in group if string[1:]]
        branches.append(
            _build_character_class(first_char)
            + (_build_trie_pattern(suffixes) if suffixes else "")
        )
    return f"(?:{'|'.join(branches)})"


def _build_trigram_pattern(trigrams: Iterable[str]) -> str:
    """Build a regex for any of ``trigrams``. Branches are tried in order, so a cheap lookahead guards each group of 12."""
    sorted_trigrams = sorted(trigrams)
    groups = (
        sorted_trigrams[start : start + 12]
        for start in range(0, len(sorted_trigrams), 12)
    )
    return (
        "|".join(
            f"(?={''.join(map(_build_character_class, zip(*group)))}){_build_trie_pattern(group)}"
            for group in groups
        )
        or "(?!)"
    )


def posting_block(doc_id: Column | str) -> Column:
    """Return the index of the block of 64 consecutive IDs that contains the document. A null ID is treated as 0."""
    return shiftright(coalesce(doc_id, lit(0)).cast("long"), 6)


def posting_bit(doc_id: Column | str) -> Column:
    """Return the document's bitmask within its block's postings bitmap."""
    bit_index = pmod(coalesce(doc_id, lit(0)), lit(64)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


def build_index(docs: DataFrame, trigrams: Iterable[str] | None = None) -> DataFrame:
    """Build a ``postings`` bitmap per ``trigram`` and ``block`` of IDs, so no posting list grows with the corpus.

    Only the given ``trigrams`` are indexed; omit them to build a full index that can be reused for future rules.
    Rows with the same ID share their postings, which can cause false positives but never false negatives.
    """
    trigram_pattern = (
        r"\p{ASCII}{3}" if trigrams is None else _build_trigram_pattern(trigrams)
    )
    doc_trigrams = array_distinct(
        regexp_extract_all(
            null_to_empty("text"), lit(f"(?i)(?=({trigram_pattern}))"), 1
        )
    )
    return (
        ensure_parallelism(docs.select("doc_id", "text"))
        .select("doc_id", explode(doc_trigrams).alias("found"))
        .groupBy(
            lower("found").alias("trigram"), posting_block("doc_id").alias("block")
        )
        .agg(bit_or(posting_bit("doc_id")).alias("postings"))
    )


def _evaluate_query(term: Query | str, postings: Column) -> Column:
    if isinstance(term, str):
        return coalesce(postings[term], lit(0))
    combine = Column.bitwiseAND if term.needs_all else Column.bitwiseOR
    return reduce(
        combine, (_evaluate_query(subterm, postings) for subterm in term.terms)
    )


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Evaluate ``queries`` against the index, returning one ``candidates`` bitmap per query for each matching ``block``."""
    query_trigrams = sorted(_all_of(queries).trigrams())
    bitmaps = array(
        *(_evaluate_query(query, col("postings")) for query in queries)
    ).cast("array<long>")
    return (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "postings"))).alias(
                "postings"
            )
        )
        .select("block", bitmaps.alias("candidates"))
        .filter(exists("candidates", lambda bitmap: bitmap != 0))
    )
