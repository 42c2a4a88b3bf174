"""Detect and redact credentials using only built-in Spark functions.

A trigram index prefilters the documents for each rule, so its regex only runs on candidates. Rules without
required trigrams, such as one matching any long hexadecimal string, run on every document.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from pulseloom.llm import trigrams
from pulseloom.llm.expressions import let, null_to_empty, prefix_scan
from pulseloom.llm.tasks import ensure_parallelism
from pulseloom.plans.scratch import materialize
from pulseloom.plans.skew import join_lookup


@dataclass(frozen=True)
class SecretRule:
    """Reports leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.

    The pattern must have the same semantics in Python, which derives the trigram query, and Java, which matches it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Generic patterns: assignments to credential-like names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,31}-----)?",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]*"
    ),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)

RULES = BASE_RULES + FORMAT_RULES


def _find_rule_spans(text: Column, rule: SecretRule, rule_order: int) -> Column:
    """Return the spans matched by ``rule``, or null if the pattern does not match.

    Offsets are prefix sums of the lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column) -> Column:
        lengths = zip_with(
            split(text, rule.pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        match_details = arrays_zip(
            matches.alias("match"),
            regexp_extract_all(text, lit(rule.pattern), rule.group).alias("secret"),
            prefix_scan(lengths, lambda acc, x: acc + x).alias("end"),
        )
        spans = transform(
            F.filter(
                match_details, lambda match: length(match["secret"]) >= rule.min_length
            ),
            lambda match: struct(
                (match["end"] - length(match["match"])).alias("start"),
                lit(rule_order).alias("order"),
                match["end"].alias("end"),
                lit(rule.kind).alias("kind"),
            ),
        )
        return when(size(matches) > 0, spans)

    return let(regexp_extract_all(text, lit(rule.pattern), 0), build_spans)


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each input row as a ``record`` struct alongside its secret ``spans``."""
    queries = {
        rule: query
        for rule in rules
        if (query := trigrams.build_trigram_query(rule.pattern)) != trigrams.MATCH_ALL
    }
    if index is None:
        index = trigrams.build_index(
            docs, set().union(*(query.trigrams() for query in queries.values()))
        )
    candidates = materialize(trigrams.find_candidates(index, list(queries.values())))
    doc_bit = trigrams.posting_bit("record.doc_id")
    is_candidate = {
        rule: col("candidates")[i].bitwiseAND(doc_bit) != 0
        for i, rule in enumerate(queries)
    }
    spans_by_rule = (
        when(
            is_candidate.get(rule, lit(True)),
            _find_rule_spans(null_to_empty("record.text"), rule, rule_order),
        )
        for rule_order, rule in enumerate(rules)
    )
    sorted_spans = sort_array(flatten(array_compact(array(*spans_by_rule))))
    records = ensure_parallelism(docs).select(
        struct("*").alias("record"), trigrams.posting_block("doc_id").alias("block")
    )
    return join_lookup(records, candidates, ["block"], None, "left").select(
        "record",
        transform(sorted_spans, lambda span: span.dropFields("order")).alias("spans"),
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, with the ``start``, ``end`` and ``kind`` of each full match.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start, then by rule
    order; spans from different rules may overlap. Null text yields no spans. Rows with null or duplicate ids
    are scanned independently. ``index`` is an optional precomputed ``trigrams.build_index`` result for ``docs``.
    """
    return _with_spans(docs.select("doc_id", "text"), rules, index).select(
        "record.doc_id", "spans"
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    def build_masked_text(encoded: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark for the decoder to consume, so that one in the text is preserved.
            segment = concat(
                lit(BOM_UTF32_BE), substring(encoded, 4 * start + 1, 4 * (end - start))
            )
            return decode(segment, "UTF-32")

        def emit_gap_and_mask(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), lit(mask)),
            )

        return concat_ws(
            "",
            transform(spans, emit_gap_and_mask),
            slice_text(array_max(max_ends), length(text)),
        )

    # UTF-32 is fixed-width, so slicing does not have to scan from the start of the text.
    utf32_text = encode(text, "UTF-32")
    return let(
        utf32_text,
        lambda encoded: let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: build_masked_text(encoded, max_ends),
        ),
    )


def redact(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "[REDACTED]",
    index: DataFrame | None = None,
) -> DataFrame:
    """Replace secrets with ``mask``, merging overlapping spans and keeping all rows and columns of ``docs``.

    Rows without secrets, including those with null text, are unchanged. If ``n_chars`` is present, it is
    recomputed for redacted rows.
    """

    def update_record(text: Column) -> Column:
        record = col("record").withField("text", text)
        if "n_chars" in docs.columns:
            return record.withField(
                "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
            )
        return record

    redacted = let(_mask_spans(col("record.text"), col("spans"), mask), update_record)
    record = when(size("spans") > 0, redacted).otherwise(col("record"))
    return _with_spans(docs, rules, index).select(inline(array(record)))
