"""Test quality metrics against a reference implementation, and cutoffs against exact binomial sums and unseen data."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import avg, col, lit

from pulseloom.llm import binomial, quality, queries
from pulseloom.sources.literals import create_dataframe
from tests.builders import collect_as_map, collect_records
from tests.llm.corpus import (
    count_rows_by,
    make_doc,
    create_documents_df,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
    split_words,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

SYMBOL_RULES = [
    quality.QualityRule(
        "symbol_share", "n_symbols", "word_chars", loosest=0.5, strictest=0.01
    )
]
METRICS_SCHEMA = "doc_id LONG, stratum STRING, n_symbols LONG, word_chars LONG, text_hash LONG, base_failed BOOLEAN"


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
        not base_failed,
    )


def exact_binomial_cdf(events, trials, rate):
    rate = Fraction(rate).limit_denominator(10**9)
    return float(
        sum(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(events + 1)
        )
    )


def create_labelled_metrics(spark, rows):
    """Build metrics and labels DataFrames from (stratum, symbols per 1,000 characters, quality, text hash) rows."""
    metrics = [
        (doc_id, stratum, n_symbols, 1000, text_hash, False)
        for doc_id, (stratum, n_symbols, _, text_hash) in enumerate(rows)
    ]
    labels = [(doc_id, label) for doc_id, (_, _, label, _) in enumerate(rows)]
    return create_dataframe(spark, metrics, METRICS_SCHEMA), create_dataframe(
        spark, labels, "doc_id LONG, quality INT"
    )


def test_metrics_match_reference_and_only_base_rules_apply_without_labels(spark):
    texts = [
        "a " * 9,
        f"{generate_text(5, 8)} x\n{generate_text(5, 8)} {generate_text(6)} {generate_text(5, 7)}",
        f"{generate_text(7, 15)} {generate_text(8, 70)} {generate_text(7, 15)}",
        f"{generate_text(7, 15)} {generate_text(8, 69)} {generate_text(7, 15)}",
        "same\nsame\n \n \nsame \nsame\r\n<b>#1 & 5% | *$</b>\nsame",
        generate_text(9, 19),
        generate_text(9, 20),
    ]
    rows = [
        *make_edge_case_docs(),
        *(make_doc(*id_and_text) for id_and_text in enumerate(texts)),
    ]
    decisions_df = quality.assess(
        with_conflicting_columns(create_documents_df(spark, rows)),
        create_labelled_metrics(spark, [])[1],
    )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    assert count_rows_by(decisions_df, "doc_id", *columns) == Counter(
        (row[0], *compute_reference_metrics(row[1])) for row in rows
    )


def test_binomial_tails_and_bounds_match_exact_sums(spark):
    cases = [(0, 1), (0, 59), (3, 20), (3, 21), (22, 500), (30, 30), (290, 1600)]
    events, trials = col("events"), col("trials")
    result_df = create_dataframe(spark, cases, "events LONG, trials LONG").select(
        events,
        trials,
        binomial.lower_tail(events, trials, lit(0.2)),
        binomial.upper_bound(events, trials, 0.05),
    )
    for events, trials, tail, bound in result_df.collect():
        assert tail == pytest.approx(exact_binomial_cdf(events, trials, 0.2), rel=1e-9)
        if events == trials:
            assert bound == 1
        else:
            assert exact_binomial_cdf(events, trials, round(bound, 7)) == pytest.approx(
                0.05, 1e-4
            )


def test_cutoffs_are_calibrated_per_stratum_with_enough_labels(spark):
    def make_stratum_rows(name, n_good, good_symbols, bad_symbols, distinct=True):
        good_rows = [(name, good_symbols, 1, i * distinct) for i in range(n_good)]
        return [*good_rows, (name, bad_symbols, 0, -1), (name, bad_symbols, None, -2)]

    # With five strata, each gets a significance level of 0.01, and 0.95 ** 90 < 0.01 < 0.95 ** 89.
    rows = [
        *make_stratum_rows("prose", 90, 0, 60),
        *make_stratum_rows("code", 90, 100, 400),
        *make_stratum_rows(None, 90, 0, 60),
        *make_stratum_rows("rare", 89, 0, 400),
        *make_stratum_rows("copies", 500, 0, 400, distinct=False),
    ]
    metrics_df, labels_df = create_labelled_metrics(spark, rows)
    calibration_df = quality.calibrate_cutoffs(metrics_df, labels_df, SYMBOL_RULES)
    cutoffs = collect_as_map(calibration_df, "stratum", "cutoffs.symbol_share")
    assert (
        cutoffs.keys() == {"prose", "code", None}
        and cutoffs["prose"] < 0.06 < 0.1 < cutoffs["code"] < 0.4
    )
    rejected_df = quality.apply_cutoffs(
        metrics_df, calibration_df, SYMBOL_RULES
    ).filter("NOT kept")
    assert count_rows_by(rejected_df, "stratum", "n_symbols") == {
        ("prose", 60): 2,
        ("code", 400): 2,
        (None, 60): 2,
    }


def test_false_rejection_rate_stays_within_limit_when_classes_overlap(spark):
    rng = random.Random(3)
    rows = [
        (f"stratum {stratum}", n_symbols, label, i * 2 + label)
        for stratum in range(12)
        for i in range(400)
        for label, n_symbols in ((1, rng.randint(1, 200)), (0, rng.randint(150, 250)))
    ]
    calibration_rows = collect_records(
        quality.calibrate_cutoffs(
            *create_labelled_metrics(spark, rows),
            SYMBOL_RULES,
            max_false_rejection=0.15,
        )
    )
    assert len(calibration_rows) == 12
    for row in calibration_rows:
        true_risk = (
            sum(
                n_symbols / 1000 > row["cutoffs"]["symbol_share"]
                for n_symbols in range(1, 201)
            )
            / 200
        )
        assert 0 < true_risk <= 0.15 and row["risk_bound"] <= 0.15
        assert (
            exact_binomial_cdf(row["good_rejected"], row["n_good"], 0.15) <= 0.05 / 12
        )


def test_quality_query_keeps_good_documents_and_rejects_bad_ones(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    decisions_df = queries.quality_rules(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates_df = (
        decisions_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")).alias("share"))
    )
    pass_rates = collect_as_map(pass_rates_df, "quality", "share")
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1
