"""Document quality filters with cutoffs calibrated to bound the false rejection rate.

All rules are tightened together over a predefined sequence of strictness levels, so every labelled document
serves as holdout data. Within each stratum, an exact binomial test certifies the levels whose false rejection
rate is significantly below the limit. Fixed-sequence testing needs no multiple-testing correction across levels,
and a Bonferroni correction splits the significance level across strata. Any certified level may then be used.

Only built-in Spark functions are used. Texts are read once and never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    concat_ws,
    count_if,
    floor,
    get,
    lead,
    least,
    length,
    lit,
    regexp_count,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from pulseloom.llm import binomial
from pulseloom.llm.expressions import (
    WORD_PATTERN,
    null_safe_key,
    index_range,
    let,
    null_to_empty,
    split_words,
)
from pulseloom.llm.tasks import ensure_parallelism
from pulseloom.plans.scratch import materialize
from pulseloom.plans.skew import join_lookup

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
NUM_STRICTNESS_LEVELS = 64


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose ``count / per`` ratio exceeds a cutoff between ``loosest`` and ``strictest``."""

    name: str
    count: str
    per: str
    loosest: float
    strictest: float

    def rejects(self, cutoff: Column) -> Column:
        return try_divide(self.count, self.per) > cutoff

    def cutoff(self, level: Column) -> Column:
        return self.loosest * F.pow(
            self.strictest / self.loosest, level / (NUM_STRICTNESS_LEVELS - 1)
        )


RULES = (
    QualityRule(
        "symbol_share", "n_symbols", "word_chars", loosest=0.5, strictest=0.002
    ),
    QualityRule(
        "capital_share", "n_capitals", "word_chars", loosest=0.9, strictest=0.1
    ),
    QualityRule(
        "duplicate_line_share", "n_dup_lines", "n_lines", loosest=0.95, strictest=0.3
    ),
    QualityRule("word_length", "word_chars", "n_words", loosest=40, strictest=8),
)


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in ``windows``."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda total, count: total + count)

    indexed_ngrams = transform(
        windows, lambda window, i: struct(window.alias("words"), i.alias("start"))
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(
        has_repeats,
        let(let(sort_array(indexed_ngrams), find_repeated_starts), count_covered_words),
    ).otherwise(0)


def _word_counts(all_words: Column) -> Column:
    windows = transform(
        index_range(size(all_words) - WINDOW_WORDS + 1),
        lambda start: concat_ws(
            " ", *(get(all_words, start + offset) for offset in range(WINDOW_WORDS))
        ),
    )
    return struct(
        size(all_words).alias("n_words"),
        length(concat_ws("", all_words)).alias("word_chars"),
        let(windows, _count_repeated_ngram_words).alias("n_repeat_words"),
    )


def compute_quality_metrics(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Compute the metrics used by the quality rules for each row of ``docs``. Null text is treated as empty.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a repeated 8-gram. ``base_failed`` flags documents that are rejected regardless of
    calibration: those with fewer than 20 words or more than 30 percent repeated words.
    """
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    texts = ensure_parallelism(
        docs.select(
            "doc_id",
            col(stratum_col).alias("stratum"),
            null_to_empty("text").alias("text"),
        )
    )
    parsed = texts.withColumns(
        {"words": let(split_words(text), _word_counts), "lines": lines}
    )
    metric_exprs = {
        "n_words": col("words.n_words"),
        "word_chars": col("words.word_chars"),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("words.n_repeat_words"),
        "n_lines": size("lines"),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "text_hash": xxhash64(text),
    }
    metrics = parsed.select(
        "doc_id",
        "stratum",
        *(expr.cast("long").alias(name) for name, expr in metric_exprs.items())
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _count_rejections_by_level(
    metrics: DataFrame, labels: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count distinct good and bad texts by stratum and by the first level that rejects them.

    Texts that no level rejects are assigned level ``NUM_STRICTNESS_LEVELS``.
    """

    def is_rejected_at(level: Column) -> Column:
        return array_contains(
            array(*(rule.rejects(rule.cutoff(level)) for rule in rules)), True
        )

    first_level = NUM_STRICTNESS_LEVELS - size(
        F.filter(index_range(lit(NUM_STRICTNESS_LEVELS)), is_rejected_at)
    )
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    return (
        join_lookup(metrics.filter(~col("base_failed")), valid_labels, ["doc_id"], None)
        .groupBy("stratum", first_level.alias("level"), "text_hash")
        .agg((F.max("quality") == 1).alias("good"))
        .groupBy("stratum", "level")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each stratum's calibrated ``cutoffs`` by rule name, with the supporting holdout statistics.

    With probability ``confidence``, simultaneously across all strata, the combined rules reject at most a
    ``risk_bound`` fraction of the good texts that pass the base rules. This bound never exceeds
    ``max_false_rejection``. The certified level with the highest accuracy on the labelled texts is selected.
    A stratum is omitted if it has too few labels to certify a level, or if no certified level rejects more
    bad texts than good ones. Null is treated as a regular stratum.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad; other values are ignored). Duplicate texts
    are not independent trials, so they count once, as good if any copy is labelled good.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1.")
    counts = materialize(_count_rejections_by_level(metrics, labels, rules))
    alpha = (1 - confidence) / max(counts.select("stratum").distinct().count(), 1)
    stratum_window = Window.partitionBy("stratum")
    level_window = stratum_window.orderBy("level")
    # Counts are constant until the next level that rejects a text. Use the midpoint for a margin on both sides.
    midpoint = floor(
        (col("level") + lead("level", default=NUM_STRICTNESS_LEVELS).over(level_window))
        / 2
    )
    level_stats = counts.select(
        "stratum",
        midpoint.alias("level"),
        F.sum("good").over(stratum_window).alias("n_good"),
        F.sum("good").over(level_window).alias("good_rejected"),
        F.sum("bad").over(level_window).alias("bad_rejected"),
    )
    binomial_args = col("good_rejected"), col("n_good")
    is_certified = (
        binomial.lower_tail(*binomial_args, lit(max_false_rejection)) <= alpha
    )
    gain = col("bad_rejected") - col("good_rejected")
    cutoffs = struct(*(rule.cutoff(col("level")).alias(rule.name) for rule in rules))
    return (
        level_stats.filter(
            (col("level") < NUM_STRICTNESS_LEVELS) & (gain > 0) & is_certified
        )
        .withColumn(
            "choice", row_number().over(stratum_window.orderBy(gain.desc(), "level"))
        )
        .filter(col("choice") == 1)
        .withColumns(
            {
                "risk_bound": binomial.upper_bound(*binomial_args, alpha),
                "cutoffs": cutoffs,
            }
        )
        .drop("choice")
    )


def apply_cutoffs(
    metrics: DataFrame, calibration: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add ``broken_rules``, ``kept`` and the stratum's ``risk_bound`` to ``metrics``.

    Only the base rules apply in strata without calibrated cutoffs.
    """
    join_key = null_safe_key("stratum").alias("key")
    lookup = materialize(calibration.select(join_key, "cutoffs", "risk_bound"))
    violations = (
        when(rule.rejects(col("cutoffs")[rule.name]), rule.name) for rule in rules
    )
    return (
        join_lookup(metrics.select("*", join_key), lookup, ["key"], "doc_id", "left")
        .withColumn("broken_rules", array_compact(array(*violations)))
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
        .drop("key", "cutoffs")
    )


def assess(docs: DataFrame, labels: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Compute metrics, then calibrate and apply cutoffs with default settings.

    Returns one decision per input row, including duplicates.
    """
    metrics = materialize(compute_quality_metrics(docs, stratum_col))
    return apply_cutoffs(metrics, calibrate_cutoffs(metrics, labels))
