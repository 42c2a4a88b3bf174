"""Check source targets against hand-computed water-filling results, and the mixed corpus against its targets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pulseloom.llm import mixing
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

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        # A quarter of the budget exceeds source a's cap; a third of the remainder then exceeds source b's.
        (1, {"a": 30, "b": 270, "c": 350, "d": 350, "unwanted": 0, "empty": 0}),
        (5, {"a": 30, "b": 270, "c": 900, "d": 1500, "unwanted": 0, "empty": 0}),
    ],
)
def test_water_fill_redistributes_excess_until_no_source_exceeds_cap(
    spark, budget, targets
):
    rows = [
        ("a", 10, 1),
        ("b", 90, 1),
        ("c", 300, 1),
        ("d", 500, 1),
        ("unwanted", 100, 0),
        ("empty", 0, 9),
    ]
    sources_df = create_dataframe(
        spark, rows, "source STRING, source_size LONG, weight DOUBLE"
    )
    assert collect_as_map(
        mixing.water_fill(sources_df, budget, 3), "source", "target"
    ) == pytest.approx(targets)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["", "Z", "a", "src10", "src2", "～", "😀", None]
    docs_df = create_documents_df(
        spark, [make_doc(1, "text", source=name) for name in reversed(names * 2)]
    )
    assert collect_as_map(
        mixing.assign_cyclic_weights(docs_df), "source", "weight"
    ) == dict(zip(names, [1, 2, 3, 1, 2, 3, 1, 2]))


def test_mix_meets_targets_and_matches_reported_usage_regardless_of_plan(
    spark, wide_spark
):
    docs_per_source = {"big": 600, "middle": 150, "small": 4, "unlisted": 10}
    doc_sources = [
        name for name, count in docs_per_source.items() for _ in range(count)
    ]
    rows = [
        make_doc(n, generate_text(n, 10 + n % 90), source=name)
        for n, name in enumerate(doc_sources)
    ] + make_edge_case_docs()
    weights = [
        ("big", 1),
        ("middle", 1),
        ("small", 1),
        ("web", 1),
        ("web", 1),
        (None, 1),
        ("absent", 5),
    ]

    def create_inputs(session):
        return with_conflicting_columns(
            create_documents_df(session, rows)
        ), create_dataframe(session, weights, WEIGHTS_SCHEMA)

    usage = collect_records(mixing.compute_mix_usage(*create_inputs(spark)))
    doc_sizes = Counter((row["doc_id"], row["size"]) for row in usage)
    assert doc_sizes == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in rows
    )
    targets = {row["source"]: row["target"] for row in usage}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in usage))
    assert targets["unlisted"] == 0 and targets["web"] == pytest.approx(
        2 * targets["big"]
    )
    for source, target in targets.items():
        source_rows = [row for row in usage if row["source"] == source]
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )
    repeats = {
        source: {row["repeats"] for row in usage if row["source"] == source}
        for source in (*docs_per_source, None)
    }
    assert repeats == {
        "big": {0, 1},
        "middle": {2, 3},
        "small": {3},
        "unlisted": {0},
        None: {3},
    }

    docs_df, weights = create_inputs(wide_spark)
    mixed_df = mixing.mix_corpus(docs_df.repartition(5), weights)
    assert mixed_df.columns == docs_df.columns
    assert count_rows_by(mixed_df, "doc_id") == Counter(
        (row["doc_id"],) for row in usage for _ in range(row["repeats"])
    )
    assert count_rows_by(
        mixing.mix_corpus(docs_df, weights, seed=1), "doc_id"
    ) != count_rows_by(mixed_df, "doc_id")


@pytest.mark.parametrize(
    ("size", "source", "target"), [("small", "hot", 5), ("large", None, 250_000)]
)
def test_large_source_is_sampled_within_half_a_document_of_target(
    sessions, size, source, target
):
    n_docs, n_words = 400_000, 3
    columns = lit(source).cast("string").alias("source"), lit(
        generate_text(1, n_words)
    ).alias("text")
    docs_df = sessions[size].range(n_docs).select(col("id").alias("doc_id"), *columns)
    weights_df = create_dataframe(sessions[size], [(source, 1)], WEIGHTS_SCHEMA)
    budget = target / (n_docs * n_words)
    n_sampled_words = (
        mixing.compute_mix_usage(docs_df, weights_df, budget)
        .agg(F.sum("taken"))
        .first()[0]
    )
    assert abs(n_sampled_words - target) <= n_words / 2
    assert (
        mixing.mix_corpus(docs_df, weights_df, budget).count() * n_words
        == n_sampled_words
    )
