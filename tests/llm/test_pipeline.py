"""Test the pipeline stages on crafted inputs and every query on empty tables. Texts and credentials are synthetic."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pytest

import corpus_pipeline
from pulseloom.llm import quality, queries, sharding, trigrams
from pulseloom.plans.scratch import materialize
from pulseloom.sources.literals import create_dataframe
from tests.llm.corpus import count_rows_by, make_doc, make_edge_case_docs, generate_text

QUERIES = [
    corpus_pipeline.run,
    queries.quality_rules,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.page_texts,
    queries.shuffled_shards,
    queries.secret_spans,
    queries.near_duplicates,
    queries.nearest_vectors,
    queries.toxicity_scores,
    queries.document_tokens,
]


def create_data_dir(spark, data_dir, **tables):
    for name, schema in queries.SCHEMAS.items():
        create_dataframe(spark, tables.get(name, []), schema).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        make_doc(
            n,
            f"{generate_text(n + 10)} {'buffoon' * (n % 4 == 0)}",
            source="abc"[n % 3],
        )
        for n in range(120)
    ]
    rows += [
        make_doc(200, generate_text(200, 2000)),
        make_doc(201, f"{generate_text(200, 2000)} more"),
        make_doc(202, "my token=madeupmadeup here"),
    ]
    labels = [(n, 1, int(n % 4 == 0)) for n in range(100)]
    data_dir = create_data_dir(
        spark, tmp_path, documents=rows + make_edge_case_docs(), labels=labels
    )
    results = [queries.read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    raw, non_toxic, deduplicated, redacted, mixed = (
        count_rows_by(result, "doc_id", "text") for result in results[:-1]
    )
    assert {doc_id for doc_id, _ in raw - non_toxic} == set(range(0, 120, 4))
    assert Counter(
        doc_id for doc_id, _ in (non_toxic - deduplicated).elements()
    ) == Counter([201, 9001, 9002, 9005, 9006, None])
    assert (
        redacted - deduplicated == {(202, "my [REDACTED] here"): 1}
        and redacted.total() == deduplicated.total()
    )
    assert mixed.keys() < redacted.keys() and max(mixed.values()) == 3
    digests = Counter(
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in mixed.elements()
    )
    assert count_rows_by(results[-1], "doc_id", "decoded_sha256") == digests


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    data_dir = create_data_dir(spark, tmp_path_factory.mktemp("empty"))
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(lambda query=query: query(spark, data_dir).collect())
            for query in QUERIES
        }


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(on_empty_tables, query):
    assert on_empty_tables[query].result() == []


def test_quality_sharding_and_scan_plans_have_no_python_udfs_or_cross_joins(
    spark, data_root, capsys
):
    data_dir = str(data_root / "sf0.001")
    docs_df = queries.read_table(spark, data_dir, "documents")
    for df in (
        quality.compute_quality_metrics(docs_df),
        sharding.shuffle(docs_df, 3),
        trigrams.build_index(docs_df),
    ):
        df.explain()
    queries.secret_spans(spark, data_dir).explain()
    assert not re.findall(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
