"""End-to-end tests of chained CLI commands. All pages, texts and credentials are synthetic."""

import os
from pathlib import Path

import pytest

from pulseloom.llm import queries
from pulseloom.llm.__main__ import main
from pulseloom.sources.literals import create_dataframe
from tests.builders import collect_as_map
from tests.llm.corpus import count_rows_by, make_doc, generate_text

pytestmark = pytest.mark.usefixtures("side_by_side")


def write_table(spark, base_dir, table_name, rows):
    create_dataframe(spark, rows, queries.SCHEMAS[table_name]).write.parquet(
        str(base_dir / table_name)
    )
    return str(base_dir / table_name)


def run(base_dir, command, *args):
    assert main([command, *map(str, args), "--output", str(base_dir / command)]) == 0
    return str(base_dir / command)


def test_pages_are_extracted_deduplicated_and_redacted(spark, tmp_path):
    articles = [
        generate_text(1),
        generate_text(1),
        f"{generate_text(2)} token=madeupmadeup",
    ]
    pages = [
        (n, f"https://a.example/{n}", f"<nav>Home</nav><article>{a}</article>")
        for n, a in enumerate(articles)
    ]
    docs_path = run(
        tmp_path, "extract_text", write_table(spark, tmp_path, "pages", pages)
    )
    docs_path = run(
        tmp_path,
        "redact_secrets",
        run(tmp_path, "drop_near_duplicates", docs_path),
        "--mask",
        "#",
    )
    actual = count_rows_by(spark.read.parquet(docs_path), "doc_id", "text", "source")
    assert actual == {
        (0, generate_text(1), "a.example"): 1,
        (2, f"{generate_text(2)} #", "a.example"): 1,
    }


def test_sharded_mix_round_trips_through_tokenizer(spark, tmp_path):
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    docs_path = write_table(
        spark,
        tmp_path,
        "documents",
        [
            make_doc(n, generate_text(n), source=source)
            for n, source in enumerate("abc")
        ],
    )
    shards_path = tmp_path / "shards"
    shard_sizes_path = run(
        tmp_path,
        "write_shards",
        run(tmp_path, "mix_sources", docs_path, "a=1,b=2"),
        shards_path,
        "--n-shards",
        3,
    )
    assert collect_as_map(spark.read.parquet(shard_sizes_path), "shard", "count") == {
        0: 1,
        1: 1,
        2: 1,
    }
    encoded_path = run(tmp_path, "encode", shards_path, tokenizer_path)
    assert count_rows_by(
        spark.read.parquet(run(tmp_path, "decode", encoded_path, tokenizer_path))
    ) == {(0, generate_text(0)): 1, (1, generate_text(1)): 2}
    token_counts_df = spark.read.parquet(
        run(tmp_path, "count_tokens", shards_path, tokenizer_path)
    )
    assert count_rows_by(token_counts_df, "doc_id", "n_tokens") == count_rows_by(
        spark.read.parquet(encoded_path).selectExpr("doc_id", "size(token_ids)")
    )


def test_toxicity_filter_can_train_on_separate_corpus(spark, tmp_path):
    labelled_path = write_table(
        spark,
        tmp_path,
        "documents",
        [make_doc(n, f"{generate_text(n)} {'oaf' * (n % 3 == 0)}") for n in range(60)],
    )
    labels_path = write_table(
        spark, tmp_path, "labels", [(n, 1, int(n % 3 == 0)) for n in range(60)]
    )
    docs_path = write_table(
        spark,
        tmp_path / "new",
        "documents",
        [make_doc(0, generate_text(100)), make_doc(1, "What an oaf.")],
    )
    filtered_path = run(
        tmp_path,
        "drop_toxic",
        docs_path,
        labels_path,
        "--labelled-documents",
        labelled_path,
    )
    assert count_rows_by(spark.read.parquet(filtered_path), "doc_id") == {(0,): 1}
    decisions_df = spark.read.parquet(
        run(tmp_path, "assess_quality", docs_path, labels_path)
    )
    assert collect_as_map(decisions_df, "doc_id", "kept") == {0: True, 1: False}


def test_search_accepts_separate_query_table(spark, tmp_path):
    embeddings_path = write_table(
        spark,
        tmp_path,
        "embeddings",
        [(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [-1.0, 0.0])],
    )
    queries_path = write_table(
        spark, tmp_path / "asked", "embeddings", [(9, [1.0, 1.0])]
    )
    results_df = spark.read.parquet(
        run(tmp_path, "search", queries_path, embeddings_path, "--k", 2)
    )
    assert count_rows_by(results_df) == {(9, 1, 2, 2.0): 1, (9, 2, 1, 1.0): 1}


def test_mix_sources_rejects_weights_without_source_names(spark):
    with pytest.raises(ValueError, match="source=number"):
        main(["mix_sources", "unread", "1,2"])
