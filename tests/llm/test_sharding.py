"""Test the swap-tracing Fisher-Yates shuffle against a sequential implementation, and verify the written shards."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, transform

from pulseloom.llm import sharding
from pulseloom.llm.expressions import index_range
from pulseloom.sources.literals import create_dataframe
from tests.llm.corpus import (
    count_rows_by,
    make_doc,
    create_documents_df,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_fisher_yates_matches_sequential_swaps(spark):
    cases_df = create_dataframe(
        spark,
        [(n, seed) for n in (0, 1, 2, 3, 8, 9, 3000) for seed in range(6)],
        "n INT, seed LONG",
    )
    count, seed = col("n"), col("seed")
    targets = transform(
        index_range(count), lambda step: sharding.swap_target(step, seed)
    )
    for swaps, positions in cases_df.select(
        targets, sharding.fisher_yates(count, seed)
    ).collect():
        items = list(range(len(swaps)))
        for step, target in enumerate(swaps):
            items[step], items[target] = items[target], items[step]
        assert [items[position] for position in positions] == list(range(len(swaps)))


def test_permutations_are_uniformly_distributed(spark):
    permutation_counts = count_rows_by(
        spark.range(12_000).select(
            sharding.fisher_yates(lit(4), col("id")).cast("string")
        )
    )
    assert len(permutation_counts) == 24 and all(
        400 < count < 600 for count in permutation_counts.values()
    )


def test_written_shards_contain_every_row_once_in_slot_order(spark, tmp_path):
    rows = (
        [make_doc(doc_id, generate_text(doc_id)) for doc_id in range(200)]
        + make_edge_case_docs()
        + [make_doc(7, "again")] * 5000
    )
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    docs_with_slot_df = docs_df.withColumn("slot", lit("old"))
    written_df = sharding.write_shards(
        docs_with_slot_df, str(tmp_path / "out"), 5, bucket_bytes=300_000
    )
    assert written_df.columns == [*docs_df.columns, "slot", "shard"] and count_rows_by(
        written_df.drop("shard", "slot")
    ) == count_rows_by(docs_df)
    for shard in range(5):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        shard_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert len(shard_rows) in (len(rows) // 5, len(rows) // 5 + 1)
        assert (
            20 < sum(row["text"] != "again" for row in shard_rows) < 65
        ), "the repeated row was not scattered"


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    docs_df = create_documents_df(
        spark, [make_doc(doc_id, "text") for doc_id in range(100)]
    )
    baseline, repartitioned, reseeded = (
        count_rows_by(sharding.shuffle(df, 3, seed), "doc_id", "shard", "slot")
        for df, seed in ((docs_df, 0), (docs_df.repartition(7), 0), (docs_df, 1))
    )
    assert baseline == repartitioned != reseeded


def test_extra_shards_stay_empty_and_existing_output_path_is_rejected(spark, tmp_path):
    docs_df = create_documents_df(spark, [make_doc(1, "a"), make_doc(2, None)])
    written_df = sharding.write_shards(docs_df, str(tmp_path / "out"), 4)
    assert count_rows_by(written_df, "slot") == Counter({(0,): 2})
    with pytest.raises(Exception, match="already exists"):
        sharding.write_shards(docs_df, str(tmp_path / "out"), 4)
