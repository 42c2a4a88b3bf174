"""Test the ball-tree top-k search against brute-force scoring of all pairs."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from pulseloom.llm import queries, top_k
from pulseloom.llm.ball_tree import BallTree, TopKCandidates
from pulseloom.sources.literals import create_dataframe
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import count_rows_by, with_conflicting_columns

pytestmark = pytest.mark.usefixtures("side_by_side")

VECTORS_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"


def brute_force_top_k(query_rows, corpus_rows, k):
    def filter_valid_vectors(rows):
        non_null_rows = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id is not None and vector is not None
        ]
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in non_null_rows
            if all(x is not None and math.isfinite(x) for x in vector)
        ]

    results = Counter()
    for query_id, query in set(filter_valid_vectors(query_rows)):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid_vectors(corpus_rows)
            if vec_id != query_id
        )
        results.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )
    return results


def test_clusters_are_pruned_and_shared_lower_bound_prunes_more():
    rng = np.random.default_rng(0)
    vectors = (
        np.repeat(rng.integers(-90, 90, (40, 8)), 100, axis=0)
        + rng.integers(-3, 4, (4000, 8)) * 1.0
    )
    ids = rng.permutation(4000)
    tree = BallTree.from_bytes(BallTree.build(ids, vectors, leaf_size=16).to_bytes())
    query_ids = ids[::50]
    query_vectors = vectors[::50]
    candidates = TopKCandidates(5, np.full(80, -np.inf), np.zeros(80, int))
    assert tree.search(query_ids, query_vectors, candidates) < 80 * 4000 / 4

    scores = np.where(query_ids[:, None] == ids, -np.inf, query_vectors @ vectors.T)
    assert candidates.ids.tolist() == [
        ids[np.lexsort((ids, -row))[:5]].tolist() for row in scores
    ]
    bounded_candidates = TopKCandidates(5, 5 * scores.max(axis=1), np.zeros(80, int))
    assert (
        tree.search(query_ids, query_vectors, bounded_candidates) == 0
        and len(bounded_candidates.found()[0]) == 0
    )


@pytest.mark.parametrize(("k", "shard_rows"), [(7, 25), (1000, 200)])
def test_ranking_matches_brute_force_with_ties_duplicates_and_edge_cases(
    spark, k, shard_rows
):
    corpus_rows = list(
        enumerate(np.random.default_rng(1).integers(-2, 3, (200, 4)).tolist(), -20)
    )
    corpus_rows += (
        [(vec_id, [2, 2, 2, 2]) for vec_id in range(300, 400)]
        + [corpus_rows[0]] * 3
        + [(0, [1, 0, 0, 0]), (None, [9, 9, 9, 9])]
    )
    edge_case_vectors = [
        None,
        [],
        [1],
        [1, 1, 1, 1, 5],
        [1, None, 1, 1],
        [math.nan] * 4,
        [math.inf, 0, 0, 0],
        [0, 0, 0, 0],
    ]
    corpus_rows += [
        (500 + 10 * i, vector) for i, vector in enumerate(edge_case_vectors)
    ]
    query_rows = [row for row in corpus_rows if not (row[0] or 0) % 10]
    input_dfs = (
        with_conflicting_columns(create_dataframe(spark, rows, VECTORS_SCHEMA))
        for rows in (query_rows, corpus_rows)
    )
    assert count_rows_by(
        top_k.search(*input_dfs, k, shard_rows, block_rows=16)
    ) == brute_force_top_k(query_rows, corpus_rows, k)


def test_nearest_vectors_query_matches_reference_sql(spark, study_dir):
    embeddings = pq.read_table(f"{study_dir}/embeddings.parquet")
    expected = run_sql(study_dir, queries.NEAREST_VECTORS_SQL, embeddings=embeddings)
    assert_same_rows(queries.nearest_vectors(spark, study_dir), expected)
