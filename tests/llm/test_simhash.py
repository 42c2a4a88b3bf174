"""Test SimHash fingerprints, threshold allocation and connected components against brute-force references."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from pulseloom.llm import components, hamming, pigeonhole, queries, simhash
from pulseloom.sources.literals import create_dataframe
from tests.builders import collect_as_map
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

NEAR_DUPLICATES = [
    make_doc(500 - n, f"{generate_text(10, 900)} {generate_text(n, n % 4)}")
    for n in range(20)
]
ROWS = [
    *make_edge_case_docs(),
    *NEAR_DUPLICATES,
    make_doc(1, "Two WORDS"),
    make_doc(2, "two\twords "),
    make_doc(3, "É"),
    make_doc(4, "é"),
    make_doc(None, "é"),
]


def compute_reference_fingerprint(text):
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in split_words(text)
    ]
    shingles = [words[start : start + 3] for start in range(len(words) - 2)] or [words][
        : len(words)
    ]
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)),
        2,
    )


def compute_reference_components(fingerprints, max_distance):
    """Map each fingerprint to its connected component, linking pairs within the given Hamming distance."""
    groups = {value: {value} for value in fingerprints}
    for left, right in product(groups, groups):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and groups[
            left
        ] is not groups[right]:
            groups[left] |= groups[right]
            groups.update(dict.fromkeys(groups[right], groups[left]))
    return groups


def compute_reference_result(rows):
    fingerprints = [(row[0], compute_reference_fingerprint(row[1])) for row in rows]
    groups = compute_reference_components([value for _, value in fingerprints], 2)
    return Counter(
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in fingerprints
                    if other_value in groups[value] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    )


def generate_clustered_fingerprints(seed):
    """Generate random fingerprints, a long chain of neighbours, and a dense cluster differing in only a few bits."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(150)]
    values += [
        value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ 1 << 63
        for value in values[:70]
    ]
    for _ in range(150):
        values.append(values[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    values += [
        values[0] ^ sum(1 << bit for bit in range(0, 64, 3) if rng.random() < 0.2)
        for _ in range(500)
    ]
    return sorted({value - 2**64 * (value >> 63) for value in values})


@pytest.mark.parametrize(
    ("partitions", "distance"), [(1, 2), (2, 2), (3, 2), (3, 4), (4, 0)]
)
def test_thresholds_minimize_cost_with_full_recall(partitions, distance):
    costs = (
        np.random.default_rng(1)
        .lognormal(0, 3, (50, partitions, distance + 1))
        .cumsum(axis=2)
    )
    valid_thresholds = [
        t
        for t in product(range(-1, distance + 1), repeat=partitions)
        if sum(t) == distance - partitions + 1
    ]
    for row_costs, thresholds in zip(costs, pigeonhole.optimize_thresholds(costs)[0]):
        assert tuple(thresholds) == min(
            valid_thresholds,
            key=lambda t: sum(
                row_costs[p, t[p]] for p in range(partitions) if t[p] >= 0
            ),
        )


def test_correlated_bits_share_a_partition_and_partitions_widen_with_corpus_size():
    bits = np.random.default_rng(2).integers(0, 2, (3000, 64)).astype(float)
    bits[:, 5::6] = bits[:, :1]
    partitions = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 3)
    assert sorted(np.concatenate(partitions)) == list(range(64)) and {
        0,
        *range(5, 64, 6),
    } <= set(partitions[0])
    assert [
        pigeonhole.choose_partition_count(n, 2) for n in (0, 10**6, 10**11)
    ] == [3, 3, 2]


def test_fingerprints_in_hot_bucket_skip_skewed_bit_partition(spark):
    skewed_df = spark.range(6000).selectExpr(
        "xxhash64(id) & if(id < 5000, ~2097151L, -1L) AS fingerprint"
    )
    plan = pigeonhole.plan_search(skewed_df, 2)
    fingerprints = skewed_df.toArrow()[0].to_numpy()
    thresholds = plan.thresholds(fingerprints)
    assert set(range(21)) <= set(plan.partitions[0])
    assert (thresholds[:5000, 0] == -1).all() and (thresholds[5000:] == 0).all()
    near_duplicates = {
        int(value) ^ 1 << 21 + n % 42 ^ 1 << 21 + n * 5 % 41: int(value)
        for n, value in enumerate(fingerprints[:99])
    }
    combined_df = skewed_df.union(
        create_dataframe(spark, zip(near_duplicates), "fingerprint LONG")
    ).distinct()
    edges = {
        frozenset(edge)
        for edge in hamming.find_spanning_edges(combined_df, 2).collect()
    }
    assert edges >= {
        frozenset(pair) for pair in near_duplicates.items() if pair[0] != pair[1]
    }


@pytest.mark.parametrize(
    ("size", "distance", "max_bucket"), [("large", 2, 40), ("small", 3, 4096)]
)
def test_components_match_all_pairs_comparison(sessions, size, distance, max_bucket):
    fingerprints = generate_clustered_fingerprints(distance)
    fingerprints_df = create_dataframe(
        sessions[size], zip(fingerprints), "fingerprint LONG"
    )
    roots = collect_as_map(
        components.find_component_roots(
            hamming.find_spanning_edges(fingerprints_df, distance, max_bucket)
        ),
        "node",
        "root",
    )
    assert roots == {
        value: min(group)
        for value, group in compute_reference_components(fingerprints, distance).items()
        if value > min(group)
    }


def test_high_degree_nodes_are_salted_without_losing_edges(wide_spark):
    to_hub = [(n, 500) for n in range(1000, 2000)]
    from_hub = [(9000, n) for n in range(3000, 4000)]
    pairs = [(n + 1, n) for n in range(5000, 7000, 2)]
    edges_df = create_dataframe(
        wide_spark,
        [*to_hub, (500, -7), *from_hub, *pairs, *pairs[:9]],
        components.EDGE_SCHEMA,
    )
    expected = [(n, -7) for n in (500, *range(1000, 2000))] + [
        (n, 3000) for n in (9000, *range(3001, 4000))
    ]
    assert count_rows_by(
        components.find_component_roots(edges_df), "node", "root"
    ) == Counter(expected + pairs)


def test_edge_case_fingerprints_and_components_match_reference(wide_spark):
    actual_rows = simhash.find_near_duplicates(
        with_conflicting_columns(create_documents_df(wide_spark, ROWS))
    ).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual_rows
    ) == compute_reference_result(ROWS)


def test_deduplication_keeps_one_row_per_component(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, ROWS))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    expected = Counter(
        {
            (doc_id, fingerprint): 1
            for doc_id, fingerprint, component in compute_reference_result(ROWS)
            if doc_id == component
        }
    )
    assert deduplicated_df.columns == docs_df.columns and len(expected) < len(ROWS) - 20
    assert (
        Counter(
            (row.doc_id, compute_reference_fingerprint(row.text))
            for row in deduplicated_df.collect()
        )
        == expected
    )


def test_near_duplicates_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = compute_reference_result(
        queries.read_table(spark, data_dir, "documents").collect()
    )
    assert count_rows_by(queries.near_duplicates(spark, data_dir)) == Counter(
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    )
