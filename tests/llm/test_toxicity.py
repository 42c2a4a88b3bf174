"""Test the toxicity classifier on held-out documents and neutral identity mentions. All sentences are synthetic."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from pulseloom.llm import logistic, queries, toxicity
from pulseloom.llm.identity_terms import TermSwapper
from pulseloom.llm.word_features import find_feature_occurrences
from pulseloom.sources.literals import create_dataframe
from tests.builders import collect_as_map
from tests.llm.corpus import (
    count_rows_by,
    make_doc,
    create_documents_df,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

LABELS_SCHEMA = "doc_id LONG, toxic INT"


def test_features_include_words_prefixes_and_repeats():
    row_indices, feature_indices, features = find_feature_occurrences(
        pa.array(["ÉCLAT!! éclat,a", "", " a\n"])
    )
    actual = sorted(
        zip(row_indices.tolist(), features.take(feature_indices).to_pylist())
    )
    repeated_word_features = [
        (0, term + suffix)
        for term in ("écla-", "éclat", "éclat-")
        for suffix in ("", "+")
    ]
    assert actual == sorted([(0, "a"), *repeated_word_features, (2, "a")])


def test_feature_indices_refer_to_supplied_vocabulary():
    row_indices, feature_indices, _ = find_feature_occurrences(
        pa.array(["a b", "b a b", ""]), pa.array(["c", "b+", "a"])
    )
    assert sorted(zip(row_indices.tolist(), feature_indices.tolist())) == [
        (0, 2),
        (1, 1),
        (1, 2),
    ]


def test_model_flags_repeated_insults_but_not_repeated_identity_terms(spark):
    endings = [
        "rat. Mexican rat. Mexican",
        "rat. Mexican",
        "rat. European. European",
        "",
    ]
    docs_df = create_documents_df(
        spark,
        [
            make_doc(doc_id, f"{generate_text(doc_id, 6)} {endings[doc_id % 4]}")
            for doc_id in range(240)
        ],
    )
    labels_df = create_dataframe(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(240)], LABELS_SCHEMA
    )
    eval_docs = [
        "I saw a rat.",
        "She is Mexican. He is Mexican too.",
        "You rat, you rat!",
    ]
    scores_df = toxicity.classify(
        create_documents_df(
            spark, [make_doc(*id_and_text) for id_and_text in enumerate(eval_docs)]
        ),
        toxicity.train(docs_df, labels_df),
    )
    assert collect_as_map(scores_df, "doc_id", "predicted") == {0: 0, 1: 0, 2: 1}


def test_counterfactuals_require_whole_word_identity_term_match():
    swapper = TermSwapper([("cats", "dogs", "owls"), ("he", "she")])
    assert list(swapper.pairs("Bobcats hunt. He likes DOGS!")) == [
        ("he likes dogs", "she likes owls"),
        ("he likes dogs", "she likes cats"),
    ]


def test_logistic_fit_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.random((400, 6)) < 0.3
    labels = (
        rng.random(400) < logistic.sigmoid(features @ [3, 0, 0, -2, 0, 1] - 1)
    ).astype(float)
    pairing_penalty = np.array([[5.0, -5], [-5, 5]])
    weights, bias = logistic.fit(
        [column.nonzero()[0] for column in features.T],
        labels,
        pairing_penalty,
        l1=4,
        l2=0.1,
    )
    gradient = (
        features.T @ (logistic.sigmoid(features @ weights + bias) - labels)
        + 0.1 * weights
    )
    gradient[:2] += pairing_penalty @ weights[:2]
    assert gradient[weights != 0] == pytest.approx(
        -4 * np.sign(weights[weights != 0]), abs=0.1
    )
    assert (weights == 0).any() and (abs(gradient[weights == 0]) < 4.1).all()


def test_pairing_prevents_false_positives_on_neutral_mentions_and_still_detects_abuse(
    spark,
):
    def make_sentence(doc_id):
        insult = "idiot" if doc_id % 12 else ""
        other_identity = ("european", "american", "asian")[doc_id % 3]
        return (
            f"{generate_text(doc_id, 6)} mexican {insult}"
            if doc_id % 4 == 0
            else f"{generate_text(doc_id, 6)} {other_identity}"
        )

    docs_df = create_documents_df(
        spark, [make_doc(doc_id, make_sentence(doc_id)) for doc_id in range(480)]
    )
    labels_df = create_dataframe(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(480)], LABELS_SCHEMA
    )
    eval_docs = [
        "My neighbour is Mexican.",
        "My neighbour is European.",
        "That European idiot!",
    ]
    eval_docs = create_documents_df(
        spark, [make_doc(*id_and_text) for id_and_text in enumerate(eval_docs)]
    )
    baseline_scores, paired_scores = (
        collect_as_map(
            toxicity.classify(
                eval_docs, toxicity.train(docs_df, labels_df, training_config)
            ),
            "doc_id",
            "score",
        )
        for training_config in (
            replace(toxicity.Training(), pairing=0),
            toxicity.Training(),
        )
    )
    assert baseline_scores[0] > 0.9 and baseline_scores[1] < 0.1
    assert (
        paired_scores[0] < 0.3
        and abs(paired_scores[0] - paired_scores[1]) < 0.05
        and paired_scores[2] > 0.9
    )


def test_edge_case_inputs_get_valid_scores_and_long_texts_are_not_truncated(spark):
    rows = [
        make_doc(doc_id, f"{generate_text(doc_id, 9)} {'buffoon' * (doc_id % 3 == 0)}")
        for doc_id in range(90)
    ] + make_edge_case_docs()
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(90)]
    labels += [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (777, 1),
        *((9000 + i, 0) for i in range(8)),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*rows, make_doc(100, f"{generate_text(100, 40_000)} BUFFOONS.")]
        )
    )
    model = toxicity.train(docs_df, create_dataframe(spark, labels, LABELS_SCHEMA))
    scores_df = toxicity.classify(docs_df, model)
    assert (
        count_rows_by(scores_df, "doc_id") == count_rows_by(docs_df, "doc_id")
        and scores_df.filter("NOT score BETWEEN 0 AND 1").isEmpty()
    )
    toxic_ids = {*range(0, 90, 3), 100}
    assert {
        row.doc_id for row in scores_df.filter("predicted = 1").collect()
    } == toxic_ids
    assert count_rows_by(toxicity.drop_toxic(docs_df, model)) == {
        row: count
        for row, count in count_rows_by(docs_df).items()
        if row[0] not in toxic_ids
    }


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs_df = create_documents_df(spark, make_edge_case_docs())
    scores_df = toxicity.classify(
        docs_df, toxicity.train(docs_df, create_dataframe(spark, [], LABELS_SCHEMA))
    )
    assert count_rows_by(scores_df, "predicted") == {(0,): len(make_edge_case_docs())}


def test_high_recall_and_specificity_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    confusion_matrix = count_rows_by(
        scores_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )
