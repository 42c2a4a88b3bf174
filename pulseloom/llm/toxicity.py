"""A toxicity classifier with identity-term bias mitigation.

Abusive text often names its target, so a naive classifier learns that the identity term itself is toxic and rejects
neutral texts about that group. Each labelled sentence that mentions a group is therefore paired with the same sentence
about the other groups, and training penalizes any logit difference (counterfactual logit pairing, Garg et al., 2019).

The model is linear in binary features for word presence and repetition, so an insult has the same weight regardless
of text length. Spark extracts the features; only a matrix of bounded sample and vocabulary size is fitted locally.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    row_number,
    when,
    xxhash64,
)

from pulseloom.llm import logistic
from pulseloom.llm.identity_terms import IDENTITY_GROUPS, TermSwapper
from pulseloom.llm.logistic import sigmoid
from pulseloom.llm.tasks import (
    MEGABYTE,
    map_batches,
    ensure_parallelism,
    sanitize_text,
    chunk_text_batch,
)
from pulseloom.llm.word_features import (
    REPEATED,
    find_feature_occurrences,
    expand_with_prefixes,
)
from pulseloom.plans.scratch import materialize, scratch_scope

# Approximate memory used by the features of one counterfactual pair, excluding its sentences.
_PAIR_BYTES = 2048


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    ``max_examples`` caps the seeded sample of labelled documents, which are used without truncation. The vocabulary
    consists of the identity terms plus up to ``max_features`` features with a log-likelihood ratio of at least
    ``min_evidence``. ``pairing`` is the penalty on the squared logit difference within a counterfactual pair, and
    ``miss_cost`` is the class weight of a toxic document, both relative to a clean document.
    """

    max_examples: int = 40_000
    max_features: int = 4096
    min_evidence: float = 6.0
    pairing: float = 1.0
    miss_cost: float = 3.0
    l1: float = 0.1
    l2: float = 0.5
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model holding the nonzero weights of word and prefix features. Both fields are JSON-serializable."""

    weights: dict[str, float]
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full ``text`` is toxic. Null and empty texts are scored by the bias alone."""
        features = pa.array(self.weights, pa.string())
        weights = np.array([*self.weights.values()])
        bias = self.bias

        def compute_logits(texts: pa.Array) -> np.ndarray:
            row_indices, feature_indices, _ = find_feature_occurrences(texts, features)
            return bias + np.bincount(row_indices, weights[feature_indices], len(texts))

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            pa.default_memory_pool().release_unused()
            chunks = chunk_text_batch(pa.record_batch({"text": texts}), 2 * MEGABYTE)
            return pa.array(
                sigmoid(
                    np.concatenate([compute_logits(chunk["text"]) for chunk in chunks])
                )
            )

        return toxicity(sanitize_text(text))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: Training
) -> DataFrame:
    """Return ``doc_id``, ``toxic`` and ``text`` for the training sample, deduplicated by ID and by text."""
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(xxhash64(lit(config.seed), "doc_id")).limit(
        config.max_examples
    )
    # Broadcast the sampled labels (at most max_examples rows) to avoid shuffling the texts of unsampled documents.
    sample = docs.select("doc_id", sanitize_text("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = sample.withColumn("text_hash", xxhash64("text"))
    for dedup_key in ("doc_id", "text_hash"):
        dedup_window = Window.partitionBy(dedup_key).orderBy(
            desc("toxic"), "doc_id", "text_hash"
        )
        sample = sample.withColumn("repeat", row_number().over(dedup_window)).filter(
            col("repeat") == 1
        )
    return sample.select(col("doc_id").cast("long"), "toxic", "text")


def _count_features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batch(batch, 4 * MEGABYTE):
        row_indices, feature_indices, features = find_feature_occurrences(chunk["text"])
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[row_indices]
        n_toxic, n_clean = (
            np.bincount(feature_indices[mask], minlength=len(features))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"feature": features, "n_toxic": n_toxic, "n_clean": n_clean}
        )


def _select_features(
    examples: DataFrame, config: Training, excluded_features: Sequence[str]
) -> list[str]:
    """Select the features most associated with toxicity, ranked by the log-likelihood ratio of their documents' labels."""
    base_rate = examples.agg((count_if("toxic") + 0.5) / (count("*") + 1)).first()[0]
    counts = map_batches(
        examples, _count_features, "feature string, n_toxic long, n_clean long"
    )
    n_toxic = F.sum("n_toxic")
    n_clean = F.sum("n_clean")
    toxic_rate = (n_toxic + base_rate) / (n_toxic + n_clean + 1)
    log_likelihood_ratio = n_toxic * log(toxic_rate / base_rate) + n_clean * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    scored = counts.groupBy("feature").agg(
        when((n_toxic > 1) & (toxic_rate > base_rate), log_likelihood_ratio).alias(
            "evidence"
        )
    )
    significant = scored.filter(
        (col("evidence") >= config.min_evidence)
        & ~col("feature").isin(*excluded_features)
    )
    top_features = significant.orderBy(desc("evidence"), "feature").limit(
        config.max_features
    )
    return [row.feature for row in top_features.collect()]


def _build_design_matrix(
    examples: DataFrame, features: pa.Array
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the example indices for each feature, and the labels. Examples are collected as one bit per feature."""

    def encode_bitmaps(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batch(batch, 4 * MEGABYTE):
            has_feature = np.zeros((len(chunk), len(features)), bool)
            has_feature[find_feature_occurrences(chunk["text"], features)[:2]] = True
            yield chunk.drop_columns("text").append_column(
                "bits", [row.tobytes() for row in np.packbits(has_feature, 1)]
            )

    table = (
        map_batches(examples, encode_bitmaps, "doc_id long, toxic boolean, bits binary")
        .toArrow()
        .sort_by("doc_id")
    )
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8).reshape(
        len(table), (len(features) + 7) // 8
    )
    byte_columns = np.ascontiguousarray(bits.T)
    rows_by_feature = [
        (byte_columns[i // 8] & 0x80 >> i % 8).nonzero()[0].astype(np.int32)
        for i in range(len(features))
    ]
    return rows_by_feature, table["toxic"].to_numpy().astype(float)


def _sum_pair_outer_products(
    pairs: list[tuple[str, str]], features: pa.Array
) -> pa.RecordBatch:
    """Return the nonzero entries of the sum of dd' over ``pairs``, where d is a pair's feature difference vector."""
    row_indices, feature_indices, _ = find_feature_occurrences(
        pa.array([sentence for pair in pairs for sentence in pair]), features
    )
    has_feature = np.zeros((len(pairs), 2, len(features)), np.float32)
    has_feature[row_indices // 2, row_indices % 2, feature_indices] = 1
    diffs = has_feature[:, 1] - has_feature[:, 0]
    changed_features = diffs.any(axis=0).nonzero()[0]
    products = (diffs[:, changed_features].T @ diffs[:, changed_features]).astype(
        np.int64
    )
    rows, cols = products.nonzero()
    return pa.record_batch(
        {
            "first": changed_features[rows],
            "second": changed_features[cols],
            "product": products[rows, cols],
        }
    )


def _build_logit_pairing_matrix(
    examples: DataFrame, swapper: TermSwapper, features: pa.Array
) -> np.ndarray:
    """Build the matrix P such that w'Pw is the sum of squared logit differences over all counterfactual pairs.

    A swap changes only identity-term ``features``, so P stays small regardless of the number of pairs.
    """

    def compute_outer_products(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        pairs, buffered_bytes = [], 0
        for pair in (
            pair for text in batch["text"] for pair in swapper.pairs(text.as_py())
        ):
            pairs.append(pair)
            if (
                buffered_bytes := buffered_bytes + sum(map(len, pair)) + _PAIR_BYTES
            ) > 4 * MEGABYTE:
                yield _sum_pair_outer_products(pairs, features)
                pairs, buffered_bytes = [], 0
        if pairs:
            yield _sum_pair_outer_products(pairs, features)

    entries = map_batches(
        examples.select("text"),
        compute_outer_products,
        "first long, second long, product long",
    )
    rows, cols, totals = (
        entries.groupBy("first", "second").sum("product").toArrow().columns
    )
    matrix = np.zeros((len(features), len(features)))
    matrix[rows.to_numpy(), cols.to_numpy()] = totals.to_numpy()
    return matrix


def train(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Fit a model on the texts in ``docs`` that ``labels`` marks as ``toxic`` (1) or clean (0).

    Other label values are ignored. Duplicate IDs and texts count once, and a toxic label takes precedence when
    their labels conflict. With no toxic examples, the model classifies every text as clean.
    """
    swapper = TermSwapper(config.identity_groups)
    identity_features = expand_with_prefixes(swapper.terms)
    # Exclude repeat features for identity terms: single-sentence pairs cannot constrain their weights.
    excluded_features = [term + REPEATED for term in identity_features.to_pylist()]
    with scratch_scope():
        examples = ensure_parallelism(
            materialize(_sample_training_examples(docs, labels, config))
        )
        feature_names = dict.fromkeys(
            [
                *identity_features.to_pylist(),
                *_select_features(examples, config, excluded_features),
            ]
        )
        rows_by_feature, targets = _build_design_matrix(
            examples, pa.array(feature_names, pa.string())
        )
        pairing_penalty = (
            2
            * config.pairing
            * _build_logit_pairing_matrix(examples, swapper, identity_features)
        )
    # Append an empty, clean example so the bias is well defined even when there are no other examples.
    weights, bias = logistic.fit(
        rows_by_feature,
        np.append(targets, 0),
        pairing_penalty,
        config.l1,
        config.l2,
        config.miss_cost,
    )
    return ToxicityModel(
        {
            name: weight
            for name, weight in zip(feature_names, weights.tolist())
            if weight
        },
        bias,
    )


def classify(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= ``threshold``) for each row, using only its text."""
    scored = ensure_parallelism(docs.select("doc_id", "text")).select(
        "doc_id", model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score("text") < threshold)
