"""Entry points that run each operator with default settings, given a Spark session and a data directory.

The directory contains the tables in ``SCHEMAS`` as ``<name>.parquet``. Unless a tokeniser file is passed
explicitly, it is loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
from collections.abc import Sequence
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    rint,
    sha2,
    size,
    transform,
)

from pulseloom.llm import (
    bpe,
    html_text,
    mixing,
    quality,
    secret_scan,
    sharding,
    simhash,
    token_counts,
    top_k,
    toxicity,
)
from pulseloom.llm.expressions import null_to_empty
from pulseloom.llm.vocabulary import Vocabulary, load_vocabulary
from pulseloom.plans.scratch import create_scratch_folder

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}
TOKENIZER_FILE = "byte_bpe_50k.json"

# Brute-force reference query for nearest_vectors, in DuckDB SQL.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

_load_vocabulary = cache(load_vocabulary)
_prove_whole_tokens = cache(token_counts.prove_whole_tokens)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_vocabulary(tokenizer_file: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_file`` or the default file. Results are cached by path."""
    return _load_vocabulary(
        Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and a filter decision per document, with false rejections bounded per language."""
    decisions = quality.assess(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return decisions.select(
        "doc_id", *metric_cols, "base_failed", "kept", "broken_rules", "risk_bound"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document word usage for a corpus-sized data mix, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.compute_mix_usage(docs, mixing.assign_cyclic_weights(docs))


def encode_and_digest(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return packed ``token_ids``, the token count, and SHA-256 digests of the ids and the decoded text."""
    return bpe.encode_and_decode(docs, vocabulary).select(
        "doc_id",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded text, for validating a tokenised corpus."""
    docs = read_table(spark, data_dir, "documents")
    return encode_and_digest(docs, read_vocabulary(tokenizer_file)).drop("token_ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = html_text.extract_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_recurring_blocks"
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = 24,
) -> DataFrame:
    """Write the documents as shuffled shards and return each document's shard and slot.

    Output goes to a scratch directory by default. ``law`` names the quantity balanced across shards.
    ``grown_shard`` is null because adding a shard redistributes rows across all shards.
    """
    output_path = output_dir or str(create_scratch_folder(spark) / "shards")
    return sharding.write_shards(
        read_table(spark, data_dir, "documents"), output_path, n_shards
    ).select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _filter_spans_by_kind(kinds: Sequence[str]) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column | str) -> Column:
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the base-rule matches, plus all spans as ``kind:start:end``."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind([kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(_filter_spans_by_kind(base_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans("spans").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and near-duplicate group (Hamming distance <= 2)."""
    groups = simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each vector whose id is a multiple of 20.

    Embeddings are first quantised in steps of 1/64.
    """

    def quantize(component: Column) -> Column:
        # Avoid F.floor, which returns an integer: NaN and infinity must be preserved for the search to detect them.
        scaled = 64 * component.cast("double")
        return rint(scaled) - (rint(scaled) > scaled).cast("int")

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", transform("embedding", quantize)
    )
    neighbors = top_k.search(vectors.filter(col("vec_id") % 20 == 0), vectors, k)
    return neighbors.withColumn("score", col("score").try_cast("long"))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the labelled documents, excluding the holdout split."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was held out from training."""
    scores = toxicity.classify(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    vocabulary = read_vocabulary(tokenizer_file)
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"),
        vocabulary,
        _prove_whole_tokens(vocabulary),
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")
