"""Command wrappers that run the operators on Parquet files and return documents, token ids or shards.

Arguments such as ``documents``, ``labels`` and ``pages`` are paths. One command's output can be the next one's input.
"""

from pyspark.sql import DataFrame, SparkSession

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
from pulseloom.llm.vocabulary import load_vocabulary
from pulseloom.sources.literals import create_dataframe


def extract_text(spark: SparkSession, pages: str) -> DataFrame:
    """Extract the main text of each web page as a document, using the page's host as the source."""
    text_df = html_text.extract_text(spark.read.parquet(pages))
    return text_df.select(
        text_df["page_id"].alias("doc_id"),
        "text",
        html_text.extract_host("url").alias("source"),
        "url",
    )


def assess_quality(
    spark: SparkSession, documents: str, labels: str, stratum: str = "lang"
) -> DataFrame:
    """Accept or reject each document, using thresholds certified to limit false rejections per ``stratum`` value."""
    return quality.assess(
        spark.read.parquet(documents), spark.read.parquet(labels), stratum
    )


def drop_toxic(
    spark: SparkSession,
    documents: str,
    labels: str,
    labelled_documents: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Keep documents scoring below ``threshold``. Train on ``labelled_documents`` if given, else on ``documents``."""
    model = toxicity.train(
        spark.read.parquet(labelled_documents or documents), spark.read.parquet(labels)
    )
    return toxicity.drop_toxic(spark.read.parquet(documents), model, threshold)


def drop_near_duplicates(
    spark: SparkSession, documents: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return simhash.drop_near_duplicates(
        spark.read.parquet(documents), shingle_words, max_distance
    )


def redact_secrets(
    spark: SparkSession, documents: str, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace every credential with ``mask``."""
    return secret_scan.redact(spark.read.parquet(documents), mask=mask)


def mix_sources(
    spark: SparkSession,
    documents: str,
    weights: str,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample documents to match ``weights``, e.g. web=1,books=3. Unlisted sources are dropped."""
    entries = [entry.rpartition("=") for entry in weights.split(",")]
    if not all(separator for _, separator, _ in entries):
        raise ValueError("Write the weights as source=number, separated by commas.")
    weights_df = create_dataframe(
        spark,
        [(name, float(value)) for name, _, value in entries],
        "source STRING, weight DOUBLE",
    )
    return mixing.mix_corpus(
        spark.read.parquet(documents), weights_df, budget, max_epochs, seed
    )


def write_shards(
    spark: SparkSession, documents: str, folder: str, n_shards: int = 24, seed: int = 0
) -> DataFrame:
    """Shuffle the documents into shards under a new ``folder`` and return the row count per shard."""
    return (
        sharding.write_shards(spark.read.parquet(documents), folder, n_shards, seed)
        .groupBy("shard")
        .count()
    )


def count_tokens(spark: SparkSession, documents: str, tokenizer_file: str) -> DataFrame:
    """Count the bytes and tokens of every document."""
    return token_counts.count_tokens(
        spark.read.parquet(documents), load_vocabulary(tokenizer_file)
    )


def encode(
    spark: SparkSession, documents: str, tokenizer_file: str, packed: bool = False
) -> DataFrame:
    """Encode each text as token ids, either as an array or ``packed`` into four bytes per id."""
    return bpe.encode(
        spark.read.parquet(documents), load_vocabulary(tokenizer_file), packed
    )


def decode(spark: SparkSession, encoded: str, tokenizer_file: str) -> DataFrame:
    """Decode token ids back into documents."""
    return bpe.decode(
        spark.read.parquet(encoded), load_vocabulary(tokenizer_file)
    ).drop("token_ids")


def search(
    spark: SparkSession, queries: str, embeddings: str, k: int = 20
) -> DataFrame:
    """Find the exact top ``k`` embeddings by inner product for each query."""
    return top_k.search(spark.read.parquet(queries), spark.read.parquet(embeddings), k)
