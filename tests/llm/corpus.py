"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pulseloom.llm.queries import SCHEMAS
from pulseloom.sources.literals import create_dataframe

# Column names that the operators use internally and that input columns could collide with.
CONFLICTING_COLUMN_NAMES = (
    "block bucket candidates count fingerprint host id item key rank record repeat repeats score size spans start "
    "stratum target text_hash weight words"
).split()


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate a text of ``n_words`` random words, deterministic for a given ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ilmnorstu", k=rng.randint(2, 7))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï\u00a0çödé 😀 İ\x00\u2028x",
    generate_text(1),
    generate_text(1),
    generate_text(2, 30_000),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_docs(first_id: int = 9000) -> list[tuple]:
    """Build documents covering nulls in every column, empty and very long texts, and duplicate texts, rows and IDs."""
    rows = [
        make_doc(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS, first_id)
    ]
    return [
        *rows,
        rows[5],
        make_doc(first_id + 3, generate_text(3)),
        make_doc(None, generate_text(4), None, None),
        make_doc(None, None, None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_dataframe(spark, rows, SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]),
    )


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count rows per distinct combination of ``columns``, or of all columns if none are given."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
