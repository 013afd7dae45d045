"""Corpus preprocessing pipeline: filter toxic text, deduplicate, redact secrets, mix sources, and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the snapshot directory.
All stages but the last preserve the input columns, regardless of their names. Every stage processes texts of any
length without truncation, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from dropmill.llm import bpe, mixing, queries
from dropmill.llm.frames import materialize_any_columns
from dropmill.llm.near_duplicates import drop_near_duplicates
from dropmill.llm.secrets import redact_secrets


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the snapshot's labels and drop documents scoring 0.5 or higher. Null and empty texts are kept."""
    return queries.train_toxicity_model(
        docs, queries.table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact live secrets without dropping rows. ``n_chars`` is recomputed unless the text is null."""
    return redact_secrets(docs).withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source mix, emitting each row zero to three times. Null counts as its own source."""
    doc_sizes = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    return queries.fit_source_mix(doc_sizes).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row, including duplicates, as token IDs. Null and empty texts produce no tokens."""
    encoded = bpe.encode(
        docs.select("doc_id", "lang", "source", "text"), queries.vocabulary()
    )
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("secrets", redact),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents, materializing each stage's output as Parquet."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_any_columns(stage(spark, docs, sf_dir))
    return docs
