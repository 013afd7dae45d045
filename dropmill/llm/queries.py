"""Queries that run each operator on a full snapshot table. Each takes a SparkSession and the snapshot folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from dropmill import storage
from dropmill.llm import bpe, mixing, quality, secrets
from dropmill.llm.embeddings import cluster_embeddings
from dropmill.llm.language import fit_language_filters
from dropmill.llm.near_duplicates import cluster_near_duplicates
from dropmill.llm.search import build_index
from dropmill.llm.suffix_tree import fit_suffix_tree
from dropmill.llm.toxicity import ToxicityModel, fit_toxicity
from dropmill.llm.url_filters import ALLOW, BLOCK, BLOCKLIST_RULES, UrlRule, UrlFilter
from dropmill.llm.wrappers import extract_main_text
from dropmill.workspace import materialize

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
TOKENIZER_FILE = "byte_bpe_50k.json"
SITE_RULES = (
    UrlRule.site(ALLOW, "com"),
    UrlRule.site(BLOCK, "example.com", "/en/"),
    UrlRule.site(ALLOW, "www.example.com", "/en/"),
    UrlRule.site(BLOCK, "net", "/es/"),
    UrlRule.site(BLOCK, "net", "/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(
        storage.literal_glob(storage.join(folder, f"{name}.parquet"))
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether a document is in ``fold``. Folds use a checksum of the id, so they are stable across runs."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def fit_source_mix(document_sizes: DataFrame) -> mixing.MixPlan:
    """Fit a mix that assigns the weights 5, 2 and 1 round-robin to the sources, sorted by name."""
    return mixing.fit_mix(document_sizes, SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS)


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on 80% of the labels, holding out the rest for evaluation."""
    return fit_toxicity(documents, labels.where(~_in_fold(5, 0)))


def vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the 50,000-merge byte-level BPE vocabulary from ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        storage.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes, including repeats, to a mix the same size as the corpus."""
    documents = table(spark, folder, "documents")
    document_sizes = materialize(
        documents.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return (
        fit_source_mix(document_sizes)
        .with_copies(document_sizes)
        .select("doc_id", "size", "source_size", "target", sampled_words, "copies")
    )


def suffix_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each text's log10 probability under a suffix tree model trained on 90% of the documents."""
    documents = table(spark, folder, "documents").select(
        "doc_id", "text", _in_fold(10, 0).alias("held_out")
    )
    model = fit_suffix_tree(documents.where(~col("held_out")))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(documents, keep_text=False).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "mean_depth",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    clusters = cluster_near_duplicates(table(spark, folder, "documents"))
    return clusters.select("doc_id", "class_id", "class_size", "kept")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, its failed rules and whether the current policy keeps it."""
    ledger = quality.apply_policy(
        quality.write_ledger(table(spark, folder, "documents"))
    )
    base_failed = (~quality.BASE_POLICY.keeps(col("failure_bits"))).alias("base_failed")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return ledger.select(
        "doc_id", *metric_cols, base_failed, "kept", "failure_bits", "policy_version"
    )


def quality_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """For each quality rule, count the failing documents and those the current policy would keep without it."""
    return quality.compute_ablations(
        quality.write_ledger(table(spark, folder, "documents"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and the match counts behind it."""
    documents = table(spark, folder, "documents")
    scored = train_toxicity_model(documents, table(spark, folder, "labels")).score(
        documents
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    held_out = _in_fold(5, 0).alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", predicted, "n_matches", "n_misspelled", "n_quoted"
    )


def language_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language using filters trained on 75% of the documents."""
    documents = table(spark, folder, "documents").select(
        "doc_id", "text", "lang", _in_fold(4, 2).alias("held_out")
    )
    filters = fit_language_filters(documents.where(~col("held_out")))
    return filters.identify(documents).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find the spans of secrets in each document, treating it as a repository and its source as the owner.

    For an assignment, the span covers the whole match, from the name to the end of the value.
    """
    documents = table(spark, folder, "documents").select("doc_id", "source", "text")

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("bigint").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end)), ","
        )

    return secrets.find_secrets(documents, keep_text=False, whole_matches=True).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in secrets.BASE_PATTERN_NAMES),
        sha2(
            format_spans(filter_findings("kind", *secrets.BASE_PATTERN_NAMES)), 256
        ).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        count_findings("verdict", secrets.LIVE),
        count_findings("verdict", secrets.EXAMPLE),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the decoded text."""
    return bpe.round_trip(table(spark, folder, "documents"), vocabulary()).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(
        table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's cluster and its number of neighbors with cosine similarity of at least 0.95."""
    clusters = cluster_embeddings(table(spark, folder, "embeddings"), 0.95)
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Determine whether each page's URL is allowed. Site rules are first matched against the raw URL.

    If none match, the site rules and the blocklist patterns are applied to the normalized URL.
    """
    pages = table(spark, folder, "pages").select("page_id", "url")
    pattern_verdicts = UrlFilter([*SITE_RULES, *BLOCKLIST_RULES]).judge(pages)
    pattern_verdicts = pattern_verdicts.withColumnsRenamed(
        {"rule": "pattern", "verdict": "pattern_verdict"}
    )
    verdict = when(col("rule").isNull(), col("pattern_verdict")).otherwise(
        col("verdict")
    )
    final_verdicts = (
        UrlFilter(SITE_RULES, normalize=False)
        .judge(pattern_verdicts)
        .withColumn("verdict", verdict)
    )
    return final_verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "pattern", "pattern_verdict"
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25."""
    items = table(spark, folder, "benchmark").select("item_id", "text")
    index = build_index(table(spark, folder, "documents"), only_for=items)
    return index.search(items, k=10).select("item_id", "rank", "doc_id", "score")
