"""Entry points that run each operator on a directory of tables: ``query(spark, data_dir)``.

Each query applies its operator to a full table with standard settings and returns a flat schema.
Caches start empty, in a new directory under ``spark.checkpoint.dir``. To reuse a cache across
runs, call the operator directly with your own directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from lotmend.llm import decontamination, embedding_dedup, minhash, packing, pii, quality
from lotmend.llm.licenses import find_licenses
from lotmend.llm.pii.patterns import PATTERN_KINDS
from lotmend.llm.secret_scan import GENERIC_RULES, BlobScanCache
from lotmend.llm.token_counts import TokenCountCache
from lotmend.llm.tokenizer import Tokenizer
from lotmend.session import new_work_dir

TOKEN_LIMIT = 512


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, Tokenizer.named(), keep_ids=False)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    cache = TokenCountCache(spark, new_work_dir(spark, "token-counts"))
    counts = cache.count(read_table(spark, data_dir, "documents"), Tokenizer.named())
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, per view and combined."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.score_documents(docs, labels)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label near duplicates (cosine threshold 0.98) and its cluster."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, even with some words changed."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.build_contamination_report(docs, benchmark)


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (Jaccard threshold 0.8 on word bigrams)."""
    docs = read_table(spark, data_dir, "documents")
    return minhash.near_duplicates(docs, minhash.MinHashSettings(shingle_words=2))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of the pattern matches, plus all spans."""
    pii_df = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return _summarize_spans(pii_df, col("spans"), pattern_spans, PATTERN_KINDS)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key phrases and licences, scored by maximum template coverage."""
    licenses_df = find_licenses(read_table(spark, data_dir, "documents"))
    findings = col("findings")
    key_phrase_findings = F.filter(findings, lambda finding: finding["key_phrase"])

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return licenses_df.select(
        "doc_id",
        "n_words",
        size(key_phrase_findings).cast("long").alias("n_base"),
        array_min(key_phrase_findings["first_word"]).alias("first_word"),
        array_max(key_phrase_findings["first_word"]).alias("last_word"),
        format_labels(key_phrase_findings).alias("base_labels"),
        format_labels(findings).alias("labels"),
        coalesce(array_max(findings["coverage"]), lit(0.0)).alias("score"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts and a digest of generic-rule spans, plus all spans."""
    cache = BlobScanCache(spark, new_work_dir(spark, "blob-ledger"))
    secrets_df = cache.find_secrets(read_table(spark, data_dir, "documents"))
    kinds = tuple(rule.kind for rule in GENERIC_RULES)
    generic_findings = F.filter(
        "findings", lambda finding: finding["kind"].isin(*kinds)
    )
    return _summarize_spans(secrets_df, col("findings"), generic_findings, kinds)


def _summarize_spans(
    df: DataFrame, all_spans: Column, base_spans: Column, kinds: tuple[str, ...]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    )
