"""Token counting backed by a content-addressed cache."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, lit, octet_length
from pyspark.sql.types import BinaryType

from lotmend.llm import corpus
from lotmend.llm.tokenizer import Tokenizer
from lotmend.llm.words import slice_text_batches
from lotmend.operators.joins import anti_join, prefilter_by_keys
from lotmend.schemas import LONG, TEXT, struct_of
from lotmend.session import work_table
from lotmend.sources.stored import AtomicTable

_TOKEN_COUNT_FIELDS = {"content_digest": BinaryType(), "n_tokens": LONG}
CACHE_ENTRY_SCHEMA = struct_of(**_TOKEN_COUNT_FIELDS, tokenizer_digest=TEXT)


class TokenCountCache:
    """Persistent cache of token counts, keyed by text digest and tokenizer digest.

    Each distinct text is encoded once per tokenizer, across all documents and runs. The cache is
    append-only, and an interrupted run commits nothing. Only one job may use a directory at a time.

    Attributes:
        last_encoded: Number of texts encoded (cache misses) by the latest call to :meth:`count`.
    """

    def __init__(self, spark: SparkSession, cache_dir: str):
        self.entries = AtomicTable(spark, cache_dir, CACHE_ENTRY_SCHEMA)
        self.last_encoded = 0

    def count(
        self,
        docs: DataFrame,
        tokenizer: Tokenizer,
        normalise: Callable[[Column], Column] = lambda text: text,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row's normalised text.

        A null text is treated as empty and has no tokens. Rows with null or duplicate ids are
        preserved.

        Args:
            normalise: Applied to each text before hashing and encoding, e.g. to standardise line
                endings. Runs with different normalisation functions can share a cache.
        """
        text = normalise(corpus.text())
        digest = corpus.content_digest(text).alias("content_digest")
        n_bytes = octet_length(text).cast("long").alias("n_bytes")
        doc_digests = work_table(
            docs.select(corpus.doc_id(), digest, n_bytes), "text-digests"
        )
        texts = docs.select(digest, text.alias("text"))
        self.last_encoded = self._add_misses(texts, doc_digests, tokenizer)
        counts = doc_digests.join(self._known(tokenizer), "content_digest")
        return counts.select("doc_id", "n_bytes", "n_tokens")

    def _known(self, tokenizer: Tokenizer) -> DataFrame:
        entries = self.entries.read().filter(
            col("tokenizer_digest") == tokenizer.digest
        )
        return entries.select(*_TOKEN_COUNT_FIELDS)

    def _add_misses(
        self, texts: DataFrame, digests: DataFrame, tokenizer: Tokenizer
    ) -> int:
        cached_counts = self._known(tokenizer)
        if self.entries.exists():
            distinct_digests = digests.select("content_digest").distinct()
            misses = work_table(
                anti_join(distinct_digests, cached_counts, ["content_digest"]),
                "cache-misses",
            )
            if misses.isEmpty():
                return 0
            texts = prefilter_by_keys(texts, misses, "content_digest")
        # Map-side aggregation deduplicates before the shuffle, so frequent texts are not hot keys.
        deduplicated = (
            texts.unionByName(cached_counts, allowMissingColumns=True)
            .groupBy("content_digest")
            .agg(
                any_value("text", True).alias("text"), F.count("n_tokens").alias("hits")
            )
        )
        uncached_texts = deduplicated.filter(col("hits") == 0)
        observation = Observation()
        self.entries.append(
            corpus.map_texts(
                uncached_texts,
                partial(_count_tokens, tokenizer),
                struct_of(**_TOKEN_COUNT_FIELDS),
            )
            .withColumn("tokenizer_digest", lit(tokenizer.digest))
            .observe(observation, F.count("*").alias("texts"))
        )
        return observation.get["texts"]


def _count_tokens(
    tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        _, offsets = tokenizer.encode(batch["text"])
        yield pa.record_batch(
            [batch["content_digest"], np.diff(offsets)], names=list(_TOKEN_COUNT_FIELDS)
        )
