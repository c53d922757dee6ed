"""Shared helpers for reading documents and joining on their row keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from lotmend.operators.joins import bloom_filter
from lotmend.session import work_table

# Ids may be null or duplicated, so rows are keyed by their id and a hash of their text.
ROW_KEY = ("doc_id", "text_key")

# Maximum number of per-row verdicts to broadcast: about 50 MB as a hash table.
MAX_BROADCAST_VERDICTS = 500_000

# Larger sets use a Bloom filter of this many 64-bit rows, until it would pass half of all input.
_FILTER_ROWS = 1 << 20
MAX_FILTERED_VERDICTS = 32 * _FILTER_ROWS

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the text, with null replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_key() -> Column:
    """Return a hash of the text, used to distinguish rows that share an id."""
    return xxhash64(text()).alias("text_key")


def content_digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text, used as the key for its stored results."""
    return unhex(sha2(content, 256))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and ``text``."""
    return docs.select(doc_id(), text_key(), text())


def map_texts(
    texts_df: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow``, setting the session's batch size to 4 MB unless already configured.

    Spark's default suits narrow rows. With full texts, its copies of a batch use hundreds of
    megabytes of off-heap memory per executor.
    """
    conf = texts_df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return texts_df.mapInArrow(func, schema)


def select_with_row_struct(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` plus the input row, nested in a ``row`` struct to avoid name clashes."""
    return docs.select(*columns, struct("*").alias("row"))


def join_wide_rows(
    df: DataFrame, verdicts_df: DataFrame, verdict_count: int, key: str, how: str
) -> DataFrame:
    """Left, semi or anti join wide rows to persisted verdicts with minimal shuffling.

    The strategy depends on ``verdict_count``. A small verdict table is broadcast. For a larger one,
    only rows that pass a Bloom filter are shuffled, and a second scan yields the rest. A full
    shuffle join is used only when the filter would be saturated. All three give the same result.
    """
    if verdict_count <= MAX_BROADCAST_VERDICTS:
        return df.join(broadcast(verdicts_df), key, how)
    if verdict_count > MAX_FILTERED_VERDICTS:
        return df.join(verdicts_df, key, how)
    joined_df = bloom_filter(df, verdicts_df, key, _FILTER_ROWS).join(
        verdicts_df, key, how
    )
    if how == "left_semi":
        return joined_df
    unmatched_df = bloom_filter(df, verdicts_df, key, _FILTER_ROWS, invert=True)
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def exclude_by_row_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``ROW_KEY`` is not in ``keys_df``, preserving all columns."""
    return _join_on_row_key(docs, keys_df, "left_anti").select("row.*")


def select_one_per_row_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one document for each ``ROW_KEY`` in ``keys_df``, preserving all columns."""
    return (
        _join_on_row_key(docs, keys_df, "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _join_on_row_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_keys_df = work_table(keys_df.select(struct(*ROW_KEY).alias("key")), "row-keys")
    keyed_docs = select_with_row_struct(docs, struct(doc_id(), text_key()).alias("key"))
    return join_wide_rows(keyed_docs, join_keys_df, join_keys_df.count(), "key", how)
