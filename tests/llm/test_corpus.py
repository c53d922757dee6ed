"""Tests that joining verdicts with a Bloom filter gives the same result as a plain join."""

import pytest
from pyspark.sql.functions import col, lit, nullif, struct

from lotmend.llm import corpus
from tests.support import collect_multiset


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_bloom_filter_false_positives_do_not_affect_join(
    spark, filtered_joins, monkeypatch, how
):
    monkeypatch.setattr(corpus, "_FILTER_ROWS", 3)
    key_value = col("id") % 500
    join_key = struct(
        nullif(key_value, lit(0)).alias("doc_id"), (-key_value).alias("text_key")
    )
    df = spark.range(1000).withColumn("key", join_key)
    verdicts_df = spark.range(0, 500, 5).select(
        join_key.alias("key"), col("id").alias("verdict")
    )
    joined_df = corpus.join_wide_rows(df, verdicts_df, 100, "key", how)
    assert collect_multiset(joined_df) == collect_multiset(
        df.join(verdicts_df, "key", how)
    )
