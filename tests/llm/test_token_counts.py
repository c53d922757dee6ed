"""Test token counts against the ``tokenizers`` library, and check that cached texts are not re-encoded."""

from collections import Counter

import pytest
import tokenizers
from pyspark.sql.functions import lit, replace

from lotmend.llm import queries
from lotmend.llm.token_counts import TokenCountCache
from lotmend.llm.tokenizer import Tokenizer
from lotmend.operators import joins
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import Stopped, collect_multiset, read_rows, stopping_before


def expected_counts(tokenizer, rows):
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    texts = ((doc_id, text or "") for doc_id, text in rows)
    return Counter(
        (i, len(text.encode()), len(reference_tokenizer.encode(text).ids))
        for i, text in texts
    )


def test_sample_data_matches_reference(spark, sample_dir, tokenizer):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = Counter((*row, row[2] > 512) for row in expected_counts(tokenizer, rows))
    assert collect_multiset(queries.token_counts(spark, sample_dir)) == expected


def test_handles_edge_case_rows(spark, odd_docs, no_docs, tokenizer, tmp_path):
    cache = TokenCountCache(spark, str(tmp_path))
    assert cache.count(no_docs, tokenizer).collect() == []
    assert collect_multiset(cache.count(odd_docs, tokenizer)) == expected_counts(
        tokenizer, EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_only_distinct_cache_misses_are_encoded(
    spark, tokenizer, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    initial_rows = [(i, generate_text(i % 3)) for i in range(30)]
    for rows, expected_misses in (
        (initial_rows, 3),
        (initial_rows, 0),
        ([*initial_rows, (30, "new"), (31, "new")], 1),
    ):
        cache = TokenCountCache(spark, str(tmp_path))
        counts_df = cache.count(documents(spark, rows), tokenizer)
        assert (collect_multiset(counts_df), cache.last_encoded) == (
            expected_counts(tokenizer, rows),
            expected_misses,
        )
    assert cache.entries.read().count() == 4


def test_cache_is_keyed_by_tokenizer_and_normalized_text(spark, tokenizer, tmp_path):
    rows = [(1, "Two\r\nlines"), (2, "Two\nlines")]
    docs_df = documents(spark, rows)
    cache = TokenCountCache(spark, str(tmp_path))
    with stopping_before("-add"), pytest.raises(Stopped):
        cache.count(docs_df, tokenizer)
    normalized_counts_df = cache.count(
        docs_df, tokenizer, lambda text: replace(text, lit("\r"))
    )
    assert (
        len(collect_multiset(normalized_counts_df, "n_bytes", "n_tokens"))
        == cache.last_encoded
        == 1
    )
    other_tokenizer = Tokenizer.named("word_bpe_49k.json")
    assert (
        collect_multiset(cache.count(docs_df, other_tokenizer), "n_tokens") == {(2,): 2}
        and cache.last_encoded == 2
    )
