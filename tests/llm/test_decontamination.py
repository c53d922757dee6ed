"""Tests for benchmark overlap detection, checked against a brute-force n-gram comparison."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from lotmend.llm import queries
from lotmend.llm.decontamination import (
    SeedSettings,
    build_contamination_report,
    drop_contaminated,
    find_overlaps,
)
from lotmend.schemas import LONG, TEXT, struct_of
from lotmend.sources.stored import create_small_df
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_multiset, get_executed_plan, read_rows

BENCHMARK_WORDS = [f"w{i}" for i in range(13)]


def benchmark(spark, rows):
    return create_small_df(spark, rows, struct_of(item_id=LONG, text=TEXT))


def extract_ngrams(text):
    word_hashes = np.array(
        [hash(word) for word in re.findall(r"[^\W_]+", text.lower())], np.int64
    )
    return (
        sliding_window_view(word_hashes, 13)
        if len(word_hashes) >= 13
        else np.empty((0, 13), np.int64)
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    benchmark_ngrams = np.vstack(
        [extract_ngrams(row["text"]) for row in read_rows(sample_dir, "benchmark")]
    )
    expected = Counter()
    for row in read_rows(sample_dir, "documents"):
        doc_ngrams = extract_ngrams(row["text"])
        hamming_distances = sum(
            (doc_ngrams[:, None, i] != benchmark_ngrams[:, i]).astype(np.int8)
            for i in range(13)
        )
        match_count = (hamming_distances <= 2).any(axis=1).sum()
        expected[row["doc_id"], match_count > 0, match_count] = 1
    report_df = queries.benchmark_contamination(spark, sample_dir)
    assert (
        collect_multiset(report_df, "doc_id", "contaminated", "n_windows") == expected
    )
    assert any(contaminated for _, contaminated, _ in expected)


def test_matches_at_most_two_substitutions_at_any_position(spark, shuffled_joins):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    variants = (
        ["x" if i in positions else w for i, w in enumerate(BENCHMARK_WORDS)]
        for positions in substitutions
    )
    texts = [
        "lead " * (i % 9) + ", ".join(words).upper() for i, words in enumerate(variants)
    ]
    benchmark_df = benchmark(spark, [(7, " ".join(BENCHMARK_WORDS))])
    overlaps_df = find_overlaps(documents(spark, enumerate(texts)), benchmark_df)
    expected = [
        (i, i % 9, 7, len(positions))
        for i, positions in enumerate(substitutions)
        if len(positions) <= 2
    ]
    assert collect_multiset(overlaps_df.drop("text_key")) == Counter(expected)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(overlaps_df))


def test_handles_short_and_duplicate_benchmark_items(spark):
    items = [(1, "a b c d e f g h"), (2, "too short to tell"), (3, None), (4, "")]
    items += [(item_id, " ".join(BENCHMARK_WORDS)) for item_id in (9, 8, 8, None)]
    texts = [
        "x a b c d e f g h",
        "a b c d e f g x",
        "too short to tell",
        " ".join(BENCHMARK_WORDS * 2),
    ]
    docs_df = documents(
        spark,
        enumerate(
            [*texts, " ".join(BENCHMARK_WORDS[:12]), " ".join(BENCHMARK_WORDS[1:])]
        ),
    )
    contaminated_df = build_contamination_report(
        docs_df, benchmark(spark, items)
    ).where("contaminated")
    assert collect_multiset(contaminated_df) == Counter(
        [(0, True, 1, 1, 1), (3, True, 2, 1, 8)]
    )


def test_handles_edge_case_rows_and_empty_inputs(spark, odd_docs, no_docs):
    leaked_texts = [generate_text(5), generate_text(7), EDGE_CASE_ROWS[10][1][-200:]]
    benchmark_df = benchmark(spark, enumerate(leaked_texts))
    expected = [
        (i, text, any(item in (text or "") for item in leaked_texts))
        for i, text in EDGE_CASE_ROWS
    ]
    report_df = build_contamination_report(odd_docs, benchmark_df)
    assert collect_multiset(report_df, "doc_id", "contaminated") == Counter(
        row[::2] for row in expected
    )
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.columns == odd_docs.columns
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        row[:2] for row in expected if not row[2]
    )
    assert collect_multiset(
        drop_contaminated(odd_docs, benchmark(spark, []))
    ) == collect_multiset(odd_docs)
    assert build_contamination_report(no_docs, benchmark_df).collect() == []


def test_rejects_seed_masks_that_could_miss_an_overlap():
    SeedSettings(window=8, substitutions=1, masks=("1111",))
    with pytest.raises(ValueError, match="miss a window"):
        SeedSettings(masks=("1111111",))
