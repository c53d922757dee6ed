"""Test MinHash near-duplicate detection against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from lotmend.llm import minhash, queries
from lotmend.llm.minhash import MinHashSettings, drop_near_duplicates, near_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    connected_components,
)
from tests.support import collect_multiset, read_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_dedup(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = (
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets.items(), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    )
    components = connected_components(shingle_sets, edges)
    return Counter(
        (i, len(shingle_sets[i]), component_id, i == component_id)
        for i, component_id in components.items()
    )


def changed(text, count, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), count):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def crowded():
    """Build a cluster near the threshold, a chain of edits, exact duplicates, and texts sharing a passage."""
    rng = random.Random(1)
    chain = [generate_text("chain", 100)]
    for _ in range(30):
        chain.append(changed(chain[-1], 3, rng))
    texts = [
        *(
            changed(generate_text("crowd", 100), rng.randint(1, 7), rng)
            for _ in range(150)
        ),
        *chain,
        *[generate_text("copy")] * 40,
        generate_text("copy").upper().replace(" ", "\n\t"),
        *(
            f"{generate_text('passage')} {generate_text(i, rng.randint(4, 20))}"
            for i in range(60)
        ),
        *("one", "ONE", "one two", "two one", "a b c d e", "a b c d e f", "É", "é"),
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert collect_multiset(
        queries.text_duplicates(spark, sample_dir)
    ) == brute_force_dedup(rows, 2)


@pytest.mark.parametrize(
    ("width", "chunk_shingles"), [(2, 500_000), (2, 3_000), (5, 3_000)]
)
def test_dense_clusters_and_chains_match_brute_force(
    spark, crowded, shuffled_joins, width, chunk_shingles
):
    settings = MinHashSettings(shingle_words=width, chunk_shingles=chunk_shingles)
    assert collect_multiset(
        near_duplicates(documents(spark, crowded), settings)
    ) == brute_force_dedup(crowded, width)


def test_handles_edge_case_rows(odd_docs, no_docs):
    expected = Counter(
        (i, len(shingles(text, 5)), i, True) for i, text in EDGE_CASE_ROWS
    )
    assert collect_multiset(near_duplicates(odd_docs)) == expected
    assert near_duplicates(no_docs).collect() == []


def test_duplicate_rows_do_not_multiply_comparisons(spark, stored_by):
    work_tables = stored_by(minhash)
    rows = [(i, f"{generate_text(0, 200)} {i}") for i in range(3)] * 40
    assert collect_multiset(
        near_duplicates(documents(spark, rows)), "component_id"
    ) == {(0,): 120}
    assert work_tables["followers"].count() == 3


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(odd_docs):
    duplicates_df = odd_docs.filter("doc_id = 5").withColumn(
        "doc_id", odd_docs["doc_id"] + 100
    )
    deduplicated_df = drop_near_duplicates(odd_docs.union(duplicates_df))
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        set(EDGE_CASE_ROWS)
    )


def test_settings_miss_probability_and_validation():
    assert MinHashSettings().miss_probability(0.8) < 2e-4
    assert MinHashSettings().miss_probability(0.1) > 0.999
    with pytest.raises(ValueError, match="two half keys"):
        MinHashSettings(half_keys=1)
