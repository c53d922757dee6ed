"""Test pigeonhole-join embedding deduplication against a brute-force all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lotmend.llm import embedding_dedup, queries
from lotmend.llm.embedding_dedup import (
    EmbeddingDedupSettings,
    find_near_duplicate_vectors,
)
from tests.llm.support import connected_components
from tests.support import collect_multiset, read_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows, min_cosine=0.98):
    ids, vectors, labels = map(np.array, zip(*rows))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= min_cosine)
        & (labels == labels[:, None])
        & (ids != ids[:, None])
    )
    components = connected_components(ids, ids[np.argwhere(adjacency)])
    return Counter(
        (i, n, components[i], components[i] == i)
        for i, n in zip(ids, adjacency.sum(axis=1))
    )


def make_clustered_embeddings(dimensions):
    """Generate clusters with similarities near the threshold, including a large one and exact duplicates."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(60, dimensions))
    cluster_ids = np.append(np.zeros(150, int), rng.integers(60, size=300))
    vectors = centroids[cluster_ids] + rng.normal(scale=0.14, size=(450, dimensions))
    vectors = np.vstack([vectors, vectors[:20], vectors[:20] * 3])
    labels = np.append(np.zeros(150, int), rng.integers(2, size=340))
    return list(zip(rng.permutation(490).tolist(), vectors.tolist(), labels.tolist()))


@pytest.mark.parametrize(
    ("dimensions", "settings"),
    [
        (64, EmbeddingDedupSettings()),
        (64, EmbeddingDedupSettings(cell_rows=20, chunk_rows=40)),
        (11, EmbeddingDedupSettings(block_dimensions=3, cell_rows=10, chunk_rows=60)),
        (8, EmbeddingDedupSettings(min_cosine=0.9, block_dimensions=4, cell_rows=40)),
    ],
    ids=["whole", "cells and tiles", "uneven blocks", "wide radius"],
)
def test_each_duplicate_pair_is_counted_once(
    spark, shuffled_joins, dimensions, settings
):
    rows = make_clustered_embeddings(dimensions)
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA), settings
    )
    assert collect_multiset(result_df) == brute_force_dedup(rows, settings.min_cosine)


def make_vector_at_cosine(vector, cosine, rng):
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    basis, _ = np.linalg.qr(np.column_stack([vector, rng.normal(size=len(vector))]))
    return (
        cosine * vector / np.linalg.norm(vector)
        + math.sqrt(1 - cosine**2) * basis[:, 1]
    )


@pytest.mark.parametrize("dimensions", [3, 384])
def test_quantization_and_clipping_do_not_affect_threshold(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    # These are axis-aligned after rotation, the worst case for clipping during quantization.
    axis_aligned = embedding_dedup._rotation_matrix(dimensions).T[:20]
    anchors = [*axis_aligned, *rng.normal(size=(100, dimensions))]
    neighbors = [
        make_vector_at_cosine(v, 0.98 + (-1) ** i * 1e-9, rng)
        for i, v in enumerate(anchors)
    ]
    rows = [(i, vector.tolist(), 0) for i, vector in enumerate(anchors + neighbors)]
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    result_df = find_near_duplicate_vectors(
        vectors_df, EmbeddingDedupSettings(cell_rows=100)
    )
    assert collect_multiset(result_df) == brute_force_dedup(rows)


def test_only_vectors_with_a_candidate_are_sent_to_a_tile(spark, stored_by):
    work_tables = stored_by(embedding_dedup)
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(300, 64)))
    vectors.append(make_vector_at_cosine(vectors[0], 0.99, rng))
    rows = [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
    assert collect_multiset(
        find_near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    ) == brute_force_dedup(rows)
    assert work_tables["vector-candidates"].count() == 2


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "embeddings")]
    assert collect_multiset(
        queries.embedding_duplicates(spark, sample_dir)
    ) == brute_force_dedup(rows)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    singletons = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (None, [1.0, 1.0], 1),
    ]
    singletons += [(22, [1.0, 1.0, 0.0], 1), (23, [-1.0, -1.0], 1), (24, [1.0, 1.0], 2)]
    duplicates = [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (31, [1e300] * 2, 1),
        (32, [1e-300] * 2, 1),
    ]
    conflicting_columns = dict.fromkeys(
        ["node", "point", "cell", "copies", "kept"], lit("x")
    )
    vectors_df = spark.createDataFrame(singletons + duplicates, SCHEMA).withColumns(
        conflicting_columns
    )
    expected = [(i, 0, i, True) for i, *_ in singletons] + [
        (i, 3, 30, i == 30) for i, *_ in duplicates
    ]
    assert collect_multiset(find_near_duplicate_vectors(vectors_df)) == Counter(
        expected
    )
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )
