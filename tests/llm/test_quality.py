"""Test the co-trained quality classifier on held-out labels. The low-quality texts are synthetic."""

from collections import Counter

import numpy as np
import pytest

from lotmend.llm import quality
from lotmend.llm.quality.logistic import LinearModel, sigmoid
from lotmend.llm.queries import read_table
from lotmend.schemas import INT, LONG, struct_of
from lotmend.session import work_table
from lotmend.sources.stored import create_small_df
from tests.llm.support import EDGE_CASE_ROWS, documents, count_ids, generate_text
from tests.support import collect_multiset


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, struct_of(doc_id=LONG, quality=INT))


def junk(seed):
    words = generate_text(seed).split()
    return " | ".join(words) if seed % 2 else f"{words[0].upper()}!! " * 50


def test_held_out_accuracy_and_calibration(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scores_df = quality.score_documents(docs_df, labels_df.filter("doc_id % 3 > 0"))
    assert count_ids(scores_df) == count_ids(docs_df)
    held_out = scores_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id").collect()
    good_keep_flags, bad_keep_flags = (
        [row.keep for row in held_out if row.quality == label] for label in (1, 0)
    )
    assert np.mean(good_keep_flags) >= 0.98 and np.mean(bad_keep_flags) <= 0.1
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out]) < 0.02


def test_cotraining_exchanges_pseudo_labels_within_limits(spark):
    docs_df = documents(
        spark, [(i, generate_text(i) if i % 3 else junk(i)) for i in range(400)]
    )
    labels_df = make_labels_df(spark, [(i, int(i % 3 > 0)) for i in range(60)])
    views_df = work_table(quality.document_views(docs_df), "views")
    settings = quality.CoTrainingSettings(
        max_labelled=40, exchanges=2, pseudo_labels=30
    )
    model = quality.cotrain(views_df, labels_df, settings)
    assert all(60 <= count <= 62 for count in model.pseudo_labelled.values())
    for row in quality.score_views(views_df, model).collect():
        assert {score > 0.5 for score in row[2:]} == {row.doc_id % 3 > 0}
    retrained_model = quality.cotrain(views_df.repartition(3), labels_df, settings)
    assert np.array_equal(
        retrained_model.combination.weights, model.combination.weights
    )


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    model = LinearModel.fit(
        features, rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5), 1.0
    )
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_handles_edge_case_rows(spark, odd_docs):
    training_df = documents(
        spark, [(100 + i, generate_text(i) if i % 3 else junk(i)) for i in range(30)]
    )
    valid_labels = [(100 + i, int(i % 3 > 0)) for i in range(30)]
    invalid_labels = [(4, 0), (4, 1), (5, None), (None, 0), (999, 0), (1, 1)]
    labels_df = make_labels_df(spark, valid_labels * 2 + invalid_labels)
    docs_df = odd_docs.unionByName(training_df, allowMissingColumns=True)
    filtered_df = quality.drop_low_quality(
        docs_df, labels_df, quality.CoTrainingSettings(exchanges=1)
    )
    assert filtered_df.columns == odd_docs.columns
    assert count_ids(
        filtered_df.filter("doc_id IS NULL OR doc_id BETWEEN 1 AND 5")
    ) == {4: 2, 5: 2, None: 1}


@pytest.mark.parametrize(
    "labels", [[], [(4, 1), (5, 1)]], ids=["no labels", "one kind"]
)
def test_returns_default_scores_without_both_classes(spark, odd_docs, no_docs, labels):
    scores_df = quality.score_documents(odd_docs, make_labels_df(spark, labels))
    has_words = [(i, bool((text or "").strip())) for i, text in EDGE_CASE_ROWS]
    assert collect_multiset(scores_df, "doc_id", "score", "keep") == Counter(
        (i, w / 2, w) for i, w in has_words
    )
    assert (
        quality.score_documents(no_docs, make_labels_df(spark, labels)).collect() == []
    )
