"""Co-training (Blum and Mitchell, 1998) with one classifier per view.

In each round, both classifiers score all documents. Each classifier's most confident predictions
on new texts are added to the other's training set as pseudo-labels, with the same class balance
as the true labels. The calibrated view scores are then combined into a single score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    when,
)

from lotmend.llm import corpus
from lotmend.llm.corpus import ROW_KEY
from lotmend.llm.quality.logistic import (
    LinearModel,
    ViewClassifier,
    fit_calibration,
    sigmoid,
)
from lotmend.llm.quality.views import (
    NUM_STATISTICS_BY_VIEW,
    VIEWS,
    document_views,
    view_to_matrix,
)
from lotmend.session import work_table

_TEACHER_BY_STUDENT = dict(zip(VIEWS, reversed(VIEWS)))

# Number of buckets in the first stage of top-k selection, so no single task ranks all the rows.
_SELECTION_GROUPS = 256


@dataclass(frozen=True)
class CoTrainingSettings:
    """Settings for training and applying the classifier.

    Attributes:
        max_labelled: Maximum number of distinct labelled texts to train on. If there are more,
            they are sampled by hash and the rest are treated as unlabelled.
        exchanges: Number of co-training rounds.
        pseudo_labels: Number of documents each view pseudo-labels per round. A classifier is thus
            fitted on at most about ``max_labelled + exchanges * pseudo_labels`` rows.
        min_confidence: Minimum calibrated probability for a prediction to become a pseudo-label.
        min_score: Minimum combined probability for a document to be kept.
        fields: Input columns for the metadata view.
    """

    max_labelled: int = 10_000
    exchanges: int = 3
    pseudo_labels: int = 500
    min_confidence: float = 0.9
    min_score: float = 0.5
    fields: tuple[str, ...] = ("source", "lang")


@dataclass(frozen=True)
class QualityModel:
    """Per-view classifiers and the model that combines them. Without views, scores are constant.

    Attributes:
        pseudo_labelled: Number of pseudo-labelled rows each view received from the other.
    """

    views: Mapping[str, ViewClassifier]
    combination: LinearModel
    pseudo_labelled: Mapping[str, int]

    def view_log_odds(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a matrix of calibrated log-odds with one column per view."""
        if not self.views:
            return np.zeros((batch.num_rows, len(VIEWS)))
        return np.column_stack(
            [self.views[v].log_odds(view_to_matrix(batch[v])) for v in VIEWS]
        )


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``content_score``, ``metadata_score``, ``score`` and ``keep`` per row.

    ``labels`` assigns a ``quality`` of 0 or 1 to a subset of ``doc_id`` values. Null labels,
    unknown ids and ids with conflicting labels are ignored, and duplicate labels count once.
    Training requires examples of both classes; without them, scores default to 0.5. Null texts
    and texts without words score 0. The ``min_score`` threshold is inclusive.
    """
    return _score_documents(docs, labels, settings).drop("text_key")


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_documents` marks as ``keep``."""
    rejected_keys = (
        _score_documents(docs, labels, settings).filter(~col("keep")).select(*ROW_KEY)
    )
    return corpus.exclude_by_row_key(docs, rejected_keys)


def _score_documents(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingSettings
) -> DataFrame:
    views = work_table(document_views(docs, settings.fields), "document-views")
    scores = score_views(views, cotrain(views, labels, settings))
    return scores.withColumn("keep", col("score") >= settings.min_score)


def score_views(views: DataFrame, model: QualityModel) -> DataFrame:
    """Score the output of :func:`document_views`, from the training corpus or any other."""
    score_fields = ", ".join(f"{name}_score double" for name in VIEWS)
    schema = f"doc_id long, text_key long, {score_fields}, score double"
    return views.mapInArrow(partial(_score, model), schema)


def cotrain(
    views: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Train a model on the output of :func:`document_views`.

    Materialize ``views`` first, since it is read in every round.
    """
    quality = col("quality").cast("int")
    valid_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy(corpus.doc_id())
        .agg(avg(quality).alias("quality"))
        .filter(col("quality").isin(0.0, 1.0))
        .select("doc_id", (col("quality") == 1).alias("good"))
    )
    views = views.filter("has_words")
    labelled = (
        views.select(*ROW_KEY).join(valid_labels, "doc_id").drop("doc_id").distinct()
    )
    sample = _collect_selected_views(
        views, _top_k_per_key(labelled, [], col("text_key"), lit(settings.max_labelled))
    )
    if len(sample["good"].unique()) < 2:
        return QualityModel(
            {}, LinearModel(np.zeros(len(VIEWS)), 0.0), dict.fromkeys(VIEWS, 0)
        )

    training_sets = {view: sample.select(["text_key", "good", view]) for view in VIEWS}
    model = _fit_quality_model(training_sets, sample.num_rows)
    positive_rate = pc.mean(sample["good"]).as_py()
    for _ in range(settings.exchanges):
        training_keys = {
            view: rows["text_key"].to_numpy() for view, rows in training_sets.items()
        }
        pseudo_labels = _select_pseudo_labels(
            views, model, training_keys, positive_rate, settings
        )
        if not pseudo_labels.num_rows:
            break
        for view, rows in training_sets.items():
            new_rows = pseudo_labels.filter(pc.field("student") == view).select(
                rows.column_names
            )
            training_sets[view] = pa.concat_tables([rows, new_rows.cast(rows.schema)])
        model = _fit_quality_model(training_sets, sample.num_rows)
    return model


def _select_pseudo_labels(
    views: DataFrame,
    model: QualityModel,
    training_keys: Mapping[str, np.ndarray],
    positive_rate: float,
    settings: CoTrainingSettings,
) -> pa.Table:
    """For each ``student`` view, select the new texts the other view is most confident about."""
    class_priors = {True: positive_rate, False: 1 - positive_rate}
    quotas = {
        label: math.ceil(settings.pseudo_labels * prior)
        for label, prior in class_priors.items()
    }
    candidates = views.mapInArrow(
        partial(
            _propose_pseudo_labels,
            model,
            training_keys,
            quotas,
            settings.min_confidence,
        ),
        "text_key long, student string, good boolean, certainty double",
    )
    max_certainty = F.max("certainty").alias("certainty")
    unique_candidates = candidates.groupBy("text_key", "student", "good").agg(
        max_certainty
    )
    quota = when(col("good"), quotas[True]).otherwise(quotas[False])
    return _collect_selected_views(
        views,
        _top_k_per_key(
            unique_candidates, ["student", "good"], -col("certainty"), quota
        ),
    )


def _top_k_per_key(
    df: DataFrame, keys: list[str], order_by: Column, k: Column
) -> DataFrame:
    """Return the top ``k`` rows per key, ranking first within buckets and then across them."""
    for num_buckets in (_SELECTION_GROUPS, 1):
        bucket = pmod(col("text_key"), lit(num_buckets))
        rank = row_number().over(
            Window.partitionBy(*keys, bucket).orderBy(order_by, "text_key")
        )
        df = df.withColumn("place", rank).filter(col("place") <= k)
    return df.select("text_key", "good", *(key for key in keys if key != "good"))


def _collect_selected_views(views: DataFrame, selected: DataFrame) -> pa.Table:
    """Collect the selected rows to the driver, with the views of each text's first document.

    The number of selected rows is bounded by the settings.
    """
    first_views = (min_by(view, struct("doc_id", view)).alias(view) for view in VIEWS)
    selected_views = (
        views.join(broadcast(selected), "text_key")
        .groupBy(*selected.columns)
        .agg(*first_views)
    )
    return selected_views.toArrow().sort_by(
        [(name, "ascending") for name in selected.columns]
    )


def _fit_quality_model(
    training_sets: Mapping[str, pa.Table], num_labelled: int
) -> QualityModel:
    classifiers, held_out_log_odds = {}, []
    for view, rows in training_sets.items():
        features = view_to_matrix(rows[view].combine_chunks())
        labels = rows["good"].to_numpy()
        classifiers[view], log_odds = ViewClassifier.fit(
            features, labels, NUM_STATISTICS_BY_VIEW[view], num_labelled
        )
        held_out_log_odds.append(log_odds)
    combination = fit_calibration(
        np.column_stack(held_out_log_odds), labels[:num_labelled]
    )
    pseudo_label_counts = {
        view: rows.num_rows - num_labelled for view, rows in training_sets.items()
    }
    return QualityModel(classifiers, combination, pseudo_label_counts)


def _propose_pseudo_labels(
    model: QualityModel,
    training_keys: Mapping[str, np.ndarray],
    quotas: Mapping[bool, int],
    min_confidence: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's most confident candidates for each student view and label.

    The global top-k is always a subset of these per-partition candidates.
    """
    top_candidates = {
        (student, label): Counter() for student in VIEWS for label in quotas
    }
    for batch in filter(len, batches):
        keys = batch["text_key"].to_numpy()
        log_odds_by_view = dict(zip(VIEWS, model.view_log_odds(batch).T))
        for (student, label), scores in top_candidates.items():
            certainty = log_odds_by_view[_TEACHER_BY_STUDENT[student]] * (
                1 if label else -1
            )
            is_candidate = (sigmoid(certainty) >= min_confidence) & ~np.isin(
                keys, training_keys[student]
            )
            for key, value in zip(
                keys[is_candidate].tolist(), certainty[is_candidate].tolist()
            ):
                scores[key] = max(scores[key], value)
            top_candidates[student, label] = Counter(
                dict(scores.most_common(quotas[label]))
            )
    rows = [
        (key, *group, scores[key])
        for group, scores in top_candidates.items()
        for key in scores
    ]
    if rows:
        yield pa.record_batch(
            list(zip(*rows)), names=["text_key", "student", "good", "certainty"]
        )


def _score(
    model: QualityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        log_odds = model.view_log_odds(batch)
        has_words = batch["has_words"].to_numpy(zero_copy_only=False)
        scores = (
            sigmoid(logits) * has_words
            for logits in (*log_odds.T, model.combination(log_odds))
        )
        names = [*ROW_KEY, *(f"{view}_score" for view in VIEWS), "score"]
        yield pa.record_batch([*batch.select(ROW_KEY).columns, *scores], names=names)
