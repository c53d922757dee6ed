"""Feature extraction for the two co-training views of a document.

The views share no features, and either should be sufficient to classify a document.

* ``content`` has word-level features: word frequencies and repetition.
* ``metadata`` has document-level features: source, language, size, line statistics and the
  character class distribution.

Each view is stored as a float16 vector: its statistics, followed by its hashed counts.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from lotmend.llm import corpus
from lotmend.llm.words import (
    WHITESPACE,
    WordBatch,
    flatten_to_bytes,
    slice_text_batches,
)

# Number of leading columns in each view that hold statistics.
NUM_STATISTICS_BY_VIEW = {"content": 6, "metadata": 11}
VIEWS = tuple(NUM_STATISTICS_BY_VIEW)

_WORD_BUCKETS = 256
_FIELD_BUCKETS = 64
_SHORT_WORD_BYTES = 3

# Character classes whose frequencies are used as features: uppercase letters, digits, spaces,
# punctuation, exclamation marks, other ASCII symbols and newlines.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    ".,;:?'\"()-",
    "!",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)


def document_views(
    docs: DataFrame, fields: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``has_words`` and the ``content`` and ``metadata`` views.

    The output has one row per input row.

    Args:
        fields: Metadata columns to hash into features. Null is treated as its own category.
    """
    field_hashes = (xxhash64(lit(name), col(name).cast("string")) for name in fields)
    buckets = array(*(pmod(value, _FIELD_BUCKETS) for value in field_hashes)).cast(
        "array<int>"
    )
    rows = docs.select(
        corpus.doc_id(), corpus.text_key(), corpus.text(), buckets.alias("fields")
    )
    schema = (
        "doc_id long, text_key long, has_words boolean, content binary, metadata binary"
    )
    return corpus.map_texts(rows, _extract_features, schema)


def view_to_matrix(view: pa.Array) -> np.ndarray:
    """Deserialize a view column into a feature matrix. Requires at least one row."""
    return (
        np.frombuffer(flatten_to_bytes(view)[0], "<f2")
        .astype(np.float32)
        .reshape(len(view), -1)
    )


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = WordBatch.split(batch["text"], WHITESPACE)
        views = (
            _extract_content_features(words),
            _extract_metadata_features(batch["text"], batch["fields"]),
        )
        serialized = (
            pa.array([row.tobytes() for row in view.astype("<f2")]) for view in views
        )
        keys = {"doc_id": batch["doc_id"], "text_key": batch["text_key"]}
        yield pa.record_batch(
            {**keys, "has_words": words.counts() > 0, **dict(zip(VIEWS, serialized))}
        )


def _extract_content_features(words: WordBatch) -> np.ndarray:
    doc_indices = words.owners()
    word_ids = words.codes.astype(np.int64)
    num_docs = len(words.bounds) - 1
    vocab_size = max(len(words.vocabulary), 1)
    word_counts = np.maximum(words.counts(), 1)

    def per_word_rate(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, num_docs) / word_counts

    doc_word_keys, term_counts = np.unique(
        doc_indices * vocab_size + word_ids, return_counts=True
    )
    max_repeats = np.zeros(num_docs, np.int64)
    np.maximum.at(max_repeats, doc_word_keys // vocab_size, term_counts - 1)
    same_doc = doc_indices[1:] == doc_indices[:-1]
    bigrams = np.sort(
        ((doc_indices[1:] * vocab_size + word_ids[1:]) * vocab_size + word_ids[:-1])[
            same_doc
        ]
    )
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[word_ids]
    buckets = (words.hashes() % _WORD_BUCKETS).astype(np.int64)
    hashed_counts = np.bincount(
        doc_indices * _WORD_BUCKETS + buckets, minlength=num_docs * _WORD_BUCKETS
    )
    return np.column_stack(
        [
            # Unlike the plain type-token ratio, the log ratio barely depends on text length.
            np.log1p(np.bincount(doc_word_keys // vocab_size, minlength=num_docs))
            / np.log1p(word_counts),
            max_repeats / word_counts,
            per_word_rate(doc_indices[1:][same_doc & (word_ids[1:] == word_ids[:-1])]),
            per_word_rate(bigrams[1:][bigrams[1:] == bigrams[:-1]] // vocab_size**2),
            np.log1p(per_word_rate(doc_indices, word_lengths)),
            per_word_rate(doc_indices[word_lengths <= _SHORT_WORD_BYTES]),
            np.sqrt(hashed_counts.reshape(num_docs, -1) / word_counts[:, None]),
        ]
    )


def _extract_metadata_features(texts: pa.Array, field_buckets: pa.Array) -> np.ndarray:
    data, offsets = flatten_to_bytes(texts)
    text_stats = np.array(
        [
            _compute_text_statistics(data[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    hashed_fields = np.zeros((len(texts), _FIELD_BUCKETS))
    np.put_along_axis(
        hashed_fields,
        field_buckets.flatten().to_numpy().reshape(len(texts), -1),
        1,
        axis=1,
    )
    return np.column_stack([text_stats, hashed_fields])


def _compute_text_statistics(text: bytes) -> list[float]:
    size = max(len(text), 1)
    class_ids = np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    class_fractions = (
        np.bincount(class_ids, minlength=len(_CHAR_CLASSES))[: len(_CHAR_CLASSES)]
        / size
    )
    lines = text.split(b"\n")
    return [
        np.log(size),
        np.log1p(max(map(len, lines))),
        sum(map(len, set(lines))) / size,
        min(len(zlib.compress(text, 1)) / size, 1.0),
        *class_fractions,
    ]
