"""Detect and mask PII in documents in a single pass, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_type

from lotmend.llm import corpus
from lotmend.llm.pii.examples import generate_examples
from lotmend.llm.pii.patterns import PATTERN_KINDS, Span, find_pattern_spans
from lotmend.llm.pii.segments import ANCHOR_LINE_PATTERN
from lotmend.llm.pii.semi_crf import SpanModel
from lotmend.llm.words import slice_text_batches
from lotmend.schemas import BOOLEAN, INT, LONG, TEXT, struct_of, array_of_structs

_SPANS_SCHEMA = array_of_structs(kind=TEXT, start=INT, end=INT, by_pattern=BOOLEAN)
_DEFAULT_TRAINING_LINES = 8192

_DetectedSpan = tuple[str, int, int, bool]


@cache
def starter_model() -> SpanModel:
    """Return the default model, trained on synthetic examples in a few seconds on first use.

    In addition to what the regex patterns cover, it detects names, street addresses, dates of
    birth, social security and bank account numbers, national phone numbers, IPv6 addresses and
    obfuscated email addresses.
    """
    return SpanModel.fit(generate_examples(_DEFAULT_TRAINING_LINES))


def fit_span_model(annotated_df: DataFrame, max_lines: int = 50_000) -> SpanModel:
    """Train a span model on annotated lines.

    Args:
        annotated_df: One row per line, with ``text`` and ``spans`` (an array of structs with
            ``kind``, ``start`` and ``end``).
        max_lines: Maximum number of training lines. Larger inputs are sampled by a hash of the
            text.
    """
    sample_df = (
        annotated_df.select(corpus.text(), "spans")
        .orderBy(xxhash64("text"))
        .limit(max_lines)
    )
    return SpanModel.fit(
        [
            (
                row.text,
                [Span(span.kind, span.start, span.end) for span in row.spans or []],
            )
            for row in sample_df.collect()
        ]
    )


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Detect PII spans in each document.

    Returns one row per input row with ``doc_id`` and ``spans``, an array of structs with ``kind``,
    ``start``, ``end`` and ``by_pattern``. Offsets are in code points, and ``end`` is exclusive.

    All pattern matches are reported, plus any model entities they do not fully cover. Spans are
    ordered by kind (email, ip, card, phone, then the others alphabetically) and start offset, and
    never cross a line break. An empty or null text has no spans.
    """
    texts = docs.select(corpus.doc_id(), corpus.text())
    schema = struct_of(doc_id=LONG, spans=_SPANS_SCHEMA)
    return corpus.map_texts(
        texts, partial(_detect_pii_batches, model or starter_model()), schema
    )


def mask_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged and use the first span's
    placeholder. A null text stays null.
    """
    return corpus.map_texts(docs, partial(_mask, model or starter_model()), docs.schema)


def _detect_pii_batches(
    model: SpanModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        spans = pa.array(
            _detect_spans(model, batch["text"]), to_arrow_type(_SPANS_SCHEMA)
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})


def _mask(
    model: SpanModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = batch["text"]
        masked = map(
            _mask_spans, texts.to_pylist(), _detect_spans(model, texts.fill_null(""))
        )
        text_col_idx = batch.schema.get_field_index("text")
        yield batch.set_column(text_col_idx, "text", pa.array(masked, texts.type))


def _mask_spans(text: str | None, spans: list[_DetectedSpan]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else text


def _detect_spans(model: SpanModel, texts: pa.Array) -> list[list[_DetectedSpan]]:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    doc_indices = pc.list_parent_indices(lines_by_doc).to_numpy()
    batch_offsets = np.append(0, np.cumsum(pc.utf8_length(lines).to_numpy() + 1))
    line_starts = (
        batch_offsets[:-1] - batch_offsets[lines_by_doc.offsets.to_numpy()[doc_indices]]
    )
    candidate_indices = pc.indices_nonzero(
        pc.match_substring_regex(lines, ANCHOR_LINE_PATTERN)
    ).to_numpy()
    lines = lines.take(candidate_indices).to_pylist()

    spans_by_doc: list[list[_DetectedSpan]] = [[] for _ in range(len(texts))]
    line_positions = zip(
        doc_indices[candidate_indices].tolist(), line_starts[candidate_indices].tolist()
    )
    for (doc_idx, offset), line, entities in zip(
        line_positions, lines, model.decode(lines)
    ):
        pattern_spans = find_pattern_spans(line)
        covered = bytearray(len(line))
        for _, start, end in pattern_spans:
            covered[start:end] = b"\x01" * (end - start)
        model_spans = [
            span for span in entities if not all(covered[span.start : span.end])
        ]
        for spans, by_pattern in ((pattern_spans, True), (model_spans, False)):
            spans_by_doc[doc_idx] += [
                (s.kind, offset + s.start, offset + s.end, by_pattern) for s in spans
            ]
    kind_order = {
        kind: rank
        for rank, kind in enumerate(dict.fromkeys(PATTERN_KINDS + model.kinds))
    }
    return [
        sorted(spans, key=lambda span: (kind_order[span[0]], span[1]))
        for spans in spans_by_doc
    ]
