"""Test PII detection: patterns against reference regexes, and the model against exhaustive segmentation.

All names, numbers and addresses are synthetic test data.
"""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotmend.llm import pii, queries
from lotmend.llm.pii.examples import generate_examples
from lotmend.llm.pii.patterns import find_pattern_spans
from lotmend.llm.pii.segments import FEATURE_BUCKETS
from lotmend.llm.pii.semi_crf import Lattice, SpanModel
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_multiset, read_rows


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits(text)[::-1]))
        % 10
        == 0
    )


TEXT_FRAGMENTS = [*"a_@.+- (é01", "@b.c", "1.", "256.", "4111 1111 ", "1111"]
REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda t: 13 <= len(digits(t)) <= 19 and passes_luhn(t),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_pii_values(spark, texts, model=None):
    rows = sorted(
        pii.find_personal_data(documents(spark, enumerate(texts)), model).collect()
    )
    return [
        [(s.kind, text[s.start : s.end]) for s in row.spans]
        for text, row in zip(texts, rows)
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40))
def test_patterns_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == find_reference_spans(
        "".join(fragments)
    )


def test_sample_data_matches_reference(spark, medium_dir):
    results_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, medium_dir).collect()
    }
    for row in read_rows(medium_dir, "documents"):
        spans, actual = find_reference_spans(row["text"]), results_by_id[row["doc_id"]]
        serialized, counts = [f"{k}:{a}:{b}" for k, a, b in spans], Counter(
            span[0] for span in spans
        )
        assert actual[1:5] == tuple(counts[kind] for kind in REFERENCE_PATTERNS)
        assert (
            actual.base_sha256
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert (
            set(serialized) <= set(actual.spans.split(","))
            if serialized
            else actual.spans == ""
        )


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    line = "a 12 3-4 b 5"
    weights = rng.normal(scale=0.4, size=(FEATURE_BUCKETS, 2))
    model = SpanModel(("x", "y"), weights, rng.normal(size=(2, 2)))
    lattice = Lattice([(line, [])], model.kinds)
    scores = model.scores(lattice.features)
    starts = lattice.first
    ends = lattice.end

    def enumerate_paths(position, prev_kind=None):
        yield 0.0, []
        for row in np.flatnonzero(starts >= position):
            for kind in (0, 1):
                is_adjacent = prev_kind is not None and starts[row] == position
                span_score = scores[row, kind] + (
                    model.transitions[prev_kind, kind] if is_adjacent else 0
                )
                yield from (
                    (span_score + s, [(row, kind), *rest])
                    for s, rest in enumerate_paths(ends[row], kind)
                )

    all_paths = list(enumerate_paths(0))
    unnormalized_marginals = np.zeros_like(scores)
    for score, path in all_paths:
        for entity in path:
            unnormalized_marginals[entity] += np.exp(score)
    assert np.allclose(
        lattice.marginals(model)[0],
        unnormalized_marginals / sum(np.exp(s) for s, _ in all_paths),
    )
    tokens = lattice.tokens
    best_spans = [
        ("xy"[k], tokens.start[starts[r]], tokens.end[ends[r] - 1])
        for r, k in max(all_paths)[1]
    ]
    assert model.decode(["", line, line]) == [[], best_spans, best_spans]


def test_held_out_precision_and_recall():
    lines, ground_truth = zip(*generate_examples(2000, seed=99))
    predictions = pii.starter_model().decode(lines)
    true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predictions, ground_truth)
    )
    assert (
        true_positives / sum(map(len, predictions)) > 0.98
        and true_positives / sum(map(len, ground_truth)) > 0.98
    )


def test_model_detects_pii_missed_by_patterns(spark):
    cases = {
        "🙂\nPlease write to Dr. Ada Quill or to ada [at] example [dot] org today.": [
            ("email", "ada [at] example [dot] org"),
            ("name", "Ada Quill"),
        ],
        "Mary Tolvane lives at 221 Birch Street and was born on 12 March 1984.": [
            ("address", "221 Birch Street"),
            ("birth_date", "12 March 1984"),
            ("name", "Mary Tolvane"),
        ],
        "Call (415) 555-0132 or +1 (415) 555-0199 192.0.2.17 now": [
            ("ip", "192.0.2.17"),
            ("phone", "(415) 555-0132"),
            ("phone", "+1 (415) 555-0199"),
        ],
        "Version 2.4.1 came out on 2021-03-14, with 1,200 fixes, in New York.": [],
        "Order 1234567890123456 went along the Great Wall for 21196 km.": [],
    }
    assert detect_pii_values(spark, list(cases)) == list(cases.values())


def test_custom_model_detects_new_entity_type(spark):
    def make_annotated_line(number):
        prefix = f"{generate_text(number, 3)} "
        return f"{prefix}EMP/{number} of {number}", [
            ("badge", len(prefix), len(prefix) + 8)
        ]

    schema = "text string, spans array<struct<kind string, start int, end int>>"
    training_df = spark.createDataFrame(
        [*map(make_annotated_line, range(1000, 1100)), (None, None)], schema
    )
    model = pii.fit_span_model(training_df, max_lines=90)
    assert detect_pii_values(spark, ["ask EMP/7777 about 7777"], model) == [
        [("badge", "EMP/7777")]
    ]


def test_masking(spark):
    docs_df = documents(
        spark, [(1, "é me@example.org\nat 192.0.2.1@example.org."), (2, None)]
    )
    masked_df = pii.mask_personal_data(docs_df)
    assert collect_multiset(masked_df, "text") == Counter(
        [("é [EMAIL]\nat [EMAIL].",), (None,)]
    )


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    result_df = pii.find_personal_data(odd_docs).selectExpr("doc_id", "size(spans)")
    assert collect_multiset(result_df) == Counter(
        (doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert collect_multiset(pii.mask_personal_data(odd_docs)) == collect_multiset(
        odd_docs
    )
    assert pii.find_personal_data(no_docs).collect() == []
    long_texts = [
        "7" * 200_000,
        "a" * 200_000 + "@",
        f"{generate_text(1, 30_000)} me@example.org",
    ]
    assert detect_pii_values(spark, long_texts) == [
        [],
        [],
        [("email", "me@example.org")],
    ]
