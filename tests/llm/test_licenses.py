"""Test license detection: the suffix automaton and key phrases against naive search, and modified notices."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotmend.llm import queries
from lotmend.llm.licenses import Template, find_licenses, standard_templates
from lotmend.llm.licenses.automaton import SuffixAutomaton
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_multiset, read_rows

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
SEQUENCE_STRATEGY = st.lists(st.integers(0, 2), max_size=12)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def longest(label):
    return max((t.text for t in standard_templates() if t.label == label), key=len)


def scan(spark, texts, *options):
    result_df = find_licenses(documents(spark, enumerate(texts)), *options)
    return [row.findings for row in sorted(result_df.collect())]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(SEQUENCE_STRATEGY, max_size=4), SEQUENCE_STRATEGY)
def test_matching_statistics(sequences, text):
    def find_end_positions(pattern):
        positions = {}
        for sequence_index, sequence in enumerate(sequences):
            for end in range(1, len(sequence) + 1):
                if sequence[:end][-len(pattern) :] == pattern:
                    positions.setdefault(sequence_index, []).append(end)
        return positions

    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        assert length == max(
            (n for n in range(1, end + 1) if find_end_positions(text[end - n : end])),
            default=0,
        )
        assert automaton.ends[state] == find_end_positions(text[end - length : end])


def test_sample_data_matches_reference(spark, medium_dir):
    expected = Counter()
    for row in read_rows(medium_dir, "documents"):
        words = split_words(row["text"])
        label_by_offset = {
            start: label
            for phrase, label in LICENSE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        offset_range = min(label_by_offset, default=None), max(
            label_by_offset, default=None
        )
        labels = ",".join(sorted(set(label_by_offset.values())))
        expected[
            (row["doc_id"], len(words), len(label_by_offset), *offset_range, labels)
        ] = 1
    result_df = queries.license_labels(spark, medium_dir)
    assert collect_multiset(result_df.drop("labels", "score")) == expected
    assert {("gpl-3", 1.0), ("mit", 1.0), ("", 0.0)} <= set(
        collect_multiset(result_df, "labels", "score")
    )


def test_each_template_is_best_match_for_its_own_text(spark):
    templates = standard_templates()
    results = scan(
        spark,
        [
            f"{generate_text(1, 5)} {template.text} {generate_text(2)}"
            for template in templates
        ],
    )
    for template, findings in zip(templates, results):
        full_match = (
            5,
            5 + len(split_words(template.text)),
            template.label,
            1.0,
            template.key_phrase,
        )
        assert [f for f in findings if f.key_phrase == template.key_phrase] == [
            full_match
        ]


def test_partial_matches_are_chained_across_edits(spark):
    mit = longest("mit")
    reworded = mit.replace("Software", "Library").replace(
        "free of charge,", generate_text(3, 9)
    )
    shuffled = " ".join(reversed(mit.split(",")))
    (modified,), repeated, reordered, truncated = scan(
        spark, [reworded, mit + mit, shuffled, mit[:250]]
    )
    assert (modified.label, modified.first_word) == (
        "mit",
        0,
    ) and 0.8 < modified.coverage < 0.95
    assert [finding.coverage for finding in repeated] == [
        1.0,
        1.0,
    ] and reordered == truncated == []


def test_every_key_phrase_occurrence_is_reported(spark):
    texts = ["CC-BY-NC-SA, cc_by_nc", "cc by ncé cc by", "nc", "no no no no"]
    mixed_findings, *other_findings = scan(spark, texts)
    occurrences = [(finding.first_word, finding.label) for finding in mixed_findings]
    assert occurrences == [(0, "cc-by-nc"), (0, "cc-by-nc-sa"), (4, "cc-by-nc")]
    assert other_findings == [[], [], []]
    custom_results = scan(
        spark, texts, [Template("refusal", "no no no", key_phrase=True)]
    )
    assert [finding.first_word for finding in custom_results[3]] == [0, 1]


def test_handles_edge_case_rows(odd_docs, no_docs):
    result_df = find_licenses(odd_docs).selectExpr(
        "doc_id", "n_words", "size(findings)"
    )
    assert collect_multiset(result_df) == Counter(
        (doc_id, len(split_words(text)), 0) for doc_id, text in EDGE_CASE_ROWS
    )
    assert find_licenses(no_docs).collect() == []
    with pytest.raises(ValueError, match="3 words or more"):
        find_licenses(no_docs, [Template("short", "too short")])
