"""Test secret scanning against reference Python regexes. All credentials are synthetic test data."""

import hashlib
import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from lotmend.llm import queries
from lotmend.llm.secret_scan import GENERIC_RULES, BlobScanCache, SecretRule
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import Stopped, collect_multiset, read_rows, stopping_before

ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2


def plain_scan(text):
    matches = (
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def spans(row):
    return [(finding.kind, finding.start, finding.end) for finding in row.findings]


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobScanCache(spark, str(tmp_path))


def test_random_texts_match_reference(spark, ledger):
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        ": ",
        "abc",
        *'="🙂 \n',
        HEX[:12],
        ACCESS[:11],
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)] + [
        f"é {HEX}" * 20_000
    ]
    results = ledger.find_secrets(documents(spark, enumerate(texts))).collect()
    assert {row.doc_id: spans(row) for row in results} == dict(
        enumerate(map(plain_scan, texts))
    )


def test_sample_data_matches_reference(spark, sample_dir):
    expected = Counter()
    for row in read_rows(sample_dir, "documents"):
        findings = plain_scan(row["text"])
        serialized, counts = ",".join(f"{k}:{a}:{b}" for k, a, b in findings), Counter(
            s[0] for s in findings
        )
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected[
            (
                row["doc_id"],
                *(counts[kind] for kind in REFERENCE_RULES),
                digest,
                serialized,
            )
        ] = 1
    assert collect_multiset(queries.secret_findings(spark, sample_dir)) == expected


def test_known_formats_are_detected_and_redacted(spark, ledger):
    secrets = {
        "github": ("{}", "ghp_" + "Xy" * 18),
        "slack": ("{}", "xoxb-" + "Xy-" * 8),
        "stripe": ("{}", "sk_live_" + "Xy" * 12),
        "google": ("{}", "AIza" + "X" * 35),
        "jwt": ("{}", "eyJXXXXXXXX.eyJYYYYYYYY." + "Z" * 20),
        "bearer": ("Bearer {}", "Xy" * 12),
        "url_password": ("db://me:{}@db.example", "made-up"),
        "private_key": (
            "{}",
            "-----BEGIN PRIVATE KEY-----\nXy\n-----END PRIVATE KEY-----",
        ),
    }
    texts = [f"Я {template.format(secret)} 🙂" for template, secret in secrets.values()]
    docs_df = documents(spark, enumerate(texts))
    results = sorted(ledger.find_secrets(docs_df).collect())
    assert [[span[0] for span in spans(row)] for row in results] == [
        [kind] for kind in secrets
    ]
    redacted_texts = [
        row.text for row in ledger.redact(docs_df).orderBy("doc_id").collect()
    ]
    assert redacted_texts == [
        f"Я {template.format('[SECRET]')} 🙂" for template, _ in secrets.values()
    ]


def test_overlapping_secrets_are_fully_redacted_with_one_placeholder(spark, ledger):
    text = f'{HEX} é token = "x{HEX}.{ACCESS}", {ACCESS}'
    redacted_df = ledger.redact(documents(spark, [(1, text)]))
    assert redacted_df.first().text == '[SECRET] é token = "[SECRET]", [SECRET]'
    assert ledger.find_secrets(redacted_df).first().findings == []


def test_only_uncached_blob_rule_pairs_are_scanned(spark, tmp_path, shuffled_joins):
    def run_scan(rules, *file_versions):
        cache = BlobScanCache(spark, str(tmp_path), rules)
        history_df = spark.createDataFrame(
            file_versions, "path string, commit int, text string"
        )
        results = cache.find_secrets(history_df, ["path", "commit"]).collect()
        cached_pair_count = sum(
            len(row.rule_versions) for row in cache.scans.read().collect()
        )
        return {
            row[:2]: [span[0] for span in spans(row)] for row in results if row.findings
        }, cached_pair_count

    initial_rows = [("a", 1, HEX), ("a", 2, "pin 1234"), ("b", 2, HEX)]
    with stopping_before("-add"), pytest.raises(Stopped):
        run_scan(GENERIC_RULES, *initial_rows)
    expected_leaks = {("a", 1): ["hex"], ("b", 2): ["hex"]}
    assert (
        run_scan(GENERIC_RULES, *initial_rows)
        == run_scan(GENERIC_RULES, *initial_rows)
        == (expected_leaks, 6)
    )
    assert run_scan(GENERIC_RULES, *initial_rows, ("c", 3, "new")) == (
        expected_leaks,
        9,
    )
    updated_rules = [
        replace(GENERIC_RULES[2], min_length=40),
        GENERIC_RULES[0],
        SecretRule("pin", r"\d{4}$"),
    ]
    assert run_scan(updated_rules, *initial_rows) == ({("a", 2): ["pin"]}, 13)


def test_handles_edge_case_rows(ledger, odd_docs, no_docs):
    assert ledger.find_secrets(no_docs).collect() == []
    result_df = ledger.find_secrets(odd_docs).selectExpr("doc_id", "size(findings)")
    assert collect_multiset(result_df) == Counter(
        (doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS
    )
    redacted_df = ledger.redact(odd_docs)
    assert (redacted_df.columns, collect_multiset(redacted_df)) == (
        odd_docs.columns,
        collect_multiset(odd_docs),
    )
