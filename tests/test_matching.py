"""Test pattern, edit-distance and similarity joins against brute-force pairwise comparison."""

import json
import math
import random
import re

import pytest

from lotmend.functions.text import WHITE_SPACE
from lotmend.operators.similarity import find_similar_pairs
from lotmend.queries import features
from tests.support import collect_multiset, read_rows, table

PARAMETRIZE_INDEX_THRESHOLD = pytest.mark.parametrize(
    "limit", [0, 30, 10_000], ids=["indexed", "mixed", "direct"]
)


def matches_pattern(text, like_pattern):
    tokens = re.findall(r"\\.|.", f"%{like_pattern.lower()}%", re.S)
    regex = "".join(
        {"%": ".*", "_": "."}.get(token) or re.escape(token[-1]) for token in tokens
    )
    return re.fullmatch(regex, text.lower(), re.S) is not None


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first.lower(), start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(second.lower()):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def make_random_texts(seed, alphabet, length_limit):
    rng = random.Random(seed)
    texts = (
        "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))
        for _ in range(150)
    )
    rows = [(rng.choice([1] * 8 + [2, None]), i, text) for i, text in enumerate(texts)]
    return rows + [
        (1, 150, None),
        (1, 151, rows[0][2]),
        (1, 152, "a" * 12),
        (3, 153, "ab"),
    ]


def iter_all_pairs(texts, probes):
    for text_group, text_id, text in texts:
        for probe_group, probe_id, probe in probes:
            if text_group == probe_group and None not in (text_group, text, probe):
                yield text_id, probe_id, text, probe


def tables(spark, texts, probes):
    return (
        spark.createDataFrame(texts, "g int, text_id int, text string"),
        spark.createDataFrame(probes, "g int, probe_id int, probe string"),
    )


def iter_uzbek_names(data_dir):
    for row in read_rows(data_dir, "features"):
        try:
            name = json.loads(row["name"])["uz"]
        except (TypeError, ValueError, KeyError):
            continue
        if name is not None:
            yield row["standard_feature_id"], row["id"], name


def test_splitting_skewed_buckets_preserves_all_pairs(spark):
    rng = random.Random(5)
    suffixes = (
        "".join(rng.choices("abcdef", k=rng.randrange(1, 12))) for _ in range(300)
    )
    texts_df = spark.createDataFrame(
        [(f"a long common stem {suffix}",) for suffix in suffixes], "t string"
    )
    unsplit_pairs = collect_multiset(
        find_similar_pairs(texts_df, "t", 0.75, bucket_rows=1_000)
    )
    assert len(unsplit_pairs) > 300
    assert (
        collect_multiset(find_similar_pairs(texts_df, "t", 0.75, bucket_rows=3))
        == unsplit_pairs
    )
