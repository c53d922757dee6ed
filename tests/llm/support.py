"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter

from lotmend.schemas import LONG, TEXT, struct_of
from lotmend.sources.stored import create_small_df

DOCUMENT_SCHEMA = struct_of(
    doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
)
CONFLICTING_COLUMN_NAMES = (
    "row key text_key blob findings kept keep score node words seed position length ids piece"
    " offset content metadata spans n_tokens content_digest due"
).split()

_SYLLABLES = "ta ri mo en ul ka so ne vi pra del os".split()


def generate_text(seed, num_words=60):
    """Generate deterministic, punctuated text from random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, generate_text(4)),
    (4, generate_text(4)),
    (5, generate_text(5)),
    (5, generate_text(6)),
    (None, generate_text(7)),
    (None, None),
    (-8, "Я🙂 \x00 ß"),
    (9, generate_text(9, 60_000)),
    (10, "x" * 100_000),
]


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) pairs. Every third row has null metadata."""
    rows_with_metadata = [
        (
            doc_id,
            text,
            *(("en", f"src{i % 2}", len(text or "")) if i % 3 else (None,) * 3),
        )
        for i, (doc_id, text) in enumerate(rows)
    ]
    return create_small_df(spark, rows_with_metadata, DOCUMENT_SCHEMA)


def count_ids(df):
    """Count the occurrences of each ``doc_id``."""
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
