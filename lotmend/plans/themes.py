"""Cluster free-text rejection reasons into themes.

Each distinct reason is represented by two types of term: its word stems, transliterated to Latin
so that they match across scripts, and the faults typical of the requests rejected with it. The
fault terms connect reasons that have no words in common.

A term's exemplar is the most frequent reason containing it. Each reason links to the most similar
exemplar of its terms, so the cost scales with the number of terms rather than pairs of reasons.
Links always point to a more frequent reason, and the root of each chain labels the theme.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    md5,
    regexp_extract_all,
    regexp_replace,
    size,
    sqrt,
    transform,
    translate,
    when,
)

from lotmend import exchange
from lotmend.functions import log
from lotmend.functions.columns import any_of
from lotmend.functions.faults import FAULT_NAMES, detect_request_faults
from lotmend.functions.json import allow_duplicate_json_keys
from lotmend.functions.text import contains_ignore_case
from lotmend.operators.aggregates import latest_per_key
from lotmend.operators.graph import resolve_chains
from lotmend.operators.joins import join_lookup
from lotmend.operators.ordered import Lag
from lotmend.operators.rows import evaluate_once
from lotmend.plans.timelines import group_messages_by_lot, get_results_and_replies
from lotmend.session import checkpoint

# Phrases that the repair jobs already search for in responses.
SEARCH_TERMS = (exchange.ADVANCE_TERM, exchange.DUPLICATE_MARKER)

# Russian and Uzbek Cyrillic to Latin transliteration table. The last three characters are dropped.
_CYRILLIC = "абвгдеёжзийклмнопрстуфхцчшщыэюяўқғҳъь'"
_LATIN = "abvgdeejziyklmnoprstufxccssieuaoqgh"
# Common suffixes in both languages, matched after transliteration.
_SUFFIX_PATTERN = (
    r"(?<=\p{L}{4})(?:(?:ov)?(?:ix|iy|oy|om|ami|ax)|ov|lar|ning|ka|ga|[aeiou]+)\b"
)

# A fault is typical of a reason if it occurs in at least this share of that reason's requests.
_TYPICAL_FAULT_MIN_SHARE = 0.8


def _extract_stems(column: str) -> Column:
    stemmed = regexp_replace(translate(column, _CYRILLIC, _LATIN), _SUFFIX_PATTERN, "")
    return array_distinct(regexp_extract_all(stemmed, lit(r"\p{L}{3,}"), 0))


def summarize_rejection_reasons(history: DataFrame) -> DataFrame:
    """Return each ``reason`` with its ``message_count`` and its requests' ``typical_faults``."""
    messages = get_results_and_replies(allow_duplicate_json_keys(history))
    events = messages.select(
        "lot_id",
        "history_id",
        "created_at",
        when(log.is_result(), detect_request_faults("request")).alias("own_faults"),
        when(log.is_rejection(), log.rejection_reason()).alias("reason"),
    )
    with_faults = group_messages_by_lot(messages).scan(events, faults=Lag("own_faults"))
    unmatched_rejections = history.filter(~log.has_lot_and_time() & log.is_rejection())
    rejections = with_faults.filter(col("reason").isNotNull()).unionByName(
        unmatched_rejections.select(log.rejection_reason().alias("reason")),
        allowMissingColumns=True,
    )
    # Smooth with one fault-free request so a reason seen only once or twice has no typical faults.
    smoothed_count = count("faults") + 1
    typical_faults = [
        when(
            count_if(array_contains("faults", fault)) / smoothed_count
            >= _TYPICAL_FAULT_MIN_SHARE,
            fault,
        )
        for fault in FAULT_NAMES
    ]
    return rejections.groupBy("reason").agg(
        count("*").alias("message_count"),
        array_compact(array(*typical_faults)).alias("typical_faults"),
    )


def _compute_term_weights(reasons: DataFrame) -> DataFrame:
    """Encode each reason as a unit vector in which stems and faults have equal total weight."""
    fault_terms = transform(
        "typical_faults", lambda fault: concat(lit("fault:"), fault)
    )
    term_groups = F.filter(
        array(_extract_stems("reason"), fault_terms), lambda terms: size(terms) > 0
    )
    weight = sqrt(1 / (size("kinds") * size("terms")))
    return (
        evaluate_once(reasons, "kinds", term_groups)
        .withColumn("terms", explode("kinds"))
        .select("node", "message_count", weight.alias("weight"), "terms")
        .withColumn("term", explode("terms"))
        .drop("terms")
    )


def _find_nearest_exemplars(terms: DataFrame, min_similarity: float) -> DataFrame:
    """Link each ``node`` to a ``next_node``, the nearest term exemplar by cosine similarity."""
    exemplars = latest_per_key(terms, ["term"], ["message_count", "node"])
    candidates = (
        join_lookup(
            terms,
            exemplars.select("term", col("node").alias("next_node")),
            ["term"],
            "inner",
        )
        .filter(col("node") != col("next_node"))
        .select("node", "next_node")
        .distinct()
    )
    candidate_terms = terms.select("node", "term", "weight").toDF(
        "next_node", "term", "their_weight"
    )
    similar_pairs = (
        candidates.join(terms, "node")
        .join(candidate_terms, ["next_node", "term"])
        .groupBy("node", "next_node")
        .agg(
            F.sum((col("weight") * col("their_weight")).cast("decimal(10,9)")).alias(
                "cosine"
            )
        )
        .filter(col("cosine") >= min_similarity)
    )
    return latest_per_key(similar_pairs, ["node"], ["cosine", "next_node"])


def cluster_rejection_reasons(
    reasons: DataFrame,
    min_similarity: float = 0.4,
    search_terms: Sequence[str] = SEARCH_TERMS,
) -> DataFrame:
    """Label each reason with its ``theme``, the theme's size and whether a search term matches."""
    # A reason can be an entire stack trace, so use its hash as the join key.
    reasons = checkpoint(reasons.withColumn("node", md5("reason")))
    chains = resolve_chains(
        _find_nearest_exemplars(_compute_term_weights(reasons), min_similarity)
    )
    clustered = reasons.join(chains, "node", "left").withColumn(
        "root", coalesce("end_node", "node")
    )
    themes = clustered.groupBy("root").agg(
        F.max(when(col("node") == col("root"), col("reason"))).alias("theme"),
        F.sum("message_count").alias("theme_message_count"),
    )
    return join_lookup(clustered, themes, ["root"]).select(
        "theme",
        "theme_message_count",
        "reason",
        "message_count",
        array_join("typical_faults", ",").alias("typical_faults"),
        any_of(contains_ignore_case("reason", term) for term in search_terms).alias(
            "covered"
        ),
    )
