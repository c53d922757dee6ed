"""Finding benchmark passages in training documents by spaced seeds.

A document is contaminated where a window of its words equals a window of a benchmark item but for
a few substitutions. A seed is the hash of the words that a mask selects (Ma, Tromp and Li, 2002).
The masks are chosen so that, wherever the substitutions fall, one of them fits into the window
and misses them all. So equal seeds lead to every overlap, and each is then checked word by word.

Only built-in functions run on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_distinct,
    explode,
    get,
    greatest,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    transform,
    when,
    xxhash64,
)

from lotmend.functions.columns import coalesce_zero
from lotmend.llm import corpus
from lotmend.llm.corpus import ROW_KEY
from lotmend.operators.joins import join_lookup, bloom_filter
from lotmend.session import work_table

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"

# The seed filter has at most this many rows of 64 bits, however large the benchmark is.
_FILTER_ROWS = 1 << 20


def _steps(mask: str) -> list[int]:
    return [step for step, selected in enumerate(mask) if selected == "1"]


@dataclass(frozen=True)
class SeedSettings:
    """What counts as an overlap.

    Attributes:
        window: The words that are compared.
        substitutions: How many of them may differ.
        masks: A 1 selects a word and a 0 ignores it. Masks that could miss an overlap are refused.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        if not self.masks or any(set(mask) - {"0"} != {"1"} for mask in self.masks):
            raise ValueError("masks must be made of 1 and 0, with at least one 1")
        selected = [
            {offset + step for step in _steps(mask)}
            for mask in self.masks
            for offset in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(
            range(self.window), min(self.substitutions, self.window)
        ):
            if not any(words.isdisjoint(changed) for words in selected):
                raise ValueError(
                    f"the masks miss a window with substitutions at {changed}"
                )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Per row: ``doc_id``, ``contaminated``, ``n_windows``, ``n_items`` and ``first_item``.

    ``n_windows`` counts the places where an overlap starts; see :func:`find_overlaps`. An empty
    or null text is clean, and so is every document if the benchmark is empty.
    """
    overlaps = find_overlaps(docs, benchmark, settings)
    found = overlaps.groupBy(*ROW_KEY).agg(
        F.size(collect_set("first_word")).cast("long").alias("n_windows"),
        count_distinct("item_id").alias("n_items"),
        F.min("item_id").alias("first_item"),
    )
    rows = docs.select(corpus.doc_id(), corpus.text_key())
    return join_lookup(rows, found, ROW_KEY, match_nulls=True).select(
        "doc_id",
        col("n_windows").isNotNull().alias("contaminated"),
        coalesce_zero("n_windows").alias("n_windows"),
        coalesce_zero("n_items").alias("n_items"),
        "first_item",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """The documents that have no overlap with the benchmark."""
    unwanted = find_overlaps(docs, benchmark, settings).select(*ROW_KEY).distinct()
    return corpus.exclude_by_row_key(docs, unwanted)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Each overlap: ``doc_id``, ``text_key``, ``first_word``, ``item_id`` and ``substitutions``.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and digits in any case,
    counted from 0. An item that is shorter than the window must occur whole and unchanged, and
    one that is shorter than every mask, or null, is too little to tell and finds nothing. A
    window that several items share, such as their instructions, is credited to the smallest id.
    """
    seeds = work_table(_build_benchmark_seeds(benchmark, settings), "benchmark-seeds")
    likely = _find_candidate_seeds(corpus.select_keyed_texts(docs), seeds, settings)
    # Size estimates ignore what an explode adds, so they must not decide on a broadcast here.
    hits = likely.hint("merge").join(seeds, "seed")
    first_word = col("position") - col("offset")
    size = F.size("window")
    start = first_word - col("context_start")
    differences = sum(
        when(get("context", start + step) != get("window", step), 1).otherwise(0)
        for step in range(settings.window)
    )
    allowed = when(size == settings.window, settings.substitutions).otherwise(0)
    return (
        hits.filter(
            (start >= 0)
            & (start + size <= F.size("context"))
            & (differences <= allowed)
        )
        .groupBy(*ROW_KEY, first_word.alias("first_word"), "item_id")
        .agg(F.min(differences).alias("substitutions"))
    )


def _hash_words() -> Column:
    words = regexp_extract_all(lower(corpus.text()), lit(_WORD_PATTERN), 0)
    return transform(words, lambda word: xxhash64(word)).alias("words")


def _compute_seed(words: str, position: Column, number: int, mask: str) -> Column:
    """The seed of a mask that is laid at a position; null if it reaches past the last word."""
    selected = (get(words, position + step) for step in _steps(mask))
    return when(position + len(mask) <= F.size(words), xxhash64(lit(number), *selected))


def _build_benchmark_seeds(benchmark: DataFrame, settings: SeedSettings) -> DataFrame:
    """Each distinct ``window`` with the ``seed`` of every mask at every ``offset`` in it."""
    starts = sequence(lit(1), greatest(F.size("words") - settings.window + 1, lit(1)))
    windows = (
        benchmark.select("item_id", _hash_words())
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", col("start"), settings.window).alias("window"))
        .agg(F.min("item_id").alias("item_id"))
        .select("*", posexplode("window").alias("offset", "word"))
    )
    seeds = (
        _compute_seed("window", col("offset"), *mask)
        for mask in enumerate(settings.masks)
    )
    laid = windows.select(
        "window", "item_id", "offset", explode(array(*seeds)).alias("seed")
    )
    return laid.filter(col("seed").isNotNull())


def _find_candidate_seeds(
    texts: DataFrame, seeds: DataFrame, settings: SeedSettings
) -> DataFrame:
    """The documents' seeds that pass a Bloom filter, each with the words around it.

    This keeps nearly all of the corpus out of the shuffle. Only those few rows get a context, so
    no text is shuffled for the check either.
    """
    position = col("position")
    each_mask = (
        _compute_seed("words", position, *mask) for mask in enumerate(settings.masks)
    )
    laid = (
        texts.select(*ROW_KEY, _hash_words())
        # The outer form keeps the optimizer from splitting each text again to test for words.
        .select("*", posexplode_outer("words").alias("position", "word")).withColumn(
            "seed", explode(array(*each_mask))
        )
    )
    reach = settings.window - min(map(len, settings.masks))
    context_start = greatest(position - reach, lit(0))
    return bloom_filter(laid, seeds, "seed", _FILTER_ROWS).select(
        *ROW_KEY,
        "seed",
        "position",
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, reach + settings.window).alias("context"),
    )
