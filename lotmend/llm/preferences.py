"""Format conversation pairs for preference training.

The common prefix of the chosen and rejected conversations is rendered once, as the prompt. The
remaining turns on each side form its completion, with a loss mask over the model's responses.

Only built-in functions run on the executors. Pairs that fit in one row need a single shuffle of
their texts, and a text shared by both sides is shuffled once if the same task reads both copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from lotmend.functions.columns import any_of
from lotmend.llm import corpus
from lotmend.operators.joins import join_lookup
from lotmend.operators.sequences import add_row_number
from lotmend.session import work_table

SIDES = ("chosen", "rejected")

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text_key")

# Statistics computed per part, mapped to the aggregate that combines them across a pair's parts.
_PAIR_STAT_AGGREGATES = {
    "first_difference": F.min,
    "turns": F.max,
    "last_chosen_answer": F.max,
    "last_rejected_answer": F.max,
    "has_marker": F.max,
}


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``before_role``, role, ``after_role``, text, ``end``, then ``separator``.

    The defaults are ChatML. The loss covers the text and the ``end`` marker of each
    ``trained_role`` turn, so that the model also learns to stop.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Apply :func:`format_pairs` to separate chosen and rejected tables; ``side`` is not needed."""
    chosen_turns, rejected_turns = (
        turns.select("conv_id", lit(side).alias("side"), "turn", "role", "text")
        for side, turns in zip(SIDES, (chosen, rejected))
    )
    return format_pairs(chosen_turns.union(rejected_turns), template, turns_per_row)


def format_pairs(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_row: int = 1024
) -> DataFrame:
    """Render pairs from a table of ``conv_id``, ``side``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``prompt_turns``, ``prompt``, ``chosen``, ``rejected``,
    ``chosen_mask``, ``rejected_mask`` and ``status``. Concatenating the prompt and a completion
    gives that side's full conversation. A mask lists the spans to train on, as ``start`` and
    exclusive ``end`` code point offsets into the completion. The status is

    * ``identical`` if the sides do not differ,
    * ``no_answer`` if a completion has no turn to train on, e.g. when a side is missing,
    * ``marker_in_text`` if a turn contains a template marker and could spoof another turn,
    * ``ok`` otherwise.

    Turns are aligned by position, so turn numbers may have gaps. Ties are broken by role and text
    hash, unnumbered turns sort last, and duplicate rows count once. A null text is treated as
    empty, and a null role defaults to the template's ``missing_role``. Rows with a null
    ``conv_id``, or a side other than ``chosen`` or ``rejected``, are dropped. Extra columns are
    ignored.

    Args:
        turns_per_row: Maximum turns per side in one output row. Longer pairs are split into rows
            numbered by ``part``, so that no task has to hold an oversized conversation in memory.
            Concatenating the parts gives the full text.
    """
    turns = _prepare_turns(turns, template)
    long_sides = (
        turns.groupBy("conv_id", "side").count().filter(col("count") > turns_per_row)
    )
    long_pairs = work_table(long_sides.select("conv_id"), "long-pairs")

    def collect_parts(df: DataFrame, part: Column) -> DataFrame:
        return _collect_turns(
            df.withColumn("part", part.cast("long")), template, turns_per_row
        )

    parts = collect_parts(turns.join(long_pairs, "conv_id", "left_anti"), lit(0))
    if not long_pairs.isEmpty():
        long_turns = work_table(
            turns.join(long_pairs, "conv_id", "left_semi").distinct(), "long-turns"
        )
        numbered_turns = add_row_number(
            long_turns, ["conv_id", "side"], _TURN_SORT_COLUMNS
        )
        long_parts = collect_parts(
            numbered_turns, floor((col("position") - 1) / turns_per_row)
        )
        parts = parts.unionByName(
            _attach_pair_stats(work_table(long_parts, "long-parts"))
        )
    return _render_parts(parts, template, turns_per_row)


def _prepare_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    return turns.filter(col("conv_id").isNotNull() & col("side").isin(*SIDES)).select(
        "conv_id",
        "side",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce("role", lit(template.missing_role)).alias("role"),
        corpus.text_key(),
        corpus.text(),
    )


def _collect_turns(
    turns: DataFrame, template: ChatTemplate, turns_per_row: int
) -> DataFrame:
    """Collect each side's sorted turns per part and add the ``_PAIR_STAT_AGGREGATES`` columns.

    Turn positions are 1-based.
    """
    turn_offset = col("part") * turns_per_row
    markers = [
        marker for marker in (template.before_role, template.end) if marker.strip()
    ]

    def collect_sorted_turns(side: str) -> Column:
        return sort_array(
            collect_set(when(col("side") == side, struct(*_TURN_SORT_COLUMNS)))
        )

    def attach_text(turn: Column) -> Column:
        return struct(
            turn["role"].alias("role"), col("texts")[turn["text_key"]].alias("text")
        )

    def find_last_answer(side: str) -> Column:
        position_from_end = array_position(
            reverse(f"{side}.role"), template.trained_role
        )
        return when(
            position_from_end > 0, turn_offset + size(side) + 1 - position_from_end
        ).otherwise(0)

    def has_marker(turn: Column) -> Column:
        return any_of(
            turn[field].contains(marker)
            for field in ("role", "text")
            for marker in markers
        )

    first_mismatch = array_position(
        zip_with(*SIDES, lambda a, b: a.eqNullSafe(b)), False
    )
    text_by_key = map_from_entries(collect_set(struct("text_key", "text")))
    parts = (
        turns.groupBy("conv_id", "part")
        .agg(
            text_by_key.alias("texts"),
            *(collect_sorted_turns(side).alias(side) for side in SIDES),
        )
        .select(
            "conv_id",
            "part",
            *(transform(side, attach_text).alias(side) for side in SIDES),
        )
    )
    return parts.withColumns(
        {
            "first_difference": when(first_mismatch > 0, turn_offset + first_mismatch),
            "turns": turn_offset + greatest(*map(size, SIDES)),
            **{f"last_{side}_answer": find_last_answer(side) for side in SIDES},
            "has_marker": exists(concat(*SIDES), has_marker),
        }
    )


def _attach_pair_stats(parts: DataFrame) -> DataFrame:
    agg_exprs = (
        agg_func(name).alias(name) for name, agg_func in _PAIR_STAT_AGGREGATES.items()
    )
    pair_stats = parts.groupBy("conv_id").agg(*agg_exprs)
    return join_lookup(
        parts.drop(*_PAIR_STAT_AGGREGATES), pair_stats, ["conv_id"], "inner"
    )


def _render_parts(
    parts: DataFrame, template: ChatTemplate, turns_per_row: int
) -> DataFrame:
    prompt_turns = coalesce(col("first_difference") - 1, "turns")
    remaining_prompt_turns = greatest(
        prompt_turns - col("part") * turns_per_row, lit(0)
    )
    prefix_length = least(remaining_prompt_turns, lit(turns_per_row)).cast("int")
    completions = {side: F.slice(side, prefix_length + 1, size(side)) for side in SIDES}
    status = (
        when(col("first_difference").isNull(), "identical")
        .when(
            least("last_chosen_answer", "last_rejected_answer") <= prompt_turns,
            "no_answer",
        )
        .when(col("has_marker"), "marker_in_text")
        .otherwise("ok")
    )

    def render_turns(turns: Column) -> Column:
        return array_join(
            transform(turns, lambda turn: _render_turn(turn, template)), ""
        )

    return parts.select(
        "conv_id",
        "part",
        prompt_turns.alias("prompt_turns"),
        render_turns(F.slice(SIDES[0], 1, prefix_length)).alias("prompt"),
        *(render_turns(turns).alias(side) for side, turns in completions.items()),
        *(
            _mask(turns, template).alias(f"{side}_mask")
            for side, turns in completions.items()
        ),
        status.alias("status"),
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    header = concat(lit(template.before_role), turn["role"], lit(template.after_role))
    return concat(header, turn["text"], lit(template.end + template.separator))


def _mask(turns: Column, template: ChatTemplate) -> Column:
    """Return the loss mask: the spans of the rendered turns to train on."""

    def add_turn(acc: Column, turn: Column) -> Column:
        length = acc["length"] + F.length(_render_turn(turn, template))
        end = length - len(template.separator)
        start = end - len(template.end) - F.length(turn["text"])
        span = struct(start.alias("start"), end.alias("end"))
        extended_spans = array_append(acc["spans"], span)
        spans = when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return struct(length.alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start int, end int>>").alias("spans")
    return aggregate(turns, struct(lit(0).alias("length"), empty_spans), add_turn)[
        "spans"
    ]
