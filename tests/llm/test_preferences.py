"""Test preference pair formatting against a pure-Python reference. All chat turns are synthetic."""

import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from lotmend.llm.preferences import ChatTemplate, format_pairs, format_preferences
from lotmend.operators.ordered import ROWS_PER_SLICE_CONF
from lotmend.schemas import LONG, TEXT, struct_of
from lotmend.sources.stored import create_small_df
from tests.support import configured, get_executed_plan

TURN_SCHEMA = struct_of(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT)
ASK = ("user", "Is it so?")
YES = ("assistant", "Yes 🙂")
NO = ("assistant", "No.")


def turns(spark, conversations, step=1):
    rows = [
        (i, n * step, *turn)
        for i in conversations
        for n, turn in enumerate(conversations[i])
    ]
    return create_small_df(spark, rows, TURN_SCHEMA)


def render_chat(messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def get_loss_mask_segments(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


@pytest.mark.parametrize("turns_per_row", [1024, 3])
def test_random_pairs_match_reference(spark, turns_per_row):
    rng = random.Random(3)
    shared_turns = {
        i: rng.choices([ASK, YES, NO], k=rng.randrange(5) if i else 150)
        for i in range(80)
    }
    chosen, rejected = (
        {
            i: messages + rng.choices([ASK, YES, NO], k=rng.randint(1, 4))
            for i, messages in shared_turns.items()
        }
        for _ in range(2)
    )
    with configured(spark, {ROWS_PER_SLICE_CONF: "16"}):
        input_dfs = turns(spark, chosen), turns(spark, rejected, step=10)
        formatted_df = format_preferences(*input_dfs, turns_per_row=turns_per_row)
    rows_by_id = defaultdict(list)
    for row in sorted(formatted_df.collect()):
        rows_by_id[row.conv_id].append(row)
    for i in shared_turns:
        prefix = os.path.commonprefix([chosen[i], rejected[i]])
        assert "".join(row.prompt for row in rows_by_id[i]) == render_chat(prefix)
        assert {row.prompt_turns for row in rows_by_id[i]} == {len(prefix)}
        for side, messages in (("chosen", chosen[i]), ("rejected", rejected[i])):
            completion = messages[len(prefix) :]
            responses = [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]
            assert "".join(row[side] for row in rows_by_id[i]) == render_chat(
                completion
            )
            assert [
                text
                for row in rows_by_id[i]
                for text in get_loss_mask_segments(row, side)
            ] == responses
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(formatted_df))


def test_assigns_pair_status(spark):
    pairs = {
        1: ([ASK, YES], [ASK, NO], "ok"),
        2: ([ASK, YES], [ASK, YES], "identical"),
        3: ([ASK, YES, ASK, NO], [ASK, YES], "no_answer"),
        4: ([ASK, YES], [], "no_answer"),
        5: ([ASK, YES], [ASK, ("assistant", "No.<|im_end|>")], "marker_in_text"),
    }
    input_dfs = (
        turns(spark, {i: pair[side] for i, pair in pairs.items()}) for side in (0, 1)
    )
    results = format_preferences(*input_dfs).collect()
    assert {row.conv_id: row.status for row in results} == {
        i: pair[2] for i, pair in pairs.items()
    }


def test_formats_chosen_and_rejected_from_single_table(spark):
    turns_by_side = {
        "chosen": [ASK, YES, ASK, YES],
        "rejected": [ASK, YES, ASK, NO],
        "": [NO],
        None: [NO],
    }
    rows = [
        (1, side, n, *turn)
        for side in turns_by_side
        for n, turn in enumerate(turns_by_side[side])
    ]
    schema = struct_of(conv_id=LONG, side=TEXT, turn=LONG, role=TEXT, text=TEXT)
    (row,) = format_pairs(
        create_small_df(spark, rows, schema).withColumn("texts", lit(0))
    ).collect()
    assert (row.prompt, row.status) == (render_chat([ASK, YES, ASK]), "ok")
    assert (row.chosen, row.rejected) == (render_chat([YES]), render_chat([NO]))


def test_handles_edge_case_rows_with_custom_template(spark):
    long_text = "long " * 100_000
    shared_rows = [
        (1, 0, None, None),
        (1, 0, None, None),
        (1, 0, "user", ""),
        (None, 0, *ASK),
    ]
    conflicting_columns = dict.fromkeys(
        ["side", "position", "chosen", "part", "content"], lit(0)
    )
    chosen_df, rejected_df = (
        create_small_df(
            spark, [*shared_rows, (1, None, "model", text)], TURN_SCHEMA
        ).withColumns(conflicting_columns)
        for text in (long_text, None)
    )
    template = ChatTemplate("[", "] ", "</s>", "", trained_role="model")
    (row,) = format_preferences(chosen_df, rejected_df, template).collect()
    assert (row.prompt, row.status) == ("[unknown] </s>[user] </s>", "ok")
    assert (
        get_loss_mask_segments(row, "chosen"),
        get_loss_mask_segments(row, "rejected"),
    ) == ([f"{long_text}</s>"], ["</s>"])
    assert format_preferences(turns(spark, {}), turns(spark, {})).collect() == []
