"""Example-based and property-based tests for column expressions."""

import os
import sys
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, parse_json, struct
from lotmend.functions import arrays, json, log, text
from lotmend.schemas import BOOLEAN, INT, QUANTITY, TEXT, struct_of, array_of_structs
from tests.awkward import BOM
from tests.support import expected_advance_and_vat, evaluate_expression, table

HYPOTHESIS_SETTINGS = settings(max_examples=5, deadline=None, database=None)


def test_already_sent_searches_raw_response(spark):
    cases = [
        ("ERROR_INFO", "лот уже есть в системе", True),
        ("ERROR_INFO", "лот УЖЕ есть в системе", False),
        ("ERROR_INFO", None, False),
        ("CONTRACT_INFO", '{"STATE": 2', True),
        ("CONTRACT_INFO", '{"STATE": 21}', True),
        ("CONTRACT_INFO", '{"STATE":2}', False),
        ("CONTRACT_INFO", "уже есть в системе", False),
        ("SUCCESS_INFO", None, True),
        ("RESULTAT", None, True),
        ("QUERY_FACTURA", "", True),
        ("QUERY_PAYS_BY_LOTID", "", True),
        ("resultat", None, False),
        (None, '"STATE": 2', False),
    ]
    df = table(
        spark, "lot_history", *({"method": m, "response": r} for m, r, _ in cases)
    )
    assert [row[0] for row in df.select(log.already_sent()).collect()] == [
        c[2] for c in cases
    ]


def test_state_prefilter_has_no_false_negatives(spark):
    def unicode_escape(char):
        return f"\\u{ord(char):04x}"

    expected_states = {
        '{"PAYLOAD": {"STATE"\t:\n3}}': 3,
        '{"PAYLOAD": {"STATE": "03"}}': 3,
        '{"PAYLOAD": {"STATE": "' + unicode_escape("3") + '"}}': 3,
        '{"PAYLOAD": {"' + unicode_escape("S") + 'TATE": 3}}': 3,
        '{"PAYLOAD": {"STATE": 31}}': 31,
        '{"STATE": 3, "PAYLOAD": {"STATE": 2}}': 2,
        '{"PAYLOAD": {"STATE": 3}': None,
    }
    df = table(
        spark, "lot_history", *({"response": response} for response in expected_states)
    )
    actual = df.select(log.response_state(), log.has_rejected_state()).collect()
    assert actual == [(state, state == 3) for state in expected_states.values()]


def test_integer_extraction_requires_single_valid_json_object(spark):
    # The malformed documents are synthetic.
    cases = {
        ' {"a": {"b": 3}}\n': 3,
        '{"a": {"b": "-3"}}': -3,
        '{"a": {"\\u0062": 3}}': 3,
        '{"a": {"b": 1, "b": 3}}': 3,
        '{"a": {"b": 3.0}}': None,
        '{"a": {"b": "3\\n"}}': None,
        '{"a": {"b": 3000000000}}': None,
        '{"a": {"B": 3}}': None,
        '{"a": [{"b": 3}]}': None,
        '{"a": {"b": 3}, "c": ': None,
        '{"a": {"b": 3}} x': None,
        '{"a": {"b": 3}}]}': None,
        '{"a": {"b": 3}}, {}': None,
        '[{"a": {"b": 3}}]': None,
        "{'a': {'b': 3}}": None,
        '{"a": {"b": 3}, "c": NaN}': None,
        "": None,
        None: None,
    }
    assert evaluate_expression(
        spark, json.get_integer_at_path("x", "a.b"), cases
    ) == list(cases.values())


def test_typed_does_not_coerce_json_types(spark):
    schema = struct_of(
        n=INT, t=TEXT, q=QUANTITY, f=BOOLEAN, items=array_of_structs(n=INT)
    )
    valid_json = '{"n": 5, "t": "5", "q": 1e1, "f": true, "items": [{"n": 1}, null, 7]}'
    mistyped_json = '{"n": "5", "t": 5, "q": "1", "f": 1, "items": {"n": 1}}'
    actual = evaluate_expression(
        spark,
        json.typed(parse_json("x"), schema),
        [valid_json, mistyped_json, '{"n": 1.0}'],
    )
    assert actual == [
        (5, "5", 10, True, [(1,), None, (None,)]),
        (None,) * 5,
        (None,) * 5,
    ]


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces - separators


def test_split_lines_and_split_on_separator(spark):
    file_contents = ["a\r\nb\rc\n", "a\n\n", "\n", "", BOM, f"{BOM}{BOM}a", None]
    expected_lines = [["a", "b", "c"], ["a", ""], [""], [], [], [f"{BOM}a"], None]
    assert (
        evaluate_expression(spark, text.split_lines("x"), file_contents)
        == expected_lines
    )
    assert evaluate_expression(spark, text.split_on_separator("x"), ["a,,b,", ""]) == [
        ["a", "", "b", ""],
        [""],
    ]
    assert evaluate_expression(spark, text.split_on_separator("x", "|"), ['"a|b"']) == [
        ['"a', 'b"']
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(*[st.text("aЯ🙂🙃\n", max_size=4)] * 2), min_size=50, max_size=100
    )
)
def test_common_prefix_and_ngrams_use_code_points(spark, pairs):
    prefix_and_ngrams = struct(
        text.longest_common_prefix(col("x.a"), col("x.b")), text.char_ngrams("x.a", 2)
    )
    expected = [
        (
            os.path.commonprefix([a, b]),
            list(dict.fromkeys(a[i : i + 2] for i in range(len(a) - 1))),
        )
        for a, b in pairs
    ]
    assert (
        evaluate_expression(
            spark, prefix_and_ngrams, pairs, "struct<a:string,b:string>"
        )
        == expected
    )


def test_array_difference_and_membership(spark):
    inputs = [[7, 7, 18, None], [], None]
    difference = arrays.values_not_in("x", lit([18, 11]))
    assert evaluate_expression(spark, difference, inputs, "array<int>") == [[7], [], []]
    assert (
        evaluate_expression(
            spark, arrays.array_not_contains("x", lit(8)), inputs, "array<int>"
        )
        == [True] * 3
    )
    assert not evaluate_expression(
        spark, arrays.array_not_contains("x", lit(7)), inputs, "array<int>"
    )[0]


def test_array_sum_returns_null_on_overflow(spark):
    amounts = [[1, None, 2], None, [2**62, 2**62], [2**62, 2**62, -(2**62)]]
    total = arrays.array_sum(col("x"), "bigint")
    assert evaluate_expression(spark, total, amounts, "array<bigint>") == [
        3,
        0,
        None,
        2**62,
    ]


def test_malformed_json_cannot_escape_parser_wrapper(spark):
    # The malformed responses are synthetic.
    valid_json = '{"PAYLOAD":{"STATE":3}}'
    suffixes = ['],"x":[1', '],"body":[' + valid_json, "]}", ",{}]}", f",{valid_json}"]
    suffixes.append(',{"end of frame":1}]}')
    responses = [
        f" {valid_json}\n",
        *(valid_json + suffix for suffix in suffixes),
        "null",
        f"[{valid_json}]",
    ]
    assert evaluate_expression(
        spark, json.get_integer_at_path("x", "PAYLOAD.STATE"), responses
    ) == [3, *[None] * 8]
