"""End-to-end CLI tests, from command-line arguments to output files."""

import json
from collections import Counter

import pytest

from lotmend.cli import main
from lotmend.jobs import lists
from lotmend.queries import history, streams
from lotmend.sources.stored import read_stored_table
from lotmend.streaming.queue import enqueue
from tests.awkward import BOM, write_tables
from tests.support import assert_matches_sql, collect_multiset, read_output_lines


@pytest.fixture
def run(spark, tmp_path):
    return lambda *args: main([*map(str, args), "--output", str(tmp_path / "out")])


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_reorder_features_from_text_files(spark, tmp_path, run, out):
    names = {1: "Ekran", 2: "Ekran turi", 3: "Rang", 4: "Vazn"}
    rows = [(i, json.dumps({"uz": name}), 131, 9) for i, name in names.items()]
    tables = write_tables(
        tmp_path, {"features": [*rows, (5, '{"uz": "Rang"}', 140, None)]}
    )
    (tmp_path / "a list.txt").write_bytes(
        f"{BOM} RANG\r\n\r\nyo'q\nekran\nekran turi".encode()
    )
    (tmp_path / "blank.txt").write_text("")
    first_list_args = ("--list", tmp_path / "a list.txt", 131, "Компьютер")
    run(
        "reorder-features",
        "--tables",
        tables,
        *first_list_args,
        "--list",
        tmp_path / "blank.txt",
        140,
        "B",
    )

    features_df = read_stored_table(spark, out / "features")
    assert dict(collect_multiset(features_df, "id", "position_number").keys()) == {
        1: 3,
        2: 4,
        3: 1,
        4: 9,
        5: None,
    }
    assert read_output_lines(spark, out / "order_report_text") == [
        "=================>  Компьютер  <===================",
        "FeatureID:  3,  FeatureName:  RANG,   Position:  1",
        "FeatureID:  ,  FeatureName:  yo'q,   Position:  2",
        "FeatureID:  1,2,  FeatureName:  ekran,   Position:  3",
        "FeatureID:  2,  FeatureName:  ekran turi,   Position:  4",
        "=" * 62,
        "=================>  B  <===================",
    ]


def test_validate_rules(spark, tmp_path, run, out):
    features = [(4, 1, None, 5, 20), (5, 0, [18, 11, 59], None, None)]
    targets = [(5, [7, 7, 18]), (5, [7]), (15, [1]), (15, []), (4, [999])]
    rules = [(i, 1, None, None, *target) for i, target in enumerate(targets)]
    rows = {
        "feature_catalog": features,
        "feature_rules": [*rules, (9, 1, 4, 9, 16, [1])],
    }
    run("validate-rules", "--tables", write_tables(tmp_path, rows))
    invalid = [("INVALID_VALUE", 5, 0, 7), ("INVALID_VALUE", 5, 1, 7)]
    expected = Counter([*invalid, ("UNKNOWN_FEATURE", 15, None, None)])
    assert (
        collect_multiset(read_stored_table(spark, out / "rule_violations")) == expected
    )
    with pytest.raises(SystemExit, match="occurs 2 times"):
        run(
            "validate-rules",
            "--tables",
            write_tables(tmp_path, {"feature_catalog": features * 2}),
        )


def test_compare_and_format_lists(spark, tmp_path, run, out):
    first_path = tmp_path / "first.txt"
    second_path = tmp_path / "second.txt"
    first_path.write_text("007, 042,\n042,9")
    second_path.write_text("9,b,7,b")
    run("compare-lists", first_path, second_path, "--layout", "commas")
    assert read_output_lines(spark, out / "only_in_second/text") == ["b,7,b"]
    assert read_output_lines(spark, out / "only_in_first/text") == ["'007',", "'042',"]
    assert read_stored_table(spark, out / "only_in_second/counts").collect() == [(1, 3)]
    assert read_stored_table(spark, out / "only_in_first/counts").collect() == [
        (1, 3, 3, 2)
    ]

    first_path.write_text("007\n042\n")
    run("format-lists", first_path)
    lines_by_format = {
        fmt: read_output_lines(spark, out / "formatted" / fmt) for fmt in lists.FORMATS
    }
    assert lines_by_format == {
        "in_list": ["'007','042'"],
        "quoted_text": ["'007',,'042',"],
        "plain_text": ["007,,042,"],
    }


def test_monitor_and_query(spark, sample_dir, tmp_path, run, out):
    run("monitor", "retry-bursts", "--landing", f"{sample_dir}/lot_history.parquet")
    assert_matches_sql(
        read_stored_table(spark, out / "bursts"),
        streams.stream_retry_bursts,
        sample_dir,
    )
    main(
        [
            "query",
            "majority_method",
            "--tables",
            sample_dir,
            "--output",
            f"{tmp_path}/report",
        ]
    )
    assert_matches_sql(
        read_stored_table(spark, tmp_path / "report"),
        history.majority_method,
        sample_dir,
    )


def test_scoring_requires_trained_model(spark, sample_dir, run, out):
    options = ("--tables", sample_dir, "--link-base", "https://files.example/contract")
    with pytest.raises(SystemExit, match="no model has been trained"):
        run("score-risk", *options)
    run("train-risk", *options, "--cutoff", "2025-06-01")
    run("score-risk", *options)
    scores = read_stored_table(spark, out / "newest_scores").collect()
    fault_free_risks = {row.risk for row in scores if not row.faults}
    assert len(fault_free_risks) == 1 and len({row.lot_id for row in scores}) == len(
        scores
    )
    assert min(row.risk for row in scores if "wrong_advance" in row.faults) > max(
        fault_free_risks
    )
