"""Test message normalization and patching against a pure-Python reference implementation."""

import json
from collections import Counter
from decimal import Decimal

from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, NumericType, StructType

from lotmend.functions import messages
from lotmend.functions.columns import let
from lotmend.functions.faults import FAULT_NAMES, detect_request_faults
from lotmend.jobs.payloads import write_normalized_results, write_typed_results
from lotmend.queries import payloads, get_query_sql
from lotmend.queries.upkeep import upsert_latest_results
from lotmend.schemas import PAYLOAD, RESULT_MESSAGE
from lotmend.sources.folders import VersionedFolder
from lotmend.sources.tables import FolderTables
from tests.awkward import make_result_message
from tests.support import (
    expected_advance_and_vat,
    collect_multiset,
    evaluate_expression,
    read_rows,
    run_sql,
    read_output_lines,
)


def loads(text):
    return json.loads(text, parse_float=Decimal)


def normalize_value(value, data_type=RESULT_MESSAGE, field_name=None):
    if value is None:
        return (
            0
            if isinstance(data_type, NumericType) and field_name != "TOVAREDIZM"
            else None
        )
    if isinstance(data_type, StructType):
        return {
            field.name: normalize_value(
                value.get(field.name), field.dataType, field.name
            )
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [normalize_value(item, data_type.elementType) for item in value]
    return value


def get_expected_rows(query, data_dir):
    return run_sql(get_query_sql(query), data_dir)[1]


def test_normalized_messages_match_reference(spark, data_dir):
    statuses = get_expected_rows(payloads.parse_result_messages, data_dir)
    valid_ids = {row[0] for row in statuses if row[2] == "OK"}
    expected = {}
    for row in read_rows(data_dir, "lot_history"):
        if row["history_id"] in valid_ids:
            request = loads(row["request"])
            dropped_field_count = len(set(request["PAYLOAD"]) - set(PAYLOAD.names))
            expected[row["history_id"]] = (
                row["lot_id"],
                dropped_field_count,
                normalize_value(request),
            )
    rows = payloads.normalize_result_messages(spark, data_dir).collect()
    assert {row[0]: (row[1], row[2], loads(row[3])) for row in rows} == expected


def test_normalization_is_idempotent(spark, awkward_dir, tmp_path):
    history_df = FolderTables(spark, awkward_dir)["lot_history"]
    normalized_df = write_normalized_results(history_df, str(tmp_path)).rows
    renormalized = messages.serialize_message(
        messages.parse_message("message", verbatim=True)
    )
    assert normalized_df.filter(~renormalized.eqNullSafe(col("message"))).isEmpty()
    assert Counter(
        zip(read_output_lines(spark, tmp_path / "normalized_json"))
    ) == collect_multiset(normalized_df, "message")


def test_patching_is_idempotent(spark):
    def apply_patch(column):
        values = (
            lit(3300).cast("long"),
            lit(1210).cast("long"),
            lit(9),
            lit("x?lang=uz"),
        )
        parsed = messages.parse_message(column, verbatim=True)
        return messages.serialize_message(
            let(parsed, lambda m: messages.patch_message(m, *values))
        )

    patched = evaluate_expression(
        spark, apply_patch("x"), [json.dumps(make_result_message(lot=1))]
    )
    assert evaluate_expression(spark, apply_patch("x"), patched) == patched != [None]


def test_round_trip_preserves_json_types_and_precision(spark):
    goods = [{"TOVARAMOUNT": 0.1234567}]
    payload = {"GEN_ID": "5", "CONTRACT_ID": 5, "INN": 7, "SPECIFICATIONS": goods}
    round_trip = messages.serialize_message(messages.parse_message("x", verbatim=True))
    (serialized,) = evaluate_expression(
        spark, round_trip, [json.dumps({"PAYLOAD": payload})]
    )
    assert json.loads(serialized) == normalize_value({"PAYLOAD": payload})


def test_typed_table_and_quarantine(spark, awkward_dir, tmp_path):
    history_df = FolderTables(spark, awkward_dir)["lot_history"]
    counts = write_typed_results(history_df, str(tmp_path)).counts
    (folder,) = VersionedFolder(spark, tmp_path / "results").current()
    typed_df = spark.read.parquet(f"{folder}/kept=typed")
    quarantine_df = spark.read.parquet(f"{folder}/kept=quarantine")
    assert typed_df.schema["message"].dataType == RESULT_MESSAGE
    assert typed_df.count() == counts["OK"] and min(counts.values()) > 0
    unparsed_df = history_df.filter("method = 'RESULTAT'").join(
        typed_df, "history_id", "left_anti"
    )
    assert collect_multiset(quarantine_df, "history_id", "request") == collect_multiset(
        unparsed_df, "history_id", "request"
    )


def test_each_fault_is_detected_independently(spark):
    def make_request(advance=3300, **overrides):
        message = make_result_message(lot=1, amount=5600)
        for item in message["PAYLOAD"]["GRAFICS"] + message["PAYLOAD"]["FINSRC"]:
            item["AVANS"] = advance // 2
        message["PAYLOAD"].update(
            {"PROC_ID": 19, "AVANS": advance, "SUMNDS": 1200, **overrides}
        )
        return json.dumps(message)

    requests_by_fault = {
        "unreadable": make_request()[:-1],
        "wrong_advance": make_request(advance=3360),
        "wrong_vat": make_request(SUMNDS=None),
        "wrong_procedure": make_request(PROC_ID=6),
        "no_register_id": make_request(REESTR_ID=None),
        "no_unit": make_request(SPECIFICATIONS=[{"TOVARSUMMA": 11200}]),
        "bad_link": make_request(LINKS=[]),
        "goods_total": make_request(SPECIFICATIONS=None),
        "schedule_total": make_request(GRAFICS=[None, {"AVANS": 3300}]),
        "funding_total": make_request(FINSRC=[{"SUMMA": 1, "AVANS": 3300}]),
        "schedule_advance": make_request(
            GRAFICS=[{"TOVARSUMMA": 11200, "AVANS": 3301}]
        ),
        "funding_advance": make_request(FINSRC=[{"SUMMA": 11200}]),
    }
    actual = evaluate_expression(
        spark, detect_request_faults("x"), [make_request(), *requests_by_fault.values()]
    )
    assert actual == [[], *([fault] for fault in FAULT_NAMES)]
