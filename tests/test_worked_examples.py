"""Test queries on small inputs against hand-computed expected results.

All messages, including the malformed ones, are synthetic.
"""

import json
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from lotmend.queries import get_all_queries
from tests.awkward import make_document_id, write_tables
from tests.support import collect_multiset

QUERIES = get_all_queries()
SENT = "RESULTAT"
INFO = "CONTRACT_INFO"
ERROR = "ERROR_INFO"
DAY = 24 * 60


def at(minute):
    """Return a timestamp offset from Thursday 00:00, the stored tables' weekly partition boundary."""
    return None if minute is None else datetime(2025, 5, 1) + timedelta(minutes=minute)


def log(*messages):
    """Build history rows with IDs from 1 out of (lot, minute, method, PAYLOAD or raw text) tuples."""
    rows = []
    for history_id, (lot, minute, method, body) in enumerate(messages, start=1):
        text = (
            json.dumps({"PAYLOAD": body}, ensure_ascii=False)
            if isinstance(body, dict)
            else body
        )
        request_response = (text, None) if method == SENT else (None, text)
        rows.append((history_id, lot, at(minute), method, *request_response))
    return rows


def results(*payloads):
    """Build the latest result for lots 1, 2, ..., plus extra rows that queries must ignore."""
    ignored = [(1, -5, SENT, payloads[-1]), (None, 0, SENT, payloads[0])]
    ignored += [(99, 0, SENT, payloads[0]), (99, None, SENT, '{"PAYLOAD": {')]
    return log(
        *((lot, 0, SENT, body) for lot, body in enumerate(payloads, start=1)), *ignored
    )


def contract(number, new_lot_id, amount="100", deal=None):
    return number, 1, 2, amount and Decimal(amount), new_lot_id, deal, at(0)


def document(number, doc_id):
    return number, 1, 2, 3, False, doc_id


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(name, expected, session=spark, **tables):
        assert collect_multiset(
            QUERIES[name](session, write_tables(tmp_path, tables))
        ) == Counter(expected)

    return assert_query_result


def test_specification_lines(check):
    notes = [{"MANUFACTURER": "M", "COUNTRY": "UZ"}, {"COUNTRY": "KZ"}]
    valid_line = {
        "TOVAR": "007",
        "TOVARNAME": "Экран",
        "TOVAREDIZM": 5,
        "TOVARAMOUNT": 1.5,
    }
    valid_line |= {"TOVARPRICE": 10, "TOVARSUMMA": 15, "EXPENSE": "04", "NOTE": notes}
    mistyped_line = {"TOVAR": 7, "TOVARAMOUNT": "2", "TOVARPRICE": 1.5, "NOTE": []}
    expected = [
        (1, 2, "007", "Экран", 5, Decimal("1.5"), 10, 15, "04", "M", "UZ"),
        (1, 3, *[None] * 9),
    ]
    history = results(
        {"SPECIFICATIONS": [None, valid_line, mistyped_line]}, {"SPECIFICATIONS": []}
    )
    check("specification_lines", expected, lot_history=history)


def test_payment_schedule_by_month(check):
    payment = {
        "FINYEAR": 2025,
        "MONTH": 5,
        "EXPENSE": "04",
        "TOVARSUMMA": 10,
        "AVANS": 3,
    }
    variants = [
        payment | {"MONTH": 7, "AVANS": "3"},
        payment | {"EXPENSE": None},
        payment | {"MONTH": "6"},
    ]
    history = results(
        {"GRAFICS": [payment, payment, *variants]},
        {"GRAFICS": [payment, payment | {"FINYEAR": 2026}]},
    )
    expected = [
        (2025, 5, "04", 2, 30, 9, 30),
        (2025, 7, "04", 1, 10, 0, 40),
        (2025, 5, None, 1, 10, 3, 10),
        (2026, 5, "04", 1, 10, 3, 10),
    ]
    check("payment_schedule_by_month", expected, lot_history=history)


def test_funding_by_account(check):
    funding = [{"KLS": "01", "SUMMA": 4}] * 2 + [{"KLS": "1", "SUMMA": 2}, {"SUMMA": 9}]
    schedule = [{"KLS": "01", "TOVARSUMMA": 11}, {"KLS": "02", "TOVARSUMMA": "x"}]
    expected = [("01", 2, 8, 11, 3), ("1", 1, 2, 0, -2), ("02", 1, 0, 0, 0)]
    history = results({"FINSRC": funding}, {"GRAFICS": schedule})
    check("funding_by_account", expected, lot_history=history)


def test_delivery_split_check(check):
    splits = [{"TOVARAMOUNT": 0.1}, {"TOVARAMOUNT": 0.2}, None]
    lines = [
        {"TOVAR": "a", "TOVARAMOUNT": 0.3, "SPLIT": splits},
        None,
        {"TOVAR": "b", "TOVARAMOUNT": 0.300001, "SPLIT": splits},
        {"TOVAR": "c", "TOVARAMOUNT": 2},
        {"TOVAR": "d"},
    ]
    expected = [(1, 3, "b", Decimal("0.300001"), Decimal("0.3")), (1, 4, "c", 2, 0)]
    check(
        "delivery_split_check", expected, lot_history=results({"SPECIFICATIONS": lines})
    )


def test_goods_property_usage(check):
    prop_a = {"PROP_NUMB": 1, "VAL_NUMB": 7}
    prop_b = {"PROP_NUMB": 1, "VAL_NUMB": 8}
    duplicated_line = {
        "TOVAR": "a",
        "PROPERTIES": [prop_a, prop_a, {"PROP_NUMB": 1, "VAL_NUMB": "8"}],
    }
    history = results(
        {
            "SPECIFICATIONS": [
                duplicated_line,
                duplicated_line,
                {"PROPERTIES": [prop_a]},
            ]
        },
        {"SPECIFICATIONS": [{"TOVAR": "a", "PROPERTIES": [prop_a, prop_b]}]},
    )
    check(
        "goods_property_usage",
        [("a", 1, 7, 3, 2), ("a", 1, 8, 1, 1)],
        lot_history=history,
    )


def test_goods_price_outliers(check):
    prices_by_code = {"a": [0, 9, 10, 30, 31, 90, 91], "b": [1, 1, 1, 1000]}
    lines = [
        {"TOVAR": code, "TOVARPRICE": p}
        for code, prices in prices_by_code.items()
        for p in prices
    ]
    expected = [(1, 2, "a", 9, 30, 6), (1, 7, "a", 91, 30, 6)]
    check(
        "goods_price_outliers", expected, lot_history=results({"SPECIFICATIONS": lines})
    )


def test_payload_totals_check(check):
    lines = [{"TOVARSUMMA": 5, "SUMMA": 5, "AVANS": 1}] * 2
    valid_payload = {
        "SUMMA": 10,
        "AVANS": 2,
        "SPECIFICATIONS": lines,
        "GRAFICS": lines,
        "FINSRC": lines,
    }
    history = results(
        valid_payload,
        valid_payload | {"FINSRC": [{"SUMMA": 10, "AVANS": "2"}, None]},
        {},
    )
    expected = [
        (1, *[10] * 4, 2, 2, 2, True),
        (2, *[10] * 4, 2, 2, 0, False),
        (3, *[0] * 7, True),
    ]
    check("payload_totals_check", expected, lot_history=history)


def test_duplicate_json_keys_are_parsed_in_new_session(spark, check):
    request = (
        '{"PAYLOAD": {"SUMMA": "x", "GRAFICS": [{"AVANS": 4, "KLS": "1", "KLS": "2"}]}}'
    )
    expected = [(1, 0, 0, 0, 0, 0, 4, 0, False)]
    check(
        "payload_totals_check",
        expected,
        spark.newSession(),
        lot_history=results(request),
    )


def test_advance_vat_audit(check):
    valid_payload = {"CONTRACTNUM": "N1", "AVANS": 3300, "SUMNDS": 1210}
    check(
        "advance_vat_audit",
        [(2, "N1", Decimal("113.08"), 3300, 3300, 0, 1210)],
        lot_history=results(
            valid_payload, valid_payload | {"SUMNDS": "1210"}, {"CONTRACTNUM": "n1"}
        ),
        lots=[(lot, lot, 50, None) for lot in (1, 2, 3)],
        contracts=[contract("N1", 50, amount) for amount in ("113.08", "100", None)],
    )


def test_stale_download_links(check):
    def make_link(copy_number, language):
        return f"https://files.example/contract?fileId={make_document_id(1, copy_number)}&lang={language}"

    sent_links = [
        ("N1", make_link(2, "ru")),
        ("N1", "old?uz"),
        ("N1", "x"),
        ("N2", "old?uz"),
    ]
    doc_ids = [
        ("N1", make_document_id(1, 1).upper()),
        ("N1", make_document_id(1, 2)),
        ("N2", "junk"),
    ]
    check(
        "stale_download_links",
        [(2, "N1", "old?uz", make_link(1, "uz"))],
        lot_history=results(
            *({"CONTRACTNUM": n, "LINKS": [{}, {"LINK": url}]} for n, url in sent_links)
        ),
        contract_documents=[document(*row) for row in doc_ids],
    )


EXCHANGE_HISTORY = log(
    (1, -9, ERROR, None),
    (1, 0, SENT, {"SUMMA": 5, "AVANS": 1}),
    (1, 0, INFO, {"STATE": "3", "MSG": "АВАНС"}),
    (1, 10, SENT, '{"PAYLOAD"'),
    (1, 20, SENT, {"SUMMA": "5", "SUMNDS": None, "PROC_ID": 19}),
    (1, 21, None, {"STATE": 3}),
    (1, 22, ERROR, "лот уже есть в системе"),
    (1, 25, INFO, {"STATE": 2}),
    (2, 0, SENT, {}),
    (2, None, INFO, {"STATE": 3}),
    (None, 0, ERROR, None),
)


def test_reply_latency(check):
    expected = [
        (2, 1, at(0), 3, INFO, 3, 0),
        (4, 1, at(10), None, None, None, None),
        (5, 1, at(20), 7, ERROR, None, 120_000_000),
        (9, 2, at(0), None, None, None, None),
    ]
    check("reply_latency", expected, lot_history=EXCHANGE_HISTORY)


def test_resend_effectiveness(check):
    expected = [(1, 2, 0, 1, 1), (2, 1, 0, 0, 1), (3, 1, 1, 0, 0)]
    check("resend_effectiveness", expected, lot_history=EXCHANGE_HISTORY)


def test_method_transitions(check):
    events = [
        (1, 0, SENT),
        (1, 0, SENT),
        (1, 1, None),
        (2, 0, SENT),
        (2, 2, None),
        (2, None, INFO),
    ]
    history = log(*((*event, None) for event in events))
    expected = [(SENT, SENT, 1, 1, 0), (SENT, None, 2, 2, 90)]
    check("method_transitions", expected, lot_history=history)


def test_result_revisions(check):
    expected = [(1, 5, 2, "AVANS", "1", None), (1, 5, 2, "PROC_ID", None, "19")]
    check("result_revisions", expected, lot_history=EXCHANGE_HISTORY)


def test_stream_last_message(check):
    expected = [(1, 8, at(25), INFO, 8, True), (2, 10, None, INFO, 2, False)]
    check("stream_last_message", expected, lot_history=EXCHANGE_HISTORY)


def test_stream_hourly_traffic(check):
    counts = [(SENT, 4, 0), (INFO, 2, 1), (None, 1, 1), (ERROR, 2, 0)]
    expected = [(at(-60), ERROR, 1, 0), *((at(0), *row) for row in counts)]
    check("stream_hourly_traffic", expected, lot_history=EXCHANGE_HISTORY)


def test_stream_rejection_alerts(check):
    expected = [(10, None, 2, None, False), (11, None, None, at(0), False)]
    for number in ("N1", "N2"):
        expected += [(1, number, 1, at(-9), False), (3, number, 1, at(0), True)]
    contracts = [contract(number, 50) for number in ("N1", "N1", "N2", None)]
    tables = {"lots": [(1, 1, 50, None)], "contracts": contracts}
    check("stream_rejection_alerts", expected, lot_history=EXCHANGE_HISTORY, **tables)


def test_stream_drop_redeliveries(check):
    bodies = ["{}", "{ }", "{}", "", None]
    history = log(
        *((1, 0, SENT, body) for body in bodies), *[(None, None, None, None)] * 2
    )
    expected = [
        (i, 1, at(0), SENT, copies) for i, copies in ((1, 2), (2, 1), (4, 1), (5, 1))
    ]
    check(
        "stream_drop_redeliveries",
        [*expected, (6, None, None, None, 2)],
        lot_history=history,
    )


def test_stream_unanswered_results(check):
    events = [
        (1, -1, SENT),
        (1, DAY - 1, ERROR),
        (2, -1, SENT),
        (2, -2, INFO),
        (2, DAY, INFO),
    ]
    history = log(
        *((*event, None) for event in [*events, (3, 0, SENT), (None, 9 * DAY, INFO)])
    )
    check(
        "stream_unanswered_results", [(3, 2, at(-1), at(DAY - 1))], lot_history=history
    )


def test_stream_retry_bursts(check):
    minutes_by_lot = {1: [-40, -10, 20, 20, 50, 81], 2: [0, 1, 2, 3, 34], 3: [500] * 5}
    events = [(lot, minute) for lot in minutes_by_lot for minute in minutes_by_lot[lot]]
    history = log(
        *((lot, minute, SENT if minute == 20 else None, None) for lot, minute in events)
    )
    expected = [(1, at(-40), at(50), 5, 2), (3, at(500), at(500), 5, 0)]
    check("stream_retry_bursts", expected, lot_history=history)


def test_reconcile_reported_contracts(check):
    history = log(
        (1, 0, SENT, {"CONTRACTNUM": "N1", "SUMMA": 1}),
        (1, 1, SENT, {"CONTRACTNUM": "N1", "SUMMA": 11308}),
        (1, 2, INFO, {"STATE": 3}),
        (1, None, INFO, {"STATE": "2"}),
        (2, 0, SENT, {"CONTRACTNUM": "N2", "SUMMA": "10000"}),
        (2, 1, SENT, "{broken"),
        (2, 2, INFO, {"STATE": 2}),
        (3, 0, SENT, {"CONTRACTNUM": "n1", "SUMMA": 5}),
        (3, 1, SENT, {"CONTRACTNUM": 7}),
    )
    booked_contracts = [
        ("N1", 51, "113.08"),
        ("N1", 51, "1"),
        ("N1", 59, "999"),
        ("N2", 52),
        ("N3", 52),
    ]
    expected = [
        ("N1", 1, "MATCHED", 11308, 11308, 2, True),
        ("N2", 2, "DIFFERENT", 10000, None, 5, False),
        ("N3", 2, "UNREPORTED", 10000, None, None, False),
        ("N4", None, "UNREPORTED", None, None, None, False),
        ("n1", 3, "UNBOOKED", None, 5, 8, False),
    ]
    check(
        "reconcile_reported_contracts",
        expected,
        lot_history=history,
        lots=[(1, 1, 51, None), (2, 2, 52, None), (3, None, 54, None)],
        contracts=[
            contract(*row) for row in [*booked_contracts, ("N4", 54, None), (None, 51)]
        ],
    )


JOIN_KEY_TABLES = {
    "lots": [
        *[(1, 1, 50, "a"), (2, 1, 51, "a"), (3, 2, 51, "a")],
        *[(4, 2, None, "A"), (5, None, 50, "")],
    ],
    "lot_history": log(*((lot, 0, SENT, None) for lot in (1, 7, 7, None))),
    "error_info": [(50,), (2,)],
    "contracts": [
        contract("N1", 50, deal=9),
        contract("N1", 1),
        *[contract("N2", 51)] * 2,
    ],
    "contract_documents": [
        *(
            document("N1", doc_id)
            for doc_id in (make_document_id(1), make_document_id(1).upper(), "junk")
        ),
        *(document("n1", make_document_id(1, copy_number)) for copy_number in (1, 2)),
    ],
    "contract_requests": [(1, "N1"), (2, ""), (3, None)],
}


def test_orphan_references(check):
    expected = [
        ("lot_history.lot_id", "7", 2),
        ("error_info.lot_id", "50", 1),
        ("contracts.lot_id", "1", 1),
        ("contracts.deal_id", "9", 1),
        ("contract_documents.contract_number", "n1", 2),
        ("contract_requests.contract_number", "", 1),
    ]
    check("orphan_references", expected, **JOIN_KEY_TABLES)


def test_ambiguous_keys(check):
    expected = [
        ("lot_to_new_lot", "1", 2),
        ("new_lot_to_lot", "51", 2),
        ("lot_to_status", "2", 2),
        ("contract_to_lot", "N1", 2),
        ("contract_to_document", "n1", 2),
    ]
    check("ambiguous_keys", expected, **JOIN_KEY_TABLES)


def test_unknown_request_suggestions(check):
    suggestions = {
        "А1": ("A1", 1),
        " м2": ("M2", 1),
        "Н3": ("H3", 2),
        "Б4": ("B4", 1),
        "T5": ("Т5", 1),
    }
    suggestions["Ж1"] = (None, 0)
    check(
        "unknown_request_suggestions",
        [
            (i, number, *suggestion)
            for i, (number, suggestion) in enumerate(suggestions.items())
        ],
        contract_requests=list(enumerate([*suggestions, "A1", None])),
        contracts=[
            contract(number, 1) for number in ("A1", "M2", "H3", "N3", "B4", "Т5", None)
        ],
    )


def test_list_near_misses(check):
    pairs = [(1, "commas", "007,7,7", "007"), (2, "commas", "007,a,x", "007,7,A,7,y")]
    expected = [
        (1, "ONLY_FIRST", 2, "7", "007"),
        (2, "ONLY_FIRST", 2, "a", "A"),
        (2, "ONLY_SECOND", 2, "7", "007"),
        (2, "ONLY_SECOND", 3, "A", "a"),
        (2, "ONLY_SECOND", 4, "7", "007"),
    ]
    check("list_near_misses", expected, list_pairs=pairs)


def test_conflicting_rules(check):
    rule_specs = [(None, [1, 2]), (None, [2, 3]), (None, [3, 1, None]), (None, [])]
    rule_specs += [(0, [1, 1]), (0, [1])]
    rules = [
        (i, cert, None, None, 5, values) for i, (cert, values) in enumerate(rule_specs)
    ]
    check("conflicting_rules", [(0, None, None, None, 5, 3)], feature_rules=rules)


def test_rule_range_violations(check):
    check(
        "rule_range_violations",
        [
            (1, 1, 4, 5, 9, "BELOW"),
            (1, 1, 10, 5, 9, "ABOVE"),
            (2, 2, 10, None, 9, "ABOVE"),
        ],
        feature_catalog=[(1, 1, None, 5, 9), (2, 1, None, None, 9), (3, 0, None, 5, 9)],
        feature_rules=[
            (i, 0, None, None, i, [4, 4, 5, 9, 10, None]) for i in (1, 2, 3, 4)
        ],
    )
