"""Generators for small random tables that exercise edge cases.

Values have low cardinality, so ties and duplicates are common, and one hot key holds a third of
the rows. All data, including the malformed JSON, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lotmend.schemas import TABLE_SCHEMAS

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
PADDING = [
    "",
    "",
    " ",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE} ",
    "\N{IDEOGRAPHIC SPACE}",
]
NUM_LOTS = 150
METHODS = (
    ["RESULTAT"] * 8
    + ["CONTRACT_INFO"] * 9
    + ["ERROR_INFO"] * 4
    + ["SUCCESS_INFO", "QUERY_FACTURA", "REQUEST_ETP", "resultat", "ERROR_INFO ", None]
)
START_TIMES = [
    datetime(2025, 1, 31, 23),
    datetime(2025, 3, 30, 1),
    datetime(2025, 4, 7),
    datetime(2025, 4, 7, 16, 32, 7, 269237),
    datetime(2025, 5, 1),
]
AMOUNTS = [
    "0",
    "113.08",
    "-113.08",
    "999999999.99",
    "1000000000",
    "9999999999999999.99",
    "5000",
]
INVALID_VALUES = [
    None,
    "12",
    "",
    "n/a",
    1.5,
    True,
    [],
    [1],
    [None],
    {},
    {"a": 1},
    2**31,
    -7,
]
WORDS = [
    "bolt",
    "red bolt",
    "Ring",
    "r_ng",
    "50%",
    "a\\b",
    "ЭКРАН",
    "экран  o'lchami",
    "x",
    "🙂 ok",
]


def make_contract_number(lot):
    return f"{'NniIKН'[lot % 6]}{lot:04d}"


def make_document_id(lot, copy_index=0):
    return f"{lot:08x}-abcd-4000-8000-{copy_index:012x}"


def make_result_message(lot, amount=100):
    """Build a complete, consistent result message with two elements in every array."""
    line_item = {
        "NPOS": 1,
        "TOVAR": f"00{lot % 3}",
        "TOVARNAME": 'Экран "13"',
        "TOVAREDIZM": 5,
        "TOVARAMOUNT": 2.5,
        "TOVARPRICE": amount,
        "TOVARSUMMA": amount,
        "EXPENSE": "0421",
        "PROPERTIES": [
            {"PROP_NUMB": 1, "VAL_NUMB": lot % 2},
            {"PROP_NUMB": 1, "VAL_NUMB": 1},
        ],
        "NOTE": [
            {"MANUFACTURER": "AB", "COUNTRY": "UZ", "LICENSE": {"NUM": 5}},
            {"LICENSE": "5"},
        ],
        "SPLIT": [
            {"MONTH": 1, "TOVARAMOUNT": 1.000001},
            {"MONTH": 2, "TOVARAMOUNT": 1.499999},
        ],
    }
    payment = {"FINYEAR": 2025, "KLS": f"0{lot % 4}", "TOVARSUMMA": amount, "AVANS": 30}
    funding = {
        "NPOS": 1,
        "KLS": f"0{lot % 5}",
        "BANKACC": 5,
        "SUMMA": amount,
        "AVANS": 30,
    }
    link = f"https://files.example/contract?fileId={make_document_id(lot)}&lang=ru"
    payload = {
        "LOTID": lot,
        "PROC_ID": 6,
        "CONTRACTNUM": make_contract_number(lot),
        "VENDORNAME": "O'ktam & Co\n+",
        "SUMMA": 2 * amount,
        "SUMNDS": 21,
        "AVANS": 60,
        "AVANSDAY": 10,
        "REESTR_ID": "5",
        "CONTRACT_ID": 5,
        "SPECIFICATIONS": [line_item, {**line_item, "NPOS": 2}],
        "GRAFICS": [
            {**payment, "MONTH": 1, "EXPENSE": "0421"},
            {**payment, "MONTH": lot % 4},
        ],
        "FINSRC": [funding, {**funding, "BANKACC": "5"}],
        "LINKS": [
            {"FILENAME": "a.pdf", "LINK": "a?lang=en"},
            {"FILENAME": "b.pdf", "LINK": link},
        ],
    }
    return json.loads(
        json.dumps({"ETP_ID": 7, "METHOD_NAME": "RESULTAT", "PAYLOAD": payload})
    )


class _DataGenerator(random.Random):
    def maybe(self, value, null_rate=0.08):
        return None if self.random() < null_rate else value

    def lot(self, hot_key_rate=1 / 3):
        return 1 if self.random() < hot_key_rate else self.randrange(NUM_LOTS)

    def time(self):
        minutes = self.choice([0, 0, 10, 30, 60, 90, 120, 24 * 60, 25 * 60, -24 * 60])
        offset = timedelta(minutes=minutes, microseconds=self.choice([0, 0, 0, 1, -1]))
        return self.maybe(self.choice(START_TIMES) + offset, 0.02)

    def number(self, hot_key_rate=0.1):
        number = make_contract_number(self.lot(hot_key_rate))
        return self.choice([number] * 12 + [None, "", number.swapcase(), number + " "])

    def damage(self, node):
        """Corrupt a JSON document in place by dropping, adding or invalidating one value."""
        key = self.choice(list(node) if isinstance(node, dict) else range(len(node)))
        if isinstance(node.get("PAYLOAD") if isinstance(node, dict) else None, dict):
            key = "PAYLOAD" if self.random() < 0.9 else key
        if node[key] and isinstance(node[key], (dict, list)) and self.random() < 0.9:
            self.damage(node[key])
        elif self.random() < 0.4:
            del node[key]
        elif isinstance(node, dict) and self.random() < 0.3:
            node[key.lower()] = self.choice(INVALID_VALUES[:6])
        else:
            node[key] = json.loads(json.dumps(self.choice(INVALID_VALUES)))

    def text_of(self, document):
        separators = self.choice([(",", ":"), (", ", ": ")])
        text = json.dumps(
            document, separators=separators, ensure_ascii=self.random() < 0.2
        )
        malformed = [
            None,
            "",
            "<html>",
            "null",
            "7",
            f"[{text}]",
            text[:-1],
            text[: len(text) // 2],
        ]
        malformed += [
            text + " x",
            text + text,
            f"{text},{text}",
            text.replace('"', "'"),
        ]
        return (
            self.choice(malformed)
            if self.random() < 0.12
            else self.choice([text, f" {text}\n"])
        )

    def request(self, lot):
        message = make_result_message(
            lot, self.choice([100, 100, 100, 300, 301, 33, 0])
        )
        for _ in range(self.choice([0, 0, 1, 1, 2, 5])):
            if message:
                self.damage(message)
        return self.text_of(message)

    def response(self):
        state = self.choice(
            [1, 2, 2, 3, 3, 3, 3, 21, "3", "2", 3.5, "x", None, [3], True, 2**40]
        )
        reasons = [
            "Неверный АВАНС 30",
            " лот 7\tуже есть в системе",
            "avans 15  xato",
            None,
            404,
        ]
        return self.text_of({"PAYLOAD": {"STATE": state, "MSG": self.choice(reasons)}})

    def repeating(self, row_factory, num_rows):
        """Generate rows, some of which are exact duplicates of earlier ones."""
        rows = []
        for _ in range(num_rows):
            rows.append(
                self.choice(rows) if rows and self.random() < 0.1 else row_factory()
            )
        return rows

    def keyed(self, row_factory, num_rows):
        """Generate rows prefixed with a unique key that is non-contiguous and unsorted."""
        keys = self.sample(range(-20, 3 * num_rows), num_rows)
        return [
            (key, *row) for key, row in zip(keys, self.repeating(row_factory, num_rows))
        ]

    def message(self):
        lot, method = self.lot(), self.choice(METHODS)
        request = self.request(lot) if method in ("RESULTAT", "resultat") else None
        return (
            self.maybe(1000 + lot, 0.02),
            self.time(),
            method,
            request,
            self.response(),
        )

    def lot_row(self):
        lot = self.lot(0.03)
        status = self.choice(
            ["RESULTAT"] * 3 + ["REQUEST_ETP"] * 2 + ["ERROR_INFO", "resultat"]
        )
        new_lot = lot if self.random() < 0.8 else self.lot(0)
        return (
            self.maybe(1000 + lot, 0.04),
            self.maybe(new_lot, 0.04),
            self.maybe(status),
        )

    def contract(self):
        lot = self.lot(0.05)
        number = make_contract_number(lot) if self.random() < 0.8 else self.number()
        row = (
            number,
            lot % 3,
            lot % 7,
            Decimal(self.choice(AMOUNTS)),
            lot,
            self.randrange(30),
        )
        return *(self.maybe(value, 0.02) for value in row), self.time()

    def document(self):
        lot = self.lot(0.1)
        doc_id = make_document_id(lot, self.choice([0, 0, 1]))
        doc_id = self.choice(
            [doc_id, doc_id, doc_id.upper(), doc_id[:-1], doc_id + "\n", ""]
        )
        row = (
            make_contract_number(lot),
            lot % 3,
            self.choice([lot % 7, 9]),
            self.choice([lot, lot, 0]),
        )
        return tuple(self.maybe(value) for value in (*row, True, doc_id))

    def group(self):
        return self.maybe(self.choice([1, 1, 1, 2, 3, 4, 5, 6, 7]))

    def name(self):
        name = self.choice(WORDS) + self.choice(["", "", " m6", "%", " 2"])
        typo_index = self.randrange(len(name))
        return self.choice(
            [
                name,
                name,
                name.upper(),
                name[:typo_index] + "qq" + name[typo_index + 1 :],
            ]
        )

    def feature(self):
        name = self.text_of(
            self.choice([{"uz": self.name()}] * 8 + [{}, {"uz": None}, {"uz": ""}])
        )
        return name, self.group(), self.maybe(self.randrange(-1, 9))

    def file_text(self, values, separators):
        padded = (
            self.choice(PADDING) + value + self.choice(PADDING) for value in values
        )
        text = "".join(value + self.choice(separators) for value in padded)
        return self.maybe(self.choice(["", BOM]) + self.choice([text, text[:-1]]))

    def name_list(self):
        edge_cases = [
            "",
            "%",
            "_",
            "\\ring",
            "50\\%",
            "a\\\\b",
            "bolt\\",
            "b%t",
            "no such name",
            "[(.",
        ]
        lines = [
            self.choice([self.name(), self.choice(edge_cases)])
            for _ in range(self.randrange(12))
        ]
        return (
            self.group(),
            self.maybe("Group %s"),
            self.file_text(lines, ["\n", "\r\n", "\r"]),
        )

    def codes(self):
        return self.maybe(
            [self.maybe(self.randrange(5)) for _ in range(self.randrange(5))]
        )

    def catalog_row(self):
        bounds = self.maybe(self.randrange(3), 0.3), self.maybe(self.randrange(4), 0.3)
        return self.choice([0, 0, 1, 1, 2]), self.codes(), *bounds

    def rule(self):
        source = self.randrange(-3, 150)
        target = self.choice([source + 1] * 8 + [source + 3, source - 2, source, 0])
        if self.random() < 0.4:
            return (
                self.choice([None, 0, 1, 1, 1]),
                None,
                None,
                target % 40,
                self.codes(),
            )
        return (
            self.maybe(1, 0.8),
            source,
            self.maybe(self.randrange(5)),
            target,
            self.codes(),
        )

    def list_pair(self):
        layout = self.choice(["commas", "lines"])
        separators = [",", ",\r\n"] if layout == "commas" else ["\n", "\r\n", "\r"]
        pool = self.choice(
            [["007", "7", "0071", "", "a b", "A  b", "it's"], ["🙂1", "🙂2", "🙃"]]
        )
        pool = self.choice(
            [pool, [make_contract_number(lot) for lot in range(0, 30, 6)]]
        )
        sizes = (self.choice([0, 1, 2, 5, 12]) for _ in range(2))
        return layout, *(
            self.file_text(self.choices(pool, k=size), separators) for size in sizes
        )


def make_tables(seed):
    """Generate row tuples for every input table, keyed by table name."""
    generator = _DataGenerator(seed)
    ordering_rows = [
        (2000 + i, None, 8, position)
        for i, position in enumerate([3, 4, 5, 1, 12, 14, 13])
    ]
    return {
        "lot_history": generator.keyed(generator.message, 1500),
        "lots": generator.keyed(generator.lot_row, 260),
        "contracts": generator.repeating(generator.contract, 300),
        "deals": [
            (deal, generator.choice([102, 102, 101, None])) for deal in range(25)
        ],
        "contract_documents": generator.repeating(generator.document, 450),
        "error_info": [(generator.maybe(1000 + generator.lot()),) for _ in range(300)],
        "contract_requests": generator.keyed(lambda: (generator.number(1 / 3),), 450),
        "features": generator.keyed(generator.feature, 200) + ordering_rows,
        "feature_files": generator.keyed(generator.name_list, 30),
        "feature_catalog": generator.keyed(generator.catalog_row, 60),
        "feature_rules": generator.keyed(generator.rule, 400),
        "list_pairs": generator.keyed(generator.list_pair, 60),
    }


def write_tables(output_dir, tables):
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(arrow_table, f"{output_dir}/{name}.parquet", row_group_size=200)
    return str(output_dir)
