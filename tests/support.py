"""Helpers for building small tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from lotmend.queries import get_query_sql
from lotmend.schemas import TABLE_SCHEMAS
from lotmend.sources.folders import Folder, VersionedFolder


class Stopped(Exception):
    """Raised to simulate a job being killed mid-run."""


def expected_advance_and_vat(amount):
    """Return the advance payment and included VAT for a decimal amount, in minor currency units."""
    advance = int(amount * (15 if amount >= 10**9 else 30) / 100) * 100
    return advance, math.floor(float(int(amount * 12)) / 112 * 100)


def table(spark, name, *rows):
    """Build a DataFrame for the named input table from dicts; omitted columns are null."""
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame(
        [tuple(map(row.get, schema.names)) for row in rows], schema
    )


def collect_multiset(df, *columns):
    """Collect the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate an expression over column ``x`` and return one result per input value."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def read_rows(data_dir, name):
    """Read an input table as a list of dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_output_lines(spark, path):
    """Read the lines of a text output's current version, in part-file order."""
    (version_dir,) = VersionedFolder(spark, path).current()
    text = "".join(
        part.read_bytes().decode() for part in sorted(Path(version_dir).rglob("part-*"))
    )
    return text.split("\n")[:-1]


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, query, data_dir):
    """Assert that ``df`` matches the result of the query's SQL, within floating-point tolerance."""
    columns, expected = run_sql(get_query_sql(query), data_dir)
    assert df.columns == columns

    def non_float_sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    def with_float_tolerance(row):
        return tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row
        )

    actual = sorted(map(tuple, df.collect()), key=non_float_sort_key)
    assert actual == [
        with_float_tolerance(row) for row in sorted(expected, key=non_float_sort_key)
    ]


@contextmanager
def configured(spark, overrides):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_before(path_fragment, after=0):
    """Simulate a crash between writing and committing data at a path containing ``path_fragment``."""
    original_mark, matched_markers = Folder.mark, []

    def mark_or_raise(folder, name):
        if path_fragment in folder / name:
            matched_markers.append(name)
            if len(matched_markers) > after:
                raise Stopped(name)
        original_mark(folder, name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "mark", mark_or_raise)
        yield


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(df):
    """Execute ``df`` and return the total uncompressed bytes of row data written by its shuffles."""
    df.collect()
    total_bytes = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("dataSize").value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total_bytes
