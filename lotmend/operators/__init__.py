"""Reusable DataFrame operators for building query plans.

Each operator takes DataFrames and returns a DataFrame, so they can be chained with
``DataFrame.transform``. Ordering is always defined by columns, and ``order_by`` sorts ascending
with nulls first.
"""
