"""Entry points that run each job or report on a directory of tables: ``query(spark, data_dir)``.

A query that wraps a job runs it with the default settings, writes to a new directory under
``spark.checkpoint.dir`` and returns the main output table as stored. To customize the settings or
the output path, call the job in :mod:`lotmend.jobs` directly.

Queries that can be expressed in plain SQL have a DuckDB reference implementation in an adjacent
file of the same name. The SQL favours clarity over speed, and the tests compare each query to it.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERIES_DIR = Path(__file__).parent


def get_all_queries() -> dict[str, Query]:
    """Discover the query functions in all subpackages and return them keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, f"{__name__}.")
    modules = (
        importlib.import_module(module_info.name) for module_info in module_infos
    )
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _load_sql(path) if path.exists() else None


def _load_sql(path: Path) -> str:
    """Read a SQL file, prepending the files listed in its ``-- uses:`` header as CTEs."""
    sql = path.read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.+)\n", sql)
    if uses_match is None:
        return sql
    cte_paths = (_QUERIES_DIR / f"{name}.sql" for name in uses_match[1].split(", "))
    ctes = ",\n".join(
        f"{cte_path.stem} AS (\n{_load_sql(cte_path)})" for cte_path in cte_paths
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql[uses_match.end():]})\n"
