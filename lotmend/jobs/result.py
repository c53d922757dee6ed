"""The job result type and helpers for reporting job metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

_LOGGER = logging.getLogger("lotmend")


@dataclass(frozen=True)
class JobResult:
    """A job's persisted main output table and its summary metrics."""

    rows: DataFrame
    counts: Mapping[str, float | None]


def finish_job(job_name: str, df: DataFrame, **metrics: float | None) -> JobResult:
    """Log a job's metrics and return its result."""
    _LOGGER.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    return JobResult(df, metrics)


def count_outcomes(
    df: DataFrame, column: str, outcomes: Sequence[str]
) -> dict[str, int]:
    """Return the row count for each outcome, with 0 for outcomes that do not occur."""
    counts = dict(df.groupBy(column).count().collect())
    return {outcome: counts.get(outcome, 0) for outcome in outcomes}
