"""Spark session setup and the shared directory for intermediate job data."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LOCAL_WORK_DIR_ENV_VAR = "LOTMEND_LOCAL_WORK_DIR"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Per-lot streaming state is too large to keep on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A job compiles more classes than the default cache holds, and streams reuse them per batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("lotmend")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Without the setting, the context's checkpoint folder serves. A local session may also name one
    in ``LOTMEND_LOCAL_WORK_DIR``. A cluster may not, since it would be lost with its machine.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir and sc.master.partition("[")[0] == "local":
        shared_dir = os.environ.get(LOCAL_WORK_DIR_ENV_VAR)
    if not shared_dir:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors"
        )
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def work_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory, partitioned by ``partition_by``.

    Slightly more expensive to write than :func:`checkpoint`, but supports column pruning and has
    accurate size statistics, whereas a checkpoint inherits the estimate of its upstream joins.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    If an action fails, the others still run to completion before its error is raised.
    """

    def run_in_session(action: Callable[[], Any]) -> Any:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), action)
            for action in actions
        ]
        return [future.result() for future in futures]
