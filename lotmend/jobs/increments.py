"""Tables that are loaded incrementally from the message log.

Each load records the ids it ingested along with its data, so loads are idempotent and an
interrupted run resumes automatically. Ids only roughly follow arrival order: rows above the
high-water mark (the maximum loaded id) are always new, and rows below it are checked by id.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    percentile_approx,
    regexp_extract,
    to_date,
)
from pyspark.sql.types import StructType

from lotmend.functions import log
from lotmend.operators.joins import prefilter_by_keys
from lotmend.plans.latest import newest, get_latest_messages, filter_messages_with_lot
from lotmend.schemas import LONG, TABLE_SCHEMAS, TEXT, TIMESTAMP, struct_of
from lotmend.session import work_table
from lotmend.sources.folders import Folder
from lotmend.sources.stored import MergeOnReadTable, create_small_df
from lotmend.sources.tables import Tables


class IncrementalTable(ABC):
    """A persisted table that ingests each log row exactly once."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed load."""

    @abstractmethod
    def _loads(self) -> list[str]:
        """Return the names of the committed loads, each prefixed with its high-water mark."""

    @abstractmethod
    def _unloaded_ids(self, history: DataFrame) -> DataFrame:
        """Return the ``history_id`` of each relevant row that is not in any committed load."""

    @abstractmethod
    def _store(self, df: DataFrame, load_name: str) -> None:
        """Write new rows, committing the load only after the write succeeds."""

    def loaded_through(self) -> int | None:
        """Return the high-water mark of the committed loads, or None if there are none."""
        return max(
            (int(load_name.partition("_")[0]) for load_name in self._loads()),
            default=None,
        )

    def load(self, history: DataFrame, max_id: int | None = None) -> None:
        """Load the new rows of ``history``, up to and including ``max_id`` if it is given."""
        bounded_df = (
            history if max_id is None else history.filter(col("history_id") <= max_id)
        )
        self.catch_up(bounded_df, increments=1)

    def catch_up(self, history: DataFrame, increments: int = 3) -> None:
        """Load all new rows in roughly equal batches to limit the work lost on a failure."""
        self._load_late_rows(history)
        quantiles = [i / increments for i in range(1, increments)] or [1.0]
        boundaries, max_id = (
            self._rows_above(history)
            .agg(percentile_approx("history_id", quantiles, 1_000), F.max("history_id"))
            .first()
        )
        if max_id is not None:
            for upper_bound in sorted(
                {min(bound, max_id) for bound in boundaries} | {max_id}
            ):
                batch_df = self._rows_above(history).filter(
                    col("history_id") <= upper_bound
                )
                self._store(batch_df, _generate_load_name(upper_bound))

    def _load_late_rows(self, history: DataFrame) -> None:
        """Load late-arriving rows at or below the high-water mark.

        Only ids are compared, so requests and responses are read only for the late rows.
        """
        high_water_mark = self.loaded_through()
        if high_water_mark is not None:
            older_df = history.filter(col("history_id") <= high_water_mark)
            late_ids = work_table(self._unloaded_ids(older_df), "late-ids")
            if not late_ids.isEmpty():
                late_df = prefilter_by_keys(older_df, late_ids, "history_id").join(
                    late_ids, "history_id", "left_semi"
                )
                self._store(late_df, _generate_load_name(high_water_mark))

    def _rows_above(self, history: DataFrame) -> DataFrame:
        high_water_mark = self.loaded_through()
        return (
            history
            if high_water_mark is None
            else history.filter(col("history_id") > high_water_mark)
        )


def _generate_load_name(high_water_mark: int) -> str:
    return f"{high_water_mark}_{uuid.uuid4().hex[:12]}"


class MonthlyArchive(IncrementalTable):
    """The full log, partitioned by month of ``created_at``, with a partition for unknown times.

    Each month is subpartitioned by load. A load is committed once it has a marker in ``_loads``.
    """

    _MARKERS = "_loads"
    _SCHEMA = StructType(
        [*TABLE_SCHEMAS["lot_history"], *struct_of(log_month=TEXT, load=TEXT)]
    )

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def _loads(self) -> list[str]:
        return self.folder.names(self._MARKERS)

    def _unloaded_ids(self, history: DataFrame) -> DataFrame:
        return history.select("history_id").join(self.read(), "history_id", "left_anti")

    def read(self) -> DataFrame:
        spark = self.folder.spark
        committed_loads = self._loads()
        if not committed_loads:
            return create_small_df(spark, [], self._SCHEMA).drop("load")
        df = spark.read.schema(self._SCHEMA).parquet(self.folder.path)
        return df.filter(col("load").isin(committed_loads)).drop("load")

    def _store(self, df: DataFrame, load_name: str) -> None:
        month = regexp_extract(to_date("created_at").cast("string"), r"(.*)-\d\d", 1)
        # Ids correlate with time, so each task writes to few months and no shuffle is needed.
        output_df = df.withColumns(
            {"log_month": coalesce(month, lit("unknown")), "load": lit(load_name)}
        )
        output_df.write.mode("append").partitionBy("log_month", "load").parquet(
            self.folder.path
        )
        self.folder.mark(f"{self._MARKERS}/{load_name}")

    def months(self) -> DataFrame:
        """Return the row count, distinct lot count and id range of each month."""
        return (
            self.read()
            .groupBy("log_month")
            .agg(
                count("*").alias("row_count"),
                count_distinct("lot_id").alias("lot_count"),
                F.min("history_id").alias("first_history_id"),
                F.max("history_id").alias("last_history_id"),
            )
        )


class LatestResults(IncrementalTable):
    """The latest result and result count per lot. A late row never overwrites a newer one."""

    _SCHEMA = struct_of(
        lot_id=LONG,
        history_id=LONG,
        created_at=TIMESTAMP,
        request=TEXT,
        result_count=LONG,
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeOnReadTable(spark, path, self._SCHEMA, self._combine)
        self._ids = Folder(spark, f"{path}/loaded_ids")

    def read(self) -> DataFrame:
        return self.table.read()

    def requests_for(self, history: DataFrame) -> DataFrame:
        """Return ``history_id`` and ``request`` for a superset of the latest results per lot.

        The table may be behind or ahead of ``history``. Only results missing from the table are
        fetched from that log, so its requests are not read at all if nothing is missing.
        """
        stored_df = self.table.parts.read().select("history_id", "request")
        results_df = self._results(history)
        latest_df = get_latest_messages(
            results_df.select("lot_id", "history_id", "created_at")
        )
        missing_df = work_table(
            latest_df.join(stored_df, "history_id", "left_anti"), "lacking-results"
        )
        if missing_df.isEmpty():
            return stored_df
        candidates_df = prefilter_by_keys(
            results_df.select(*stored_df.columns), missing_df, "history_id"
        )
        return stored_df.unionByName(
            candidates_df.join(missing_df, "history_id", "left_semi")
        )

    def _loads(self) -> list[str]:
        return self.table.parts.labels()

    def _unloaded_ids(self, history: DataFrame) -> DataFrame:
        reader = self._ids.spark.read.schema(struct_of(history_id=LONG))
        loaded_ids = reader.parquet(
            *(self._ids / load_name for load_name in self._loads())
        )
        return (
            self._results(history)
            .select("history_id")
            .join(loaded_ids, "history_id", "left_anti")
        )

    def _store(self, df: DataFrame, load_name: str) -> None:
        results_df = self._results(df)
        results_df.select("history_id").write.parquet(self._ids / load_name)
        self.table.merge(
            self._combine(results_df.withColumn("result_count", lit(1))), load_name
        )

    @staticmethod
    def _results(df: DataFrame) -> DataFrame:
        return filter_messages_with_lot(df).filter(log.is_result())

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy("lot_id").agg(
            newest("history_id", "created_at", "request").alias("newest"),
            F.sum("result_count").alias("result_count"),
        )
        return merged_df.select("lot_id", "newest.*", "result_count")


class LatestResultsTables(Tables):
    """Wraps a table source so resend jobs read one request per lot instead of the full log."""

    def __init__(self, tables: Tables, latest_results: LatestResults):
        super().__init__(tables.spark, tables.columns)
        self._tables = tables
        self._latest = latest_results

    def stored(self, name: str) -> DataFrame:
        return self._tables.stored(name)

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def result_requests(self) -> DataFrame:
        return self._latest.requests_for(self["lot_history"])
