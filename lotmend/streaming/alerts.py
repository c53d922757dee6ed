"""Streaming jobs that monitor the message log for rejections, overdue replies and retry loops."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, stack, when

from lotmend import exchange
from lotmend.functions import log
from lotmend.functions.columns import is_true
from lotmend.functions.text import contains_ignore_case
from lotmend.functions.times import period_number
from lotmend.operators.joins import join_lookup, skew_safe_left_join
from lotmend.plans.links import get_linked_lots
from lotmend.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP, struct_of
from lotmend.session import checkpoint
from lotmend.sources.stored import PartitionedTable, AtomicTable, write_table
from lotmend.streaming.base import ReportingStreamJob, StreamJob, format_batch_label


class RejectionAlerts(StreamJob):
    """Emit one alert per rejection and contract linked to the rejected lot.

    The lot-to-contract mapping is materialized once, when the job is created, not per batch.
    """

    schema = struct_of(
        history_id=LONG,
        contract_number=TEXT,
        lot_id=LONG,
        created_at=TIMESTAMP,
        about_advance=BOOLEAN,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        contracts: DataFrame,
        lots: DataFrame,
        term: str = exchange.ADVANCE_TERM,
    ):
        super().__init__(spark, folder)
        self.term = term
        self.alerts = AtomicTable(spark, f"{folder}/alerts", self.schema)
        self.lot_contracts = write_table(
            get_linked_lots(contracts, lots, "contract_number"),
            f"{folder}/lot_contracts",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(log.is_rejection() & ~log.is_duplicate_notice()).select(
            "history_id",
            "lot_id",
            "created_at",
            contains_ignore_case("response", self.term).alias("about_advance"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = skew_safe_left_join(batch_df, self.lot_contracts, ["lot_id"])
        self.alerts.append(
            alerts_df.select(*self.schema.names), format_batch_label(batch_id)
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


class UnansweredResults(ReportingStreamJob):
    """Report result messages with no reply by their deadline, measured in event time.

    Event time is bucketed into periods of length ``wait``. A result is answered if and only if the
    last reply in its period is at or after it, or the first reply in the next period is at or
    before its deadline. Only the first and last reply times are therefore stored per lot and
    period, regardless of reply volume, and they can still be matched to a late-arriving result.

    The state table has one row per result, with its ``history_id``, and one row per lot and period
    for replies. Other messages only advance event time and share one null-lot row per period.
    """

    schema = struct_of(
        lot_id=LONG, period=LONG, history_id=LONG, first_at=TIMESTAMP, last_at=TIMESTAMP
    )
    report_name = "overdue"
    report_schema = struct_of(
        history_id=LONG, lot_id=LONG, sent_at=TIMESTAMP, deadline=TIMESTAMP
    )

    def __init__(
        self, spark: SparkSession, folder: str, wait: timedelta = timedelta(hours=24)
    ):
        super().__init__(spark, folder, wait)
        self.wait = wait

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(log.has_lot_and_time()).select(
            when(log.is_result() | log.is_reply(), col("lot_id")).alias("lot_id"),
            period_number("created_at", self.wait).alias("period"),
            when(log.is_result(), col("history_id")).alias("history_id"),
            col("created_at").alias("first_at"),
            col("created_at").alias("last_at"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("lot_id", "period", "history_id").agg(
            F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        )

    def division(self) -> Column:
        return self.division_of("first_at")

    def read(self) -> DataFrame:
        return self._overdue(self.state(), self.table.read())

    def revise(
        self, changed_partitions: set[int], prior_partitions: set[int], label: str
    ) -> None:
        # A reply can also answer results in the preceding partition, and advancing event time can
        # make results overdue in or just before the partition that used to be the latest.
        if prior_partitions and max(changed_partitions) >= max(prior_partitions):
            changed_partitions = changed_partitions | {max(prior_partitions)}
        affected = changed_partitions | {
            partition - 1 for partition in changed_partitions
        }
        state_df = self.state(affected | {partition + 1 for partition in affected})
        overdue_df = self._overdue(
            state_df, self.table.read([max(changed_partitions | prior_partitions)])
        )
        partition_col = self.division_of("sent_at")
        self.report.write(
            overdue_df.filter(partition_col.isin(affected)),
            partition_col,
            label,
            affected,
        )

    def _overdue(self, state_df: DataFrame, latest_df: DataFrame) -> DataFrame:
        period = col("period")
        results_df = state_df.filter(col("history_id").isNotNull()).select(
            "history_id",
            "lot_id",
            "period",
            col("first_at").alias("sent_at"),
            (col("first_at") + lit(self.wait)).alias("deadline"),
        )
        reply_bounds = stack(
            lit(2), period, col("last_at"), lit(None), period - 1, lit(None), "first_at"
        )
        replies_df = (
            state_df.filter(col("history_id").isNull())
            .select(
                "lot_id", reply_bounds.alias("period", "last_in_own", "first_in_next")
            )
            .groupBy("lot_id", "period")
            .agg(
                F.max("last_in_own").alias("last"), F.min("first_in_next").alias("next")
            )
        )
        max_event_time = latest_df.agg(F.max("last_at")).scalar()
        is_answered = (col("last") >= col("sent_at")) | (col("next") <= col("deadline"))
        return (
            join_lookup(
                results_df.filter(col("deadline") < max_event_time),
                replies_df,
                ["lot_id", "period"],
            )
            .filter(~is_true(is_answered))
            .select("history_id", "lot_id", "sent_at", "deadline")
        )


class RetryBursts(ReportingStreamJob):
    """Sessionize each lot's messages by ``gap`` and report bursts of at least ``min_messages``.

    Messages in the same period of length ``gap`` always belong to the same burst, so the table
    stores one row per lot and period. This bounds the state of a lot in a retry loop by the log's
    time range, and lets a late message merge two bursts without reopening either.

    Bursts are computed within each changed partition. The few within ``gap`` of a partition
    boundary may cross it, so they are stored as ``fragments`` and merged across all partitions.
    """

    _SPAN = {
        "first_at": TIMESTAMP,
        "last_at": TIMESTAMP,
        "message_count": LONG,
        "result_count": LONG,
    }
    _AT_EDGES = "edges"

    schema = struct_of(lot_id=LONG, period=LONG, **_SPAN)
    report_name = "bursts"
    report_schema = struct_of(lot_id=LONG, **_SPAN)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=30),
        min_messages: int = 5,
    ):
        super().__init__(spark, folder, gap)
        self.fragments = PartitionedTable(
            spark, f"{folder}/fragments", self.report_schema
        )
        self.gap = gap
        self.min_messages = min_messages

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(log.has_lot_and_time()).select(
            "lot_id",
            period_number("created_at", self.gap).alias("period"),
            col("created_at").alias("first_at"),
            col("created_at").alias("last_at"),
            lit(1).alias("message_count"),
            is_true(log.is_result()).cast("int").alias("result_count"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return self._added_up(df, "period")

    def division(self) -> Column:
        return self.division_of("first_at")

    def read(self) -> DataFrame:
        return self._long_enough(self._joined(self.state()))

    def revise(
        self, changed_partitions: set[int], prior_partitions: set[int], label: str
    ) -> None:
        state_df = self.state(changed_partitions).withColumn(
            "part", self.division().cast("string")
        )
        sessions_df = checkpoint(self._joined(state_df, "part"))
        padded_start = col("first_at") - lit(self.gap)
        padded_end = col("last_at") + lit(self.gap)
        is_interior = self.division_of(padded_start) == self.division_of(padded_end)
        self.fragments.write(
            sessions_df.filter(~is_interior).drop("part"),
            self.division(),
            replacing=changed_partitions,
        )
        bursts_df = (
            sessions_df.filter(is_interior)
            .drop("part")
            .unionByName(self._joined(self.fragments.read()))
        )
        partition_col = when(is_interior, self.division().cast("string")).otherwise(
            self._AT_EDGES
        )
        self.report.write(
            self._long_enough(bursts_df),
            partition_col,
            label,
            [*changed_partitions, self._AT_EDGES],
        )

    def _joined(self, spans_df: DataFrame, *partition_cols: str) -> DataFrame:
        """Merge each lot's non-overlapping time spans when they are at most ``gap`` apart."""
        window = Window.partitionBy("lot_id", *partition_cols).orderBy("first_at")
        idle_time = col("first_at") - lag("last_at").over(window)
        flagged_df = spans_df.withColumn("starts", is_true(idle_time > lit(self.gap)))
        sessionized_df = flagged_df.withColumn("burst", count_if("starts").over(window))
        return self._added_up(sessionized_df, *partition_cols, "burst").drop("burst")

    def _long_enough(self, bursts_df: DataFrame) -> DataFrame:
        return bursts_df.filter(col("message_count") >= self.min_messages)

    @staticmethod
    def _added_up(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy("lot_id", *keys).agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("message_count").alias("message_count"),
            F.sum("result_count").alias("result_count"),
        )
