"""Shared building blocks for streaming jobs: a file source, checkpointing and idempotent sinks.

Log rows can arrive weeks late and must still be processed, so no job drops them with a watermark.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lotmend.functions.columns import ColumnOrName
from lotmend.functions.times import period_number
from lotmend.schemas import TABLE_SCHEMAS
from lotmend.sources.folders import Folder
from lotmend.sources.stored import PartitionedTable, MergeOnReadTable

# A large backlog is split into micro-batches of this size, which bounds the work lost on a restart.
BYTES_PER_BATCH = 512 * 1024**3

# The event-time range covered by one partition of a stored table.
PARTITION_INTERVAL = timedelta(weeks=1)


def read_stream(
    spark: SparkSession,
    path: str,
    table_name: str = "lot_history",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at ``path`` using the named table's schema, oldest file first."""
    # By default Spark ignores files a week older than the newest, which could skip restored files.
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file if it is given as a glob pattern.
    parent, separator, name = path.rpartition("/")
    return reader.parquet(
        f"{parent}{separator}{{{name}}}" if Folder(spark, path).is_file() else path
    )


def format_batch_label(batch_id: int) -> str:
    """Return the label under which a micro-batch is committed."""
    return f"batch-{batch_id}"


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables in one directory.

    Each micro-batch is committed under its batch ID. After a restart, Spark replays the unfinished
    batch with the same rows and ID, and the sink skips it if it was already committed. This gives
    exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call while the job runs."""

    def publish(self) -> None:
        """Refresh any tables derived from the committed batches."""

    def finish(self) -> DataFrame:
        """Finalize the stored tables for readers after the query ends and return the result."""
        return self.read()

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. By default it stops once all available data is processed.

        If ``every`` is a trigger interval such as ``"1 minute"``, the query keeps running and
        publishes after each batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.store(batch_df, batch_id)
            if every:
                self.publish()

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, stream_df: DataFrame, every: str | None = None) -> DataFrame:
        """Start or resume the query, wait for it to terminate, and return the result."""
        self.start(stream_df, every).awaitTermination()
        return self.finish()


class StatefulStreamJob(StreamJob):
    """A job that upserts updated aggregates from Spark's state store into a table by key."""

    schema: ClassVar[StructType]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergeOnReadTable(
            spark, f"{folder}/table", self.schema, self.combine
        )

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce the input to one row per key."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if format_batch_label(batch_id) in self.table.parts.labels():
            # Spark commits state as the batch is consumed, so even a replay must be fully read.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.merge(batch_df, format_batch_label(batch_id))

    def read(self) -> DataFrame:
        return self.table.read()

    def finish(self) -> DataFrame:
        self.table.compact()
        return self.read()


class PartitionedStreamJob(StreamJob):
    """A job that aggregates each batch by key and appends it to a table partitioned by event time.

    A partition is compacted only when it has too many parts. The cost of a batch therefore depends
    on the size of the partitions it touches, not on how long the job has run or how late rows are.
    """

    schema: ClassVar[StructType]
    max_parts = 32

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = PartitionedTable(spark, f"{folder}/table", self.schema)

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce the input to one row per key."""

    @abstractmethod
    def division(self) -> Column:
        """Return the partition expression, which must map all rows of a key to one partition."""

    def state(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Return the current row for each key in the given partitions, or in all by default."""
        return self.combine(self.table.read(partitions))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        label = format_batch_label(batch_id)
        if all(version.label != label for version in self.table.versions.published()):
            self.table.write(self.combine(batch_df), self.division(), label)
        self.compact(self.max_parts)

    def compact(self, max_parts: int = 1) -> None:
        """Rewrite partitions that have more than ``max_parts`` parts, leaving one row per key."""
        to_compact = [
            name for name, parts in self.table.parts().items() if len(parts) > max_parts
        ]
        if to_compact:
            self.table.write(
                self.state(to_compact), self.division(), replacing=to_compact
            )


class ReportingStreamJob(PartitionedStreamJob):
    """A partitioned job that maintains a derived report with the same event-time partitioning."""

    report_name: ClassVar[str]
    report_schema: ClassVar[StructType]

    def __init__(self, spark: SparkSession, folder: str, period: timedelta):
        super().__init__(spark, folder)
        self.report = PartitionedTable(
            spark, f"{folder}/{self.report_name}", self.report_schema
        )
        self.division_length = max(PARTITION_INTERVAL // period, 1) * period

    @abstractmethod
    def revise(
        self, changed_partitions: set[int], prior_partitions: set[int], label: str
    ) -> None:
        """Rewrite the report partitions affected by ``changed_partitions`` under ``label``.

        ``prior_partitions`` are the table partitions that existed at the previous refresh.
        """

    def division_of(self, time_col: ColumnOrName) -> Column:
        """Return the partition of a timestamp. Each partition spans a whole number of periods."""
        return period_number(time_col, self.division_length)

    def publish(self) -> None:
        report_versions = self.report.versions.published()
        last_processed_version = (
            int(report_versions[-1].label) if report_versions else 0
        )
        batch_versions = [
            version
            for version in self.table.versions.published()
            if not version.replaces
        ]
        changed_partitions = set()
        prior_partitions = set()
        for batch_version in batch_versions:
            partitions = map(int, self.table.divisions_of(batch_version))
            (
                changed_partitions
                if batch_version.number > last_processed_version
                else prior_partitions
            ).update(partitions)
        if changed_partitions:
            self.revise(
                changed_partitions, prior_partitions, str(batch_versions[-1].number)
            )

    def finish(self) -> DataFrame:
        self.publish()
        return self.report.read()
