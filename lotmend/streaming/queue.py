"""A file-based queue of dispatch requests, consumed in bounded micro-batches."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotmend.jobs.outbox import Outbox
from lotmend.operators.aggregates import earliest_per_key
from lotmend.operators.joins import join_lookup
from lotmend.plans.commands import dispatch_commands
from lotmend.schemas import LONG, TEXT, struct_of
from lotmend.sources.folders import Folder
from lotmend.sources.stored import AtomicTable, write_table
from lotmend.streaming.base import StreamJob, format_batch_label, read_stream

FILES_PER_BATCH = 5


def enqueue(
    df: DataFrame, landing_dir: str, order_by: Sequence[str], files: int = 1
) -> None:
    """Append rows to the queue as at most ``files`` files, to be consumed in FIFO order.

    Files are written to a hidden staging directory and then moved into place with modification
    times one second apart, because the file source orders by modification time. Object stores
    ignore these timestamps, so write one file per call when using one.
    """
    queue = Folder(df.sparkSession, landing_dir)
    staging_dir = f"_staging-{uuid.uuid4().hex}"
    df.repartitionByRange(files, *order_by).write.parquet(queue / staging_dir)
    queued_files = [name for name in queue.names() if name.endswith(".parquet")]
    now_ms = int(time.time()) * 1000
    base_mtime_ms = (
        max(queue.modified_at(queued_files[-1]), now_ms) if queued_files else now_ms
    )
    part_files = (
        name for name in queue.names(staging_dir) if name.endswith(".parquet")
    )
    for position, part_file in enumerate(part_files, start=1):
        mtime_ms = base_mtime_ms + position * 1000
        queue.move(
            f"{staging_dir}/{part_file}", f"{mtime_ms:015d}-{part_file}", mtime_ms
        )


def read_queue(
    spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the queued requests in bounded micro-batches, oldest files first."""
    return read_stream(spark, landing_dir, "contract_requests", files_per_batch)


class DispatchConsumer(StreamJob):
    """Look up the dispatchable lot for each queued request and record which batch processed it.

    Args:
        dispatchable_df: The result of :func:`lotmend.plans.dispatch.get_dispatchable_contracts`.
            It is materialized once, when the consumer is created.
        outbox: If given, receives a dispatch command for each matched lot.
    """

    schema = struct_of(
        request_pos=LONG, contract_number=TEXT, lot_id=LONG, batch_no=LONG
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dispatchable_df: DataFrame,
        outbox: Outbox | None = None,
    ):
        super().__init__(spark, folder)
        self.outbox = outbox
        self.handled = AtomicTable(spark, f"{folder}/handled", self.schema)
        lots_df = dispatchable_df.select("contract_number", "lot_id")
        self.first_lots = write_table(
            earliest_per_key(lots_df, ["contract_number"], ["lot_id"]),
            f"{folder}/waiting_lots",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        joined_df = join_lookup(batch_df, self.first_lots, ["contract_number"])
        if self.outbox is not None:
            self.outbox.add(dispatch_commands(joined_df))
        processed_df = joined_df.withColumn("batch_no", lit(batch_id).cast("long"))
        self.handled.append(processed_df, format_batch_label(batch_id))

    def read(self) -> DataFrame:
        return self.handled.read()
