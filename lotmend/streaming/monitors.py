"""Streaming jobs that incrementally maintain tables derived from the message log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    octet_length,
    sha2,
    unhex,
)
from pyspark.sql.types import BinaryType

from lotmend.functions import log
from lotmend.functions.times import hour_start, period_number
from lotmend.operators.aggregates import latest_per_key
from lotmend.plans.latest import newest, filter_messages_with_lot
from lotmend.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP, struct_of
from lotmend.streaming.base import (
    PARTITION_INTERVAL,
    PartitionedStreamJob,
    StatefulStreamJob,
)


class LastMessages(StatefulStreamJob):
    """Track each lot's latest message, message count and ``already_sent`` flag.

    The state is one small row per lot because responses are reduced to a flag before aggregation.
    """

    schema = struct_of(
        lot_id=LONG,
        history_id=LONG,
        created_at=TIMESTAMP,
        method=TEXT,
        message_count=LONG,
        already_sent=BOOLEAN,
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_messages_with_lot(stream_df)
            .withColumn("already_sent", log.already_sent())
            .groupBy("lot_id")
            .agg(
                newest("history_id", "created_at", "method", "already_sent").alias(
                    "newest"
                ),
                count("*").alias("message_count"),
            )
            .select("lot_id", "newest.*", "message_count")
            .select(*self.schema.names)
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["lot_id"], ["message_count"])


class HourlyTraffic(StatefulStreamJob):
    """Count total and rejected-state messages per clock hour and method."""

    schema = struct_of(
        hour_start=TIMESTAMP, method=TEXT, message_count=LONG, rejected_count=LONG
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(col("created_at").isNotNull())
            .groupBy(hour_start("created_at").alias("hour_start"), "method")
            .agg(
                count("*").alias("message_count"),
                count_if(log.has_rejected_state()).alias("rejected_count"),
            )
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["hour_start", "method"], ["message_count"])


class DistinctMessages(PartitionedStreamJob):
    """Deduplicate messages, regardless of how many copies arrive or how far apart.

    The request and response are compared by SHA-256 digest, so the payloads are never shuffled;
    use ``history_id`` to look them up in the log. Nearly every log row has its own key, which is
    too many for the state store, so each batch is deduplicated on its own and duplicates across
    batches are resolved in the stored table.
    """

    schema = struct_of(
        history_id=LONG,
        lot_id=LONG,
        created_at=TIMESTAMP,
        method=TEXT,
        copies=LONG,
        digest=BinaryType(),
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Length prefixes distinguish null from empty and mark where the request ends.
        lengths = [
            coalesce(octet_length(col_name), lit(-1))
            for col_name in ("request", "response")
        ]
        content = concat_ws(":", *lengths, "request", "response")
        hashed_df = stream_df.withColumns(
            {"copies": lit(1), "digest": unhex(sha2(content, 256))}
        )
        return hashed_df.select(*self.schema.names)

    def combine(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("lot_id", "created_at", "method", "digest")
            .agg(
                F.min("history_id").alias("history_id"), F.sum("copies").alias("copies")
            )
            .select(*self.schema.names)
        )

    def division(self) -> Column:
        week = period_number("created_at", PARTITION_INTERVAL).cast("string")
        return coalesce(week, lit("unknown"))

    def read(self) -> DataFrame:
        return self.state()

    def finish(self) -> DataFrame:
        self.compact()
        return self.table.read()
