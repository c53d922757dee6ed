"""Best-fit packing of documents into training sequences.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): a document is split only
if it exceeds the sequence length, and the pieces are packed using best-fit decreasing (longest
first, each into the open sequence with the least remaining capacity that fits it).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from lotmend.llm import corpus
from lotmend.llm.tokenizer import Tokenizer
from lotmend.llm.words import slice_text_batches

DEFAULT_SEQUENCE_LENGTH = 2048
DOCS_PER_SHARD = 50_000

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SEQUENCES_PER_SHARD = 1 << 36


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 0,
    docs_per_shard: int = DOCS_PER_SHARD,
    keep_ids: bool = True,
) -> DataFrame:
    """Split documents into pieces and assign each piece a sequence and an offset.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in
    the document), ``length``, ``ids_crc32``, ``ids`` (little-endian uint32 token IDs),
    ``sequence_id`` and ``offset``. Every row is packed, even if its ID is null or duplicated. An
    empty or null text produces one piece containing only ``end_id``. Pieces of equal length are
    ordered by ``doc_id``, then piece index, then content.

    Args:
        docs_per_shard: Approximate number of documents packed together. Each shard runs as one
            task and leaves its last sequences partly empty, so larger shards pack slightly better.
        keep_ids: If False, drop ``ids`` so that only the layout and checksums are shuffled and
            returned.
    """
    pieces = split_documents(docs, tokenizer, capacity, end_id)
    layout_cols = [
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
    ]
    pieces = (
        pieces.select(*layout_cols, "ids") if keep_ids else pieces.select(*layout_cols)
    )
    return assign_pieces_to_sequences(
        pieces, capacity, max(1, math.ceil(docs.count() / docs_per_shard))
    )


def split_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces.

    Only the first piece of a document may be shorter than ``capacity``.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = docs.select(corpus.doc_id(), corpus.text())
    return corpus.map_texts(
        texts, partial(_tokenize_and_split, tokenizer, capacity, end_id), _PIECE_SCHEMA
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, num_shards: int
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Round-robin partitioning avoids skew from any one ID or source. Spark sorts each shard, so a
    task only keeps the IDs of its open sequences in memory. Only identical rows tie in the sort
    order, so a retried task produces the same assignments.
    """
    base_sequence_id = spark_partition_id().cast("long") * _SEQUENCES_PER_SHARD
    sorted_pieces = (
        pieces.repartition(num_shards)
        .sortWithinPartitions(
            desc("length"), "doc_id", "piece", xxhash64(*pieces.columns)
        )
        .withColumns({"sequence_id": base_sequence_id, "offset": lit(0).cast("long")})
    )
    return sorted_pieces.mapInArrow(partial(_place, capacity), sorted_pieces.schema)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per training sequence.

    Returns ``sequence_id``, ``length``, the concatenated ``ids``, and the ``doc_ids`` and
    ``offsets`` arrays. These have one entry per piece and can be used to build attention masks.
    """
    sorted_parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


class BinCapacityIndex:
    """Segment tree that indexes bins by remaining capacity.

    Leaf ``r`` stores ``r`` if any bin has exactly that much capacity left, and each internal node
    stores the maximum of its children. Finding the best-fit bin takes one root-to-leaf traversal.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the best-fit bin, or a new bin if none fits. Return (bin ID, offset)."""
        if not 0 < length <= self.capacity:
            raise ValueError(f"a piece of {length} tokens does not fit {self.capacity}")
        if self._most_room[1] >= length:
            remaining = self._least_room_for(length)
            bin_id = self._with_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining, bin_id = self.capacity, self.opened
            self.opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(bin_id)
            self._refresh(remaining - length)
        return bin_id, self.capacity - remaining

    def _least_room_for(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        tree = self._most_room
        node = self._leaves + remaining
        max_remaining = remaining if self._with_room[remaining] else 0
        while node and tree[node] != max_remaining:
            tree[node] = max_remaining
            max_remaining = max(max_remaining, tree[node ^ 1])
            node //= 2


def _tokenize_and_split(
    tokenizer: Tokenizer, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        ids, doc_offsets = tokenizer.encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4", copy=False)
        full_pieces, remainder = np.divmod(np.diff(doc_offsets), capacity)
        piece_counts = full_pieces + 1
        doc_idx = np.repeat(np.arange(batch.num_rows), piece_counts)
        piece_idx = (
            np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
        )
        end = (remainder + 1)[doc_idx] + piece_idx * capacity
        length = np.minimum(end, capacity)
        byte_offsets = (np.append(0, np.cumsum(length)) * ids.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
            }
        )


def _place(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bins = BinCapacityIndex(capacity)
    for batch in batches:
        assignments = [bins.place(length) for length in batch["length"].to_pylist()]
        bin_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
        updated_cols = {
            "sequence_id": batch["sequence_id"].to_numpy() + bin_ids,
            "offset": offsets,
        }
        yield pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | updated_cols
        )
