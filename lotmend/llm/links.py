"""Shared helpers for near-duplicate detection: tiled comparison and component labelling.

A candidate group can be arbitrarily large, so its members are partitioned into chunks and each
task compares one pair of chunks, called a tile. A tile emits a spanning forest of its matches
rather than every matching pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    monotonically_increasing_id,
    sequence,
    struct,
)

from lotmend.operators.graph import connected_components
from lotmend.operators.joins import join_lookup
from lotmend.session import work_table


def assign_node_ids(distinct_df: DataFrame, name: str) -> DataFrame:
    """Add a unique ``node`` id and materialize the rows, so task retries cannot change the ids."""
    return work_table(
        distinct_df.withColumn("node", monotonically_increasing_id()), name
    )


def replicate_to_tiles(
    members: DataFrame, first_partner: Column, last_partner: Column
) -> DataFrame:
    """Replicate each row once per chunk its ``chunk`` is compared with, adding the ``tile`` key."""
    chunk, partner = col("chunk"), col("partner")
    tile = struct(
        least(chunk, partner).alias("low"), greatest(chunk, partner).alias("high")
    )
    replicated = members.withColumn(
        "partner", explode(sequence(first_partner, last_partner))
    )
    return replicated.withColumn("tile", tile).drop("partner")


def split_tile_chunks(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the row indices of a tile's two chunks and whether they are the same chunk."""
    low, high = tile["tile"][0].as_py().values()
    chunks = tile["chunk"].to_numpy()
    return np.flatnonzero(chunks == low), np.flatnonzero(chunks == high), low == high


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each (left, right) pair in place using vectorized union-find.

    Before and after the call, ``roots`` maps each row to the smallest index in its set.
    """
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest ``first_id`` in each ``node``'s connected component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    min_ids = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return join_lookup(labelled, min_ids, ["component"], "inner").drop("component")
