"""Embedding near-duplicate detection using an exact similarity join on vector subspaces.

Unit vectors with cosine similarity of at least ``t`` have a squared distance of at most
``2 - 2t``. If their coordinates are split into blocks, then by the pigeonhole principle at least
one block is within its proportional share of that distance, so a range join per block finds every
matching pair. A random rotation is applied first, which preserves distances and makes all blocks
about equally selective.

The range join partitions each block with a grid. A vector is replicated to every cell within half
the block's radius, so the cell containing a pair's midpoint receives both vectors. A pair is
counted only in that cell, and only in the first block where it is within the threshold, so tasks
can count matches without emitting the pairs.

Only a vector's quantized *code* (one byte per rotated coordinate) is shuffled to those cells. The
thresholds allow for rounding error, so no match is lost, and integer arithmetic ensures that all
executors agree on where a pair is counted. The full vector is shuffled only to tiles where its
code has a candidate match, which is then verified with the exact cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    greatest,
    hypot,
    least,
    lit,
    log,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lotmend.functions.columns import is_true, coalesce_zero
from lotmend.llm.links import (
    replicate_to_tiles,
    union_sets,
    assign_node_ids,
    split_tile_chunks,
    assign_component_ids,
)
from lotmend.llm.words import flatten_to_bytes
from lotmend.session import work_table

# Quantization covers +/- 3 standard deviations. Clipping outliers can only reduce distances.
_QUANTIZED_MAX = 127
_QUANTIZED_STDDEV = _QUANTIZED_MAX / 3

_MAX_SPLITS = 24
_SWEEP_BATCH_ROWS = 256

# Rows per cell shrink by this factor per split: below 2, as vectors near a boundary are replicated.
_GAIN_PER_SPLIT = 1.6

_VECTOR_SPACE_KEYS = ["label", "dimensions"]
_TILE_KEYS = [*_VECTOR_SPACE_KEYS, "cell", "tile"]


@dataclass(frozen=True)
class EmbeddingDedupSettings:
    """Similarity threshold and partitioning options. Only ``min_cosine`` affects the result.

    Attributes:
        min_cosine: Minimum cosine similarity for two vectors to match.
        block_dimensions: Number of coordinates per block.
        cell_rows: Target number of vectors per cell, used to size each label's grid.
        chunk_rows: Cells with more vectors than this, such as large clusters of near duplicates,
            are split into tiles.
    """

    min_cosine: float = 0.98
    block_dimensions: int = 8
    cell_rows: int = 2048
    chunk_rows: int = 4096

    def __post_init__(self) -> None:
        if not -1 <= self.min_cosine <= 1:
            raise ValueError("min_cosine must be between -1 and 1")
        if min(self.block_dimensions, self.cell_rows, self.chunk_rows) < 1:
            raise ValueError("blocks, cells and chunks cannot be empty")


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: EmbeddingDedupSettings = EmbeddingDedupSettings()
) -> DataFrame:
    """Find near duplicates within each ``label`` by cosine similarity of ``embedding``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows it matches
    directly), ``component_id`` (the smallest id in its connected component) and ``kept``.

    Similarity is computed in double precision. A row matches nothing if its id or label is null,
    or if its vector is null, empty, all zeros or contains a null or non-finite element. Vectors of
    different lengths are not compared. Duplicate rows match each other like any identical vectors.
    Other columns are ignored.
    """
    vector = col("embedding")
    vector_key = struct(
        "label", xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")
    )
    rows = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    rows = rows.withColumn("point", when(_is_valid_vector(), vector_key))
    distinct_vectors = (
        rows.filter(col("point").isNotNull())
        .groupBy("point")
        .agg(F.min("vec_id"), F.count("*"), any_value(vector))
        .toDF("point", "first_id", "copies", "embedding")
    )
    points = assign_node_ids(distinct_vectors, "distinct-vectors")
    candidates = work_table(_range_join(points, settings), "vector-candidates")
    edges = work_table(_verify_candidates(candidates, points, settings), "vector-links")

    neighbour_counts = edges.groupBy(col("source").alias("node")).sum("neighbours")
    with_counts = points.join(
        neighbour_counts.toDF("node", "neighbours"), "node", "left"
    )
    n_links = (coalesce_zero("neighbours") + col("copies") - 1).alias("n_links")
    components = assign_component_ids(
        with_counts.select("point", "node", "first_id", n_links), edges
    )
    component_id = coalesce("component_id", "vec_id")
    return rows.join(components, "point", "left").select(
        "vec_id",
        coalesce_zero("n_links").alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda value: is_true(F.abs(value) < math.inf))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return col("vec_id").isNotNull() & col("label").isNotNull() & is_finite & is_nonzero


def _range_join(points: DataFrame, settings: EmbeddingDedupSettings) -> DataFrame:
    """Return each ``node`` and its ``code`` once per tile in which it has a candidate match."""
    dimensions = size("embedding").alias("dimensions")
    points = points.select("point.label", dimensions, "node", "embedding")
    with_grid = points.join(_compute_grid_params(points, settings), _VECTOR_SPACE_KEYS)
    schema = (
        with_grid.drop("centre", "embedding").schema.toDDL()
        + ", code binary, cells array<long>"
    )
    quantized = work_table(
        with_grid.mapInArrow(partial(_quantize_and_assign_cells, settings), schema),
        "vector-codes",
    )
    members = quantized.withColumn("cell", explode("cells")).drop("cells")
    cells = (
        members.groupBy(*_VECTOR_SPACE_KEYS, "cell")
        .count()
        .filter(col("count") > 1)
        .select(
            *_VECTOR_SPACE_KEYS,
            "cell",
            ceil(col("count") / settings.chunk_rows).alias("chunks"),
        )
    )
    chunked = members.join(
        work_table(cells, "cells"), [*_VECTOR_SPACE_KEYS, "cell"]
    ).withColumn("chunk", pmod(xxhash64("node"), col("chunks")))
    tiles = replicate_to_tiles(chunked, lit(0), col("chunks") - 1).drop("chunks")

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        return _prefilter_tile(settings, tile)

    return tiles.groupBy(*_TILE_KEYS).applyInArrow(prefilter_tile, tiles.schema)


def _verify_candidates(
    candidates: DataFrame, points: DataFrame, settings: EmbeddingDedupSettings
) -> DataFrame:
    """Verify candidates by exact cosine similarity.

    Returns one row per tile and matched ``source`` node, with its ``neighbours`` count in that
    tile and its union-find root as ``target``.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(settings, tile)

    return (
        candidates.join(points.select("node", "copies", "embedding"), "node")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(find_edges, "source long, target long, neighbours long")
    )


def _compute_grid_params(
    points: DataFrame, settings: EmbeddingDedupSettings
) -> DataFrame:
    """Compute the unit-vector centroid (``centre``) and grid ``splits`` per label and length."""
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    target_splits = ceil(log(_GAIN_PER_SPLIT, F.max("count") / settings.cell_rows))
    return work_table(
        points.withColumn("norm", norm)
        .select(
            *_VECTOR_SPACE_KEYS, "norm", posexplode("embedding").alias("axis", "value")
        )
        .groupBy(*_VECTOR_SPACE_KEYS, "axis")
        .agg(avg(col("value") / col("norm")).alias("mean"), F.count("*").alias("count"))
        .groupBy(*_VECTOR_SPACE_KEYS)
        .agg(
            sort_array(collect_list(struct("axis", "mean")))["mean"].alias("centre"),
            least(greatest(target_splits, lit(0)), lit(_MAX_SPLITS)).alias("splits"),
        ),
        "grids",
    )


@dataclass(frozen=True)
class _CoordinateBlock:
    """A slice of rotated coordinates with its squared-distance threshold and grid boundaries."""

    axes: slice
    budget: int
    cuts: tuple[np.ndarray, ...] = ()

    def close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs within ``budget``. These integers are exact in float64."""
        left = left[:, self.axes]
        right = right[:, self.axes]
        remaining_budget = self.budget - (left * left).sum(axis=1)
        return (right * right).sum(axis=1) - (2 * left) @ right.T <= remaining_budget[
            :, None
        ]

    def cells_near(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, cell) pairs where the cell is within half the radius of the row."""
        rows = np.arange(len(codes))
        cells = np.zeros_like(rows)
        squared_dist = np.zeros(len(rows))
        for axis, boundaries in enumerate(self.cuts, self.axes.start):
            value = codes[rows, axis][:, None]
            gaps = np.maximum(
                np.maximum(boundaries[:-1] - value, value - boundaries[1:]), 0
            )
            total = squared_dist[:, None] + gaps * gaps
            in_range, interval = np.nonzero(4 * total <= self.budget)
            rows = rows[in_range]
            squared_dist = total[in_range, interval]
            cells = cells[in_range] * (len(boundaries) - 1) + interval
        return rows, cells

    def holds_midpoint(
        self, cell: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose midpoint lies in the cell."""
        in_cell = np.ones((len(left), len(right)), bool)
        for axis, boundaries in reversed(list(enumerate(self.cuts, self.axes.start))):
            cell, interval = divmod(cell, len(boundaries) - 1)
            midpoint = (left[:, axis, None] + right[:, axis]) / 2
            in_cell &= (boundaries[interval] <= midpoint) & (
                midpoint < boundaries[interval + 1]
            )
        return in_cell


def _squared_distance_threshold(settings: EmbeddingDedupSettings, width: int) -> int:
    """Return the squared-distance threshold for ``width`` coordinates of two quantized vectors."""
    # Rounding changes the difference between two coordinates by at most 1.
    per_axis = _QUANTIZED_STDDEV * math.sqrt(2 - 2 * settings.min_cosine) + 1
    return math.floor(width * per_axis**2) + 1


@lru_cache(maxsize=64)
def _build_blocks(
    settings: EmbeddingDedupSettings, dimensions: int, splits: int
) -> list[_CoordinateBlock]:
    distribution = NormalDist(0, _QUANTIZED_STDDEV)

    def quantile_boundaries(n_bins: int) -> np.ndarray:
        inner = (round(distribution.inv_cdf(i / n_bins)) for i in range(1, n_bins))
        return np.array([-math.inf, *inner, math.inf])

    blocks = []
    for start in range(0, dimensions, settings.block_dimensions):
        width = min(settings.block_dimensions, dimensions - start)
        axis_splits = (
            min(len(range(axis, splits, width)), 3)
            for axis in range(min(splits, width))
        )
        boundaries = tuple(quantile_boundaries(2**count) for count in axis_splits)
        blocks.append(
            _CoordinateBlock(
                slice(start, start + width),
                _squared_distance_threshold(settings, width),
                boundaries,
            )
        )
    return blocks


@lru_cache(maxsize=4)
def _rotation_matrix(dimensions: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.RandomState(0).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors, scaled by a power of two so squares cannot overflow, and their norms."""
    values = _to_matrix(vectors)
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    values = np.ldexp(values, -exponents)
    return values, np.sqrt((values * values).sum(axis=1))


def _quantize_and_assign_cells(
    settings: EmbeddingDedupSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each vector with its quantized ``code`` and its grid ``cells`` across all blocks."""
    for batch in batches:
        grids = set(zip(batch["dimensions"].to_pylist(), batch["splits"].to_pylist()))
        for dimensions, splits in sorted(grids):
            in_grid = (pc.field("dimensions") == dimensions) & (
                pc.field("splits") == splits
            )
            yield _quantize_batch(
                batch.filter(in_grid), _build_blocks(settings, dimensions, splits)
            )


def _quantize_batch(
    batch: pa.RecordBatch, blocks: list[_CoordinateBlock]
) -> pa.RecordBatch:
    values, norms = _rescale_vectors(batch["embedding"])
    centred = values / norms[:, None] - _to_matrix(batch["centre"])
    dimensions = values.shape[1]
    rotated = (
        centred
        @ _rotation_matrix(dimensions)
        * (_QUANTIZED_STDDEV * math.sqrt(dimensions))
    )
    rotated = np.rint(rotated).clip(-_QUANTIZED_MAX, _QUANTIZED_MAX)
    rows, cells = zip(*(block.cells_near(rotated) for block in blocks))
    rows = np.concatenate(rows)
    cells = np.concatenate(
        [
            (block_idx << _MAX_SPLITS) + block_cells
            for block_idx, block_cells in enumerate(cells)
        ]
    )
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(batch.num_rows + 1))
    codes = pa.array([row.tobytes() for row in rotated.astype(np.int8)], pa.binary())
    return (
        batch.drop_columns(["centre", "embedding"])
        .append_column("code", codes)
        .append_column("cells", pa.ListArray.from_arrays(offsets, cells[order]))
    )


class _CandidatePairs(NamedTuple):
    """Left and right row indices in a tile, with a boolean matrix marking the candidate pairs."""

    left: np.ndarray
    right: np.ndarray
    marked: np.ndarray

    def among(self, mask: np.ndarray | bool) -> _CandidatePairs:
        """Filter the pairs by ``mask``, dropping rows and columns with no remaining pairs."""
        marked = self.marked & mask
        rows = marked.any(axis=1)
        columns = marked.any(axis=0)
        return _CandidatePairs(
            self.left[rows], self.right[columns], marked[rows][:, columns]
        )


def _prefilter_tile(settings: EmbeddingDedupSettings, tile: pa.Table) -> pa.Table:
    has_candidate = np.zeros(tile.num_rows, bool)
    for left, right, _ in _find_candidate_pairs(settings, tile):
        has_candidate[left] = has_candidate[right] = True
    return tile.filter(has_candidate)


def _find_tile_edges(settings: EmbeddingDedupSettings, tile: pa.Table) -> pa.Table:
    values, norms = _rescale_vectors(tile["embedding"].combine_chunks())
    copy_counts = tile["copies"].to_numpy()
    nodes = tile["node"].to_numpy()
    neighbour_counts = np.zeros_like(copy_counts)
    roots = np.arange(tile.num_rows)
    for left, right, is_candidate in _find_candidate_pairs(settings, tile):
        cosines = values[left] @ values[right].T / np.outer(norms[left], norms[right])
        is_match = is_candidate & (cosines >= settings.min_cosine)
        neighbour_counts[left] += is_match @ copy_counts[right]
        neighbour_counts[right] += copy_counts[left] @ is_match
        rows, columns = np.nonzero(is_match & (roots[left, None] != roots[right]))
        union_sets(roots, left[rows], right[columns])
    edges = pa.table(
        {"source": nodes, "target": nodes[roots], "neighbours": neighbour_counts}
    )
    return edges.filter(neighbour_counts > 0)


def _find_candidate_pairs(
    settings: EmbeddingDedupSettings, tile: pa.Table
) -> Iterator[_CandidatePairs]:
    """Yield the pairs assigned to this tile whose full codes are within the distance threshold."""
    dimensions, splits, cell = (
        tile[name][0].as_py() for name in ("dimensions", "splits", "cell")
    )
    block_idx, cell = divmod(cell, 1 << _MAX_SPLITS)
    *earlier_blocks, block = _build_blocks(settings, dimensions, splits)[
        : block_idx + 1
    ]
    full_block = _CoordinateBlock(
        slice(0, dimensions), _squared_distance_threshold(settings, dimensions)
    )
    code_bytes, _ = flatten_to_bytes(tile["code"].combine_chunks())
    codes = (
        np.frombuffer(code_bytes, np.int8).astype(np.float64).reshape(-1, dimensions)
    )
    for pairs in _find_close_pairs(block, codes, *split_tile_chunks(tile)):
        pairs = pairs.among(full_block.close(codes[pairs.left], codes[pairs.right]))
        if len(pairs.left):
            left = codes[pairs.left]
            right = codes[pairs.right]
            belongs_to_tile = block.holds_midpoint(cell, left, right)
            for earlier_block in earlier_blocks:
                belongs_to_tile &= ~earlier_block.close(left, right)
            yield pairs.among(belongs_to_tile)


def _find_close_pairs(
    block: _CoordinateBlock,
    codes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    same_chunk: bool,
) -> Iterator[_CandidatePairs]:
    """Yield the pairs within the block's threshold, using sort-and-sweep on its last axis."""
    sort_keys = codes[:, block.axes.stop - 1]
    radius = math.isqrt(block.budget) + 1
    left, right = (
        side[np.argsort(sort_keys[side], kind="stable")] for side in (left, right)
    )
    right_codes = codes[right]
    right_keys = sort_keys[right]
    for start in range(0, len(left), _SWEEP_BATCH_ROWS):
        left_batch = left[start : start + _SWEEP_BATCH_ROWS]
        low, high = np.searchsorted(
            right_keys, sort_keys[left_batch[[0, -1]]] + [-radius, radius]
        )
        low = start if same_chunk else low
        pairs = _CandidatePairs(
            left_batch,
            right[low:high],
            block.close(codes[left_batch], right_codes[low:high]),
        )
        yield pairs.among(
            ~np.tri(*pairs.marked.shape, dtype=bool) if same_chunk else True
        )
