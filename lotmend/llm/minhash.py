"""Near-duplicate document detection using MinHash LSH with tensored banding.

Each document gets a few short *half keys*, each a hash of several minhashes, and every pair of
half keys forms the key of one LSH table (Andoni and Indyk, 2006; Christiani, 2019). So ``m`` half
keys yield ``m (m - 1) / 2`` tables, and the number of minhashes grows only with the square root of
the number of tables.

Documents that share a bucket are candidates, and matches are verified on the full shingle sets.
Bucket size is not capped, but the pairs in a bucket are never materialized:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node is compared with one *leader*: the node in its buckets with the highest typicality
   score (the summed frequency of its shared half keys). This resolves a group of duplicates of
   any size in linear time.
3. Buckets that still span several groups are pooled by their highest-scoring leader and compared
   in tiles, skipping pairs that are already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    least,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lotmend.llm import corpus
from lotmend.llm.corpus import ROW_KEY
from lotmend.llm.links import (
    replicate_to_tiles,
    union_sets,
    assign_node_ids,
    split_tile_chunks,
    assign_component_ids,
)
from lotmend.llm.words import WHITESPACE, WordBatch, combine, mix64, slice_text_batches
from lotmend.operators.joins import join_lookup, prefilter_by_keys
from lotmend.session import work_table

_SKETCH_SCHEMA = (
    "doc_id long, text_key long, n_shingles long, set_digest binary, halves array<long>"
)
_EDGE_SCHEMA = "source long, target long"
_SHINGLE_BATCH_SIZE = 2048

# Per-node overhead, in shingles, so that short texts also count towards the chunk size.
_NODE_WEIGHT = 100


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity, in percent, for two documents to match.
        half_keys: Number of half keys per document. The default gives 120 tables from 48 minhashes.
        hashes_per_half: Number of minhashes per half key. Higher values reduce false-positive
            candidates but require more half keys.
        chunk_shingles: Approximate number of shingles on each side of a tile. Bounds task memory
            and does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    half_keys: int = 16
    hashes_per_half: int = 3
    chunk_shingles: int = 500_000

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.hashes_per_half, self.half_keys - 1) < 1:
            raise ValueError(
                "shingles need a word, half keys a hash, and tables two half keys"
            )
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share no bucket (by default 2 in 10,000 at 0.8)."""
        p_match = similarity**self.hashes_per_half
        n_halves = self.half_keys
        return (1 - p_match) ** n_halves + n_halves * p_match * (1 - p_match) ** (
            n_halves - 1
        )


def near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is tokenized on ASCII whitespace, with A-Z lower-cased, and shingles are compared by their
    64-bit hashes. A text with fewer than ``shingle_words`` words is a single shingle. An empty or
    null text has no shingles and matches nothing. ``component_id`` is the smallest id in the
    connected component, and the document with that id is kept.

    Rows that share an id are evaluated separately, each on its own text. A row with a null id
    matches nothing, has a null component and is kept.
    """
    return _compute_components(docs, settings).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicates`, deduplicated on id and text."""
    row_counts = _compute_components(docs, settings).groupBy(*ROW_KEY, "kept").count()
    duplicate_keys = work_table(
        row_counts.filter(~col("kept") | (col("count") > 1)), "near-copies"
    )
    deduplicated = corpus.select_one_per_row_key(docs, duplicate_keys.filter("kept"))
    return corpus.exclude_by_row_key(docs, duplicate_keys).union(deduplicated)


def _compute_components(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    texts = corpus.select_keyed_texts(docs)
    sketches = work_table(
        corpus.map_texts(texts, partial(_compute_sketches, settings), _SKETCH_SCHEMA),
        "sketches",
    )
    is_matchable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    first_doc = F.min(
        struct(col("doc_id").alias("first_id"), "text_key", "n_shingles", "halves")
    )
    distinct_sets = (
        sketches.filter(is_matchable)
        .groupBy("set_digest")
        .agg(first_doc.alias("first"))
    )
    nodes = assign_node_ids(
        distinct_sets.select("set_digest", "first.*"), "distinct-sets"
    )

    members = _find_bucket_members(nodes)
    candidates = _attach_texts(members, nodes, texts)
    node_groups = _assign_leader_groups(candidates, settings)
    # A leader assigned to another leader's group shares a mixed bucket with its own group members,
    # so the edges found in pools connect all groups of the same component.
    edges = _find_cross_group_edges(
        _assign_pools(members, node_groups), candidates, settings
    )

    groups = node_groups.select(col("group").alias("node"), "set_digest", "first_id")
    candidate_components = assign_component_ids(groups, edges).select(
        "set_digest", "component_id"
    )
    all_sets = candidate_components.union(nodes.select("set_digest", "first_id"))
    components = all_sets.groupBy("set_digest").agg(
        F.min("component_id").alias("component_id")
    )
    component_id = when(is_matchable, col("component_id")).otherwise(col("doc_id"))
    return join_lookup(sketches, components, ["set_digest"]).withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(col("doc_id"))}
    )


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket``, with the bucket's top-scoring node.

    A half key unique to one node cannot be part of a shared table key, so it is dropped before
    the pairs are formed. A node's ``typical`` score is the summed frequency of its shared half
    keys. Near duplicates collide in most tables, so buckets with the same nodes are deduplicated.
    """
    half_keys = nodes.select("node", explode("halves").alias("half"))
    shared_keys = half_keys.groupBy("half").count().filter(col("count") > 1)
    scored_nodes = (
        join_lookup(half_keys, shared_keys, ["half"], "inner")
        .groupBy("node")
        .agg(
            sort_array(collect_list("half")).alias("halves"),
            F.sum("count").alias("typical"),
        )
    )
    later_halves = F.slice("halves", col("index") + 2, F.size("halves"))
    node_buckets = (
        scored_nodes.select("*", posexplode("halves").alias("index", "first"))
        .select("node", "typical", "first", explode(later_halves).alias("second"))
        .select("node", "typical", xxhash64("first", "second").alias("bucket"))
    )
    distinct_buckets = (
        node_buckets.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            bit_xor(xxhash64("node")).alias("nodes_digest"),
            F.max(struct("typical", "node")).alias("best"),
        )
        .filter(col("size") > 1)
        .groupBy("size", "nodes_digest", "best")
        .agg(F.min("bucket").alias("bucket"))
    )
    # Size estimates ignore rows added by explode, so hint a merge join to avoid a bad broadcast.
    members = join_lookup(
        node_buckets.hint("merge"), distinct_buckets, ["bucket"], "inner"
    )
    return work_table(members.select("bucket", "node", "best"), "bucket-members")


def _attach_texts(members: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per candidate with its ``text``, ``leader`` and leader's ``typical`` score.

    A node's source row may be duplicated in the input, which would fan out every comparison
    involving that node, so such rows are deduplicated.
    """
    best = F.max("best")
    leaders = members.groupBy("node").agg(
        best.node.alias("leader"), best.typical.alias("typical")
    )
    candidates = work_table(nodes.join(leaders, "node"), "candidates")
    prefiltered = prefilter_by_keys(texts, candidates, "text_key").withColumnRenamed(
        "doc_id", "first_id"
    )
    with_texts = work_table(
        prefiltered.join(candidates, ["first_id", "text_key"]), "candidate-texts"
    )
    if with_texts.count() == candidates.count():
        return with_texts
    return work_table(with_texts.dropDuplicates(["node"]), "candidate-texts")


def _assign_leader_groups(
    candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Assign each candidate a ``group``: its leader if the two match, otherwise its own node."""
    metadata = candidates.drop("text", "halves")
    is_leader = col("node") == col("leader")
    is_match = col("linked")
    leaders = metadata.filter(is_leader).withColumn("linked", is_leader)
    leader_texts = candidates.select("node", "text").toDF("leader", "leader_text")
    pairs = candidates.filter(~is_leader).join(leader_texts, "leader")
    pairs = pairs.select(*metadata.columns, "text", "leader_text")
    compared = corpus.map_texts(
        pairs, partial(_compare_to_leaders, settings), leaders.schema
    )
    grouped = compared.union(leaders).withColumns(
        {
            "group": when(is_match, col("leader")).otherwise(col("node")),
            "typical": when(is_match, col("typical")).otherwise(0),
        }
    )
    return work_table(grouped, "followers")


def _assign_pools(members: DataFrame, node_groups: DataFrame) -> DataFrame:
    """Assign a ``pool`` to the nodes of buckets that span multiple groups.

    Each such bucket goes to the pool of the group with the highest-scoring leader, so that a text
    is shuffled once per pool rather than once per LSH table.
    """
    grouped = members.select("bucket", "node").join(node_groups, "node")
    pool = F.max(struct("typical", "group"))["group"].alias("pool")
    is_mixed = (F.min("group") < F.max("group")).alias("is_mixed")
    mixed_buckets = grouped.groupBy("bucket").agg(pool, is_mixed).filter("is_mixed")
    pooled = join_lookup(grouped, mixed_buckets, ["bucket"], "inner")
    return work_table(
        pooled.select("pool", "node", "group", "n_shingles").distinct(), "pools"
    )


def _find_cross_group_edges(
    pools: DataFrame, candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Find edges between the groups in each pool.

    The pool's own group gets negative chunk ids, which are compared only with non-negative chunks.
    """
    in_pool_group = col("group") == col("pool")

    def count_chunks(condition: Column) -> Column:
        total_weight = F.sum(when(condition, col("n_shingles") + _NODE_WEIGHT))
        return least(ceil(total_weight / settings.chunk_shingles), count_if(condition))

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(settings, tile)

    chunk_counts = pools.groupBy("pool").agg(
        count_chunks(in_pool_group).alias("inner"),
        count_chunks(~in_pool_group).alias("outer"),
    )
    node_hash = xxhash64("node")
    n_inner = col("inner")
    n_outer = col("outer")
    chunk = when(in_pool_group, -1 - pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    chunked = (
        join_lookup(pools, chunk_counts, ["pool"], "inner")
        .join(candidates.select("node", "halves", "text"), "node")
        .withColumn("chunk", chunk)
    )
    tiles = replicate_to_tiles(
        chunked, when(in_pool_group, 0).otherwise(-n_inner), n_outer - 1
    )
    return tiles.groupBy("pool", "tile").applyInArrow(find_edges, _EDGE_SCHEMA)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = WordBatch.split(texts, WHITESPACE)
    hashes = words.hashes()
    words_remaining = words.bounds[1:][words.owners()] - np.arange(len(hashes))
    # Zero-pad past the end of each text, so a short text becomes a single shingle.
    shifted_hashes = (
        np.roll(hashes, -step) * (words_remaining > step)
        for step in range(1, shingle_words)
    )
    shingles = combine(hashes, *shifted_hashes)
    shingle_sets = []
    for start, count in zip(words.bounds.tolist(), words.counts().tolist()):
        ordered = np.sort(
            shingles[start : start + max(count - shingle_words + 1, min(count, 1))]
        )
        shingle_sets.append(
            np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])
        )
    return shingle_sets


def _compute_sketches(
    settings: MinHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_hashes = settings.half_keys * settings.hashes_per_half
    # Multiplying by an odd number (mod 2**64) permutes the already well-mixed shingle hashes.
    multipliers = (mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | np.uint64(1))[
        :, None
    ]
    for batch in slice_text_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"], settings.shingle_words)
        signatures = np.full(
            (len(shingle_sets), n_hashes), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        half_keys = combine(
            *np.split(signatures, settings.hashes_per_half, axis=1)
        ).view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "set_digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "halves": pa.array(list(half_keys), pa.list_(pa.int64())),
            }
        )


def _meets_jaccard_threshold(
    settings: MinHashSettings,
    overlap: ArrayLike,
    size: ArrayLike,
    other_size: ArrayLike,
) -> ArrayLike:
    return 100 * overlap >= settings.min_percent * (size + other_size - overlap)


def _compare_to_leaders(
    settings: MinHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        leaders = batch["leader_text"].dictionary_encode()
        leader_sets = compute_shingle_sets(leaders.dictionary, settings.shingle_words)
        node_sets = compute_shingle_sets(batch["text"], settings.shingle_words)
        is_match = [
            _meets_jaccard_threshold(
                settings,
                len(np.intersect1d(node_set, leader_set, True)),
                len(node_set),
                len(leader_set),
            )
            for node_set, leader_set in zip(
                node_sets, (leader_sets[i] for i in leaders.indices.to_numpy())
            )
        ]
        yield batch.drop_columns(["text", "leader_text"]).append_column(
            "linked", pa.array(is_match)
        )


def _find_tile_edges(settings: MinHashSettings, tile: pa.Table) -> pa.Table:
    """Return a spanning forest over a tile's groups, from pairs meeting the Jaccard threshold."""
    left, right, same_chunk = split_tile_chunks(tile)
    shingle_sets = [
        shingles
        for batch in slice_text_batches(tile.to_batches())
        for shingles in compute_shingle_sets(batch["text"], settings.shingle_words)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    shingle_sets = np.split(codes, np.cumsum(sizes)[:-1])
    half_keys = (
        tile["halves"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(shingle_sets), -1)
    )
    groups, group_idx = np.unique(tile["group"].to_numpy(), return_inverse=True)
    roots = np.arange(len(groups))
    shingle_mask = np.zeros(len(vocabulary), bool)
    smaller_side, larger_side = sorted((left, right), key=len)
    for n_processed, row in enumerate(smaller_side, 1):
        candidates = larger_side[n_processed:] if same_chunk else larger_side
        candidates = candidates[roots[group_idx[candidates]] != roots[group_idx[row]]]
        max_overlap = np.minimum(sizes[candidates], sizes[row])
        candidates = candidates[
            _meets_jaccard_threshold(
                settings, max_overlap, sizes[row], sizes[candidates]
            )
        ]
        candidates = candidates[
            (half_keys[candidates] == half_keys[row]).sum(axis=1) >= 2
        ]
        if len(candidates):
            shingle_mask[shingle_sets[row]] = True
            is_shared = shingle_mask[
                np.concatenate([shingle_sets[i] for i in candidates.tolist()])
            ]
            shingle_mask[shingle_sets[row]] = False
            overlap = np.add.reduceat(
                is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=int
            )
            matched_groups = group_idx[
                candidates[
                    _meets_jaccard_threshold(
                        settings, overlap, sizes[row], sizes[candidates]
                    )
                ]
            ]
            union_sets(
                roots, np.full_like(matched_groups, group_idx[row]), matched_groups
            )
    is_merged = roots != np.arange(len(groups))
    return pa.table({"source": groups[is_merged], "target": groups[roots[is_merged]]})
