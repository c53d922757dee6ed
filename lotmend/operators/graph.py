"""Graph algorithms implemented as iterative joins.

Where the graph allows it, each iteration doubles the distance covered, so long chains need few
iterations. An iteration checkpoints only new or changed rows and never rewrites finalized ones.
Every algorithm runs until convergence.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    struct,
    try_add,
    when,
    xxhash64,
)

from lotmend.functions.columns import is_true, coalesce_zero
from lotmend.operators.joins import join_lookup
from lotmend.session import work_table

# Path doubling is used while the frontier averages at most this many paths per source.
_SMALL_FRONTIER_THRESHOLD = 8

# Shortcutting may raise a node's parent count up to this limit to halve its distance from the root.
_FEW_PARENTS_THRESHOLD = 10


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _checkpoint_with_metrics(
    state: DataFrame, *metrics: Column
) -> tuple[DataFrame, list[int]]:
    """Checkpoint an iteration to shared storage, collecting aggregate metrics during the write."""
    observation = Observation()
    observed = state.observe(
        observation, *(m.alias(str(i)) for i, m in enumerate(metrics))
    )
    checkpointed = work_table(observed, "graph-pass")
    metric_values = observation.get
    return checkpointed, [metric_values[str(i)] for i in range(len(metrics))]


def _checkpoint_and_check(
    state: DataFrame, *conditions: Column
) -> tuple[DataFrame, bool]:
    """Checkpoint an iteration and report whether each condition matches at least one row."""
    checkpointed, counts = _checkpoint_with_metrics(state, *map(count_if, conditions))
    return checkpointed, all(counts)


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow each chain to its end, where each ``node`` has at most one ``next_node``.

    Returns every node, including those that appear only as a successor, with ``next_node``,
    ``endless``, ``end_node`` and ``hops``. A chain that runs into a cycle is ``endless`` and has a
    null ``end_node`` and ``hops``.

    Uses pointer jumping: each iteration advances every node to its current target's target. The
    lengths of terminating chains are consecutive, so once none reaches the maximum length an
    iteration can resolve, all remaining chains must run into a cycle.
    """
    node = col("node")
    successor = col("next_node")
    nodes = (
        links.select(
            stack(lit(2), node, successor, successor).alias("node", "next_node")
        )
        .filter(node.isNotNull())
        .groupBy("node")
        .agg(F.max("next_node").alias("next_node"))
    )
    state = nodes.select(
        "*",
        coalesce(successor, node).alias("at"),
        successor.isNotNull().cast("long").alias("hops"),
        successor.isNull().alias("ended"),
    )
    ended = col("ended")
    state, should_continue = _checkpoint_and_check(state, ended, ~ended)
    max_hops, resolved = 1, []
    while should_continue:
        target_state = struct("at", "hops", "ended").alias("onward")
        targets = _union_all([*resolved, state]).select(node.alias("at"), target_state)
        next_state = (
            state.filter(~ended)
            .join(targets, "at")
            .select(
                "node",
                "next_node",
                "onward.at",
                (col("hops") + col("onward.hops")).alias("hops"),
                "onward.ended",
            )
        )
        max_hops *= 2
        ended_at_limit = ended & (col("hops") == max_hops - 1)
        resolved.append(state.filter(ended))
        state, should_continue = _checkpoint_and_check(
            next_state, ended_at_limit, ~ended
        )
    return _union_all([*resolved, state]).select(
        "node",
        "next_node",
        (~ended).alias("endless"),
        when(ended, col("at")).alias("end_node"),
        when(ended, col("hops")).alias("hops"),
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every reachable ``target``.

    A node reaches itself only through a cycle. Once all paths of up to n hops are known, longer
    ones are found by extending the frontier, the paths of exactly n hops. While the frontier is
    small, as on chains, it is extended by every known path, which doubles n. On a large frontier
    that would produce each new pair many times, so it is extended by single edges instead.
    """
    hops = col("hops")

    def checkpoint_paths(
        paths: DataFrame, max_hops: int
    ) -> tuple[DataFrame, list[int]]:
        source_count = approx_count_distinct(when(hops == max_hops, col("source")))
        return _checkpoint_with_metrics(paths, count_if(hops == max_hops), source_count)

    max_hops, keys = 1, ["source", "target"]
    direct_paths = edges.select(*keys).distinct().withColumn("hops", lit(max_hops))
    direct_paths, (frontier_size, source_count) = checkpoint_paths(
        direct_paths, max_hops
    )
    known_paths = new_paths = direct_paths
    while frontier_size:
        step = (
            max_hops if frontier_size <= _SMALL_FRONTIER_THRESHOLD * source_count else 1
        )
        frontier = new_paths.filter(hops == max_hops).select(
            "source", col("target").alias("via")
        )
        extensions = (direct_paths if step == 1 else known_paths).withColumnRenamed(
            "source", "via"
        )
        candidates = (
            frontier.join(extensions, "via")
            .groupBy(*keys)
            .agg(F.min(hops + max_hops).alias("hops"))
        )
        max_hops += step
        new_paths, (frontier_size, source_count) = checkpoint_paths(
            candidates.join(known_paths, keys, "left_anti"), max_hops
        )
        known_paths = known_paths.union(new_paths)
    return known_paths


def summarize_reachability(edges: DataFrame) -> DataFrame:
    """Summarize which other nodes are reachable from each ``node`` that has an outgoing edge.

    Returns ``direct_count``, ``reachable_count``, ``farthest_hops`` (the longest shortest path)
    and ``on_cycle``. Equivalent nodes, which have the same predecessors and successors, are
    collapsed into one weighted representative for the search. The many sources and leaves around
    a hub therefore cost one row each instead of one row per pair.
    """
    edges = work_table(edges.select("source", "target").distinct(), "edges")
    nodes = work_table(_group_equivalent_nodes(edges), "twins")
    representatives = nodes.filter(col("node") == col("first_twin"))
    collapsed_edges = (
        edges.filter(col("source") != col("target"))
        .join(representatives.select(col("node").alias("source")), "source")
        .join(representatives.select(col("node").alias("target")), "target")
    )
    weights = representatives.select(col("node").alias("target"), "twins")
    # A path back to its source also reaches every node equivalent to that source.
    is_cycle = col("source") == col("target")
    reached_count = col("twins") - is_cycle.cast("int")
    totals = (
        shortest_paths(collapsed_edges)
        .join(weights, "target")
        .groupBy(col("source").alias("first_twin"))
        .agg(
            F.sum(reached_count).alias("reached"),
            F.max(when(reached_count > 0, col("hops"))).alias("farthest"),
            bool_or(is_cycle).alias("returns"),
        )
    )
    return join_lookup(
        nodes.filter("loops OR direct_count > 0"), totals, ["first_twin"]
    ).select(
        "node",
        "direct_count",
        coalesce_zero("reached").alias("reachable_count"),
        coalesce_zero("farthest").alias("farthest_hops"),
        is_true(col("loops") | col("returns")).alias("on_cycle"),
    )


def _group_equivalent_nodes(edges: DataFrame) -> DataFrame:
    """Group nodes that have the same predecessors and successors.

    Returns each ``node`` with its group's representative (``first_twin``) and size (``twins``).
    Neighbor sets are compared by 128-bit XOR digests, so they never have to be collected.
    """
    source, target = col("source"), col("target")
    endpoints = stack(lit(2), source, target, lit(True), target, source, lit(False))
    not_self_loop = col("node") != col("neighbour")
    hashes = (
        when(not_self_loop, xxhash64(lit(seed), "outgoing", "neighbour"))
        for seed in (0, 1)
    )
    nodes = work_table(
        edges.select(endpoints.alias("node", "neighbour", "outgoing"))
        .groupBy("node")
        .agg(
            array(*(coalesce_zero(bit_xor(h)) for h in hashes)).alias("digest"),
            count_if(not_self_loop & col("outgoing")).alias("direct_count"),
            bool_or(~not_self_loop).alias("loops"),
        ),
        "neighbourhoods",
    )
    groups = nodes.groupBy("digest").agg(
        F.min("node").alias("first_twin"), count("*").alias("twins")
    )
    return join_lookup(nodes, groups, ["digest"], "inner").drop("digest")


def longest_path_depths(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``depth``, the edge count of the longest path ending at it.

    The depth is null for a node on a cycle or downstream of one.

    The state is a set of lower bounds: ``node`` is at least ``hops`` deeper than its ancestor
    ``above``, where a null ``above`` is a virtual root. A node with no remaining ``parents`` is
    resolved, and later iterations only read it. When an iteration resolves no nodes, all remaining
    nodes are blocked by a cycle.
    """
    source, target = col("source"), col("target")
    initial_bounds = stack(lit(2), target, source, lit(1), source, lit(None), lit(0))
    bounds = edges.select(initial_bounds.alias("node", "above", "hops")).distinct()
    parent_counts = bounds.groupBy("node").agg(count("above").alias("parents"))
    is_resolved, resolved = col("parents") == 0, []
    bounds, should_continue = _checkpoint_and_check(
        join_lookup(bounds, parent_counts, ["node"], "inner"), is_resolved, ~is_resolved
    )
    while should_continue:
        next_bounds = _shortcut_parents(
            bounds.filter(~is_resolved), _union_all([*resolved, bounds])
        )
        resolved.append(bounds.filter(is_resolved))
        bounds, should_continue = _checkpoint_and_check(
            next_bounds, is_resolved, ~is_resolved
        )
    depths = _union_all([*resolved, bounds.filter(is_resolved)]).select(
        "node", col("hops").alias("depth")
    )
    blocked_nodes = bounds.filter(~is_resolved).select("node").distinct()
    return depths.unionByName(blocked_nodes, allowMissingColumns=True)


def _shortcut_parents(unresolved: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the unresolved nodes' bounds, with parents replaced by those parents' own bounds.

    The conservative strategy replaces only parents that have at most one parent themselves, which
    halves every chain and never adds an edge. The aggressive strategy (the ``bold`` column) also
    replaces those with up to ``_FEW_PARENTS_THRESHOLD`` parents, which halves ladder graphs. A
    node uses it unless its new parent count would exceed both that threshold and its current count.
    """
    ancestor = col("above")
    hops = col("hops")
    parent_bound = col("up")
    parent_bounds = bounds.filter(col("parents") <= _FEW_PARENTS_THRESHOLD).select(
        col("node").alias("above"), struct("above", "hops", "parents").alias("up")
    )

    def build_candidate(aggressive: bool) -> tuple[Column, Column, Column]:
        can_skip = parent_bound["parents"] <= (
            _FEW_PARENTS_THRESHOLD if aggressive else 1
        )
        length = when(
            can_skip, _add_path_lengths(hops, parent_bound["hops"])
        ).otherwise(hops)
        return (
            lit(aggressive),
            when(can_skip, parent_bound["above"]).otherwise(ancestor),
            length,
        )

    stacked = stack(lit(2), *build_candidate(False), *build_candidate(True)).alias(
        "bold", "above", "hops"
    )
    candidates = (
        unresolved.join(parent_bounds, "above", "left")
        .select("node", col("parents").alias("had"), stacked)
        .groupBy("node", "had", "bold", "above")
        .agg(F.max("hops").alias("hops"))
    )
    aggressive_count, conservative_count = (
        count(when(col("bold") == flag, ancestor)) for flag in (True, False)
    )
    use_aggressive = aggressive_count <= greatest(
        F.max("had"), lit(_FEW_PARENTS_THRESHOLD)
    )
    strategies = candidates.groupBy("node").agg(
        use_aggressive.alias("bold"),
        when(use_aggressive, aggressive_count)
        .otherwise(conservative_count)
        .alias("parents"),
    )
    return join_lookup(candidates, strategies, ["node", "bold"], "inner").drop(
        "had", "bold"
    )


def _add_path_lengths(first: Column, second: Column) -> Column:
    """Add two path lengths, falling back to ``first`` on overflow.

    Lengths on cycles keep doubling and can overflow, but they never appear in the output.
    """
    return coalesce(try_add(first, second), first)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's smallest node.

    The smallest node itself has no output row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neighbors are aggregated to their minimum instead of collected,
    so a node may have any degree, and the number of edges never grows.
    """
    high = col("high")
    low = col("low")
    min_neighbor = col("least")
    pairs = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    pairs, should_continue = _checkpoint_and_check(pairs.distinct(), lit(True))
    while should_continue:
        min_by_node = pairs.groupBy("high").agg(F.min("low").alias("least"))
        large_star = join_lookup(
            pairs, min_by_node.withColumnRenamed("high", "low"), ["low"]
        ).select(
            "high",
            coalesce(min_neighbor, low).alias("low"),
            min_neighbor.isNotNull().alias("moved"),
        )
        min_by_node = large_star.groupBy("high").agg(F.min("low").alias("least"))
        small_star = join_lookup(large_star, min_by_node, ["high"], "inner").select(
            when(low == min_neighbor, high).otherwise(low).alias("high"),
            min_neighbor.alias("low"),
            (col("moved") | (low != min_neighbor)).alias("moved"),
        )
        deduplicated = small_star.groupBy("high", "low").agg(
            bool_or("moved").alias("moved")
        )
        pairs, should_continue = _checkpoint_and_check(deduplicated, col("moved"))
    return pairs.select(high.alias("node"), low.alias("component"))
