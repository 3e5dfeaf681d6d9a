"""Iterative graph algorithms built on joins and aggregations. Each iteration is materialized to shared storage."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from jobwharf.operators.grouping import Size, salted_lookup_join, max_row_bytes
from jobwharf.storage import write_and_read

# The shortest-path search compacts its results after this many iterations to keep the query plan small.
_PASSES_PER_MERGE = 16


def _make_size_estimator(nodes: DataFrame, per_row: int) -> Callable[[int], Size]:
    """Return a function that maps a row count to a ``Size``, to avoid measuring in every iteration.

    Each row is assumed to hold at most ``per_row`` of the given ``nodes``.
    """
    row_bytes = per_row * max_row_bytes(nodes)
    return lambda row_count: Size(row_count, row_count * row_bytes)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(node, neighbour)`` with a representative node as ``component``.

    Each iteration merges every node into the member of its neighbourhood with the lowest hash, using a new
    seed each time. This shrinks the graph by a constant factor in expectation, so a chain of n nodes
    takes about log n iterations (randomised contraction: Bögeholz, Brand and Todor, ICDE 2020).
    """
    merge_history = []
    edges = write_and_read(edges)
    estimate_size = _make_size_estimator(edges, per_row=2)
    while edge_count := edges.count():
        node_bound = estimate_size(2 * edge_count)
        merges = write_and_read(_choose_merge_targets(edges, seed=len(merge_history)))
        edges = write_and_read(_contract_edges(edges, merges, node_bound))
        merge_history.append((merges, node_bound))

    components = edges.toDF("node", "component")
    lookup_bound = estimate_size(0)
    for merges, node_bound in reversed(merge_history):
        lookup = components.toDF("component", "merged_into")
        joined = salted_lookup_join(
            merges,
            lookup,
            ["component"],
            spread_by=["node"],
            how="left",
            lookup_rows=lookup_bound,
        )
        components = joined.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
        lookup_bound = node_bound
    return components


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into in this iteration.

    The first iteration skips hashing and picks the minimum node, so a star centred on its minimum collapses at once.
    """

    def build_sort_key(endpoint: str) -> Column:
        priority = xxhash64(lit(seed), endpoint) if seed else lit(0)
        return struct(priority.alias("lot"), col(endpoint).alias("holder"))

    endpoints = ("node", "neighbour")
    candidates = edges.select(
        explode(array(*endpoints)).alias("node"),
        least(*map(build_sort_key, endpoints)).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["holder"].alias("component"))


def _contract_edges(edges: DataFrame, merges: DataFrame, node_bound: Size) -> DataFrame:
    """Replace both endpoints of each edge with their components, dropping self-loops and duplicates."""
    for _ in range(2):
        joined = salted_lookup_join(
            edges, merges, ["node"], spread_by=["neighbour"], lookup_rows=node_bound
        )
        edges = joined.select(
            col("neighbour").alias("node"), col("component").alias("neighbour")
        )
    return edges.filter("node != neighbour").distinct()


def resolve_pointer_chains(
    pointers: DataFrame, scope: Sequence[str], max_hops: int
) -> DataFrame:
    """Follow ``node -> target`` pointers within each ``scope`` to their terminal target.

    Returns ``scope``, ``node``, the terminal ``target`` and the number of ``hops``. The last two are null for cycles
    and for chains longer than ``max_hops``. The distance covered doubles with every iteration (pointer doubling).
    """
    chains = write_and_read(
        pointers.select(*scope, "node", "target", lit(1).alias("hops"))
    )
    size = _make_size_estimator(chains, per_row=2)(chains.count())
    stride, has_unresolved = 1, size.rows > 0
    while has_unresolved and stride <= max_hops:
        successors = chains.toDF(*scope, "target", "next_target", "more_hops")
        extended = write_and_read(
            salted_lookup_join(
                chains,
                successors,
                [*scope, "target"],
                ["node"],
                "left",
                lookup_rows=size,
            )
        )
        has_unresolved = not extended.filter(col("more_hops") == stride).isEmpty()
        chains = extended.select(
            *scope,
            "node",
            coalesce("next_target", "target").alias("target"),
            (col("hops") + coalesce("more_hops", lit(0))).alias("hops"),
        )
        stride *= 2
    is_resolved = col("hops") <= max_hops
    return chains.withColumns(
        {name: when(is_resolved, col(name)) for name in ("target", "hops")}
    )


def shortest_depths(
    nodes: DataFrame, scope: Sequence[str], is_root: Column
) -> DataFrame:
    """Compute each node's shortest distance from a root within each ``scope``.

    Expects distinct ``node`` rows with a ``targets`` array. Returns ``scope``, ``node`` and ``depth``, which is null
    for unreachable nodes. A non-root node with in-degree 1 is one level deeper than its parent. Such chains, of any
    length, are contracted by pointer doubling, as are bidirectional chains. The search itself takes one iteration per
    remaining junction on the longest path.
    """
    keys = [*scope, "node"]
    nodes = write_and_read(nodes.select(*keys, "targets", is_root.alias("is_root")))
    links = nodes.select(
        *scope, col("node").alias("source"), explode("targets").alias("node")
    )
    links = links.filter("source != node").distinct()
    nodes_and_links = nodes.select(*keys, "is_root").unionByName(
        links, allowMissingColumns=True
    )
    sources = array(F.min("source"), F.max("source")).alias("sources")
    in_degrees = nodes_and_links.groupBy(*keys).agg(
        F.max("is_root").alias("is_root"), count("source").alias("ways"), sources
    )
    sole_parent = when(expr("ways = 1 and not is_root"), col("sources")[0])
    in_degrees = write_and_read(
        in_degrees.filter(isnotnull("is_root")).withColumn("target", sole_parent)
    )

    estimate_size = _make_size_estimator(in_degrees, per_row=4)
    size = estimate_size(in_degrees.count())
    junctions = in_degrees.filter(isnull("target"))
    chains = resolve_pointer_chains(
        in_degrees.filter(isnotnull("target")), scope, max_hops=size.rows
    )
    anchors = chains.union(junctions.select(*keys, "node", lit(0))).toDF(
        *keys, "anchor", "hops"
    )

    junction_links = links.join(junctions.filter("not is_root"), keys, "left_semi")
    chain_nodes = in_degrees.filter("ways = 2 and not is_root")
    junction_links = _contract_bidirectional_chains(
        junction_links, chain_nodes, scope, estimate_size(2 * size.rows)
    )
    sources = anchors.withColumnRenamed("node", "source")
    contracted = salted_lookup_join(
        junction_links,
        sources,
        [*scope, "source"],
        spread_by=["node"],
        lookup_rows=size,
    )
    edges = (
        contracted.filter("anchor != node")
        .groupBy(*keys, "anchor")
        .agg(expr("min(hops + length) as hops"))
    )
    depths = _compute_weighted_depths(
        write_and_read(edges),
        junctions.filter("is_root").select(*keys),
        scope,
        estimate_size,
    )

    anchor_depths = depths.withColumnRenamed("node", "anchor")
    joined = salted_lookup_join(
        anchors,
        anchor_depths,
        [*scope, "anchor"],
        spread_by=["node"],
        how="left",
        lookup_rows=size,
    )
    return joined.select(*keys, (col("depth") + col("hops")).alias("depth"))


def _contract_bidirectional_chains(
    links: DataFrame, chain_nodes: DataFrame, scope: Sequence[str], size: Size
) -> DataFrame:
    """Replace each link's ``source`` with the start of its chain, and add the resulting path ``length``.

    A shortest path never backtracks, so one that leaves a chain node for one of its two ``sources`` must have come
    from the other. ``size`` bounds the steps through ``chain_nodes``, counting both directions.
    """
    a, b = (col("sources")[i] for i in (0, 1))
    steps = stack(
        lit(2), array("node", a), array(b, "node"), array("node", b), array(a, "node")
    )
    chains = resolve_pointer_chains(
        chain_nodes.select(*scope, steps.alias("node", "target")),
        scope,
        max_hops=size.rows,
    )
    chains = chains.withColumnRenamed("node", "link")
    keyed_links = links.withColumn("link", array("source", "node"))
    joined = salted_lookup_join(
        keyed_links,
        chains,
        [*scope, "link"],
        spread_by=["link"],
        how="left",
        lookup_rows=size,
    )
    source = coalesce(col("target")[0], "source").alias("source")
    return joined.select(
        *scope, "node", source, (zeroifnull("hops") + 1).alias("length")
    )


def _compute_weighted_depths(
    edges: DataFrame,
    roots: DataFrame,
    scope: Sequence[str],
    estimate_size: Callable[[int], Size],
) -> DataFrame:
    """Compute the minimum ``depth`` of every reachable node, using ``hops`` as the edge weight.

    Each iteration writes only the depths it improves.
    """
    keys = [*scope, "node"]
    min_depth = F.min("depth").alias("depth")
    visited = frontier = roots.withColumn("depth", lit(0))
    iteration = 0
    while frontier_count := frontier.count():
        anchors = frontier.withColumnRenamed("node", "anchor")
        out_edges = salted_lookup_join(
            edges,
            anchors,
            [*scope, "anchor"],
            spread_by=["node"],
            lookup_rows=estimate_size(frontier_count),
        )
        candidates = visited.select(*keys, "depth", col("depth").alias("known")).union(
            out_edges.select(*keys, col("depth") + col("hops"), lit(None))
        )
        best_depths = candidates.groupBy(*keys).agg(
            min_depth, F.min("known").alias("known")
        )
        frontier = write_and_read(
            best_depths.filter("known is null or depth < known").drop("known")
        )
        visited = visited.union(frontier)
        iteration = iteration + 1
        if iteration % _PASSES_PER_MERGE == 0:
            visited = write_and_read(visited.groupBy(*keys).agg(min_depth))
    return visited.groupBy(*keys).agg(min_depth)
