"""Iterative, join-based graph algorithms that save each step to the shared checkpoint directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from lampboard.operators.joins import hint_hash_join, broadcast_if_small, join_summary
from lampboard.storage.scratch import IterationState


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges (a, b)`` with the ``smallest`` node of its component.

    The smallest nodes themselves are omitted. This alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration halves
    the length of a chain, the edge count never grows, and no adjacency lists are collected.
    """
    high = col("high")
    low = col("low")
    lowest = col("lowest")

    def get_min_neighbours(edges_df: DataFrame) -> DataFrame:
        return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))

    state = IterationState("components")
    oriented = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    current_edges, metrics = state.save(
        oriented.filter(high != low).distinct(), moved=count("*")
    )
    while metrics["moved"]:
        next_hops = get_min_neighbours(current_edges).withColumnRenamed("high", "low")
        large_star = join_summary(current_edges, next_hops, "low", "left").select(
            high, coalesce(lowest, low).alias("low"), lowest.isNotNull().alias("moved")
        )
        small_star = join_summary(
            large_star, get_min_neighbours(large_star), "high"
        ).select(
            when(low == lowest, high).otherwise(low).alias("high"),
            lowest.alias("low"),
            (col("moved") | (low != lowest)).alias("moved"),
        )
        deduplicated = small_star.groupBy("high", "low").agg(
            bool_or("moved").alias("moved")
        )
        current_edges, metrics = state.save(deduplicated, moved=count_if("moved"))
    return current_edges.select(high.alias("node"), low.alias("smallest"))


def find_roots(parents: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``depth`` to ``(node, parent)`` rows, using pointer jumping.

    Both are null if the parent chain leads into a cycle. Each iteration doubles the jump distance.
    Depths are contiguous, so once an iteration resolves no new nodes, only cycles remain.
    """
    initial_paths = parents.select(
        "node",
        "parent",
        col("parent").alias("ancestor"),
        lit(1).cast("long").alias("depth"),
        lit(False).alias("rooted"),
    )
    state = IterationState("roots")
    n_unresolved = count_if(~col("rooted"))
    paths, metrics = state.save(initial_paths, open=n_unresolved)
    prev_unresolved = None
    while metrics["open"] not in (0, prev_unresolved):
        prev_unresolved = metrics["open"]
        next_hops = paths.select(
            col("node").alias("ancestor"),
            struct("ancestor", "depth", "rooted").alias("next"),
        )
        extended = (
            paths.filter(~col("rooted"))
            .join(next_hops, "ancestor", "left")
            .select(
                "node",
                "parent",
                coalesce("next.ancestor", "ancestor").alias("ancestor"),
                (col("depth") + zeroifnull("next.depth")).alias("depth"),
                coalesce("next.rooted", lit(True)).alias("rooted"),
            )
        )
        paths, metrics = state.save(
            paths.filter("rooted").unionByName(extended), open=n_unresolved
        )
    is_rooted = col("rooted")
    return paths.select(
        "node",
        "parent",
        when(is_rooted, col("ancestor")).alias("root"),
        when(is_rooted, col("depth")).alias("depth"),
    )


def compute_k_core(edges: DataFrame, min_degrees: dict[str, int]) -> DataFrame:
    """Return the largest subset of bipartite ``edges`` in which every node has its minimum degree.

    ``edges`` is a materialized table of distinct numeric pairs. ``min_degrees`` maps each of its
    two columns to the minimum degree for that side. Degrees are returned as ``<column>_degree``.

    Only degrees are carried between iterations. Nodes below the minimum are pruned and their
    neighbours' degrees are decremented, so once few nodes are being pruned, an iteration scans the
    edges without shuffling them. The remaining edges are checkpointed whenever their count halves.
    """
    left, right = min_degrees
    is_left = col("side") == left
    degree = col("degree")
    below_min = degree < when(is_left, min_degrees[left]).otherwise(min_degrees[right])

    def to_deltas(edges_df: DataFrame, side: str, delta: int) -> DataFrame:
        return edges_df.select(lit(side), side, lit(delta)).toDF(
            "side", "node", "degree"
        )

    def sum_degrees(a: DataFrame, b: DataFrame) -> DataFrame:
        sums = (
            a.unionByName(b).groupBy("side", "node").agg(F.sum(degree).alias("degree"))
        )
        return sums.filter(degree > 0)

    def get_pruned_edges(nodes: DataFrame, side: str, max_pruned: int) -> DataFrame:
        pruned_nodes = nodes.filter(below_min).select(col("node").alias(side))
        return edges.join(
            broadcast_if_small(pruned_nodes, max_pruned), side, "left_semi"
        )

    def get_induced_subgraph(nodes: DataFrame) -> DataFrame:
        subgraph = edges.select(left, right)
        for side in min_degrees:
            degrees = nodes.filter(col("side") == side).select("node", "degree")
            subgraph = subgraph.join(
                hint_hash_join(degrees.toDF(side, f"{side}_degree")), side
            )
        return subgraph

    # An iteration prunes the nodes below the minimum, plus at most one neighbour per edge of those.
    aggs = {
        "reach": F.sum(when(below_min, degree + 1)),
        "edges": F.sum(when(is_left, degree)),
    }
    degree_state = IterationState("degrees")
    edge_state = IterationState("edges")
    nodes, metrics = degree_state.save(
        sum_degrees(to_deltas(edges, left, 1), to_deltas(edges, right, 1)), **aggs
    )
    n_stored_edges = metrics["edges"]
    while max_pruned := metrics["reach"]:
        if 0 < (metrics["edges"] or 0) <= n_stored_edges / 2:
            edges, _ = edge_state.save(get_induced_subgraph(nodes).select(left, right))
            n_stored_edges = metrics["edges"]
        left_nodes = nodes.filter(is_left)
        right_nodes = nodes.filter(~is_left)
        right_nodes = sum_degrees(
            right_nodes,
            to_deltas(get_pruned_edges(left_nodes, left, max_pruned), right, -1),
        )
        left_deltas = to_deltas(
            get_pruned_edges(right_nodes, right, max_pruned), left, -1
        )
        remaining = sum_degrees(left_nodes.filter(~below_min), left_deltas).unionByName(
            right_nodes.filter(~below_min)
        )
        nodes, metrics = degree_state.save(remaining, **aggs)
    return get_induced_subgraph(nodes)
