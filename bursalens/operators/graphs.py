"""PageRank and connected components, implemented as iterative joins and aggregations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, least, lit, when

from bursalens.operators.joins import salted_join
from bursalens.sources.literals import literal_table
from bursalens.sources.workspace import checkpoint, materialize

_STEPS_PER_CHECKPOINT = 8
_HUB_NODE = ""
# Fraction of its probability mass that the hub retains in each iteration, to prevent oscillation.
_HUB_SELF_LOOP_PROBABILITY = 0.5


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    slice_links: int = 100_000,
) -> DataFrame:
    """Return the `in_degree` and PageRank `score` of each `node`, given edges from `source` to `target`.

    Nodes are non-empty strings. Edges are deduplicated, dangling nodes distribute their score over all
    nodes, and scores sum to 1. Iteration stops when every score's relative change is within `tolerance`.

    Teleportation is routed through one virtual node, the hub. This preserves the relative scores of the
    real nodes and makes each iteration a plain join and sum with no global total to collect, so several
    iterations run in one query plan. A node with more than `slice_links` outgoing edges is salted.
    The loop uses shuffle joins: a broadcast would send the graph through the driver on every iteration.
    """
    edges = materialize(edges.select("source", "target").distinct())
    nodes = materialize(_compute_degrees(edges, slice_links))
    node_count = nodes.count()
    if not node_count:
        return nodes.select("node", "in_degree", lit(0.0).alias("score"))

    transitions = materialize(
        _build_transitions(
            edges, nodes, node_count, damping, math.ceil(node_count / slice_links)
        )
    )
    ranks = nodes.select("node", "slices", lit(1 / node_count).alias("mass"))
    # Each iteration shrinks the total error by at least the damping factor, which bounds the iteration count.
    max_iterations = math.log(tolerance * (1 - damping) / node_count / 10, damping)
    for _ in range(math.ceil(max_iterations / _STEPS_PER_CHECKPOINT) + 1):
        previous_ranks = ranks
        ranks = checkpoint(
            _run_power_iterations(ranks, transitions, _STEPS_PER_CHECKPOINT)
        )
        max_change, total_mass = _measure_convergence(previous_ranks, ranks)
        if max_change <= tolerance:
            scored_df = nodes.join(ranks.hint("shuffle_hash"), "node")
            return scored_df.select(
                "node", "in_degree", (col("mass") / total_mass).alias("score")
            )
    raise RuntimeError(
        f"The scores did not settle to within {tolerance} in {max_iterations:.0f} steps."
    )


def _compute_degrees(edges: DataFrame, slice_links: int) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, source, 1, 0, target, 0, 1) AS (node, leaves, enters)"
    )
    return endpoints.groupBy("node").agg(
        F.sum("leaves").alias("out_degree"),
        F.sum("enters").alias("in_degree"),
        ceil((F.sum("leaves") + 1) / slice_links).alias("slices"),
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float, hub_slices: int
) -> DataFrame:
    """Return the transition probability (`chance`) from each `node` and `slice` to a `target`, hub included."""
    schema = "source string, slices bigint, target string, target_slices bigint, chance double"
    hub_cols = (lit(_HUB_NODE), lit(hub_slices))
    out_edges = salted_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"], ["target"]
    )
    targets = nodes.selectExpr("node AS target", "slices AS target_slices")
    edge_transitions = salted_join(out_edges, targets, ["target"], ["source"]).select(
        "source", "slices", "target", "target_slices", damping / col("out_degree")
    )
    teleport_probability = when(col("out_degree") > 0, 1 - damping).otherwise(1.0)
    hub_self_loop = (
        _HUB_NODE,
        hub_slices,
        _HUB_NODE,
        hub_slices,
        _HUB_SELF_LOOP_PROBABILITY,
    )
    return (
        literal_table(edges.sparkSession, [hub_self_loop], schema)
        .union(edge_transitions)
        .union(nodes.select("node", "slices", *hub_cols, teleport_probability))
        .union(
            nodes.select(
                *hub_cols,
                "node",
                "slices",
                lit((1 - _HUB_SELF_LOOP_PROBABILITY) / node_count),
            )
        )
        .selectExpr(
            "source AS node",
            "pmod(xxhash64(target), slices) AS slice",
            "target",
            "target_slices",
            "chance",
        )
    )


def _run_power_iterations(
    ranks: DataFrame, transitions: DataFrame, iterations: int
) -> DataFrame:
    for _ in range(iterations):
        ranks = (
            ranks.selectExpr(
                "node", "mass", "explode(sequence(0L, slices - 1)) AS slice"
            )
            .hint("shuffle_hash")
            .join(transitions, ["node", "slice"])
            .groupBy("target", "target_slices")
            .agg(expr("sum(mass * chance)"))
            .toDF("node", "slices", "mass")
        )
    return ranks


def _measure_convergence(before: DataFrame, after: DataFrame) -> tuple[float, float]:
    """Return the maximum relative change in probability mass and the total mass, excluding the hub."""
    joined_df = after.join(
        before.selectExpr("node", "mass AS earlier").hint("shuffle_hash"), "node"
    )
    non_hub_df = joined_df.filter(col("node") != _HUB_NODE)
    return non_hub_df.selectExpr("max(abs(mass - earlier) / mass)", "sum(mass)").first()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Roots themselves have no row. Alternating large-star and small-star steps (Kiveris et al., 2014)
    flatten even a long chain in a logarithmic number of iterations, and never increase the edge count.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = materialize(oriented_edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.selectExpr("high AS node", "low AS root")


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's lowest neighbour, if it has a lower one."""
    lowest_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = salted_join(edges, lowest_neighbours, ["low"], ["high"], "left")
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    joined_df = salted_join(edges, _lowest_neighbours(edges), ["high"], ["low"])
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    node_flags = endpoints.groupBy("node").agg(
        expr("any(points_down) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()
