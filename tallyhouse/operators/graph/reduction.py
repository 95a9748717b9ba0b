"""Directed graph reduction that preserves reachability between the remaining nodes.

A hop-by-hop traversal needs one iteration per edge of the longest path. Instead, low-degree nodes
are removed and their predecessors are connected directly to their successors. This shortens every
chain by a constant factor per iteration and leaves a dense core, whose paths tend to be short.
Results computed on the core are then propagated back through the layers in reverse order.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph.edges import (
    explode_endpoints,
    simplify_edges,
    with_endpoint_values,
)
from tallyhouse.workspace import ScratchSpace

# A node is bypassed only if that takes at most this many new edges; other nodes stay in the core.
MAX_BYPASS_EDGES = 64

# Iteration limit. The graph that remains at the limit is treated as the core.
_MAX_LAYERS = 64


class GraphReduction(NamedTuple):
    """Result of a graph reduction: one layer per iteration, and the edges of the core.

    A layer holds the edges at the start of its iteration, with ``src_cost`` or ``dst_cost`` set for
    removed endpoints. The cost is the number of edges that bypass the node, so it is 0 for a source
    or sink.
    """

    layers: list[DataFrame]
    core: DataFrame


def reduce_graph(
    edges: DataFrame,
    scratch: ScratchSpace,
    max_bypass_edges: int,
    keep: Column | None = None,
) -> GraphReduction:
    """Iteratively remove nodes with a low bypass cost, except for the constant node ``keep``."""
    is_retained = F.isnull("src_cost") & F.isnull("dst_cost")
    layers = []
    edges, edge_count = scratch.store_counted(simplify_edges(edges))
    while edge_count and len(layers) < _MAX_LAYERS:
        candidates = _compute_bypass_costs(edges).where(
            F.col("cost") <= max_bypass_edges
        )
        if keep is not None:
            candidates = candidates.where(F.col("node") != keep)
        marked_edges = with_endpoint_values(
            edges,
            _select_independent_nodes(candidates, edges, seed=len(layers)),
            "cost",
        )
        layer, removed_edge_count = scratch.store_measured(
            marked_edges, F.count_if(~is_retained)
        )
        if not removed_edge_count:
            break
        layers.append(layer)
        edges, edge_count = scratch.store_counted(
            simplify_edges(add_bypass_edges(layer).where(is_retained))
        )
    return GraphReduction(layers, edges)


def add_bypass_edges(layer: DataFrame) -> DataFrame:
    """Add an edge from each predecessor to each successor of every bypassed node in ``layer``."""
    in_edges = (
        layer.where(F.col("dst_cost") > 0)
        .drop("dst_cost")
        .withColumnRenamed("dst", "via")
    )
    out_edges = (
        layer.where(F.col("src_cost") > 0)
        .drop("src_cost")
        .withColumnRenamed("src", "via")
    )
    return layer.unionByName(in_edges.join(out_edges, "via").drop("via"))


def _compute_bypass_costs(edges: DataFrame) -> DataFrame:
    out_degree = F.count_if("outgoing")
    in_degree = F.count_if(~F.col("outgoing"))
    cost = out_degree.cast("double") * in_degree
    return explode_endpoints(edges).groupBy("node").agg(cost.alias("cost"))


def _select_independent_nodes(
    candidates: DataFrame, edges: DataFrame, seed: int
) -> DataFrame:
    """Select nodes to remove together. If two neighbours need a bypass, defer the costlier one."""

    def build_rank(endpoint: str) -> Column:
        tiebreaker = F.xxhash64(F.lit(seed), endpoint)
        return F.struct(
            F.col(f"{endpoint}_cost").alias("cost"),
            tiebreaker,
            F.col(endpoint).alias("node"),
        )

    deferred_nodes = (
        with_endpoint_values(edges, candidates, "cost")
        .where((F.col("src_cost") > 0) & (F.col("dst_cost") > 0))
        .select(F.greatest(build_rank("src"), build_rank("dst")).node.alias("node"))
    )
    return candidates.join(deferred_nodes, "node", "left_anti")
