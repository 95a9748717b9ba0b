"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Every node merges into the node with the lowest hash among itself and its neighbours. This shrinks
the graph by a constant factor regardless of topology, so even a chain of n nodes needs only about
log n iterations. On alternate iterations a node must choose a neighbour, which contracts all leaves
of a star at once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph.edges import (
    explode_endpoints,
    apply_root_merges,
    label_by_min_node,
    to_undirected_edges,
    with_endpoint_values,
)
from tallyhouse.workspace import ScratchSpace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node ID in its ``component``.

    Edge direction and self-loops are ignored.
    """
    with ScratchSpace(edges.sparkSession, "components") as scratch:
        edges, edge_count = scratch.store_counted(to_undirected_edges(edges))
        merge_history = []
        while edge_count or not merge_history:
            merge_history.append(_find_representatives(edges, seed=len(merge_history)))
            labelled_edges = with_endpoint_values(edges, merge_history[-1], "root")
            edges, edge_count = scratch.store_counted(
                to_undirected_edges(labelled_edges, "src_root", "dst_root")
            )

        members = merge_history.pop()
        for earlier_merges in reversed(merge_history):
            members = apply_root_merges(earlier_merges, members)
        return materialize(label_by_min_node(scratch.store(members), "component"))


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return the ``root`` that each ``node`` merges into in this iteration."""
    neighbour_rank = F.xxhash64(F.lit(seed), "other")
    node_rank = neighbour_rank if seed % 2 else F.xxhash64(F.lit(seed), "node")
    candidate = F.when(node_rank < neighbour_rank, F.col("node")).otherwise(
        F.col("other")
    )
    root = F.min_by(candidate, F.least(node_rank, neighbour_rank))
    return explode_endpoints(edges).groupBy("node").agg(root.alias("root"))
