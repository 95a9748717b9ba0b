"""Single-source reachability in a directed graph, over paths of any length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph.reduction import (
    MAX_BYPASS_EDGES,
    reduce_graph,
    add_bypass_edges,
)
from tallyhouse.operators.joins import drop_null_rows, lookup_join
from tallyhouse.workspace import ScratchSpace, materialize


def reachable(
    edges: DataFrame, root: Column, max_bypass_edges: int = MAX_BYPASS_EDGES
) -> DataFrame:
    """Return every ``node`` reachable from the constant ``root``, excluding the root itself.

    Runs a breadth-first search on the core of the reduced graph. A node removed during reduction is
    reachable if any of its predecessors at the time of removal is reachable.
    """
    with ScratchSpace(edges.sparkSession, "reachable") as scratch:
        layers, core = reduce_graph(edges, scratch, max_bypass_edges, keep=root)
        visited = frontier = edges.sparkSession.range(1, numPartitions=1).select(
            root.alias("node")
        )
        has_new_nodes = True
        while has_new_nodes:
            new_nodes = _get_successors(core, frontier).join(
                visited, "node", "left_anti"
            )
            frontier, has_new_nodes = scratch.store_counted(new_nodes)
            visited = visited.unionByName(frontier)
        for layer in reversed(layers):
            edges_to_removed = drop_null_rows(add_bypass_edges(layer), "dst_cost")
            visited = visited.unionByName(
                scratch.store(_get_successors(edges_to_removed, visited))
            )
        return materialize(visited.where(F.col("node") != root))


def _get_successors(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    out_edges = lookup_join(edges, nodes.toDF("src"), ["src"], "left_semi")
    return out_edges.select(F.col("dst").alias("node")).distinct()
