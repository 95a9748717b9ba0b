"""Modularity-based community detection, merging bottom-up as in Borůvka's algorithm.

At each level, every community picks the neighbour with the highest modularity gain, and the
resulting trees become the next level's communities. Merges follow edges, so every community is
connected. The number of communities with a positive gain at least halves per level.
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
from tallyhouse.operators.graph.forests import find_forest_roots
from tallyhouse.workspace import ScratchSpace, materialize


def communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node ID in its ``community``.

    Edges are treated as undirected and deduplicated. Merging stops at the first level that improves
    modularity by no more than ``min_gain``; a level that would lower it is discarded. The result is
    deterministic.
    """
    with ScratchSpace(edges.sparkSession, "communities") as scratch:
        graph, edge_count = scratch.store_counted(
            to_undirected_edges(edges).withColumn("weight", F.lit(1))
        )
        degrees, modularity = _compute_degrees_and_modularity(
            graph, edge_count, scratch
        )
        members = degrees.select("node", F.col("node").alias("root"))

        gain = 1.0
        while edge_count and gain > min_gain:
            merges = find_forest_roots(
                _find_best_merge_targets(graph, degrees, edge_count), scratch
            )
            graph = scratch.store(_contract_graph(graph, merges))
            degrees, new_modularity = _compute_degrees_and_modularity(
                graph, edge_count, scratch
            )
            gain, modularity = new_modularity - modularity, new_modularity
            if gain > 0:
                members = apply_root_merges(members, merges)
        return materialize(label_by_min_node(scratch.store(members), "community"))


def _compute_degrees_and_modularity(
    graph: DataFrame, edge_count: int, scratch: ScratchSpace
) -> tuple[DataFrame, float]:
    """Return each community's ``degree`` and the modularity. Self-loops are internal edges."""
    internal_weight = F.when(
        F.col("node") == F.col("other"), F.col("weight")
    ).otherwise(0)
    degrees = (
        explode_endpoints(graph)
        .groupBy("node")
        .agg(F.sum("weight").alias("degree"), F.sum(internal_weight).alias("inside"))
    )
    # Use exact integers so that the sum, and thus the stopping point, is independent of task order.
    total_degree = 2 * edge_count
    degree = F.col("degree").cast("decimal(18,0)")
    contribution = (
        F.col("inside").cast("decimal(18,0)") * total_degree - degree * degree
    )
    degrees, numerator = scratch.store_measured(degrees, F.sum(contribution))
    return degrees, float(numerator) / total_degree**2 if edge_count else 0.0


def _find_best_merge_targets(
    graph: DataFrame, degrees: DataFrame, edge_count: int
) -> DataFrame:
    """Return each community's neighbour with the highest positive gain, if any, as ``parent``."""
    expected_weight = F.col("src_degree") / (2 * edge_count) * F.col("dst_degree")
    candidates = (
        with_endpoint_values(
            graph.where(F.col("src") != F.col("dst")), degrees, "degree"
        )
        .withColumn("gain", F.col("weight") - expected_weight)
        .where(F.col("gain") > 0)
        .select("src", "dst", "gain", F.xxhash64("src", "dst").alias("tiebreak"))
    )
    return (
        explode_endpoints(candidates)
        .groupBy("node")
        .agg(F.max(F.struct("gain", "tiebreak", "other")).other.alias("parent"))
    )


def _contract_graph(graph: DataFrame, merges: DataFrame) -> DataFrame:
    src = F.coalesce("src_root", "src")
    dst = F.coalesce("dst_root", "dst")
    return (
        with_endpoint_values(graph, merges, "root")
        .groupBy(F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst"))
        .agg(F.sum("weight").alias("weight"))
    )
