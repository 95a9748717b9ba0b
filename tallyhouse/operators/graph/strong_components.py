"""Strongly connected components of a directed graph.

Intermediate results identify each component by an arbitrary representative, its ``leader``. Only
non-leader nodes have an assignment row; a node without one is the leader of its own component,
which may be a singleton.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import union_by_name
from tallyhouse.operators.graph.components import connected_components
from tallyhouse.operators.graph.edges import (
    explode_endpoints,
    apply_root_merges,
    with_endpoint_values,
)
from tallyhouse.operators.graph.reduction import MAX_BYPASS_EDGES, reduce_graph
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import ScratchSpace, materialize

# Number of random node rankings, and of hops in each direction, used to detect short cycles.
_RANKINGS, _SHORT_STEPS = 8, 2
# Contract short cycles if they cover this fraction of the core, so it shrinks by a constant factor.
_CONTRACTION_THRESHOLD = 0.25


def strong_components(
    edges: DataFrame, max_bypass_edges: int = MAX_BYPASS_EDGES
) -> DataFrame:
    """Return ``node``, ``component`` (its smallest node ID) and ``size``, excluding singletons."""
    with ScratchSpace(edges.sparkSession, "strong-components") as scratch:
        assignments = _assign_components(edges, scratch, max_bypass_edges)
        components = assignments.groupBy("leader").agg(
            F.min(F.least("node", "leader")).alias("component"),
            (F.count("*") + 1).alias("size"),
        )
        members = lookup_join(assignments, components, ["leader"]).drop("leader")
        return materialize(
            members.unionByName(components.withColumnRenamed("leader", "node"))
        )


def _assign_components(
    edges: DataFrame, scratch: ScratchSpace, max_bypass_edges: int
) -> DataFrame:
    layers, core = reduce_graph(edges, scratch, max_bypass_edges)
    if core.isEmpty():
        assignments = core.toDF("node", "leader")
    else:
        cycles, cycle_fraction = scratch.store_measured(
            _find_short_cycles(core), F.avg(F.sign(F.size("mates")))
        )
        if cycle_fraction >= _CONTRACTION_THRESHOLD:
            assignments = _assign_by_contraction(
                core, cycles, scratch, max_bypass_edges
            )
        else:
            assignments = _assign_core_components(core, scratch, max_bypass_edges)
    for layer in reversed(layers):
        assignments = scratch.store(
            assignments.unionByName(_assign_bypassed_nodes(layer, assignments))
        )
    return assignments


def _assign_bypassed_nodes(layer: DataFrame, assignments: DataFrame) -> DataFrame:
    """Assign each bypassed node to the component, if any, that it has edges both to and from."""
    node_cost = F.when(F.col("outgoing"), F.col("src_cost")).otherwise(
        F.col("dst_cost")
    )
    neighbours = explode_endpoints(layer).where(node_cost > 0)
    return (
        lookup_join(
            neighbours, assignments.withColumnRenamed("node", "other"), ["other"]
        )
        .groupBy("node", F.coalesce("leader", "other").alias("leader"))
        .agg((F.bool_or("outgoing") & ~F.bool_and("outgoing")).alias("both_ways"))
        .where("both_ways")
        .drop("both_ways")
    )


def _find_short_cycles(core: DataFrame) -> DataFrame:
    """Return each ``node`` with ``mates``, a subset of the other nodes in its component.

    A node is included in ``mates`` if it ranks first among both the nearby ancestors and the nearby
    descendants. In a dense cluster these sets largely overlap, regardless of the cluster's position
    in a long chain.
    """
    endpoints = explode_endpoints(core)
    keys = ["node", "outgoing"]
    label_cols = [f"first_{ranking}" for ranking in range(_RANKINGS)]
    min_hash_aggs = [
        F.min_by(column, F.xxhash64(F.lit(column), column)).alias(column)
        for column in label_cols
    ]
    labels = endpoints.select(
        *keys, *(F.col("node").alias(column) for column in label_cols)
    ).distinct()
    for _ in range(_SHORT_STEPS):
        messages = lookup_join(endpoints, labels, keys, "inner").select(
            "other", "outgoing", *label_cols
        )
        labels = labels.union(messages).groupBy(*keys).agg(*min_hash_aggs)
    has_both_directions = F.count("*") == 2
    matching_labels = (
        F.when(has_both_directions & (F.min(column) == F.max(column)), F.min(column))
        for column in label_cols
    )
    cycle_peers = F.array_remove(
        F.array_distinct(F.array_compact("mates")), F.col("node")
    )
    return (
        labels.groupBy("node")
        .agg(F.array(*matching_labels).alias("mates"))
        .withColumn("mates", cycle_peers)
    )


def _assign_by_contraction(
    core: DataFrame, cycles: DataFrame, scratch: ScratchSpace, max_bypass_edges: int
) -> DataFrame:
    """Contract short cycles and recurse. A chain of dense clusters becomes a simple chain."""
    clusters = connected_components(
        cycles.select("node", F.explode("mates")).toDF("src", "dst")
    )
    endpoints = (
        F.coalesce(f"{endpoint}_component", endpoint).alias(endpoint)
        for endpoint in ("src", "dst")
    )
    contracted_edges = with_endpoint_values(core, clusters, "component").select(
        *endpoints
    )
    assignments = _assign_components(contracted_edges, scratch, max_bypass_edges)
    cluster_members = clusters.where(F.col("node") != F.col("component")).toDF(
        "node", "root"
    )
    return scratch.store(
        assignments.union(
            apply_root_merges(cluster_members, assignments.toDF("node", "root"))
        )
    )


def _assign_core_components(
    core: DataFrame, scratch: ScratchSpace, max_bypass_edges: int
) -> DataFrame:
    """Assign each node its minimum ancestor as leader, if that is also its minimum descendant.

    Nodes that differ in either label cannot share a cycle, so the unresolved nodes split into
    smaller subgraphs, which are solved recursively.
    """

    def get_min_label(downstream: bool) -> Column:
        label = F.min(F.when(F.col("outgoing") == downstream, F.col("label")))
        return F.coalesce(label, F.col("node"))

    label_pair = F.struct(
        get_min_label(True).alias("ancestor"), get_min_label(False).alias("descendant")
    )
    nodes = scratch.store(
        _propagate_min_labels(core, scratch)
        .groupBy("node")
        .agg(label_pair.alias("kin"))
    )
    leader = F.col("kin.ancestor")
    is_resolved = leader == F.col("kin.descendant")
    assignments = nodes.where(is_resolved & (F.col("node") != leader)).select(
        "node", leader.alias("leader")
    )
    labelled_edges = with_endpoint_values(core, nodes.where(~is_resolved), "kin")
    remaining_edges = labelled_edges.where(F.col("src_kin") == F.col("dst_kin"))
    return assignments.unionByName(
        _assign_components(remaining_edges, scratch, max_bypass_edges)
    )


def _propagate_min_labels(core: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Propagate the minimum ``label`` to each ``node``, separately in each edge direction."""
    endpoints = explode_endpoints(core)
    keys = ["node", "outgoing"]
    initial_cols = {"label": F.col("node"), "changed": F.lit(True)}
    labels = scratch.store(endpoints.select(*keys).distinct().withColumns(initial_cols))
    current_label = F.coalesce(F.min("label"), F.col("node"))
    candidate_label = F.min("offer")
    changed = True
    while changed:
        messages = lookup_join(
            endpoints, labels.where("changed"), keys, "inner"
        ).select(
            F.col("other").alias("node"), "outgoing", F.col("label").alias("offer")
        )
        new_labels = (
            union_by_name([labels, messages])
            .groupBy(*keys)
            .agg(
                F.least(current_label, candidate_label).alias("label"),
                (candidate_label < current_label).alias("changed"),
            )
        )
        labels, changed = scratch.store_measured(new_labels, F.count_if("changed"))
    return labels
