"""Earliest-arrival search in a temporal graph, where each edge is valid on a single day."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import union_by_name
from tallyhouse.operators.graph.edges import explode_endpoints, repeated_join
from tallyhouse.operators.graph.reachability import reachable
from tallyhouse.operators.joins import drop_null_rows
from tallyhouse.workspace import ScratchSpace, materialize


def find_earliest_arrivals(
    edges: DataFrame, sources: DataFrame, direct_hops: int = 16
) -> DataFrame:
    """Return each ``node`` reachable from ``sources`` with its earliest arrival ``day``.

    ``sources`` has one row per ``node`` with its start ``day``. An edge reaches its ``dst`` on the
    edge's ``day``, provided that its ``src`` was reached on or before that day.

    Paths may be of any length. The search advances one hop per iteration, which converges quickly
    on most graphs. If it has not converged after ``direct_hops``, it falls back to a more expensive
    method whose iteration count is only logarithmic in the length of a chain.
    """
    with ScratchSpace(edges.sparkSession, "arrivals") as scratch:
        edges = scratch.store(edges.select("src", "dst", "day").distinct())
        arrivals, improved_count = scratch.store_counted(
            sources.withColumn("improved", F.lit(True))
        )
        with repeated_join(edges, like=edges.select("src"), how="inner") as join_edges:
            for _ in range(direct_hops):
                if not improved_count:
                    break
                new_arrivals = _expand_frontier(join_edges, arrivals)
                arrivals, improved_count = scratch.store_measured(
                    new_arrivals, F.count_if("improved")
                )
        arrivals = arrivals.select("node", "day")
        return materialize(
            _search_time_expanded_graph(edges, arrivals) if improved_count else arrivals
        )


def _expand_frontier(
    join_edges: Callable[[DataFrame], DataFrame], arrivals: DataFrame
) -> DataFrame:
    """Relax the outgoing edges of nodes whose arrival day improved in the previous iteration."""
    frontier = arrivals.where("improved").select(
        F.col("node").alias("src"), F.col("day").alias("since")
    )
    candidates = (
        join_edges(frontier)
        .where(F.col("day") >= F.col("since"))
        .select(F.col("dst").alias("node"), F.col("day").alias("offer"))
    )
    earliest_day = F.least(F.min("day"), F.min("offer"))
    return (
        union_by_name([arrivals, candidates])
        .groupBy("node")
        .agg(
            earliest_day.alias("day"),
            (~earliest_day.eqNullSafe(F.min("day"))).alias("improved"),
        )
    )


def _search_time_expanded_graph(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute earliest arrivals by reachability over a time-expanded graph of (node, day) states.

    In addition to the input edges, each state links to its node's next state, and a virtual root
    links to the sources. A node has at most one state per day, so the date range bounds the size of
    each window partition.
    """

    def build_state(node: Column, day: Column) -> Column:
        return F.struct(node.alias("id"), day.alias("day"))

    node, day = F.col("node"), F.col("day")
    root = build_state(
        F.lit(None).cast(sources.schema["node"].dataType), F.lit(None).cast("date")
    )
    states = (
        explode_endpoints(edges).select("node", "day").unionByName(sources).distinct()
    )
    wait_edges = states.withColumn(
        "next_day", F.lead("day").over(Window.partitionBy("node").orderBy("day"))
    )
    edge_dfs = [
        edges.select(build_state(F.col("src"), day), build_state(F.col("dst"), day)),
        drop_null_rows(wait_edges, "next_day").select(
            build_state(node, day), build_state(node, F.col("next_day"))
        ),
        sources.select(root, build_state(node, day)),
    ]
    return (
        reachable(union_by_name(df.toDF("src", "dst") for df in edge_dfs), root)
        .groupBy(F.col("node.id").alias("node"))
        .agg(F.min("node.day").alias("day"))
    )
