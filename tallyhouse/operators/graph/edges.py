"""Helpers shared by the graph algorithms."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizes import is_broadcastable
from tallyhouse.operators.skew import SALT, HotKeys


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and drop self-loops."""
    return edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()


def to_undirected_edges(
    edges: DataFrame, src_col: str = "src", dst_col: str = "dst"
) -> DataFrame:
    """Normalize edges so that ``src < dst``, dropping duplicates and self-loops."""
    endpoints = F.least(src_col, dst_col).alias("src"), F.greatest(
        src_col, dst_col
    ).alias("dst")
    return simplify_edges(edges.select(*endpoints))


def explode_endpoints(edges: DataFrame) -> DataFrame:
    """Emit one row per edge endpoint: the ``node``, the ``other`` end and an ``outgoing`` flag."""

    def build_endpoint(node_col: str, other_col: str) -> Column:
        outgoing = F.lit(node_col == "src").alias("outgoing")
        return F.struct(
            F.col(node_col).alias("node"), F.col(other_col).alias("other"), outgoing
        )

    endpoints = F.inline(
        F.array(build_endpoint("src", "dst"), build_endpoint("dst", "src"))
    )
    return edges.select(
        endpoints, *(name for name in edges.columns if name not in ("src", "dst"))
    )


def with_endpoint_values(
    edges: DataFrame, nodes: DataFrame, value_col: str
) -> DataFrame:
    """Join ``value_col`` from ``nodes`` to edges as ``src_<value_col>`` and ``dst_<value_col>``."""
    for endpoint in ("src", "dst"):
        values = nodes.select(
            F.col("node").alias(endpoint),
            F.col(value_col).alias(f"{endpoint}_{value_col}"),
        )
        edges = lookup_join(edges, values, [endpoint])
    return edges


def apply_root_merges(members: DataFrame, merges: DataFrame) -> DataFrame:
    """Reassign each ``node`` in ``members`` to the ``root`` that its current root merged into."""
    root_mapping = merges.select(
        F.col("node").alias("root"), F.col("root").alias("onward")
    )
    joined = lookup_join(members, root_mapping, ["root"])
    return joined.select("node", F.coalesce("onward", "root").alias("root"))


def label_by_min_node(members: DataFrame, label_col: str) -> DataFrame:
    """Label each ``node``, in ``label_col``, with the smallest node ID that shares its ``root``."""
    labels = members.groupBy("root").agg(F.min("node").alias(label_col))
    return lookup_join(members, labels, ["root"]).drop("root")


@contextmanager
def repeated_join(
    edges: DataFrame, like: DataFrame, how: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``edges`` on ``src`` without reshuffling them on every call.

    ``like`` is representative of the tables to be joined. If it is too large to broadcast, the
    edges are salted, repartitioned and cached. Cached partitions lost to an executor failure are
    recomputed from the stored edges.
    """
    if is_broadcastable(like):
        yield lambda nodes: edges.join(nodes, "src", how)
        return
    hot_keys = HotKeys.of(edges, ["src"])
    join_keys = ["src", SALT]
    cached_edges = (
        hot_keys.spread(edges)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        yield lambda nodes: cached_edges.join(hot_keys.replicate(nodes), join_keys, how)
    finally:
        cached_edges.unpersist()
