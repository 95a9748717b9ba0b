"""Finding the roots of a forest by pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import ScratchSpace

_JUMPS_PER_PASS = 4


def find_forest_roots(parents: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the ``root`` of every ``node``, given each node's ``parent`` in ``parents``.

    Each tree ends in two nodes that point at each other; the smaller one is its root. Each
    iteration multiplies the distance a pointer spans, so it takes O(log depth) iterations.
    """
    node = F.col("node")
    root = F.col("root")
    next_pointer = F.col("onward")
    pointers = scratch.store(parents.select(node, F.col("parent").alias("root")))
    initial_root = F.when((next_pointer == node) & (node < root), node).otherwise(root)
    pointers = _lookup_next_pointer(pointers, pointers).select(
        node, initial_root.alias("root")
    )

    jump_cols = [
        node,
        next_pointer.alias("root"),
        (next_pointer != root).alias("moved"),
    ]
    changed = True
    while changed:
        new_pointers = pointers
        for _ in range(_JUMPS_PER_PASS):
            new_pointers = _lookup_next_pointer(new_pointers, pointers).select(
                *jump_cols
            )
        pointers, changed = scratch.store_measured(new_pointers, F.count_if("moved"))
    return pointers.drop("moved")


def _lookup_next_pointer(df: DataFrame, pointers: DataFrame) -> DataFrame:
    """Add the node that each row's ``root`` points to, as ``onward``."""
    next_pointers = pointers.select(
        F.col("node").alias("root"), F.col("root").alias("onward")
    )
    return lookup_join(df, next_pointers, ["root"])
