"""Weighted PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph.edges import repeated_join
from tallyhouse.operators.joins import salted_lookup_join
from tallyhouse.workspace import ScratchSpace, materialize


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return the ``score`` of each ``node`` after one or more iterations from uniform scores.

    ``edges`` must connect ``nodes`` and have a positive ``weight``. A node distributes its score
    over its outgoing edges in proportion to their weights. Dangling nodes distribute theirs
    uniformly over all nodes.

    Only contributions received over edges are stored. The remaining base score is the same for all
    nodes and, since scores sum to 1, can be derived from the total of those contributions.
    """
    with ScratchSpace(nodes.sparkSession, "pagerank") as scratch:
        nodes, node_count = scratch.store_counted(nodes)
        uniform_score = 1 / max(node_count, 1)
        edges = scratch.store(edges)
        out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
        share = (damping * F.col("weight") / F.col("outflow")).alias("share")
        links = scratch.store(
            salted_lookup_join(edges, out_weights, ["src"]).select("src", "dst", share)
        )

        def propagate_scores(
            scored_links: DataFrame, score: Column
        ) -> tuple[DataFrame, Column]:
            incoming_score = F.sum(F.col("share") * score).alias("received")
            aggregated = scored_links.groupBy(F.col("dst").alias("src")).agg(
                incoming_score
            )
            contributions, total_contribution = scratch.store_measured(
                aggregated, F.sum("received")
            )
            base_score = (1 - (total_contribution or 0)) * uniform_score
            return contributions, F.coalesce("received", F.lit(0.0)) + base_score

        contributions, score = propagate_scores(links, F.lit(uniform_score))
        with repeated_join(links, like=contributions, how="left") as join_links:
            for _ in range(iterations - 1):
                contributions, score = propagate_scores(
                    join_links(contributions), score
                )

        scored_nodes = nodes.join(
            contributions.withColumnRenamed("src", "node"), "node", "left"
        )
        return materialize(scored_nodes.select("node", score.alias("score")))
