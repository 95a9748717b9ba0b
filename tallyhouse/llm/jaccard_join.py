"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar documents are partitioned into groups, and each group's token union is stored (Li, Yu
and Koudas, "LES3", VLDB 2021). A document's overlap with the union is an upper bound on its overlap
with any member, so members are compared only in groups whose bound meets the threshold.

Prefix filtering avoids computing the bound for every group: two similar sets must share one of
their rarest tokens, so the matrix columns for those tokens identify the candidate groups.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import staging
from tallyhouse.llm.shingle_sets import build_ranked_shingle_sets
from tallyhouse.llm.token_groups import (
    JaccardThreshold,
    assign_leaders,
    build_token_group_matrix,
)
from tallyhouse.operators.graph.components import connected_components
from tallyhouse.operators.graph.edges import (
    apply_root_merges,
    label_by_min_node,
    to_undirected_edges,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizes import get_shuffle_partitions
from tallyhouse.workspace import ScratchSpace, materialize


class NearDuplicates(NamedTuple):
    """The ``classes`` from :func:`near_duplicate_classes` and the underlying similarity graph.

    ``members`` maps each non-null ``doc_id`` to a ``leader``: either itself or a document it is
    directly or transitively linked to. ``links`` has one row, with ``src`` < ``dst``, for any two
    leaders that have a pair of similar members. The leaders themselves need not be similar.
    """

    classes: DataFrame
    members: DataFrame
    links: DataFrame


def find_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 80, *, all_pairs: bool = False
) -> NearDuplicates:
    """Return the components from :func:`near_duplicate_classes` with their members and links.

    With ``all_pairs``, every document is its own leader, so the links are exactly the pairs of
    similar documents. Link count and cost are then quadratic in the size of a duplicate cluster.
    """
    with staging(docs.sparkSession, "jaccard") as scratch:
        result = _similarity_join(
            docs, width, JaccardThreshold(min_percent), scratch, all_pairs
        )
        return NearDuplicates(*map(materialize, result))


def near_duplicate_classes(
    docs: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the ``doc_id``, distinct shingle count and ``component_id`` for each row.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``min_percent``. Each connected component is labelled with its smallest document id.

    Null texts and texts without words have no shingles or links. Rows with a null id have no links
    and a null component. Rows that share an id are treated as one document, with the links of all
    their texts. Empty input returns no rows.
    """
    with staging(docs.sparkSession, "jaccard") as scratch:
        return materialize(
            _similarity_join(
                docs, width, JaccardThreshold(min_percent), scratch
            ).classes
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep rows whose id is null or the smallest in its component, preserving all columns."""
    classes = near_duplicate_classes(docs, width, min_percent)
    duplicate_ids = materialize(
        classes.where("doc_id != component_id").select("doc_id")
    )
    keyed_docs = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("doc"))
    return lookup_join(keyed_docs, duplicate_ids, ["doc_id"], "left_anti").select(
        "doc.*"
    )


def find_candidate_family_pairs(matrix: DataFrame) -> DataFrame:
    """Return family pairs that may contain similar sets, with the larger set in ``asking``."""

    def build_inverted_index(tokens_col: str, side: str) -> DataFrame:
        size_bounds = F.min("min_size").alias(f"{side}_min"), F.max("max_size").alias(
            f"{side}_max"
        )
        family = F.struct("family", "connected").alias(side)
        exploded = matrix.withColumn("token", F.explode(tokens_col))
        return (
            exploded.groupBy("token", "family", "connected")
            .agg(*size_bounds)
            .withColumn(side, family)
        )

    return (
        build_inverted_index("probes", "asking")
        .join(build_inverted_index("index", "asked"), "token")
        .where("asking_max >= asked_min AND (asking != asked OR NOT asking.connected)")
        .select("asking", "asked")
        .distinct()
    )


def _similarity_join(
    docs: DataFrame,
    width: int,
    threshold: JaccardThreshold,
    scratch: ScratchSpace,
    all_pairs: bool = False,
) -> NearDuplicates:
    """Return lazy DataFrames backed by ``scratch``, so unused results are never computed."""
    shingle_sets = scratch.store(
        build_ranked_shingle_sets(docs, width, threshold.percent)
    )
    sets_with_id = shingle_sets.where(F.col("doc_id").isNotNull())
    nonempty_sets = sets_with_id.where(F.length("tokens") > 0)
    leaders = scratch.store(assign_leaders(nonempty_sets, threshold, scratch))
    if all_pairs:
        leaders = leaders.withColumn("leader", F.col("doc_id"))
    matrix = scratch.store(
        build_token_group_matrix(
            lookup_join(nonempty_sets, leaders, ["doc_id"]), threshold
        )
    )
    links = scratch.store(to_undirected_edges(_build_leader_edges(matrix, threshold)))
    root_merges = connected_components(links).toDF("node", "root")
    initial_roots = leaders.select(
        F.col("doc_id").alias("node"), F.col("leader").alias("root")
    )
    components = label_by_min_node(
        apply_root_merges(initial_roots, root_merges), "component"
    )
    classes = lookup_join(
        shingle_sets, components.toDF("doc_id", "component"), ["doc_id"]
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
    )
    members = lookup_join(
        sets_with_id.select("doc_id").distinct(), leaders, ["doc_id"]
    ).select("doc_id", F.coalesce("leader", "doc_id").alias("leader"))
    return NearDuplicates(classes, members, links)


def _build_leader_edges(matrix: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Build an edge between the leaders of each pair of similar members."""
    family = F.struct("family", "connected")
    payload = F.struct("union", "incidence", "leaders", "sizes")
    # Pair groups by id first to spread the work for a large family across many tasks.
    pairs = find_candidate_family_pairs(matrix)
    for side in ("asking", "asked"):
        pairs = pairs.join(
            matrix.select(family, "group_id").toDF(side, f"{side}_id"), side
        )
    pairs = pairs.repartition(
        get_shuffle_partitions(matrix.sparkSession), "asking_id", "asked_id"
    )
    for side, payload_col in (("asking_id", "queries"), ("asked_id", "group")):
        pairs = pairs.join(
            matrix.select("group_id", payload).toDF(side, payload_col), side
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["queries"], batch["group"], strict=True)
            sources, targets = np.hstack(
                [_search_group(*pair, threshold) for pair in pairs]
            )
            yield pa.record_batch({"src": sources, "dst": targets})

    return pairs.select("queries", "group").mapInArrow(
        search_partition, "src long, dst long"
    )


def _search_group(
    queries: pa.Scalar, group: pa.Scalar, threshold: JaccardThreshold
) -> np.ndarray:
    """Return a 2 x N array of leader edges for similar query-member pairs, without self-loops."""
    unions = (
        np.frombuffer(side["union"].as_buffer(), np.int64) for side in (queries, group)
    )
    _, query_token_idx, group_token_idx = np.intersect1d(
        *unions, assume_unique=True, return_indices=True
    )
    query_sizes, member_sizes = (
        side["sizes"].values.to_numpy() for side in (queries, group)
    )

    query_incidence = _unpack_incidence_matrix(queries)[:, query_token_idx]
    upper_bounds = query_incidence.sum(axis=1, dtype=np.int64)
    best_case_sizes = np.maximum(upper_bounds, member_sizes.min())
    candidates = np.flatnonzero(
        threshold.is_met(upper_bounds, query_sizes, best_case_sizes)
    )
    if not len(candidates):
        return np.zeros((2, 0), np.int64)

    member_incidence = _unpack_incidence_matrix(group)[:, group_token_idx]
    overlaps = query_incidence[candidates].astype(
        np.float64
    ) @ member_incidence.T.astype(np.float64)
    is_similar = threshold.is_met(overlaps, query_sizes[candidates, None], member_sizes)
    rows, columns = np.nonzero(is_similar)
    query_leaders, member_leaders = (
        side["leaders"].values.to_numpy() for side in (queries, group)
    )
    edges = np.array([query_leaders[candidates[rows]], member_leaders[columns]])
    return np.unique(edges[:, edges[0] != edges[1]], axis=1)


def _unpack_incidence_matrix(group: pa.Scalar) -> np.ndarray:
    packed = np.frombuffer(group["incidence"].as_buffer(), np.uint8)
    return np.unpackbits(packed.reshape(len(group["sizes"]), -1), axis=1)
