"""Token-group matrix: small groups of similar sets, each stored with the union of its tokens.

Sets are bucketed by MinHash. A large cluster of near-duplicates would still span many groups that
need pairwise comparison, so each set is first assigned to a leader it is verified to be similar to.
Groups whose members share one leader need no comparison, making the cost linear in cluster size.
Grouping quality affects the cost of a join, never its result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice, starmap
from operator import attrgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import from_binary_array, mix64, concat_ranges
from tallyhouse.llm.row_streams import map_row_streams
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import ScratchSpace

# ``incidence`` is a bit matrix of members by ``union`` tokens. ``probes`` and ``index`` hold the
# tokens in the members' long and short prefixes. ``sole_leader`` is null unless all members
# share the same leader.
_GROUP_SCHEMA = (
    "sole_leader long, min_size long, max_size long, probes array<long>, index array<long>, "
    "union binary, incidence binary, leaders array<long>, sizes array<long>"
)

# A group is full once it reaches either the member limit or the total token limit.
MAX_GROUP_MEMBERS, MAX_GROUP_TOKENS = 256, 1 << 16

# Maximum leaders compared per set, and the new followers one leader needs to trigger another pass.
_LEADERS_TRIED, _CROWD = 8, 4 * MAX_GROUP_MEMBERS
_PASS_SCHEMA = (
    "bucket long, doc_id long, size long, commonness double, tokens binary, led long, won long, "
    "leader long"
)


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity, stored as an integer percentage to keep comparisons exact."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("A similarity is above 0 and at most 100 percent.")

    def is_met(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets with the given sizes and overlap meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between a set of this size and any similar set."""
        return -(-self.percent * size // 100)

    def least_overlap_with_larger(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with any similar set of equal or greater size."""
        return -(-2 * self.percent * size // (100 + self.percent))


@dataclass
class _Candidate:
    """A candidate leader for ``led`` sets (itself included), plus ``won`` gained in this pass."""

    bucket: int
    doc_id: int
    size: int
    commonness: float
    tokens: bytes
    led: int
    won: int = 0

    def is_similar(self, other: Self, threshold: JaccardThreshold) -> bool:
        token_sets = (
            np.frombuffer(candidate.tokens, np.int64) for candidate in (self, other)
        )
        overlap = len(np.intersect1d(*token_sets, assume_unique=True))
        return threshold.is_met(overlap, self.size, other.size)

    def row(self, leader: Self) -> tuple:
        tokens = self.tokens if leader is self else None
        fields = self.bucket, self.doc_id, self.size, self.commonness, tokens
        return *fields, self.led + self.won, self.won, leader.doc_id


class _Member(NamedTuple):
    bucket: int
    leader: int
    size: int
    tokens: bytes


def assign_leaders(
    token_sets: DataFrame, threshold: JaccardThreshold, scratch: ScratchSpace
) -> DataFrame:
    """Map each ``doc_id`` to a directly or transitively linked ``leader`` and its ``bucket``.

    A document may be its own leader. Each pass reduces a cluster to about one leader per partition,
    and only leaders enter the next, so the pass count is logarithmic in the largest cluster's size.
    """
    leaders = token_sets.withColumn("led", F.lit(1))
    pass_assignments = []
    max_new_followers = _CROWD
    while max_new_followers >= _CROWD or len(pass_assignments) < 2:
        pass_result = _run_leader_pass(leaders, threshold, seed=len(pass_assignments))
        pass_result, max_new_followers = scratch.store_measured(
            pass_result, F.zeroifnull(F.max("won"))
        )
        leaders = pass_result.where(F.col("tokens").isNotNull())
        agg_exprs = F.min("leader").alias("leader"), F.min("bucket").alias("bucket")
        pass_assignments.append(pass_result.groupBy("doc_id").agg(*agg_exprs))

    assignments = pass_assignments.pop()
    for previous_pass in reversed(pass_assignments):
        edges = previous_pass.select("doc_id", F.col("leader").alias("via"))
        assignments = lookup_join(
            edges, assignments.withColumnRenamed("doc_id", "via"), ["via"]
        )
        assignments = assignments.drop("via")
    return assignments


def build_token_group_matrix(
    members: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Build one row per ``group_id``, splitting large buckets into many groups across tasks.

    Groups whose members share a single leader are marked ``connected`` and form that leader's
    ``family``. Any other group is its own family, as a bucket may be large only due to boilerplate.
    """

    def build_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, bucket in groupby(map(_Member._make, rows), attrgetter("bucket")):
            while group := _take_next_group(bucket):
                yield _build_group_row(group, threshold)

    sort_keys = ["bucket", "leader", "doc_id"]
    sorted_members = members.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return (
        map_row_streams(
            sorted_members.select(*_Member._fields), build_groups, _GROUP_SCHEMA
        )
        .withColumn("group_id", F.monotonically_increasing_id())
        .withColumn("family", F.coalesce("sole_leader", "group_id"))
        .withColumn("connected", F.isnotnull("sole_leader"))
    )


def _run_leader_pass(
    token_sets: DataFrame, threshold: JaccardThreshold, seed: int
) -> DataFrame:
    def assign_partition_leaders(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, bucket in groupby(starmap(_Candidate, rows), attrgetter("bucket")):
            leaders: list[_Candidate] = []
            for candidate in bucket:
                matches = (
                    other for other in leaders if other.is_similar(candidate, threshold)
                )
                if leader := next(matches, None):
                    leader.won += candidate.led
                    yield candidate.row(leader)
                else:
                    yield from (
                        evicted.row(evicted)
                        for evicted in leaders[_LEADERS_TRIED - 1 :]
                    )
                    leaders[_LEADERS_TRIED - 1 :] = [candidate]
            yield from (remaining.row(remaining) for remaining in leaders)

    bucket = _minhash(threshold, seed).alias("bucket")
    candidates = token_sets.select(
        bucket, "doc_id", "size", "commonness", "tokens", "led"
    )
    # Spread large buckets across tasks, but co-locate the few sets that lead entire groups.
    split_key = F.when(F.col("led") < MAX_GROUP_MEMBERS, F.col("doc_id"))
    partitioned = candidates.repartitionByRange("bucket", split_key)
    # Prefer the set with the most frequent tokens as leader, since it is most likely the original.
    sorted_candidates = partitioned.sortWithinPartitions(
        "bucket", F.desc("commonness"), "tokens", "doc_id"
    )
    return map_row_streams(sorted_candidates, assign_partition_leaders, _PASS_SCHEMA)


def _minhash(threshold: JaccardThreshold, seed: int) -> Column:
    """Compute the MinHash of a set's most frequent tokens; near-duplicates differ in rare ones."""

    def minhash_batch(sizes: pa.Array, token_sets: pa.Array) -> pa.Array:
        tokens, offsets = from_binary_array(token_sets, np.uint64)
        lengths = threshold.least_overlap(sizes.to_numpy())
        hashes = mix64(
            tokens[concat_ranges(offsets[1:] - lengths, lengths)] + np.uint64(seed)
        )
        return pa.array(
            np.minimum.reduceat(hashes, np.cumsum(lengths) - lengths).view(np.int64)
        )

    return F.arrow_udf(minhash_batch, "long")("size", "tokens")


def _take_next_group(bucket: Iterator[_Member]) -> list[_Member]:
    group, n_tokens = [], 0
    for member in islice(bucket, MAX_GROUP_MEMBERS):
        group.append(member)
        n_tokens += member.size
        if n_tokens >= MAX_GROUP_TOKENS:
            break
    return group


def _build_group_row(group: list[_Member], threshold: JaccardThreshold) -> tuple:
    token_sets = [np.frombuffer(member.tokens, np.int64) for member in group]
    sizes, lengths = np.array(
        [(member.size, len(member.tokens) // 8) for member in group]
    ).T
    union, col_indices = np.unique(np.concatenate(token_sets), return_inverse=True)
    row_indices = np.repeat(np.arange(len(group)), lengths)
    incidence = np.zeros((len(group), len(union)), bool)
    incidence[row_indices, col_indices] = True

    # Prefix filter: the entire overlap of two similar sets lies at or after their rarest shared token.
    suffix_lengths = np.cumsum(lengths)[row_indices] - np.arange(len(row_indices))
    probes, index = (
        union[np.unique(col_indices[suffix_lengths >= min_overlap(sizes)[row_indices]])]
        for min_overlap in (
            threshold.least_overlap,
            threshold.least_overlap_with_larger,
        )
    )
    leaders = [member.leader for member in group]
    sole_leader = leaders[0] if leaders[0] == leaders[-1] else None
    matrix = union.tobytes(), np.packbits(incidence, axis=1).tobytes()
    return sole_leader, sizes.min(), sizes.max(), probes, index, *matrix, leaders, sizes
