"""Build per-document word shingle sets, with shared shingles ordered rarest first.

Each shingle is represented by a 64-bit hash, called a token. Counting with one row per token would
shuffle several times the corpus size. Instead, documents are hash-partitioned into blocks, and each
block packs its distinct tokens and their counts into one row per token range. These partial counts
are aggregated by range, and the totals are cogrouped with their blocks. The query plan is the same
for any input size.

Within a range, a token is identified by its low 32 bits. Collisions only overestimate frequencies,
consistently across blocks, so they may add comparisons but cannot cause false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    run_offsets,
    span_hashes,
)
from tallyhouse.llm.texts import TextBlock, block_slices, sanitize_text
from tallyhouse.operators.sizes import get_shuffle_partitions

BLOCK_TEXT_BYTES = 6 << 20

_SET_SCHEMA = "doc_id long, size long, commonness double, tokens binary"
_COUNT_SCHEMA = "token_range long, block long, names binary, counts binary"
_LEVEL_SCHEMA = "token_range long, block long, levels binary"


def build_ranked_shingle_sets(
    docs: DataFrame, width: int, min_shared_percent: int
) -> DataFrame:
    """Return each row's ``doc_id``, shingle set ``size`` and the ``tokens`` shared with other rows.

    The set holds the distinct ``width``-word shingles, with ASCII letters lowercased. A shorter
    text has one shingle, and a text without words has none. Tokens are packed as uint64, rarest
    first, in a global order. ``tokens`` is empty if shared tokens make up less than
    ``min_shared_percent`` of the set, since it cannot then reach that similarity with any other.
    ``commonness`` increases with the mean log document frequency of all shingles in the set.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    n_blocks = (
        1
        + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_TEXT_BYTES
    )
    n_blocks = max(n_blocks, get_shuffle_partitions(docs.sparkSession))

    def group_by_block() -> GroupedData:
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
        return texts.withColumn("block", block_id).groupBy("block")

    def count_tokens(block: pa.Table) -> pa.Table:
        tokens, counts = np.unique(
            shingle_sets(block["text"], width)[0], return_counts=True
        )
        return _pack_counts_by_range(
            tokens, counts, block["block"][0].as_py(), n_ranges=n_blocks
        )

    def rank_tokens(block: pa.Table, packed_levels: pa.Table) -> pa.Table:
        tokens, offsets = shingle_sets(block["text"], width)
        levels = _unpack_frequency_levels(packed_levels)[
            np.unique(tokens, return_inverse=True)[1]
        ]
        sizes = np.diff(offsets)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "size": sizes,
                "commonness": np.diff(lengths_to_offsets(levels)[offsets])
                / np.maximum(sizes, 1),
                "tokens": _sort_shared_tokens_by_rarity(
                    tokens, offsets, levels, min_shared_percent
                ),
            }
        )

    counts = group_by_block().applyInArrow(count_tokens, _COUNT_SCHEMA)
    levels_df = counts.groupBy("token_range").applyInArrow(
        _aggregate_frequency_levels, _LEVEL_SCHEMA
    )
    return (
        group_by_block()
        .cogroup(levels_df.groupBy("block"))
        .applyInArrow(rank_tokens, _SET_SCHEMA)
    )


def shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a ragged array of values and offsets."""
    blocks = (TextBlock(texts[rows].to_pylist()) for rows in block_slices(texts))
    sets = [tokens for block in blocks for tokens in _iter_shingle_sets(block, width)]
    return np.concatenate(sets), lengths_to_offsets(
        np.fromiter(map(len, sets), np.int64)
    )


def _iter_shingle_sets(texts: TextBlock, width: int) -> Iterator[np.ndarray]:
    words = texts.words()
    is_upper = (texts.codes - np.uint32(ord("A"))) < 26
    hashes = words.hashes(texts.codes | (is_upper.view(np.uint8) << 5))
    widths = np.minimum(words.counts(), width)
    n_shingles = (words.counts() - widths + 1) * (widths > 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    tokens = span_hashes(hashes, starts, starts + np.repeat(widths, n_shingles))
    for doc_tokens in np.split(tokens, lengths_to_offsets(n_shingles)[1:-1]):
        doc_tokens.sort()
        yield doc_tokens[run_offsets(doc_tokens)[:-1]]


def _pack_counts_by_range(
    tokens: np.ndarray, counts: np.ndarray, block_id: int, n_ranges: int
) -> pa.Table:
    """Pack a block's sorted ``tokens`` and their ``counts`` into one row per non-empty range."""
    token_ranges = ((tokens >> 32) * np.uint64(n_ranges) >> 32).view(np.int64)
    offsets = run_offsets(token_ranges)
    return pa.table(
        {
            "token_range": token_ranges[offsets[:-1]],
            "block": np.full(len(offsets) - 1, block_id),
            "names": to_binary_array(tokens.astype(np.uint32), offsets),
            "counts": to_binary_array(
                counts.clip(max=2**32 - 1).astype(np.uint32), offsets
            ),
        }
    )


def _aggregate_frequency_levels(counts: pa.Table) -> pa.Table:
    """Sum a range's counts and return each block's log-frequency levels (0 for a total of 1)."""
    fingerprints, offsets = from_binary_array(counts["names"], np.uint32)
    inverse = np.unique(fingerprints, return_inverse=True)[1]
    frequencies = np.bincount(
        inverse, from_binary_array(counts["counts"], np.uint32)[0]
    )
    levels = to_binary_array(
        (4 * np.log2(frequencies)).astype(np.uint8)[inverse], offsets
    )
    return counts.select(["token_range", "block"]).append_column("levels", levels)


def _unpack_frequency_levels(packed_levels: pa.Table) -> np.ndarray:
    """Return the frequency levels of a block's distinct tokens, in sorted token order."""
    return from_binary_array(packed_levels.sort_by("token_range")["levels"], np.uint8)[
        0
    ]


def _sort_shared_tokens_by_rarity(
    tokens: np.ndarray, offsets: np.ndarray, levels: np.ndarray, min_percent: int
) -> pa.Array:
    sizes = np.diff(offsets)
    n_shared = np.diff(lengths_to_offsets(levels > 0)[offsets])
    n_shared[100 * n_shared < min_percent * sizes] = 0
    shared_indices = np.flatnonzero((levels > 0) & np.repeat(n_shared > 0, sizes))
    # Each set is already sorted, so a stable sort breaks ties in frequency level by token value.
    doc_indices = np.repeat(np.arange(len(sizes)), n_shared)
    order = np.argsort((doc_indices << 8) + levels[shared_indices], kind="stable")
    return to_binary_array(tokens[shared_indices[order]], lengths_to_offsets(n_shared))
