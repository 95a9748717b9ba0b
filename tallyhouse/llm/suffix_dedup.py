"""Deduplicate long passages across a corpus using a sparse suffix array.

Each window of ``min_words`` words selects a content-defined anchor: the start of its minimizer, the
seed (a shorter word n-gram) with the smallest hash (Grabowski and Raniszewski, "Sampling the Suffix
Array with Minimizers", 2015). Only suffixes starting at anchors are kept, about one in sixteen,
each truncated to the windows that selected it. Spark sorts the suffixes, adjacent ones are compared
to find their longest common prefix (LCP), and matches are extended left to a full window.

Sorted suffixes are compared in blocks, so a very frequent passage is spread across many tasks to
avoid skew. Matches that may cross block boundaries are resolved by one small aggregation.

Words are delimited by ASCII whitespace and compared without normalization, using 32-bit hash codes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    covered,
    from_binary_array,
    mix64,
    concat_ranges,
    run_offsets,
    span_hashes,
)
from tallyhouse.llm.documents import (
    DOC_KEY,
    select_keyed_text,
    find_duplicate_occurrences,
    staging,
    join_findings,
)
from tallyhouse.llm.texts import TextBlock, block_slices, map_texts, sanitize_text
from tallyhouse.operators.aggregates import union_by_name
from tallyhouse.operators.joins import salted_lookup_join
from tallyhouse.workspace import materialize

# Word range [start, end) of a document. A null suffix or window marks a confirmed duplicate.
_SPAN_SCHEMA = "doc_id long, text_hash long, start long, end long"
_SUFFIX_SCHEMA = f"{_SPAN_SCHEMA}, suffix binary, before binary"
_COMPARISON_SCHEMA = f"{_SPAN_SCHEMA}, window long"
_DEDUP_RESULT_TYPE = (
    "text string, passages array<struct<start:long,end:long>>, n_words long"
)

SUFFIXES_PER_BLOCK = 4096
_CODE_BYTES = 4


@dataclass(frozen=True)
class Anchors:
    """A block's anchors, each with its text index, position, seed hash and covered word range."""

    codes: np.ndarray
    origins: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    seeds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return the duplicate word spans of each affected document as ``repeats``. Spans may overlap.

    The spans cover exactly the words in any window of ``min_words`` words that also occurs earlier,
    either in an earlier document or at an earlier position in the same one.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word.")
    with staging(docs.sparkSession, "suffixes") as scratch:
        seeds = scratch.store(_count_seeds(docs, min_words))
        suffixes = scratch.store(
            _build_suffixes(docs, _filter_duplicate_seeds(seeds), min_words)
        )
        comparisons = scratch.store(
            _compare_suffixes(suffixes.where("suffix IS NOT NULL"), min_words)
        )
        repeats = [
            suffixes.where("suffix IS NULL"),
            comparisons.where("window IS NULL"),
            find_duplicate_occurrences(
                comparisons.where("window IS NOT NULL"), ["window"], "start"
            ),
        ]
        spans = F.collect_set(F.struct("start", "end")).alias("repeats")
        return materialize(union_by_name(repeats).groupBy(*DOC_KEY).agg(spans))


def delete_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return each row as a ``doc`` struct, plus its ``text`` with duplicate ``passages`` removed.

    Passages are word-aligned code point spans in the original text, and ``removed_words`` is their
    total word count. Texts without duplicates, including null, empty and short texts, are unchanged.
    Ties, null ids and duplicate rows follow the rules in :mod:`tallyhouse.llm.documents`.
    """
    affected_text = F.when(F.col("repeats").isNotNull(), sanitize_text("doc.text"))
    return (
        join_findings(docs, find_repeated_passages(docs, min_words))
        .select(
            "doc",
            F.arrow_udf(_remove_passages, _DEDUP_RESULT_TYPE)(
                affected_text, "repeats"
            ).alias("cut"),
        )
        .select(
            "doc",
            F.coalesce("cut.text", "doc.text").alias("text"),
            "cut.passages",
            F.col("cut.n_words").alias("removed_words"),
        )
    )


def select_anchors(texts: TextBlock, min_words: int) -> Anchors:
    """Select the leftmost minimizer of each window, deduplicated across windows that share it."""
    words = texts.words()
    seed_length = _seed_length(min_words)
    codes = words.hashes(texts.codes).astype(np.uint32)
    positions = np.arange(max(len(codes) - seed_length + 1, 0))
    seeds = span_hashes(codes, positions, positions + seed_length).view(np.int64)

    # Pack each seed's position into the low 32 bits to break ties and recover the argmin.
    minima = (seeds >> 32 << 32) | positions
    width = 1
    seeds_per_window = min_words - seed_length + 1
    while step := min(width, seeds_per_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    window_starts = words.windows(min_words)
    minimizers = minima[window_starts] & 0xFFFFFFFF
    runs = run_offsets(minimizers)
    positions = minimizers[runs[:-1]]
    starts = window_starts[runs[:-1]]
    ends = window_starts[runs[1:] - 1] + min_words
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    return Anchors(
        codes,
        words.bounds[text_indices],
        text_indices,
        positions,
        seeds[positions],
        starts,
        ends,
    )


def _seed_length(min_words: int) -> int:
    return max(1, 2 * min_words // 5)


def _count_seeds(docs: DataFrame, min_words: int) -> DataFrame:
    """Count anchor occurrences per document and ``seed``."""

    def count_seeds(texts: TextBlock) -> pa.Array:
        anchors = select_anchors(texts, min_words)
        order = np.lexsort((anchors.seeds, anchors.owners))
        runs = run_offsets(anchors.seeds[order] ^ mix64(anchors.owners).view(np.int64))
        seed_counts = to_struct_array(
            seed=anchors.seeds[order[runs[:-1]]], n=np.diff(runs)
        )
        text_indices = anchors.owners[runs[:-1]]
        return to_list_array(
            seed_counts, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )

    seed_counts = map_texts("text", count_seeds, "array<struct<seed:long,n:long>>")
    return select_keyed_text(docs).select(*DOC_KEY, F.inline(seed_counts))


def _filter_duplicate_seeds(seeds: DataFrame) -> DataFrame:
    """Collect each document's ``seeds`` that anchor multiple suffixes, as only those can match."""
    duplicate_seeds = (
        seeds.groupBy("seed").agg(F.sum("n").alias("total")).where(F.col("total") > 1)
    )
    matched_seeds = salted_lookup_join(seeds, duplicate_seeds, ["seed"], "left_semi")
    return matched_seeds.groupBy(*DOC_KEY).agg(F.collect_set("seed").alias("seeds"))


def _build_suffixes(
    docs: DataFrame, duplicate_seeds: DataFrame, min_words: int
) -> DataFrame:
    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in block_slices(batch["text"]):
                yield _extract_block_suffixes(batch[rows], min_words)

    candidate_docs = join_findings(
        docs.select("doc_id", "text"), duplicate_seeds, "inner"
    )
    texts = candidate_docs.select(
        *DOC_KEY, "seeds", sanitize_text("doc.text").alias("text")
    )
    return texts.mapInArrow(extract_suffixes, _SUFFIX_SCHEMA)


def _extract_block_suffixes(docs: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Extract the ``suffix`` and left context (``before``) of each anchor with a duplicate seed.

    If an earlier anchor in the same document has identical context, as in highly repetitive text,
    the span is a confirmed duplicate and skips the sort.
    """
    anchors = select_anchors(TextBlock(docs["text"].to_pylist()), min_words)
    candidates = np.flatnonzero(
        np.isin(anchors.seeds, docs["seeds"].flatten().to_numpy())
    )
    text_indices = anchors.owners[candidates]
    positions = anchors.places[candidates]
    starts = anchors.starts[candidates]
    ends = anchors.ends[candidates]
    context_hashes = span_hashes(anchors.codes, starts, ends) ^ mix64(text_indices)
    is_first = np.zeros(len(candidates), bool)
    is_first[np.unique(context_hashes, return_index=True)[1]] = True

    def encode_word_ranges(
        range_starts: np.ndarray, range_ends: np.ndarray
    ) -> pa.Array:
        lengths = (range_ends - range_starts) * is_first
        codes = to_binary_array(
            anchors.codes[concat_ranges(range_starts, lengths)],
            lengths_to_offsets(lengths),
        )
        return pc.if_else(is_first, codes, None)

    text_offsets = anchors.origins[candidates]
    suffix = encode_word_ranges(positions, ends)
    left_context = encode_word_ranges(starts, positions)
    return _build_span_batch(
        docs,
        text_indices,
        starts - text_offsets,
        ends - text_offsets,
        suffix=suffix,
        before=left_context,
    )


def _compare_suffixes(suffixes: DataFrame, min_words: int) -> DataFrame:
    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), SUFFIXES_PER_BLOCK):
                yield from _compare_adjacent_suffixes(
                    batch.slice(offset, SUFFIXES_PER_BLOCK), min_words
                )

    # Only suffixes with the same seed can match, so use its hash as the key for their leading words.
    seed = F.xxhash64(F.substring("suffix", 1, _CODE_BYTES * _seed_length(min_words)))
    partitioned = suffixes.withColumn("seed", seed).repartitionByRange("seed", *DOC_KEY)
    suffix_array = partitioned.sortWithinPartitions("seed", "suffix", *DOC_KEY, "start")
    return suffix_array.mapInArrow(compare_batches, _COMPARISON_SCHEMA)


def _compare_adjacent_suffixes(
    block: pa.RecordBatch, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicates within a sorted block, then the windows that may match other blocks."""
    right, right_lengths = _to_padded_matrix(block["suffix"], min_words)
    left, left_lengths = _to_padded_matrix(block["before"], min_words, backwards=True)
    padded_lcp = np.logical_and.accumulate(right[1:] == right[:-1], axis=1).sum(axis=1)
    lcp = np.append(
        0, np.minimum.reduce([padded_lcp, right_lengths[1:], right_lengths[:-1]])
    )

    # Two suffixes share their first n words if every adjacent pair between them has an LCP >= n.
    intervals = np.cumsum(lcp[:, None] < np.arange(min_words + 1), axis=0)
    n_windows = left_lengths + right_lengths - min_words + 1
    rows = np.repeat(np.arange(len(block)), n_windows)
    n_left = concat_ranges(min_words - right_lengths, n_windows)
    left_hashes = _prefix_hashes(left)[rows, n_left]
    match_keys = (
        mix64(intervals[rows, min_words - n_left] * (min_words + 1) + n_left)
        + left_hashes
    )

    starts = (block["start"].to_numpy() + left_lengths)[rows] - n_left
    is_duplicate = _is_later_duplicate(
        match_keys, (_document_ranks(block) << 32)[rows] + starts
    )
    duplicates = np.flatnonzero(is_duplicate)
    runs = run_offsets(rows[is_duplicate])
    rightmost = duplicates[runs[:-1]]
    leftmost = duplicates[runs[1:] - 1]
    ends = starts + min_words
    null_windows = pa.nulls(len(leftmost), pa.int64())
    yield _build_span_batch(
        block, rows[leftmost], starts[leftmost], ends[rightmost], window=null_windows
    )

    seed_groups = intervals[rows, _seed_length(min_words)]
    boundary = np.flatnonzero(
        ~is_duplicate
        & ((seed_groups == seed_groups[0]) | (seed_groups == seed_groups[-1]))
    )
    window_hashes = (
        mix64(_prefix_hashes(right)[rows[boundary], min_words - n_left[boundary]])
        + left_hashes[boundary]
    )
    yield _build_span_batch(
        block,
        rows[boundary],
        starts[boundary],
        ends[boundary],
        window=window_hashes.view(np.int64),
    )


def _document_ranks(block: pa.RecordBatch) -> np.ndarray:
    """Return a small integer rank for each row's document, with earlier documents ranked lower."""
    ranks = (
        pc.rank(block[name], null_placement="at_start", tiebreaker="dense")
        for name in DOC_KEY
    )
    id_ranks, hash_ranks = (rank.to_numpy().view(np.int64) for rank in ranks)
    return id_ranks * (len(block) + 1) + hash_ranks


def _to_padded_matrix(
    column: pa.Array, width: int, backwards: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word codes as a zero-padded matrix, along with each row's unpadded length."""
    codes, offsets = from_binary_array(column, np.uint32)
    lengths = np.diff(offsets)
    step = -1 if backwards else 1
    matrix = np.zeros((len(column), width), np.uint32)
    matrix[::step][np.arange(width) < lengths[::step, None]] = codes[::step]
    return matrix, lengths


def _prefix_hashes(matrix: np.ndarray) -> np.ndarray:
    """Return a matrix whose column n holds the hash of each row's first n codes."""
    hashes = np.zeros((len(matrix), matrix.shape[1] + 1), np.uint64)
    np.cumsum(
        mix64(matrix + (np.arange(1, hashes.shape[1]) << 32)), axis=1, out=hashes[:, 1:]
    )
    return hashes


def _is_later_duplicate(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose key also occurs at an earlier position."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    first_positions = np.full(len(unique_keys), positions.max())
    np.minimum.at(first_positions, inverse, positions)
    return positions > first_positions[inverse]


def _build_span_batch(
    source: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    **columns,
) -> pa.RecordBatch:
    keys = {name: source[name].take(rows) for name in DOC_KEY}
    return pa.record_batch({**keys, "start": starts, "end": ends, **columns})


def _remove_passages(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    blocks = (
        (TextBlock(texts[rows].to_pylist()), repeats[rows])
        for rows in block_slices(texts)
    )
    return pa.concat_arrays([_remove_block_passages(*block) for block in blocks])


def _remove_block_passages(texts: TextBlock, repeats: pa.Array) -> pa.Array:
    """Merge word spans into passages and remove them. ``text`` is null for rows without spans."""
    words, spans = texts.words(), repeats.flatten()
    text_offsets = np.repeat(words.bounds[:-1], repeats.value_lengths().fill_null(0))
    span_bounds = (
        text_offsets + spans.field(name).to_numpy() for name in ("start", "end")
    )
    removed = np.flatnonzero(covered(len(words), *span_bounds))
    text_indices = words.owners()[removed]
    runs = run_offsets(removed - np.arange(len(removed)) + text_indices)
    text_offsets = texts.bounds[text_indices[runs[:-1]]]
    starts = words.starts[removed[runs[:-1]]] - text_offsets
    ends = words.ends[removed[runs[1:] - 1]] - text_offsets
    passage_offsets = np.searchsorted(
        text_indices[runs[:-1]], np.arange(len(texts) + 1)
    )

    deduped_texts = [None] * len(texts)
    for row in np.flatnonzero(np.diff(passage_offsets)):
        row_passages = slice(passage_offsets[row], passage_offsets[row + 1])
        retained_ranges = zip(
            [0, *ends[row_passages]], [*starts[row_passages], None], strict=True
        )
        deduped_texts[row] = "".join(
            texts.strings[row][start:end] for start, end in retained_ranges
        )
    return to_struct_array(
        text=pa.array(deduped_texts, pa.string()),
        passages=to_list_array(
            to_struct_array(start=starts, end=ends), passage_offsets
        ),
        n_words=np.bincount(text_indices, minlength=len(texts)),
    )
