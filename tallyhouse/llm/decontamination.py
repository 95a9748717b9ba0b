"""Finding benchmark items in documents, even with other numbers, names and units.

Items and documents are reduced to templates, and their windows are joined by hash. The matches of
an item at one place of a document form an alignment. It counts only if its slots are consistent:
the same value of the item must stand for the same value of the document throughout, and different
ones for different ones. A verbatim copy always is consistent.

A window that is mostly slots matches only its own values. An item with such a window is therefore
also matched by its whole template, operator signs included, wherever a document has its opening.

A bitmap of the items' windows, of fixed size, lets each task discard nearly all windows of the
documents before the join. It never discards a match, however large the benchmark is.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_list_array,
    to_struct_array,
    to_vector_array,
    lengths_to_offsets,
    concat_ranges,
)
from tallyhouse.llm.documents import DOC_KEY, select_keyed_text, exclude_documents
from tallyhouse.llm.templates import Templates
from tallyhouse.llm.texts import TextBlock, map_texts
from tallyhouse.workspace import ScratchSpace, materialize

_WINDOWS_TYPE = "array<struct<hash:long,position:long,n_tokens:long,slots:array<long>>>"
_WHOLE_ITEMS_TYPE = (
    "array<struct<hash:long,opening:long,item_tokens:long,item_slots:array<long>>>"
)
_PREFIX_TOKENS = 8

# The Bloom filter bitmap has 2 ** 19 64-bit words (4 MB). Each window sets three bits in one word.
_BITMAP_WORD_BITS, _BIT_SHIFTS = 19, (0, 6, 12)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for flagging a document as leaking a benchmark item.

    Consistent windows of ``window`` tokens must cover at least ``min_tokens`` of the item, or the
    entire item if it is shorter. Items shorter than ``min_item_tokens``, counting operator symbols,
    are ignored because they could match by chance.
    ``min_consistency`` is the fraction of an alignment's slots that must fit a one-to-one mapping.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    min_consistency: float = 0.85


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row per document and leaked benchmark ``item_id``.

    ``matched_tokens`` counts how many of the ``item_tokens`` were found, and ``changed_slots`` how
    many of those have different values. Null texts, empty texts and empty tables on either side
    produce no matches. Duplicate rows are reported once; distinct items with identical text are
    reported separately.
    """
    with ScratchSpace(docs.sparkSession, "leaks") as scratch:
        item_windows = _item_windows(benchmark, criteria)
        whole_items = _whole_item_windows(benchmark, criteria)
        item_windows = scratch.store(
            item_windows.unionByName(whole_items, allowMissingColumns=True)
        )
        window_shapes = (
            item_windows.select(F.size("item_slots"), F.isnotnull("opening"))
            .distinct()
            .collect()
        )
        widths = [
            width for width, is_whole_item in window_shapes if not is_whole_item
        ] or [criteria.window]
        whole_item_widths = [
            width for width, is_whole_item in window_shapes if is_whole_item
        ]
        doc_windows = _extract_windows(
            F.col("text"), widths, _build_bitmap_filter(item_windows), whole_item_widths
        )
        matches = (
            select_keyed_text(docs)
            .select(*DOC_KEY, F.inline(doc_windows))
            .join(item_windows, "hash")
        )
        consistent_alignments = _align_matches(matches).where(
            _slot_consistency() >= criteria.min_consistency
        )
        required_tokens = F.least("item_tokens", F.lit(criteria.min_tokens))
        return materialize(
            _compute_coverage(consistent_alignments).where(
                F.col("matched_tokens") >= required_tokens
            )
        )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, criteria))


def _extract_windows(
    text: Column,
    widths: Sequence[int],
    hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
    whole_item_widths: Sequence[int] = (),
) -> Column:
    """Extract the windows and full templates of the given widths that pass ``hash_filter``."""

    def iter_spans(
        templates: Templates,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        offsets = templates.tokens.bounds
        for width in widths:
            yield width, *templates.windows(width)
        for prefix_length, width_group in groupby(
            sorted(whole_item_widths), lambda w: min(w, _PREFIX_TOKENS)
        ):
            starts = templates.tokens.windows(prefix_length)
            starts = (
                starts[hash_filter(templates.outlines(starts, prefix_length))]
                if hash_filter
                else starts
            )
            remaining_tokens = (
                offsets[np.searchsorted(offsets, starts, "right")] - starts
            )
            for width in width_group:
                if len(valid_starts := starts[remaining_tokens >= width]):
                    yield width, valid_starts, templates.wholes(valid_starts, width)[0]

    def extract_batch(texts: TextBlock) -> pa.Array:
        templates, chunks = Templates.of(texts), []
        slots = templates.slots()
        offsets = templates.tokens.bounds
        for width, starts, hashes in iter_spans(templates):
            if hash_filter:
                mask = hash_filter(hashes)
                starts, hashes = starts[mask], hashes[mask]
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            windows = to_struct_array(
                hash=hashes,
                position=starts - offsets[row_indices],
                n_tokens=templates.tokens.counts()[row_indices],
                slots=to_vector_array(slots[starts[:, None] + np.arange(width)]),
            )
            chunks.append((row_indices, windows))
        row_indices = np.concatenate([row_indices for row_indices, _ in chunks])
        order = np.argsort(row_indices, kind="stable")
        windows = pa.concat_arrays([windows for _, windows in chunks]).take(order)
        return to_list_array(
            windows, np.searchsorted(row_indices[order], np.arange(len(texts) + 1))
        )

    return map_texts(text, extract_batch, _WINDOWS_TYPE)


def _case_variants(benchmark: DataFrame) -> DataFrame:
    """Return each item in its original case and in lowercase, where names are not detected."""
    variants = F.explode(F.array_distinct(F.array("text", F.lower("text")))).alias(
        "text"
    )
    return benchmark.select("item_id", variants)


def _item_windows(benchmark: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Return the token windows for every case variant of each benchmark item."""
    widths = range(min(criteria.min_item_tokens, criteria.window), criteria.window + 1)
    return (
        _case_variants(benchmark)
        .select(
            "item_id",
            F.xxhash64("text"),
            F.inline(_extract_windows(F.col("text"), widths)),
        )
        .toDF(
            "item_id", "spelling", "hash", "item_position", "item_tokens", "item_slots"
        )
        .where(F.size("item_slots") == F.least("item_tokens", F.lit(criteria.window)))
        .where(F.col("item_tokens") >= criteria.min_item_tokens)
    )


def _whole_item_windows(benchmark: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Return one full-length window for each item variant that needs whole-template matching.

    These are either slot-heavy or reach the minimum length only when operator symbols are counted.
    """

    def extract_batch(texts: TextBlock) -> pa.Array:
        templates = Templates.of(texts)
        token_counts = templates.tokens.counts()
        is_short = (token_counts > 0) & (token_counts < criteria.min_item_tokens)
        row_indices = np.flatnonzero(
            templates.is_slot_heavy(criteria.window) | is_short
        )
        starts = templates.tokens.bounds[row_indices]
        widths = token_counts[row_indices]
        hashes, lengths = templates.wholes(starts, widths)
        whole_items = to_struct_array(
            hash=hashes,
            opening=templates.outlines(starts, np.minimum(widths, _PREFIX_TOKENS)),
            item_tokens=widths,
            item_slots=to_list_array(
                templates.slots()[concat_ranges(starts, widths)],
                lengths_to_offsets(widths),
            ),
        )
        valid_indices = np.flatnonzero(lengths >= criteria.min_item_tokens)
        return to_list_array(
            whole_items.take(valid_indices),
            np.searchsorted(row_indices[valid_indices], np.arange(len(texts) + 1)),
        )

    # Use a separate ``spelling`` key so an inconsistent full match cannot invalidate a partial one.
    return _case_variants(benchmark).select(
        "item_id",
        F.xxhash64("text", F.lit("whole")).alias("spelling"),
        F.lit(0).cast("long").alias("item_position"),
        F.inline(map_texts(F.col("text"), extract_batch, _WHOLE_ITEMS_TYPE)),
    )


def _build_bitmap_filter(items: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter predicate over the ``hash`` and ``opening`` values in ``items``."""
    items = items.select(
        F.explode(F.array_compact(F.array("hash", "opening"))).alias("hash")
    )
    index_shift = 64 - _BITMAP_WORD_BITS
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int((hash >> {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    words_df = items.groupBy(F.shiftrightunsigned("hash", index_shift)).agg(
        F.bit_or(F.expr(bitmask_sql))
    )
    word_indices, word_values = (
        column.to_numpy() for column in words_df.toArrow().columns
    )
    bitmap = np.zeros(1 << _BITMAP_WORD_BITS, np.int64)
    bitmap[word_indices] = word_values

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        words = bitmap.take((hashes >> index_shift) & (len(bitmap) - 1))
        all_bits_set = 1
        for shift in _BIT_SHIFTS:
            all_bits_set = all_bits_set & (words >> ((hashes >> shift) & 63))
        return all_bits_set.astype(bool)

    return might_contain


def _align_matches(matches: DataFrame) -> DataFrame:
    """Collect each alignment's matched ``tokens`` with their item and document slot values."""

    def pair_slots(slot: Column, index: Column) -> Column:
        position = (F.col("item_position") + index).alias("position")
        return F.struct(
            position, slot.alias("asked"), F.col("slots")[index].alias("found")
        )

    alignment_keys = [*DOC_KEY, "item_id", "spelling", "item_tokens", "shift"]
    return (
        matches.withColumn("shift", F.col("position") - F.col("item_position"))
        .select(
            *alignment_keys,
            F.explode(F.transform("item_slots", pair_slots)).alias("token"),
        )
        .groupBy(*alignment_keys)
        .agg(F.collect_set("token").alias("tokens"))
    )


def _slot_consistency() -> Column:
    """Return 1 minus the fraction of slots that add a conflicting value mapping on either side."""
    slots = F.filter("tokens", lambda token: token.asked != 0)
    pair_hashes = F.transform(slots, lambda slot: F.xxhash64(slot.asked, slot.found))
    n_pairs, n_item_values, n_doc_values = map(
        F.size, map(F.array_distinct, (pair_hashes, slots.asked, slots.found))
    )
    return 1 - (n_pairs - F.least(n_item_values, n_doc_values)) / F.greatest(
        F.size(slots), F.lit(1)
    )


def _compute_coverage(alignments: DataFrame) -> DataFrame:
    leak_keys = [*DOC_KEY, "item_id", "item_tokens"]
    return (
        alignments.select(*leak_keys, F.inline("tokens"))
        .groupBy(*leak_keys, "position")
        .agg(F.bool_and(F.col("asked") != F.col("found")).alias("changed"))
        .groupBy(*leak_keys)
        .agg(
            F.count("*").alias("matched_tokens"),
            F.count_if("changed").alias("changed_slots"),
        )
    )
