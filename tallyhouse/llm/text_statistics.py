"""Language-agnostic character, word and line statistics.

Words are delimited by ASCII whitespace. Lines are delimited by line feeds and only count if they
contain a word. All counts are 0 for null or empty text.
"""

import numpy as np
from pyspark.sql import Column

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.arrays import (
    to_struct_array,
    lengths_to_offsets,
    covered,
    mix64,
    run_offsets,
    span_hashes,
)
from tallyhouse.llm.texts import CharKind, TextBlock, TokenSpans, map_texts

REPEAT_WINDOW = 5
MAX_SHORT_WORD_LENGTH = 3

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_letters": "letters of any script",
    "n_capitals": "upper-case letters",
    "n_digits": "decimal digits",
    "n_symbols": "characters among # * $ % & | < >",
    "n_stops": "full stops",
    "n_shouts": "exclamation and question marks",
    "n_plain_words": "words of letters, with a capital only in front and one mark at most behind",
    "n_short_words": "plain words of up to three characters, which are mostly function words",
    "n_distinct_words": "different words",
    "top_word_count": "occurrences of the commonest word",
    "n_repeat_words": "words in five-word windows that the text has twice or more",
    "n_lines": "lines",
    "n_dup_lines": "lines that equal an earlier line",
    "n_closed_lines": "lines that end in a full stop, exclamation mark or question mark",
}


def text_statistics(text: ColumnOrName) -> Column:
    """Return a struct column with all ``STATISTICS``, computed over the full ``text``."""
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return map_texts(
        text, lambda texts: to_struct_array(**compute_statistics(texts)), schema
    )


def compute_statistics(texts: TextBlock) -> dict[str, np.ndarray]:
    """Compute all ``STATISTICS`` for a block of texts."""
    words = texts.words()
    counts = (
        _character_counts(texts)
        | _word_shape_counts(texts, words)
        | _repetition_counts(texts, words)
        | _line_counts(texts, words)
    )
    return {name: counts[name] for name in STATISTICS}


def _character_counts(texts: TextBlock) -> dict[str, np.ndarray]:
    bins = texts.owners() * CharKind.COUNT + texts.kinds
    kind_counts = (
        np.bincount(bins, minlength=len(texts) * CharKind.COUNT)
        .reshape(len(texts), -1)
        .T
    )
    return {
        "word_chars": kind_counts.sum(axis=0) - kind_counts[CharKind.SPACE],
        "n_letters": kind_counts[CharKind.LOWER] + kind_counts[CharKind.UPPER],
        "n_capitals": kind_counts[CharKind.UPPER],
        "n_digits": kind_counts[CharKind.DIGIT],
        "n_symbols": kind_counts[CharKind.SYMBOL],
        "n_stops": kind_counts[CharKind.STOP],
        "n_shouts": kind_counts[CharKind.SHOUT],
    }


def _word_shape_counts(texts: TextBlock, words: TokenSpans) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    lower_cumsum = np.cumsum(texts.kinds == CharKind.LOWER, dtype=np.int32)
    n_interior_lower = (
        lower_cumsum[np.maximum(words.ends - 2, words.starts)]
        - lower_cumsum[words.starts]
    )
    is_plain = texts.is_letter()[words.starts] & (n_interior_lower >= lengths - 2)
    is_plain &= (lengths == 1) | (texts.kinds[words.ends - 1] != CharKind.UPPER)
    return {
        "n_words": words.counts(),
        "n_plain_words": _count_per_text(is_plain, words),
        "n_short_words": _count_per_text(
            is_plain & (lengths <= MAX_SHORT_WORD_LENGTH), words
        ),
    }


def _repetition_counts(texts: TextBlock, words: TokenSpans) -> dict[str, np.ndarray]:
    text_indices = words.owners()
    # Salt each word hash with its text index so that the whole block needs only one sort.
    hashes = words.hashes(texts.codes) ^ mix64(np.arange(len(texts)))[text_indices]
    order, offsets = _sorted_runs(hashes)
    run_text_indices = text_indices[order[offsets[:-1]]]
    top_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_counts, run_text_indices, np.diff(offsets))

    window_starts = words.windows(REPEAT_WINDOW)
    order, offsets = _sorted_runs(
        span_hashes(hashes, window_starts, window_starts + REPEAT_WINDOW)
    )
    repeat_starts = window_starts[
        order[np.repeat(np.diff(offsets) > 1, np.diff(offsets))]
    ]
    return {
        "n_distinct_words": np.bincount(run_text_indices, minlength=len(texts)),
        "top_word_count": top_counts,
        "n_repeat_words": _count_per_text(
            covered(len(words), repeat_starts, repeat_starts + REPEAT_WINDOW), words
        ),
    }


def _line_counts(texts: TextBlock, words: TokenSpans) -> dict[str, np.ndarray]:
    lines = texts.runs(texts.codes != ord("\n"))
    cumulative_words = np.searchsorted(words.starts, lines.ends)
    has_words = cumulative_words > np.searchsorted(words.starts, lines.starts)
    text_indices = lines.owners()[has_words]
    order, offsets = _sorted_runs(
        lines.hashes(texts.codes)[has_words] ^ mix64(text_indices)
    )
    last_kinds = texts.kinds[words.ends[cumulative_words[has_words] - 1] - 1]
    has_terminal_punct = (last_kinds == CharKind.STOP) | (last_kinds == CharKind.SHOUT)
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(text_indices[order[offsets[:-1]]], minlength=len(texts)),
        "n_closed_lines": np.bincount(
            text_indices[has_terminal_punct], minlength=len(texts)
        ),
    }


def _sorted_runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(hashes)
    return order, run_offsets(hashes[order])


def _count_per_text(mask: np.ndarray, words: TokenSpans) -> np.ndarray:
    return np.diff(lengths_to_offsets(mask)[words.bounds])
