"""Vectorized text processing within a task, with many texts held in one array of code points.

Texts are processed in blocks of about ``BLOCK_BYTES``. A text is never split, so a task's memory
usage scales with its longest text rather than its partition size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    span_hashes,
)

BLOCK_BYTES = 1 << 18
_BYTES_PER_ROW = 256

# Inclusive code point ranges of scripts written without spaces between words: Thai and Lao,
# Burmese, Khmer, and the Chinese and Japanese Unicode blocks.
UNSPACED_SCRIPTS = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3005, 0x3007),
    (0x3040, 0x312F),
    (0x31F0, 0x31FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
)


class CharKind:
    """Character categories. Caseless letters are classified as ``LOWER``."""

    COUNT = 8
    SPACE, LOWER, UPPER, DIGIT, SYMBOL, STOP, SHOUT, OTHER = range(COUNT)
    LISTED = ((SPACE, " \t\n\v\f\r"), (SYMBOL, "#*$%&|<>"), (STOP, "."), (SHOUT, "!?"))


@dataclass(frozen=True)
class TokenSpans:
    """Ordered code point spans of a block's tokens. ``bounds`` holds the per-text token offsets."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self, codes: np.ndarray) -> np.ndarray:
        """Hash each token's code points in ``codes``."""
        return span_hashes(codes, self.starts, self.ends)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of each sliding window of ``width`` tokens within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts() - width + 1, 0))


class TextBlock:
    """A block of concatenated texts, each terminated by a line feed. Nulls are treated as empty."""

    def __init__(self, strings: Sequence[str | None]):
        self.strings = [string or "" for string in strings]
        self.codes = np.frombuffer(
            "\n".join([*self.strings, ""]).encode("utf-32-le"), "<u4"
        )
        self.bounds = lengths_to_offsets(
            np.fromiter(map(len, self.strings), np.int64) + 1
        )
        self.kinds = _char_kind_table(int(self.codes.max(initial=127))).take(self.codes)

    def __len__(self) -> int:
        return len(self.strings)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each code point."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def is_letter(self) -> np.ndarray:
        """Return a mask of the code points that are letters in any script."""
        return (self.kinds == CharKind.LOWER) | (self.kinds == CharKind.UPPER)

    def lowered(self) -> np.ndarray:
        """Return the lowercased code points, mapped one-to-one to preserve offsets."""
        upper_positions = np.flatnonzero(self.kinds == CharKind.UPPER)
        unique_codes, inverse = np.unique(
            self.codes[upper_positions], return_inverse=True
        )
        codes = self.codes.copy()
        codes[upper_positions] = np.array(
            [ord(chr(code).lower()[0]) for code in unique_codes], "<u4"
        )[inverse]
        return codes

    def runs(self, classes: np.ndarray) -> TokenSpans:
        """Return runs of code points with the same nonzero class. Line feeds must have class 0."""
        offsets = run_offsets(classes)
        nonzero_runs = np.flatnonzero(classes[offsets[:-1]])
        starts = offsets[nonzero_runs]
        return TokenSpans(
            starts, offsets[nonzero_runs + 1], np.searchsorted(starts, self.bounds)
        )

    def words(self) -> TokenSpans:
        """Tokenize the texts on ASCII whitespace."""
        return self.runs(self.kinds != CharKind.SPACE)


def block_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Yield slices that split a text column into blocks sized to fit the CPU cache."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy() + _BYTES_PER_ROW
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // BLOCK_BYTES).tolist()
    ):
        yield slice(start, stop)


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null ``text`` with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def map_texts(
    text: ColumnOrName, func: Callable[[TextBlock], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to each block of texts in an Arrow UDF that returns ``return_type``."""

    def map_blocks(column: pa.Array) -> pa.Array:
        blocks = (TextBlock(column[rows].to_pylist()) for rows in block_slices(column))
        return pa.concat_arrays([func(block) for block in blocks])

    return F.arrow_udf(map_blocks, return_type)(sanitize_text(text))


def _char_kind_table(max_code_point: int) -> np.ndarray:
    characters = np.arange(max_code_point + 1, dtype="<u4").view("<U1")
    is_letter = np.strings.isalpha(characters)
    table = np.where(is_letter, CharKind.LOWER, CharKind.OTHER).astype(np.uint8)
    table[is_letter & np.strings.isupper(characters)] = CharKind.UPPER
    table[np.strings.isdecimal(characters)] = CharKind.DIGIT
    for kind, kind_chars in CharKind.LISTED:
        table[list(kind_chars.encode())] = kind
    return table
