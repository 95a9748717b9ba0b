"""Normalize text to a template by replacing numbers, names and units with typed slots.

"Alice drives 12.5 km" and "Bob drives three miles" both become ``<name> drives <number> <unit>``.
Tokens are lowercased runs of letters, numbers or unit symbols; other punctuation is dropped. A name
is a capitalized word that is not a common sentence starter. Pronouns vary with names, so they share
one placeholder, but they are not slots. In scripts written without spaces, each letter is a token.
The full template of a span also includes operators as tokens.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, mix64, concat_ranges, span_hashes
from tallyhouse.llm.texts import UNSPACED_SCRIPTS, CharKind, TextBlock, TokenSpans

WORD, PRONOUN, NUMBER, NAME, UNIT = _TYPES = range(5)

# Words whose type cannot be inferred from their spelling. The WORD entries are sentence starters.
_LEXICON = {
    WORD: """
        after all an and as at because before but by calculate can do does each every find for from
        given how if in is it of on so suppose that the then there these they this to we what when
        where which while who why with you""",
    PRONOUN: "he her hers him his she",
    NUMBER: """
        zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
        fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
        ninety hundred thousand million billion""",
    UNIT: "mm cm km ft feet foot inch inches mg kg lb lbs oz ml mph kph percent",
}
# Units pluralized with "s", followed by unit symbols.
_COUNTED_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile gram
    kilogram ounce pound ton liter litre gallon cup second minute hour day week month year cent
    dollar euro degree"""
_UNIT_SIGNS = "$%£¥°€"

# Unicode variants of each operator. The first two are also separators in dates and compound words.
_OPERATORS = (
    "-−–－",
    "/÷／",
    "+＋",
    "*×·⋅＊",
    "=＝",
    "<＜",
    ">＞",
    "^",
    "√",
    "≤",
    "≥",
    "≠",
)
_N_SEPARATORS = 2
_SIGN_CODES, _SIGN_OPERATORS = np.array(
    sorted(
        (ord(symbol), operator_id)
        for operator_id, symbols in enumerate(_OPERATORS)
        for symbol in symbols
    )
).T
_UNSPACED_BOUNDS = (np.array(UNSPACED_SCRIPTS) + [0, 1]).ravel()


def _hash_lexicon() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the lexicon words and their token types."""
    types = {
        word: token_type
        for token_type, words in _LEXICON.items()
        for word in words.split()
    }
    types |= {
        unit + suffix: UNIT for unit in _COUNTED_UNITS.split() for suffix in ("", "s")
    }
    lexicon = TextBlock(list(types))
    hashes = lexicon.words().hashes(lexicon.codes)
    order = np.argsort(hashes)
    return hashes[order], np.array(list(types.values()), np.uint8)[order]


_LISTED_HASHES, _LISTED_TYPES = _hash_lexicon()
_PLACEHOLDERS = mix64(np.array(_TYPES))


@dataclass(frozen=True)
class Templates:
    """The ``tokens`` of a block of ``texts``, with each token's value hash and type."""

    texts: TextBlock
    tokens: TokenSpans
    values: np.ndarray
    types: np.ndarray

    @classmethod
    def of(cls, texts: TextBlock) -> Self:
        """Tokenize a block of texts and classify each token."""
        classes = _character_classes(texts)
        tokens = texts.runs(_split_unspaced_letters(texts, classes))
        values = tokens.hashes(texts.lowered())
        first_kinds = texts.kinds[tokens.starts]
        last_kinds = texts.kinds[tokens.ends - 1]
        is_capitalized = (first_kinds == CharKind.UPPER) & (
            last_kinds == CharKind.LOWER
        )
        types = np.where(is_capitalized, NAME, classes[tokens.starts] - 1)
        lexicon_indices = np.searchsorted(_LISTED_HASHES[:-1], values)
        in_lexicon = _LISTED_HASHES[lexicon_indices] == values
        return cls(
            texts,
            tokens,
            values,
            np.where(in_lexicon, _LISTED_TYPES[lexicon_indices], types),
        )

    def slots(self) -> np.ndarray:
        """Return the value hash of each slot token, and 0 for all other tokens."""
        return (self.values * (self.types >= NUMBER)).view(np.int64)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each sliding window of ``width`` tokens.

        A template that is mostly placeholders would match any table or list of names, so such
        windows are hashed by their token values and only match exactly.
        """
        starts = self.tokens.windows(width)
        hashes = self.outlines(starts, width)
        is_generic = self._is_vague(starts, width)
        exact_hashes = span_hashes(
            self.values, starts[is_generic], starts[is_generic] + width
        )
        hashes[is_generic] = exact_hashes.view(np.int64)
        return starts, hashes

    def outlines(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Return the template hash of each span, even if it is mostly placeholders."""
        return span_hashes(self._template(), starts, starts + widths).view(np.int64)

    def wholes(
        self, starts: np.ndarray, widths: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and length of each span's full template, including its operators.

        A template needs at least two plain words or operators, not all dashes or slashes, to be
        distinguishable from a list, date or phone number. Other spans are hashed by token value.
        """
        (positions, operators), ends = _find_operators(self.texts), starts + widths
        op_starts, op_ends = np.searchsorted(
            positions, self.tokens.starts[np.array([starts, ends - 1])]
        )
        insert_indices = np.searchsorted(self.tokens.starts, positions)
        op_hashes = mix64(operators + len(_TYPES))
        template_hashes, exact_hashes = (
            span_hashes(
                np.insert(tokens, insert_indices, op_hashes),
                starts + op_starts,
                ends + op_ends,
            )
            for tokens in (self._template(), self.values)
        )
        word_offsets = lengths_to_offsets(self.types == WORD)
        non_separator_offsets = lengths_to_offsets(operators >= _N_SEPARATORS)
        n_words = word_offsets[ends] - word_offsets[starts]
        n_ops = op_ends - op_starts
        is_distinctive = (n_words + n_ops >= 2) & (
            n_words + non_separator_offsets[op_ends] > non_separator_offsets[op_starts]
        )
        return (
            mix64(np.where(is_distinctive, template_hashes, exact_hashes)).view(
                np.int64
            ),
            widths + n_ops,
        )

    def is_slot_heavy(self, width: int) -> np.ndarray:
        """Flag texts with a window that is mostly placeholders. A shorter text is one window."""
        widths = np.minimum(self.tokens.counts(), width)
        n_windows = (self.tokens.counts() - widths + 1) * (widths > 0)
        starts = concat_ranges(self.tokens.bounds[:-1], n_windows)
        is_generic = self._is_vague(starts, np.repeat(widths, n_windows))
        return (
            np.diff(lengths_to_offsets(is_generic)[lengths_to_offsets(n_windows)]) > 0
        )

    def _template(self) -> np.ndarray:
        return np.where(self.types == WORD, self.values, _PLACEHOLDERS[self.types])

    def _is_vague(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        word_offsets = lengths_to_offsets(self.types == WORD)
        return 3 * (word_offsets[starts + widths] - word_offsets[starts]) < widths


def _find_operators(texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and id of each operator, ignoring dashes and slashes between letters."""
    punctuation = np.flatnonzero(texts.kinds > CharKind.DIGIT)
    positions = punctuation[np.isin(texts.codes[punctuation], _SIGN_CODES)]
    operators = _SIGN_OPERATORS[np.searchsorted(_SIGN_CODES, texts.codes[positions])]
    is_letter = texts.is_letter()
    in_word = (
        (operators < _N_SEPARATORS)
        & is_letter[positions - 1]
        & is_letter[positions + 1]
    )
    return positions[~in_word], operators[~in_word]


def _split_unspaced_letters(texts: TextBlock, classes: np.ndarray) -> np.ndarray:
    """Assign two alternating extra classes to letters of unspaced scripts, making each a token."""
    positions = np.flatnonzero(texts.codes >= int(_UNSPACED_BOUNDS[0]))
    is_unspaced = (
        np.searchsorted(_UNSPACED_BOUNDS, texts.codes[positions], "right") % 2 == 1
    )
    positions = positions[is_unspaced & (classes[positions] == WORD + 1)]
    classes = classes.copy()
    classes[positions] = len(_TYPES) + 1 + positions % 2
    return classes


def _character_classes(texts: TextBlock) -> np.ndarray:
    """Return the class of each code point: its token type plus 1, or 0 if it is dropped."""
    is_digit = texts.kinds == CharKind.DIGIT
    classes = texts.is_letter().astype(np.uint8)
    classes[is_digit] = NUMBER + 1
    between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    classes[between_digits[np.isin(texts.codes[between_digits], list(b".,"))]] = (
        NUMBER + 1
    )
    punctuation = np.flatnonzero(texts.kinds > CharKind.DIGIT)
    classes[
        punctuation[np.isin(texts.codes[punctuation], list(map(ord, _UNIT_SIGNS)))]
    ] = (UNIT + 1)
    return classes
