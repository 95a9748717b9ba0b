"""Helpers for generating synthetic text, edge-case rows and test datasets."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
WORD_PATTERN = re.compile(r"[^ \t-\r]+")

_SCHEMAS = {
    "documents": pa.schema(
        [*DOCUMENT_SCHEMA, ("lang", pa.string()), ("n_chars", pa.int64())]
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}


def words(seed: object, count: int) -> list[str]:
    """Generate synthetic words. Different seeds share no long word sequences."""
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: object, lines: int = 6, words_per_line: int = 12) -> str:
    """Generate synthetic text with one sentence per line."""
    sentences = (" ".join(words((seed, line), words_per_line)) for line in range(lines))
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, blank, non-ASCII and very long text, plus duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\r\n\v\f\n",
        "word",
        "İstanbul ΣΊΣΥΦΟΣ 日本語 🧾🧾 a\0b no\xa0break",
        generate_text("long", lines=3000),
        "x" * 100_000,
        "la " * 5000,
        "1 " * 20_000,
    ]
    duplicate_row = (9100, generate_text("repeated"))
    duplicate_text = generate_text("twin")
    return [
        *enumerate(texts, start=9000),
        duplicate_row,
        duplicate_row,
        (9101, generate_text("one text")),
        (9101, generate_text("another text")),
        (None, duplicate_text),
        (-(2**63), duplicate_text),
        (2**63 - 1, duplicate_text),
    ]


def write_corpus_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to ``data_dir`` from tuples, which may omit trailing columns."""
    for name, schema in _SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def distinct_in_corpus_order(rows: list[tuple]) -> list[tuple]:
    """Return the distinct documents sorted by ID, nulls first."""
    return sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0))


def find_duplicate_window_offsets(sequences: list[list], width: int) -> list[set[int]]:
    """Return the start offsets of previously seen windows for each sequence."""
    seen, offsets = set(), []
    for sequence in sequences:
        offsets.append(set())
        for start in range(len(sequence) - width + 1):
            window = tuple(sequence[start : start + width])
            if window in seen:
                offsets[-1].add(start)
            seen.add(window)
    return offsets
