"""Tests for line deduplication against a brute-force reference that tracks every run of lines."""

import random
import re

import pytest

from tallyhouse.llm.line_dedup import delete_repeated_lines, winnow
from tallyhouse.llm.queries import line_run_dedup
from tests.llm.corpora import (
    WORD_PATTERN,
    distinct_in_corpus_order,
    edge_case_rows,
    generate_text,
    find_duplicate_window_offsets,
)
from tests.support import assert_same_rows


def count_words(lines):
    return len(WORD_PATTERN.findall(re.sub("(?=[ぁ-ヿ一-鿿])", " ", " ".join(lines))))


def reference_line_dedup(rows, width, min_words=3):
    documents = distinct_in_corpus_order(rows)
    lines = [
        [line.strip(" \t\v\f\r") for line in (text or "").split("\n")]
        for _, text in documents
    ]
    results = {}
    non_blank_lines = [list(filter(None, doc_lines)) for doc_lines in lines]
    duplicate_offsets = {
        size: find_duplicate_window_offsets(non_blank_lines, size)
        for size in range(1, width + 1)
    }
    for doc_index, ((doc_id, text), doc_lines) in enumerate(
        zip(documents, non_blank_lines, strict=True)
    ):
        runs = [
            (start, start + size - 1)
            for size, offsets in duplicate_offsets.items()
            for start in offsets[doc_index]
            if size == width
            or count_words(doc_lines[start : start + size]) >= min_words
        ]
        if doc_lines and doc_lines in non_blank_lines[:doc_index]:
            runs.append((0, len(doc_lines) - 1))
        line_numbers = [
            line_number for line_number, line in enumerate(lines[doc_index]) if line
        ]
        removed_lines = {
            n
            for first, last in runs
            for n in range(line_numbers[first], line_numbers[last] + 1)
        }
        remaining_lines = [
            line
            for line_number, line in enumerate((text or "").split("\n"))
            if line_number not in removed_lines
        ]
        results[doc_id, text] = (
            doc_id,
            sorted(removed_lines),
            text and "\n".join(remaining_lines),
        )
    return [results[row] for row in rows]


def test_sample_documents_match_reference(spark, sample_book, sample_documents):
    expected = [
        (doc_id, len(removed_lines), text)
        for doc_id, removed_lines, text in reference_line_dedup(sample_documents, 3)
    ]
    assert_same_rows(line_run_dedup(spark, sample_book), expected)


def test_removes_later_duplicate_run_with_inner_blank_lines_and_keeps_shorter_runs(
    corpus,
):
    rows = [(2, "x\n a\n\nb\r\nc\nd\n\ny"), (1, "a\nb\nc\nd"), (3, "a\nb\nz\nc\nd")]
    actual = delete_repeated_lines(corpus(rows)).select(
        "doc.doc_id", "text", "doc.lines"
    )
    assert_same_rows(
        actual, [(2, "x\n\ny", "lines"), (*rows[1], "lines"), (*rows[2], "lines")]
    )


def test_removes_short_runs_that_meet_min_words_or_duplicate_a_whole_document(corpus):
    # These texts are synthetic.
    long_line = generate_text(1, 1, 60)
    other_line = generate_text(2, 1, 60)
    cjk_line = "本文未经许可不得转载。"
    original_text = f"{long_line}\n{other_line}\nLes.\nAll rights reserved.\nRead on\nhere\n{cjk_line}\n𠮷𠮷"
    cases = [
        (original_text, original_text),
        (long_line, ""),
        (f"a\n{long_line}\n\n {other_line}\nb", "a\nb"),
        (f"{other_line}\nc", "c"),
        ("d\nAll rights reserved.\ne\nLes.", "d\ne\nLes."),
        ("f\nRead on\nhere\ng\nRead on", "f\ng\nRead on"),
        (f"{cjk_line}\nh\n𠮷𠮷", "h\n𠮷𠮷"),
        ("said twice here\ni\nsaid twice here", "said twice here\ni"),
        ("Les.", "Les."),
        ("Les.", ""),
        ("j\nk", "j\nk"),
        ("j\n\nk", ""),
    ]
    texts, expected = zip(*cases, strict=True)
    actual = delete_repeated_lines(corpus(enumerate(texts))).select(
        "doc.doc_id", "text"
    )
    assert_same_rows(actual, list(enumerate(expected)))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("width", [1, 3, 6])
def test_low_cardinality_lines_and_edge_cases_match_reference(corpus, width):
    rng = random.Random(width)
    texts = (
        "\n".join(rng.choices(["a", "b", "c ", "d", ""], k=size)) for size in range(60)
    )
    rows = [*enumerate(texts), *edge_case_rows()]
    actual = delete_repeated_lines(corpus(rows), width)
    expected = reference_line_dedup(rows, width)
    assert_same_rows(actual.select("doc.doc_id", "repeated_lines", "text"), expected)


def test_winnowing_keeps_about_two_lines_per_window(corpus):
    assert 350 < winnow(corpus([(1, generate_text(1, lines=2000))]), 9).count() < 450
