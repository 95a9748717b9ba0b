"""Tests for passage deduplication against a brute-force reference that stores every word window."""

import random
from itertools import groupby

import pytest

from tallyhouse.llm import suffix_dedup
from tallyhouse.llm.queries import passage_dedup
from tallyhouse.llm.suffix_dedup import delete_repeated_passages, select_anchors
from tallyhouse.llm.texts import TextBlock
from tests.llm.corpora import (
    WORD_PATTERN,
    distinct_in_corpus_order,
    edge_case_rows,
    generate_text,
    find_duplicate_window_offsets,
    words,
)
from tests.support import assert_same_rows


def reference_suffix_dedup(rows, width):
    documents = distinct_in_corpus_order(rows)
    results = {}
    duplicate_offsets = find_duplicate_window_offsets(
        [WORD_PATTERN.findall(text or "") for _, text in documents], width
    )
    for (doc_id, text), starts in zip(documents, duplicate_offsets, strict=True):
        removed = {start + offset for start in starts for offset in range(width)}
        matches = list(WORD_PATTERN.finditer(text or ""))
        deduped = text
        for is_removed, indices in groupby(
            reversed(range(len(matches))), removed.__contains__
        ):
            if is_removed:
                indices = list(indices)
                deduped = (
                    deduped[: matches[indices[-1]].start()]
                    + deduped[matches[indices[0]].end() :]
                )
        results[doc_id, text] = doc_id, len(removed), deduped
    return [results[row] for row in rows]


def test_sample_document_dedup_matches_reference(spark, sample_book, sample_documents):
    deduped_df = passage_dedup(spark, sample_book).select(
        "doc_id", "removed_words", "text"
    )
    assert_same_rows(deduped_df, reference_suffix_dedup(sample_documents, 50))


def test_removes_50_word_duplicate_ignoring_whitespace_but_keeps_49_word_duplicate(
    corpus,
):
    passage = words("passage", 50)
    shorter = " ".join(passage[1:])
    respaced = "\n ".join(passage)
    rows = [(1, " ".join(passage)), (2, f"🧾 {respaced} end"), (3, f"start {shorter}")]
    deduped_df = delete_repeated_passages(corpus(rows)).select(
        "doc.doc_id", "text", "passages"
    )
    removed_spans = [{"start": 2, "end": 2 + len(respaced)}]
    assert_same_rows(
        deduped_df, [(*rows[0], []), (2, "🧾  end", removed_spans), (*rows[2], [])]
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(("width", "block"), [(1, 4096), (7, 5), (12, 64)])
def test_deduplicates_across_suffix_blocks_with_edge_case_rows(
    corpus, monkeypatch, width, block
):
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_BLOCK", block)
    rng = random.Random(width)
    texts = (
        " ".join(rng.choices("ab" if width > 9 else "abc", k=size))
        for size in range(80)
    )
    rows = [
        *enumerate(texts),
        *(row for row in edge_case_rows() if width > 1 or row[0] != 9101),
    ]
    deduped_df = delete_repeated_passages(corpus(rows), width)
    expected = reference_suffix_dedup(rows, width)
    assert_same_rows(deduped_df.select("doc.doc_id", "removed_words", "text"), expected)


def test_selects_about_one_in_sixteen_suffixes_as_anchors():
    assert (
        650
        < len(select_anchors(TextBlock([generate_text(1, lines=1000)]), 50).places)
        < 850
    )
