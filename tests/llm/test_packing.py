"""Round-trip tests of sequence packing against the tokenizer. All prompts are synthetic."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.packing import (
    SequenceLimits,
    Chunk,
    build_document_examples,
    fill_sequences,
    build_instruction_examples,
    pack_examples,
    build_training_sequences,
)
from tallyhouse.llm.queries import packed_documents
from tallyhouse.llm.tokenization import DEFAULT_TOKENIZER, load_encoder
from tests.llm.corpora import edge_case_rows, generate_text
from tests.support import get_final_plan

FRAGMENTS = [*" \n\t\xa0\x1c'sa1é🧾.", "<|endoftext|>"]


def tokenizer_file(name=DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return load_encoder()


def group_contiguous_pieces(chunks, key_col, position_col):
    """Group chunks by ``key_col`` and assert that they are contiguous from ``position_col`` 0."""
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[position_col]):
        groups[chunk[key_col]].append(chunk)
    for group in groups.values():
        offsets = accumulate((chunk.length for chunk in group[:-1]), initial=0)
        assert [chunk[position_col] for chunk in group] == list(offsets)
    return groups


def assert_within_limits(chunks, limits):
    for sequence in group_contiguous_pieces(chunks, "sequence_id", "offset").values():
        usage = np.sum(
            [(chunk.length, 1, chunk.loss_tokens) for chunk in sequence], axis=0
        )
        assert all(usage <= limits.capacity()) and all(
            chunk.length for chunk in sequence
        )


@settings(max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")))
def test_fast_encoder_matches_tokenizer_ids(encode, ids_of, fragments):
    assert encode("".join(fragments)).tolist() == ids_of("".join(fragments))


def test_encoder_supports_other_tokenizer_types():
    path = tokenizer_file("word_bpe_49k.json")
    text = "Plain  WORDS, and more."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert load_encoder(path)(text).tolist() == expected


def test_packs_sample_documents_losslessly_with_minimal_padding(
    spark, sample_book, sample_documents, ids_of
):
    packed_df = packed_documents(spark, sample_book)
    chunks = packed_df.collect()
    by_document = group_contiguous_pieces(chunks, "doc_id", "start")
    for doc_id, text in sample_documents:
        ids = np.array([*ids_of(text), 1], "<u4")
        assert sum(chunk.length for chunk in by_document[doc_id]) == len(ids)
        for chunk in by_document[doc_id]:
            assert chunk.doc_tokens == len(ids)
            assert chunk.ids_crc32 == zlib.crc32(ids[chunk.start :][: chunk.length])
    assert_within_limits(chunks, SequenceLimits(segments=256))
    token_capacity = 2048 * len({chunk.sequence_id for chunk in chunks})
    assert sum(chunk.length for chunk in chunks) > 0.99 * token_capacity
    assert "Exchange" not in get_final_plan(packed_df)


def test_packs_edge_case_rows_once_per_occurrence(corpus, encode, ids_of):
    limits = SequenceLimits(512, 3, 512, max_padding=0)
    expected = []
    chunks = pack_examples(
        build_document_examples(corpus(edge_case_rows())),
        encode,
        limits,
        1,
        pool_size=4,
    ).collect()
    for doc_id, text in edge_case_rows():
        expected += [(str(doc_id), *entry) for entry in enumerate([*ids_of(text), 1])]
    actual = [
        (str(chunk.example_id), *entry)
        for chunk in chunks
        for entry in enumerate(np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start)
    ]
    assert sorted(actual) == sorted(expected)
    assert_within_limits(chunks, limits)


def test_instruction_packing_respects_limits_and_splits_only_when_required(
    spark, encode, ids_of
):
    rng = random.Random(0)
    limits = SequenceLimits(tokens=400, segments=5, loss_tokens=150)
    rows = [
        (
            example_id,
            generate_text(example_id, 1, rng.randint(1, 40)),
            generate_text(-example_id, 1, rng.randint(1, 60)),
        )
        for example_id in range(300)
    ]
    pairs_df = spark.createDataFrame(
        rows, ["example_id", "prompt", "response"]
    ).coalesce(1)
    chunks = pack_examples(
        build_instruction_examples(pairs_df), encode, limits, end_id=1
    ).collect()
    assert_within_limits(chunks, limits)
    by_example = group_contiguous_pieces(chunks, "example_id", "start")
    for example_id, prompt, response in rows:
        example_chunks, loss_tokens = by_example[example_id], len(ids_of(response)) + 1
        masks = [
            np.unpackbits(np.frombuffer(c.loss_mask, np.uint8))[: c.length]
            for c in example_chunks
        ]
        assert (
            np.concatenate(masks).tolist()
            == [0] * len(ids_of(prompt)) + [1] * loss_tokens
        )
        assert len(example_chunks) == -(-loss_tokens // limits.loss_tokens)
    reordered_df = build_instruction_examples(pairs_df.sortWithinPartitions("prompt"))
    assert pack_examples(reordered_df, encode, limits, end_id=1).collect() == chunks


def test_training_sequence_concatenates_chunks_and_pads(corpus, encode, ids_of):
    docs_df = corpus([(1, "Short."), (2, "A somewhat longer text.")]).coalesce(1)
    chunks_df = pack_examples(
        build_document_examples(docs_df), encode, SequenceLimits(tokens=12), end_id=1
    )
    [sequence] = build_training_sequences(chunks_df, length=12, pad_id=7).collect()
    expected = [*ids_of("A somewhat longer text."), 1, *ids_of("Short."), 1, 7, 7, 7]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected
    assert [segment[:2] for segment in sequence.segments] == [(2, 6), (1, 3)]


def test_pairs_examples_with_high_and_low_loss_token_counts():
    def make_chunk(loss_tokens):
        return Chunk(
            loss_tokens, 50, 0, np.zeros(50, "<u4"), np.arange(50) < loss_tokens
        )

    chunks = map(make_chunk, [45] * 10 + [25] * 10 + [5] * 10)
    sequences = fill_sequences(chunks, SequenceLimits(100, 4, 50), pool_size=30)
    pairs = [[chunk.example_id for chunk in sequence] for sequence in sequences]
    assert pairs == [[45, 5]] * 10 + [[25, 25]] * 5
