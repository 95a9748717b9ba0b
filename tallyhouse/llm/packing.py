"""Pack examples into training sequences using vector bin packing.

Each example has a demand vector: its tokens, one segment, and its loss tokens (those included in
the loss). Sequences are filled greedily with the example that maximises the dot product of demand
and remaining capacity, both normalised by the limits (Panigrahy et al., "Heuristics for Vector Bin
Packing", 2011). This mixes examples with many and few loss tokens, and short ones with long ones.

Each partition is tokenized and packed in a single pass without a shuffle. Only a bounded pool of
pending examples is buffered, and only the last few sequences are packed from a partial pool.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.row_streams import map_row_streams
from tallyhouse.llm.texts import sanitize_text
from tallyhouse.llm.tokenization import Encoder

CHUNK_SCHEMA = (
    "example_id long, start long, length long, example_tokens long, loss_tokens long, "
    "sequence_id long, offset long, ids binary, loss_mask binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence.

    By default, an example is split only if it exceeds a limit on its own. If ``max_padding`` is
    set, examples are also split to fill any gap larger than that many tokens.
    """

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048
    max_padding: int | None = None

    def __post_init__(self) -> None:
        if min(self.capacity()) < 1:
            raise ValueError("Every limit must be at least 1.")

    def capacity(self) -> np.ndarray:
        """Return the token, segment and loss token limits as a vector."""
        return np.array([self.tokens, self.segments, self.loss_tokens])


class Chunk(NamedTuple):
    """A slice of an example's token ``ids`` beginning at ``start``, with its ``loss`` mask."""

    example_id: int | None
    example_tokens: int
    start: int
    ids: np.ndarray
    loss: np.ndarray

    def demand(self) -> tuple[int, int, int]:
        """Return the number of tokens, segments and loss tokens this chunk requires."""
        return len(self.ids), 1, np.count_nonzero(self.loss)

    def cut(self, capacity: np.ndarray) -> tuple[Self, Self]:
        """Split into the longest prefix that fits ``capacity`` and the rest. Either may be empty."""
        max_tokens, _, max_loss_tokens = capacity
        loss_indices = np.flatnonzero(self.loss[:max_tokens])
        size = int(
            loss_indices[max_loss_tokens]
            if len(loss_indices) > max_loss_tokens
            else max_tokens
        )
        head = self._replace(ids=self.ids[:size].copy(), loss=self.loss[:size].copy())
        tail = self._replace(
            start=self.start + size, ids=self.ids[size:], loss=self.loss[size:]
        )
        return head, tail


def pack_examples(
    examples: DataFrame,
    encode: Encoder,
    limits: SequenceLimits,
    end_id: int,
    pool_size: int = 1024,
) -> DataFrame:
    """Tokenize and pack examples, returning one ``CHUNK_SCHEMA`` row per chunk.

    An example has an ``example_id`` and ``parts``, each with a ``text`` and a ``bears_loss`` flag.
    Its token ids are those of its parts followed by ``end_id``, which inherits the last part's flag.
    Each token belongs to exactly one chunk, and a sequence's chunks are contiguous from offset 0.
    ``ids`` is little-endian uint32; ``loss_mask`` has one bit per token, most significant first.

    An example without text contains only ``end_id``. Duplicate rows are each packed, null ids are
    preserved, and empty input returns no rows. Each partition is sorted first and ties resolve to
    the lowest pool index, so task retries produce the same sequences.
    """

    def iter_chunks(rows: Iterable[tuple]) -> Iterator[Chunk]:
        for example_id, parts, _ in rows:
            tail = _tokenize_example(example_id, parts, encode, end_id)
            while len(tail.ids):
                head, tail = tail.cut(limits.capacity())
                yield head

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for partition_id, partition_rows in groupby(rows, itemgetter(-1)):
            sequences = fill_sequences(iter_chunks(partition_rows), limits, pool_size)
            for sequence_id, sequence in enumerate(sequences, start=partition_id << 32):
                yield from _sequence_to_rows(sequence, sequence_id)

    sorted_examples = (
        examples.select(F.col("example_id").cast("long"), "parts")
        .sortWithinPartitions("example_id", "parts")
        .withColumn("partition", F.spark_partition_id())
    )
    return map_row_streams(sorted_examples, pack_partition, CHUNK_SCHEMA)


def build_training_sequences(
    chunks: DataFrame, length: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, padded to ``length``, and ``segments``.

    Segments are ordered by offset; each has a chunk's ``example_id``, ``length`` and ``loss_mask``.
    """
    segment = F.struct("example_id", "length", "loss_mask").alias("segment")
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "ids", segment))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(ids, 4 * length, F.lit(pad_id.to_bytes(4, "little"))).alias(
        "ids"
    )
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", padded_ids, F.col("pieces.segment").alias("segments")
    )


def build_document_examples(docs: DataFrame) -> DataFrame:
    """Convert each document to an example with loss on all tokens. Null text is treated as empty."""
    parts = F.array(_make_part(sanitize_text("text"), F.lit(True)))
    return docs.select(F.col("doc_id").alias("example_id"), parts.alias("parts"))


def build_instruction_examples(pairs: DataFrame) -> DataFrame:
    """Convert ``prompt`` and ``response`` pairs to examples with loss on the response only."""
    prompt = sanitize_text("prompt")
    response = sanitize_text("response")
    parts = F.array(_make_part(prompt, F.lit(False)), _make_part(response, F.lit(True)))
    return pairs.select("example_id", parts.alias("parts"))


def fill_sequences(
    chunks: Iterable[Chunk], limits: SequenceLimits, pool_size: int
) -> Iterator[list[Chunk]]:
    """Pack chunks into sequences, buffering ``pool_size`` at a time. Each must fit ``limits``."""
    capacity = limits.capacity()
    chunk_iter = iter(chunks)
    pool = _ChunkPool(capacity, pool_size)
    while pool.refill(chunk_iter):
        sequence, remaining = [], capacity.copy()
        while (chunk := pool.take_best(remaining)) is not None:
            sequence.append(chunk)
            remaining -= chunk.demand()
            pool.refill(chunk_iter)
        if (
            limits.max_padding is not None
            and remaining[0] > limits.max_padding
            and remaining.all()
            and pool
        ):
            head, tail = pool.take_best(capacity).cut(remaining)
            sequence.append(head)
            pool.refill([tail])
        yield sequence


class _ChunkPool:
    """A bounded buffer of pending chunks, with their demand vectors stored as matrix columns."""

    def __init__(self, capacity: np.ndarray, size: int):
        self._scale = 1.0 / capacity**2
        self._pieces: list[Chunk] = []
        self._demands = np.zeros((len(capacity), size))

    def __len__(self) -> int:
        return len(self._pieces)

    def refill(self, chunks: Iterable[Chunk]) -> int:
        """Add chunks while the pool has space, and return the number buffered."""
        for chunk in islice(chunks, self._demands.shape[1] - len(self)):
            self._demands[:, len(self)] = chunk.demand()
            self._pieces.append(chunk)
        return len(self)

    def take_best(self, capacity: np.ndarray) -> Chunk | None:
        """Pop the chunk that fits ``capacity`` with the largest dot product, or None if none fit."""
        demands = self._demands[:, : len(self)]
        fits = (demands <= capacity[:, None]).all(axis=0)
        if not fits.any():
            return None
        best_idx = np.argmax(((capacity * self._scale) @ demands) * fits)
        chunk, self._pieces[best_idx] = self._pieces[best_idx], self._pieces[-1]
        demands[:, best_idx] = demands[:, -1]
        self._pieces.pop()
        return chunk


def _make_part(text: Column, include_in_loss: Column) -> Column:
    return F.struct(text.alias("text"), include_in_loss.alias("bears_loss"))


def _tokenize_example(
    example_id: int | None, parts: list | None, encode: Encoder, end_id: int
) -> Chunk:
    parts = [part for part in parts or [] if part] or [
        {"text": "", "bears_loss": False}
    ]
    ids = [*(encode(part["text"] or "") for part in parts), np.array([end_id], "<u4")]
    loss_flags = [bool(part["bears_loss"]) for part in (*parts, parts[-1])]
    loss_mask = np.repeat(loss_flags, [len(part_ids) for part_ids in ids])
    return Chunk(example_id, len(loss_mask), 0, np.concatenate(ids), loss_mask)


def _sequence_to_rows(sequence: list[Chunk], sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for chunk in sequence:
        length, _, loss_tokens = chunk.demand()
        metadata = (
            chunk.example_id,
            chunk.start,
            length,
            chunk.example_tokens,
            loss_tokens,
        )
        yield *metadata, sequence_id, offset, chunk.ids.tobytes(), np.packbits(
            chunk.loss
        ).tobytes()
        offset += length
