"""A skip-chain conditional random field (CRF) for entity tagging (Sutton and McCallum, 2004).

Adjacent tokens are connected as in a linear-chain CRF. Skip edges also connect repeated or similar
names and numbers at any distance within a document, and these mentions share the potential of the
highest-scoring one. The graph has cycles, so marginals are approximated by loopy belief
propagation. A name recognised in one context thus passes its label to any number of mentions that
lack informative context.

Training maximises the approximate likelihood by iterative parameter mixing (McDonald, Hall and
Mann, 2010): separate tasks train on shards of the examples, and their weights are averaged.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    mix64,
    run_offsets,
)
from tallyhouse.llm.matrices import MATRIX_SCHEMA, matrix_to_record_batch, sum_matrices
from tallyhouse.llm.spans import SPANS_TYPE
from tallyhouse.llm.texts import CharKind, TextBlock, map_texts, sanitize_text
from tallyhouse.workspace import ScratchSpace

# Each feature combines the lowercased words and the word shapes at these offsets from a token.
_FEATURE_TEMPLATES = (
    ((0,), ()),
    ((), (0,)),
    ((-1,), (0,)),
    ((1,), (0,)),
    ((-2,), (-1, 0)),
    ((-3,), (-2, -1, 0)),
    ((-2, -1), (0,)),
    ((-3, -2), (-1, 0)),
    ((), (-2, -1, 0)),
    ((), (-1, 0, 1)),
    ((), (0, 1, 2)),
)
_REACH, _FEATURE_BITS = 3, 18

# Mentions are similar if they share a prefix. Each links to the previous and the fourth-previous
# mention, which bounds node degree while still propagating evidence quickly.
_STEM_LETTERS, _SKIP_DISTANCES = 5, (1, 4)
_MESSAGE_PASSES, _DAMPING = 8, 0.3
_MIN_LOG_POTENTIAL = -20.0

_SHARDS = 4
_MIXES = 2
_EPOCHS = 2
_BATCH_TEXTS = 32
_LEARNING_RATE, _DECAY = 0.6, 0.01
# Margin by which the true label must outscore the others during training.
_MARGIN = 1.5
_MIXING_ROWS = 64
# Shards are hash-partitioned, so using more partitions than shards reduces collisions.
_TASKS_PER_SHARD = 4


class Weights(NamedTuple):
    """Log potentials: feature-by-label weights and pairwise weights for chain and skip edges."""

    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def within(cls, matrix: np.ndarray) -> Self:
        """Split a matrix with one column per label into feature, chain and skip views."""
        n_features = 1 << _FEATURE_BITS
        n_labels = matrix.shape[1]
        return cls(
            *np.split(
                matrix[: n_features + 2 * n_labels], [n_features, n_features + n_labels]
            )
        )


class Beliefs(NamedTuple):
    """Per-label token marginals, and beliefs at each edge's endpoints excluding its own messages.

    ``lenders`` holds, for each mention, the index of the token whose potential it shares.
    """

    marginals: np.ndarray
    chain_ends: tuple[np.ndarray, np.ndarray]
    skip_ends: tuple[np.ndarray, np.ndarray]
    lenders: np.ndarray


class TokenGraph:
    """The tokens of a block of texts, their features, and the edges within each text.

    A token is a run of letters, of digits, or of other non-whitespace characters.
    """

    def __init__(self, texts: TextBlock):
        is_letter = texts.is_letter()
        is_digit = (texts.kinds == CharKind.DIGIT).view(np.uint8)
        char_classes = 2 * is_digit + is_letter + (texts.kinds != CharKind.SPACE)
        self.tokens = tokens = texts.runs(char_classes)
        self.owners = tokens.owners()
        self.chained = self.owners[1:] == self.owners[:-1]

        codes = texts.lowered()
        lengths = tokens.ends - tokens.starts
        word_hashes = tokens.hashes(codes)
        first_kinds = texts.kinds[tokens.starts]
        name_indices = np.flatnonzero((first_kinds == CharKind.UPPER) & (lengths > 2))
        number_indices = np.flatnonzero((first_kinds == CharKind.DIGIT) & (lengths > 3))
        prefix_hashes = np.zeros(len(name_indices), np.uint64)
        for i in range(_STEM_LETTERS):
            letters = codes.take(tokens.starts[name_indices] + i, mode="clip")
            prefix_hashes = (
                prefix_hashes + letters * (lengths[name_indices] > i)
            ) * GOLDEN_GAMMA
        self._link_mentions(
            np.append(name_indices, number_indices),
            np.append(prefix_hashes, word_hashes[number_indices]),
        )
        self.features = self._features(
            word_hashes, self._shapes(texts, is_letter[tokens.starts])
        )

    def propagate(
        self, weights: Weights, handicaps: np.ndarray | float = 0.0
    ) -> Beliefs:
        """Run a fixed number of synchronous sum-product message-passing iterations."""
        scores = sum(
            weights.features.take(feature, axis=0) for feature in self.features
        )
        scores = np.ascontiguousarray(scores.T)
        mentions = self.mentions
        best_mentions = self._clearest_mentions(scores.take(mentions, axis=1))
        scores[:, mentions] += scores.take(best_mentions, axis=1)
        scores -= handicaps
        chain = np.exp(weights.chain)
        skip = np.exp(weights.skip)
        receivers = self.skips.ravel()
        mention_indices = self._skip_slots.ravel()
        doc_ends = np.flatnonzero(~self.chained)
        mention_scores = scores.take(mentions, axis=1)

        node_potentials = _stable_exp(scores)
        forward = np.ones_like(node_potentials)
        backward = np.ones_like(node_potentials)
        skip_messages = np.zeros((len(node_potentials), len(receivers)), np.float32)
        for remaining in reversed(range(_MESSAGE_PASSES + 1)):
            left = node_potentials * forward
            right = node_potentials * backward
            marginals = left * backward
            skip_ends = np.hsplit(
                marginals.take(receivers, axis=1) / np.exp(skip_messages), 2
            )
            if remaining:
                forward[:, 1:] = _normalise(chain.T @ left)[:, :-1]
                backward[:, :-1] = _normalise(chain @ right)[:, 1:]
                forward[:, doc_ends + 1] = backward[:, doc_ends] = 1
                # Damp the skip messages (in log space) so that cycles do not cause oscillation.
                new_messages = np.log(_normalise(skip @ np.hstack(skip_ends[::-1])))
                skip_messages = _DAMPING * skip_messages + (1 - _DAMPING) * new_messages
                incoming = [
                    np.bincount(mention_indices, row, len(mentions))
                    for row in skip_messages
                ]
                node_potentials[:, mentions] = _stable_exp(
                    mention_scores + np.array(incoming, np.float32)
                )
        chain_ends = left[:, :-1], right[:, 1:]
        return Beliefs(
            _normalise(marginals), chain_ends, tuple(skip_ends), best_mentions
        )

    def _shapes(self, texts: TextBlock, is_word: np.ndarray) -> np.ndarray:
        """Encode each token's shape and the whitespace before it.

        The shape is case and capped length for words, capped length for numbers, and the first
        character for symbols.
        """
        starts = self.tokens.starts
        ends = self.tokens.ends
        first_kinds = texts.kinds[starts]
        last_kinds = texts.kinds[ends - 1]
        detail = np.where(
            first_kinds == CharKind.DIGIT,
            np.minimum(ends - starts, 20),
            texts.codes[starts],
        )
        detail = np.where(is_word, np.minimum(ends - starts, 3), detail)
        after_space = texts.kinds[starts - 1] == CharKind.SPACE
        after_newline = texts.codes[starts - 1] == ord("\n")
        return (
            ((detail * 16 + first_kinds) * 16 + last_kinds) * 4
            + after_space
            + after_newline
        ).astype(np.uint64)

    def _features(
        self, word_hashes: np.ndarray, shapes: np.ndarray
    ) -> list[np.ndarray]:
        # Pad between texts so that context windows do not cross document boundaries.
        positions = np.arange(len(word_hashes)) + _REACH * self.owners
        size = len(word_hashes) + _REACH * len(self.tokens.bounds)
        padded = np.zeros((2, size + 2 * _REACH), np.uint64)
        padded[0, positions + _REACH], padded[1, positions + _REACH] = (
            word_hashes,
            mix64(shapes),
        )
        features = []
        for template_id, template in enumerate(_FEATURE_TEMPLATES):
            hashes = np.full(size, template_id, np.uint64)
            for values, offsets in zip(padded, template, strict=True):
                for offset in offsets:
                    hashes += values[_REACH + offset :][:size]
                    hashes *= GOLDEN_GAMMA
            features.append(
                (hashes >> (64 - _FEATURE_BITS)).view(np.int64).take(positions)
            )
        return features

    def _link_mentions(self, token_indices: np.ndarray, keys: np.ndarray) -> None:
        """Group tokens that share a key within a text and connect them with skip edges."""
        keys = keys ^ mix64(self.owners[token_indices])
        order = np.argsort(keys, kind="stable")
        sizes = np.diff(run_offsets(keys[order]))
        order = order[np.repeat(sizes > 1, sizes)]
        self.mentions, self._group_sizes, keys = (
            token_indices[order],
            sizes[sizes > 1],
            keys[order],
        )
        edges = []
        for distance in _SKIP_DISTANCES:
            sources = np.flatnonzero(keys[:-distance] == keys[distance:])
            edges.append([sources, sources + distance])
        self._skip_slots = np.hstack(edges)
        self.skips = self.mentions[self._skip_slots]

    def _clearest_mentions(self, scores: np.ndarray) -> np.ndarray:
        """For each mention, return the token in its group whose ``scores`` most favour an entity."""
        sizes = self._group_sizes
        margins = scores[1:].max(axis=0) - scores[0]
        starts = lengths_to_offsets(sizes)[:-1]
        best = np.flatnonzero(
            margins == np.repeat(np.maximum.reduceat(margins, starts), sizes)
        )
        return np.repeat(self.mentions[best[np.searchsorted(best, starts)]], sizes)


@dataclass(frozen=True)
class SkipChainTagger:
    """A tagger for entity ``kinds``, backed by a :class:`Weights` matrix. Label 0 is non-entity."""

    kinds: Sequence[str]
    matrix: np.ndarray

    @classmethod
    def fit(
        cls, annotated_df: DataFrame, kinds: Sequence[str], n_shards: int = _SHARDS
    ) -> Self:
        """Train on ``text`` with all its entities annotated in ``spans``.

        Spans whose kind is not in ``kinds`` are treated as non-entities. Each of the ``n_shards``
        shards is loaded by a single task and should contain a few thousand short texts. A tagger
        fitted on no examples finds no entities.
        """
        matrix = np.zeros(
            ((1 << _FEATURE_BITS) + _MIXING_ROWS, len(kinds) + 1), np.float32
        )
        if 2 * matrix.shape[1] > _MIXING_ROWS:
            raise ValueError(
                f"There may be {_MIXING_ROWS // 2 - 1} kinds of entities at most."
            )
        shard_id = F.pmod(F.xxhash64("text"), F.lit(n_shards)).alias("shard")
        examples = annotated_df.select(
            sanitize_text("text").alias("text"), "spans", shard_id
        )
        with ScratchSpace(annotated_df.sparkSession, "tagger") as scratch:
            examples, n_nonempty_shards = scratch.store_measured(
                examples, F.count_distinct("shard")
            )
            shards = examples.repartition(_TASKS_PER_SHARD * n_shards, "shard").groupBy(
                "shard"
            )
            for _ in range(_MIXES if n_nonempty_shards else 0):
                matrix = np.float32(
                    cls(kinds, matrix)._sum_of_trained(shards) / n_nonempty_shards
                )
        return cls(kinds, matrix)

    def spans(self, text: ColumnOrName, min_probability: float = 0.9) -> Column:
        """Return the entity spans found in the full ``text``, in order.

        An entity is a run of tokens with the same predicted label, at least one of which has an
        entity probability of ``min_probability`` or more.
        """
        return map_texts(
            text, lambda texts: self._tag(texts, min_probability), SPANS_TYPE
        )

    def _tag(self, texts: TextBlock, min_probability: float) -> pa.Array:
        graph = TokenGraph(texts)
        marginals = graph.propagate(Weights.within(self.matrix)).marginals
        tagged = np.flatnonzero(marginals[0] < marginals.max(axis=0))
        kinds = marginals[1:, tagged].argmax(axis=0)
        doc_indices = graph.owners[tagged]
        runs = run_offsets(
            (tagged - np.arange(len(tagged)) + doc_indices) * len(self.kinds) + kinds
        )
        is_confident = (
            np.maximum.reduceat(1 - marginals[0, tagged], runs[:-1]) >= min_probability
        )
        first = runs[:-1][is_confident]
        last = runs[1:][is_confident] - 1
        doc_offsets = texts.bounds[doc_indices[first]]
        spans = to_struct_array(
            start=(graph.tokens.starts[tagged[first]] - doc_offsets).astype(np.int32),
            end=(graph.tokens.ends[tagged[last]] - doc_offsets).astype(np.int32),
            kind=pa.array(self.kinds).take(kinds[first]),
        )
        return to_list_array(
            spans, np.searchsorted(doc_indices[first], np.arange(len(texts) + 1))
        )

    def _sum_of_trained(self, shards: GroupedData) -> np.ndarray:
        def train(shard: pa.Table) -> pa.Table:
            return pa.table(
                matrix_to_record_batch(
                    self._train_shard(shard).reshape(_MIXING_ROWS, -1)
                )
            )

        return sum_matrices(shards.applyInArrow(train, MATRIX_SCHEMA)).reshape(
            self.matrix.shape
        )

    def _train_shard(self, shard: pa.Table) -> np.ndarray:
        """Run ``_EPOCHS`` epochs of AdaGrad on one shard and return the updated weights."""
        matrix = self.matrix.copy()
        squared_grad_sums = np.ones_like(self.matrix)
        batches = list(self._labelled_graphs(shard.sort_by("text").to_pylist()))
        for graph, labels in batches * _EPOCHS:
            rows, gradient = _gradient(graph, labels, Weights.within(matrix))
            gradient -= _DECAY * matrix[rows]
            squared_grad_sums[rows] += gradient**2
            matrix[rows] += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[rows])
        return matrix

    def _labelled_graphs(
        self, examples: list[dict]
    ) -> Iterator[tuple[TokenGraph, np.ndarray]]:
        kind_to_label = {kind: label for label, kind in enumerate(self.kinds, start=1)}
        np.random.default_rng(0).shuffle(examples)
        for start in range(0, len(examples), _BATCH_TEXTS):
            batch = examples[start : start + _BATCH_TEXTS]
            texts = TextBlock([example["text"] for example in batch])
            labels = np.zeros(len(texts.codes), np.int64)
            for example, doc_offset in zip(batch, texts.bounds, strict=False):
                for span in example["spans"] or []:
                    labels[doc_offset:][span["start"] : span["end"]] = (
                        kind_to_label.get(span["kind"], 0)
                    )
            graph = TokenGraph(texts)
            yield graph, labels[graph.tokens.starts]


def _gradient(
    graph: TokenGraph, labels: np.ndarray, weights: Weights
) -> tuple[np.ndarray, ...]:
    """Return a batch's active weight rows and their gradient (observed minus expected counts)."""
    one_hot = np.eye(len(weights.chain), dtype=np.float32)[:, labels]
    beliefs = graph.propagate(weights, handicaps=_MARGIN * one_hot)
    rows, inverse = np.unique(np.concatenate(graph.features), return_inverse=True)
    errors = one_hot - beliefs.marginals
    np.add.at(errors.T, beliefs.lenders, errors.T[graph.mentions])
    errors = np.tile(errors, len(graph.features))
    feature_grad = np.column_stack(
        [np.bincount(inverse, error, len(rows)) for error in errors]
    )

    chain_edges = np.flatnonzero(graph.chained)
    chain_grad = one_hot[:, chain_edges] @ one_hot[:, chain_edges + 1].T
    chain_grad -= _expected_pair_counts(
        weights.chain, *(end[:, chain_edges] for end in beliefs.chain_ends)
    )
    skip_grad = one_hot[:, graph.skips[0]] @ one_hot[:, graph.skips[1]].T
    skip_grad -= _expected_pair_counts(weights.skip, *beliefs.skip_ends)
    skip_grad = (skip_grad + skip_grad.T) / 2
    edge_rows = len(weights.features) + np.arange(2 * len(skip_grad))
    return np.append(rows, edge_rows), np.vstack([feature_grad, chain_grad, skip_grad])


def _expected_pair_counts(
    log_potential: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    potential = np.exp(log_potential, dtype=np.float64)
    return potential * ((left / (left * (potential @ right)).sum(axis=0)) @ right.T)


def _stable_exp(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(axis=0), _MIN_LOG_POTENTIAL))


def _normalise(values: np.ndarray) -> np.ndarray:
    values *= 1 / values.sum(axis=0)
    return values
