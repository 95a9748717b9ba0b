"""Quality filtering with weak supervision (Ratner et al., "Data Programming", NeurIPS 2016).

Each rule is a labelling function that votes good or bad, or abstains. No ground truth is needed:
expectation-maximisation (EM) estimates each rule's accuracy from agreement across the corpus.
Each text is then scored by its posterior probability of being good, so one unreliable rule cannot
override several reliable ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import prod
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.text_statistics import text_statistics
from tallyhouse.workspace import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# EM runs on the driver over the distinct vote patterns, so cap how many the rules can produce.
MAX_VOTE_PATTERNS = 1_000_000

# Shrink estimates towards a prior so that correlated rules do not become overconfident.
_BELIEVED_ACCURACY, _BELIEF_WEIGHT = 0.75, 0.1
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class Rule:
    """SQL predicates on text statistics. ``bad`` takes precedence over ``good``; null abstains."""

    name: str
    bad: str | None = None
    good: str | None = None

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        is_bad, is_good = (
            F.expr(condition or "false") for condition in (self.bad, self.good)
        )
        return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)

    def outcomes(self) -> int:
        """Return the number of distinct votes the rule can produce."""
        return 1 + bool(self.bad) + bool(self.good)


# Ratio-based statistics are not evidence of quality when most of the text is repeated.
_LOW_REPETITION_CONDITION = "n_repeat_words < 0.5 * n_words"

RULES = (
    Rule("few_words", bad="n_words < 10"),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("capitals", bad="n_capitals > 0.5 * n_letters"),
    Rule("shouting", bad="n_shouts > 0.3 * n_words"),
    Rule("digits", bad="n_digits > 0.3 * word_chars"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.15 * n_words"),
    Rule("dominant_word", bad="top_word_count > 3 + 0.25 * n_words"),
    Rule(
        "vocabulary", bad="n_distinct_words < least(0.5 * n_words, 3 * sqrt(n_words))"
    ),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(
        "letters",
        bad="n_letters <= 0.75 * word_chars",
        good=f"{_LOW_REPETITION_CONDITION} AND n_letters - n_capitals > 0.85 * word_chars",
    ),
    Rule(
        "plain_words",
        bad="n_plain_words <= 0.6 * n_words",
        good=f"{_LOW_REPETITION_CONDITION} AND n_plain_words > 0.85 * n_words",
    ),
    Rule(
        "short_words",
        bad="n_short_words NOT BETWEEN 0.05 * n_words AND 0.9 * n_words",
        good=f"{_LOW_REPETITION_CONDITION} AND n_short_words BETWEEN 0.2 * n_words AND 0.7 * n_words",
    ),
    Rule(
        "sentences",
        good=f"{_LOW_REPETITION_CONDITION} AND n_closed_lines > 0.7 * n_lines "
        "AND n_words BETWEEN 4 * (n_stops + n_shouts) AND 40 * (n_stops + n_shouts)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """A generative label model holding the class prior for good texts and each rule's accuracy."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, votes_df: DataFrame, n_rules: int) -> Self:
        """Count the distinct patterns in the ``votes`` array column in Spark, then fit with EM."""
        pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
        patterns = np.array([votes for votes, _ in pattern_counts]).reshape(-1, n_rules)
        counts = np.array([count for _, count in pattern_counts], float)
        model = cls(0.5, np.full(n_rules, _BELIEVED_ACCURACY))
        for _ in range(_MAX_ITERATIONS):
            prev_model = model
            model = model._improved(patterns, counts)
            if np.abs(model.accuracies - prev_model.accuracies).max() < _TOLERANCE:
                break
        return model

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its votes."""
        weights = _logit(self.accuracies).tolist()
        weighted_votes = sum(votes[i] * weight for i, weight in enumerate(weights))
        return 1 / (1 + F.exp(-weighted_votes - float(_logit(self.good_share))))

    def _improved(self, patterns: np.ndarray, counts: np.ndarray) -> Self:
        log_odds = _logit(self.good_share) + patterns @ _logit(self.accuracies)
        n_good = counts / (1 + np.exp(-log_odds))
        n_correct = n_good @ (patterns == GOOD) + (counts - n_good) @ (patterns == BAD)
        accuracies = _smoothed_rate(
            n_correct, counts @ (patterns != ABSTAIN), _BELIEVED_ACCURACY
        )
        # Clip at 0.5 so that worse-than-chance rules get zero weight instead of being inverted.
        return type(self)(
            float(_smoothed_rate(n_good.sum(), counts.sum(), 0.5)),
            accuracies.clip(min=0.5),
        )


def score_with_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES
) -> tuple[DataFrame, LabelModel]:
    """Score each document and return the scored DataFrame and the fitted label model.

    Each row has ``doc_id``, the text statistics, the rules' ``votes`` and the ``probability`` that
    the text is good. Texts are scanned once, in full, and only their statistics are materialised.
    Null text is treated as empty, which the default rules vote against. Rows are not deduplicated
    before fitting, and empty input produces empty output.
    """
    if not 1 < prod(rule.outcomes() for rule in rules) <= MAX_VOTE_PATTERNS:
        raise ValueError(
            f"The rules must allow 2 to {MAX_VOTE_PATTERNS} patterns of votes."
        )
    stats_df = docs.select("doc_id", text_statistics("text").alias("statistics"))
    votes_df = materialize(stats_df.select("doc_id", "statistics.*")).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    model = LabelModel.fit(votes_df, len(rules))
    return votes_df.withColumn("probability", model.probability(F.col("votes"))), model


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    """Return the success rate, shrunk towards ``prior`` by a fixed weight and one pseudo-count."""
    return (1 - _BELIEF_WEIGHT) * (successes + prior) / (
        trials + 1
    ) + _BELIEF_WEIGHT * prior


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
