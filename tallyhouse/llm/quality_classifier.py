"""Quality classifier using kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, NeurIPS 2007) approximate a Gaussian kernel. Each
partition sums the normal equations of its labelled rows, so all labels are used and only one small
linear system is solved. Calibration uses each row's leave-one-out score, which has a closed form
for ridge regression, so no holdout set is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.arrays import to_vector_array, from_vector_array
from tallyhouse.llm.matrices import (
    MATRIX_SCHEMA,
    matrix_to_record_batch,
    sum_matrices,
    positive_definite_inverse,
)
from tallyhouse.llm.text_statistics import compute_statistics
from tallyhouse.llm.texts import TextBlock, map_texts
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import ScratchSpace

# Maps each denominator statistic to the numerator statistics divided by it.
_RATIO_FEATURES = {
    "word_chars": (
        "n_letters",
        "n_capitals",
        "n_digits",
        "n_symbols",
        "n_stops",
        "n_shouts",
    ),
    "n_words": (
        "n_plain_words",
        "n_short_words",
        "n_distinct_words",
        "top_word_count",
        "n_repeat_words",
    ),
    "n_lines": ("n_dup_lines", "n_closed_lines"),
}
N_INPUTS = 2 + sum(map(len, _RATIO_FEATURES.values()))

# Clip inputs to this many standard deviations so outliers resemble the extremes seen in training.
_MAX_Z_SCORE = 4.0
# Bin width and clipping range for calibrating ridge scores.
_SCORE_STEP, _SCORE_LIMITS = 0.005, (-1.0, 2.0)


def quality_inputs(text: ColumnOrName) -> Column:
    """Compute an array of ``N_INPUTS`` features over the entire ``text``, treating null as empty."""

    def extract_features(texts: TextBlock) -> pa.Array:
        counts = compute_statistics(texts)
        mean_word_length = counts["word_chars"] / np.maximum(counts["n_words"], 1)
        inputs = [np.log1p(counts["n_words"]), np.log1p(mean_word_length)]
        for denominator, numerators in _RATIO_FEATURES.items():
            inputs += [
                np.sqrt(counts[name] / np.maximum(counts[denominator], 1))
                for name in numerators
            ]
        return to_vector_array(np.column_stack(inputs))

    return map_texts(text, extract_features, "array<double>")


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel on standardised inputs."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, means: np.ndarray, stddevs: np.ndarray, n_features: int, bandwidth: float
    ) -> Self:
        """Sample ``n_features`` features for the kernel ``exp(-distance**2 / (2 * bandwidth**2))``."""
        frequencies = np.random.default_rng(0).normal(
            0, 1 / bandwidth, (len(means), n_features // 2)
        )
        return cls(means, np.where(stddevs > 1e-9, stddevs, 1.0), frequencies)

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        """Map each row of ``inputs`` to Fourier features, appending a 1 for the intercept."""
        scaled = ((inputs - self.means) / self.deviations).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = scaled @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(inputs))])


@dataclass(frozen=True)
class QualityClassifier:
    """Ridge ``weights`` plus a calibration curve from ascending score ``knots`` to ``rates``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls,
        featurized_docs: DataFrame,
        labels: DataFrame,
        n_features: int = 256,
        bandwidth: float = 5.0,
        penalty: float = 0.03,
    ) -> Self:
        """Train on ``inputs`` from :func:`quality_inputs` and ``quality``, joined on ``doc_id``.

        Quality labels are 0 or 1. Null ids and null labels are ignored, and multiple labels for one
        id are averaged. Duplicate documents count once per occurrence. If no documents are
        labelled, the model predicts a probability of 0.5 for every text.
        """
        targets = (
            labels.groupBy("doc_id").agg(F.avg("quality").alias("target")).dropna()
        )
        with ScratchSpace(featurized_docs.sparkSession, "quality") as scratch:
            examples = scratch.store(
                lookup_join(featurized_docs, targets, ["doc_id"], "inner")
            )
            count, means, stddevs = _compute_moments(examples)
            features = FourierFeatures.draw(means, stddevs, n_features, bandwidth)
            if not count:
                weights = np.zeros_like(features(means[None])[0])
                return cls(features, weights, np.zeros(1), np.full(1, 0.5))
            equations = _build_normal_equations(examples, features)
            regularized_gram = equations[:, :-1] + penalty * np.eye(len(equations))
            inverse = positive_definite_inverse(regularized_gram)
            weights = inverse @ equations[:, -1]
            score_bins = _leave_one_out_score_bins(examples, features, weights, inverse)
        return cls(features, weights, *isotonic_fit(*score_bins))

    def probability(self, inputs: ColumnOrName) -> Column:
        """Predict the probability that a text has quality 1 from its :func:`quality_inputs`."""

        def predict_batch(column: pa.Array) -> pa.Array:
            scores = self.features(from_vector_array(column)) @ self.weights
            return pa.array(np.interp(scores, self.knots, self.rates).clip(0, 1))

        return F.arrow_udf(predict_batch, "double")(inputs)

    def keep_good(self, docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Keep rows that meet ``min_probability``, scoring each independently without a shuffle."""
        return docs.where(self.probability(quality_inputs("text")) >= min_probability)


def isotonic_fit(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over ascending ``scores``; return mean scores and positive rates."""
    pools = []
    for pool in np.column_stack([counts, scores * counts, positives]):
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, score_sums, positive_sums = np.array(pools).T
    return score_sums / sizes, positive_sums / sizes


def _compute_moments(examples: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    inputs = [F.col("inputs")[index] for index in range(N_INPUTS)]
    count, *moments = examples.agg(
        F.count("*"), F.array(*map(F.avg, inputs)), F.array(*map(F.stddev_pop, inputs))
    ).first()
    return count, *np.nan_to_num(np.array(moments, float))


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the Gram matrix ``X.T @ X`` with ``X.T @ y`` appended as the last column."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            design = features(from_vector_array(batch["inputs"]))
            products = design.T @ np.column_stack([design, batch["target"].to_numpy()])
            total = products if total is None else total + products
        if total is not None:
            yield matrix_to_record_batch(total)

    return sum_matrices(examples.mapInArrow(sum_partition, MATRIX_SCHEMA))


def _leave_one_out_score_bins(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> np.ndarray:
    """Return leave-one-out score bins in ascending order, with their row counts and target sums."""

    def compute_score_bins(inputs: pa.Array, targets: pa.Array) -> pa.Array:
        design = features(from_vector_array(inputs))
        leverage = np.einsum("ij,ij->i", design @ inverse, design)
        scores = (design @ weights - leverage * targets.to_numpy()) / (1 - leverage)
        return pa.array(
            np.round(scores.clip(*_SCORE_LIMITS) / _SCORE_STEP) * _SCORE_STEP
        )

    binned = examples.withColumn(
        "step", F.arrow_udf(compute_score_bins, "double")("inputs", "target")
    )
    return np.array(
        sorted(binned.groupBy("step").agg(F.count("*"), F.sum("target")).collect())
    ).T
