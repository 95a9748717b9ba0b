"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed character n-grams. The
SVM for two related languages is trained on only those two, so it learns the features that
distinguish them rather than those they share. Each SVM is trained in one task on a bounded sample.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, starmap
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.arrays import to_struct_array
from tallyhouse.llm.documents import hash_fraction
from tallyhouse.llm.texts import TextBlock, block_slices, map_texts, sanitize_text
from tallyhouse.operators.aggregates import top_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS, _LONGEST_GRAM = 12, 3
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_COST, _EPOCHS = 4.0, 12
# Augment each training text with an excerpt of up to this many words to handle short inputs.
_EXCERPT_WORDS = 8
# Slope of the logistic function that converts a margin to a score.
_MARGIN_SLOPE = 4.0
_FAMILY_CLASSIFIER_ID = -1


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM for each pair of ``size`` classes; a positive margin favours the first class."""

    size: int
    machines: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class and its minimum-margin score, which breaks ties."""
        votes = np.zeros((self.size, len(features)))
        min_margins = np.full_like(votes, np.inf)
        pairs = combinations(range(self.size), 2)
        for (first, second), margins in zip(
            pairs, self.machines @ features.T, strict=True
        ):
            for class_id, class_margins in ((first, margins), (second, -margins)):
                votes[class_id] += class_margins > 0
                np.minimum(
                    min_margins[class_id], class_margins, out=min_margins[class_id]
                )
        scores = 1 / (1 + np.exp(-_MARGIN_SLOPE * min_margins))
        predictions = np.argmax(votes + scores, axis=0)
        return predictions, scores[predictions, np.arange(len(features))]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A family classifier plus one classifier for the ``languages`` within each family."""

    languages: list[list[str]]
    among_families: OneVsOneClassifier
    within_family: list[OneVsOneClassifier]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        families: Mapping[str, Sequence[str]] = FAMILIES,
        max_texts_per_class: int = 1000,
    ) -> Self:
        """Train on the ``text`` and ``lang`` columns, ignoring rows where either is null.

        Each SVM uses at most ``max_texts_per_class`` distinct texts per class. Sampling is
        hash-based, so neither duplicates nor partitioning give a text extra weight.
        """
        labelled = labelled.select(F.col("lang").cast("string"), "text").dropna(
            subset="lang"
        )
        counts = dict(
            labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} languages to learn.")
        languages = _group_by_family(list(counts), families)
        n_classes_by_id = {_FAMILY_CLASSIFIER_ID: len(languages)} | dict(
            enumerate(map(len, languages))
        )
        samples = _sample_training_texts(
            labelled, languages, counts, max_texts_per_class
        )
        family_classifier, *language_classifiers = _train_classifiers(
            samples, n_classes_by_id
        )
        return cls(languages, family_classifier, language_classifiers)

    def predict(self, text: ColumnOrName) -> Column:
        """Return a struct with the ``lang`` of the entire ``text`` and a ``score`` from 0 to 1.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the training set
        was empty. Exact ties resolve to the language that sorts first.
        """
        return map_texts(text, self._identify, "lang string, score double")

    def _identify(self, texts: TextBlock) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = np.logical_or.reduceat(texts.is_letter(), texts.bounds[:-1])
            features = ngram_features(texts)
            family_ids, family_scores = self.among_families.decide(features)
            for family_id in np.unique(family_ids[has_letter]):
                rows = np.flatnonzero(has_letter & (family_ids == family_id))
                language_ids, language_scores = self.within_family[family_id].decide(
                    features[rows]
                )
                predictions[rows] = np.array(self.languages[family_id], object)[
                    language_ids
                ]
                scores[rows] = family_scores[rows] * language_scores
        return to_struct_array(lang=pa.array(predictions, pa.string()), score=scores)


def ngram_features(texts: TextBlock) -> np.ndarray:
    """Return the square-rooted relative frequencies of each text's hashed lowercase n-grams.

    Non-letters are treated as spaces, which may only appear at the start or end of an n-gram.
    """
    is_letter = texts.is_letter()
    codes = np.where(is_letter, texts.lowered(), np.uint32(ord(" ")))
    padded = np.concatenate([np.full(_LONGEST_GRAM - 1, ord(" "), np.uint32), codes])
    prev_is_letter = np.roll(is_letter, 1)
    row_offsets = texts.owners() << _FEATURE_BITS
    hashes = np.zeros_like(codes)
    counts = np.zeros(len(texts) << _FEATURE_BITS, np.float32)
    for lag, is_valid in enumerate(
        (is_letter, is_letter | prev_is_letter, prev_is_letter)
    ):
        hashes = (
            hashes + padded[_LONGEST_GRAM - 1 - lag :][: len(codes)]
        ) * _NGRAM_HASH_MULTIPLIER
        counts += np.bincount(
            row_offsets + (hashes >> (32 - _FEATURE_BITS)), is_valid, len(counts)
        )
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_support_vector_machine(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., ICML 2008)."""
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(features))
    regularization = 0.5 / _COST
    hessian_diag = np.einsum("ij,ij->i", features, features) + regularization
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(len(features)):
            gradient = (
                labels[row] * (features[row] @ weights)
                - 1
                + regularization * duals[row]
            )
            delta = max(-gradient / hessian_diag[row], -duals[row])
            if delta:
                duals[row] += delta
                weights += np.float32(delta * labels[row]) * features[row]
    return weights


def _group_by_family(
    languages: list[str], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    family_by_code = {code: name for name, codes in families.items() for code in codes}
    codes_by_family = defaultdict(list)
    for code in languages:
        codes_by_family[family_by_code.get(code, (code,))].append(code)
    return list(codes_by_family.values())


def _sample_training_texts(
    labelled: DataFrame,
    languages: list[list[str]],
    counts: dict[str, int],
    sample_size: int,
) -> DataFrame:
    """Sample texts per classifier (``tournament``) and class (``side``, a family or language)."""
    sampling_rates = [
        (code, classifier_id, class_id, sample_size / counts[code] / n_languages)
        for family_id, codes in enumerate(languages)
        for lang_id, code in enumerate(codes)
        for classifier_id, class_id, n_languages in (
            (_FAMILY_CLASSIFIER_ID, family_id, len(codes)),
            (family_id, lang_id, 1),
        )
    ]
    schema = "lang string, tournament int, side int, share double"
    samples = (
        labelled.join(
            F.broadcast(labelled.sparkSession.createDataFrame(sampling_rates, schema)),
            "lang",
        )
        .where((hash_fraction("text") < F.col("share")) & F.col("text").rlike(r"\p{L}"))
        .select("tournament", "side", sanitize_text("text").alias("text"))
        .distinct()
    )
    return top_per_group(
        samples, ["tournament", "side"], [hash_fraction("text")], sample_size
    )


def _train_classifiers(
    samples: DataFrame, n_classes_by_id: dict[int, int]
) -> list[OneVsOneClassifier]:
    """Train one classifier per ``n_classes_by_id`` entry. Class pairs with no samples always tie."""
    n_classes_map = F.create_map(
        *(F.lit(value) for entry in n_classes_by_id.items() for value in entry)
    )
    class_ids = F.sequence(F.lit(0), n_classes_map[F.col("tournament")] - 1)
    pair_samples = (
        samples.withColumn("rival", F.explode(class_ids))
        .where(F.col("rival") != F.col("side"))
        .withColumns(
            {"first": F.least("side", "rival"), "second": F.greatest("side", "rival")}
        )
    )
    pair_keys = ["tournament", "first", "second"]
    n_partitions = max(
        1, sum(n_classes * (n_classes - 1) for n_classes in n_classes_by_id.values())
    )
    trained = (
        pair_samples.repartition(n_partitions, *pair_keys)
        .groupBy(*pair_keys)
        .applyInArrow(
            _train_pairwise_svm, "tournament int, first int, second int, weights binary"
        )
    )
    weights_by_pair = defaultdict(lambda: np.zeros(1 << _FEATURE_BITS, np.float32))
    weights_by_pair |= {
        row[:3]: np.frombuffer(row.weights, np.float32) for row in trained.collect()
    }

    def build_classifier(classifier_id: int, n_classes: int) -> OneVsOneClassifier:
        weights = [
            weights_by_pair[classifier_id, *pair]
            for pair in combinations(range(n_classes), 2)
        ]
        return OneVsOneClassifier(
            n_classes, np.array(weights, np.float32).reshape(-1, 1 << _FEATURE_BITS)
        )

    return list(starmap(build_classifier, n_classes_by_id.items()))


def _train_pairwise_svm(match: pa.Table) -> pa.Table:
    match = match.sort_by([("side", "ascending"), ("place", "ascending")])
    features = np.empty((2, len(match), 1 << _FEATURE_BITS), np.float32)
    for rows in block_slices(match["text"]):
        texts = match["text"][rows].to_pylist()
        features[0, rows] = ngram_features(TextBlock(texts))
        features[1, rows] = ngram_features(
            TextBlock([_extract_excerpt(text) for text in texts])
        )
    labels = np.where(match["side"].to_numpy() == match["first"].to_numpy(), 1.0, -1.0)
    weights = fit_support_vector_machine(
        features.reshape(2 * len(match), -1), np.tile(labels, 2)
    )
    pair = match.select(["tournament", "first", "second"])[:1]
    return pair.append_column("weights", pa.array([weights.tobytes()]))


def _extract_excerpt(text: str) -> str:
    words = text.split()
    return " ".join(words[len(words) // 2 :][: 1 + len(text) % _EXCERPT_WORDS])
