"""Tests for text statistics, rule voting and the classifier. Low-quality texts are synthetic."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.documents import read_corpus_table
from tallyhouse.llm.matrices import positive_definite_inverse
from tallyhouse.llm.quality_classifier import (
    FourierFeatures,
    QualityClassifier,
    isotonic_fit,
    quality_inputs,
)
from tallyhouse.llm.quality_rules import BAD, LabelModel, score_with_rules
from tallyhouse.llm.queries import quality_scores, quality_verdicts
from tests.llm.corpora import (
    WORD_PATTERN,
    edge_case_rows,
    generate_text,
    write_corpus_tables,
)
from tests.support import assert_same_rows, collect_tuples

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_counts(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def mixed_corpus():
    """Generate documents, corrupting those with an id divisible by four in one of three ways."""
    corruptions = [
        lambda text: text.replace(" ", "### "),
        str.upper,
        lambda text: text[:12] * 40,
    ]
    return [
        (n, generate_text(n) if n % 4 else corruptions[n % 3](generate_text(n)))
        for n in range(240)
    ]


def test_sample_document_counts_and_verdicts(spark, sample_book, sample_documents):
    verdicts_df = quality_verdicts(spark, sample_book)
    counts = [reference_counts(*row) for row in sample_documents]
    expected = [(*row, row[1] < 10 or 5 * row[5] > row[1]) for row in counts]
    assert_same_rows(verdicts_df.select(*COUNT_COLUMNS, "base_failed"), expected)
    assert verdicts_df.where("base_failed AND kept").isEmpty()
    labelled_df = verdicts_df.join(
        read_corpus_table(spark, sample_book, "labels"), "doc_id"
    )
    keep_rates = dict(
        collect_tuples(
            labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.05


def test_rules_count_edge_case_rows_and_tolerate_single_rule_failure(corpus):
    exclamatory_text = generate_text("excited", lines=20, words_per_line=3).replace(
        ".", "!"
    )
    rows = [
        *mixed_corpus(),
        *edge_case_rows(),
        (-1, exclamatory_text),
        (-2, "a\n\na\n a\na\r\n \n \na"),
    ]
    scored_df, _ = score_with_rules(corpus(rows))
    assert_same_rows(
        scored_df.select(*COUNT_COLUMNS), [reference_counts(*row) for row in rows]
    )
    by_id = {row.doc_id: row for row in scored_df.collect()}
    assert (
        BAD in by_id[-1].votes and by_id[-1].probability > 0.5 > by_id[9000].probability
    )
    misclassified_ids = [
        n for n in range(240) if (by_id[n].probability > 0.5) != bool(n % 4)
    ]
    assert {
        n % 12: (by_id[n].votes, by_id[n].probability) for n in misclassified_ids
    } == {}


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.9, 0.8, 0.7, 0.6, 0.85, 0.75])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 6)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    model = LabelModel.fit(
        spark.createDataFrame(pd.DataFrame({"votes": votes.tolist()})), 6
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.05)
    assert model.good_share == pytest.approx(0.7, abs=0.05)


def test_classifier_accuracy_on_held_out_sample_documents(
    spark, sample_book, sample_documents
):
    scores_df = quality_scores(spark, sample_book)
    valid_df = scores_df.where(
        "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.5)"
    )
    assert valid_df.count() == len(sample_documents)
    labels_df = read_corpus_table(spark, sample_book, "labels")
    held_out_df = scores_df.where("held_out").join(labels_df, "doc_id")
    assert held_out_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.97


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    labels = {doc_id: int(doc_id % 4 > 0) for doc_id in range(240)}
    folder = write_corpus_tables(
        tmp_path, documents=mixed_corpus(), labels=list(labels.items())
    )
    scores = collect_tuples(quality_scores(spark, folder))
    flipped_labels = [
        (doc_id, labels[doc_id] ^ held_out) for doc_id, held_out, *_ in scores
    ]
    write_corpus_tables(tmp_path, documents=mixed_corpus(), labels=flipped_labels)
    assert_same_rows(quality_scores(spark, folder), scores)


def test_classifier_matches_ridge_solution_and_scores_edge_case_rows(spark, corpus):
    docs_df = corpus([*mixed_corpus(), *edge_case_rows()]).repartition(5)
    labels = [
        *((n, int(n % 4 > 0)) for n in [*range(240), 7]),
        (None, 1),
        (9000, None),
        (999, 0),
    ]
    features_df = docs_df.select("doc_id", quality_inputs("text").alias("inputs"))
    model = QualityClassifier.fit(
        features_df, spark.createDataFrame(labels, ["doc_id", "quality"])
    )

    training_rows = sorted(
        collect_tuples(features_df.where("doc_id BETWEEN 0 AND 239"))
    )
    design_matrix = model.features(np.array([inputs for _, inputs in training_rows]))
    residuals = (np.arange(240) % 4 > 0) - design_matrix @ model.weights
    assert design_matrix.T @ residuals == pytest.approx(0.03 * model.weights, abs=1e-8)
    scores = collect_tuples(features_df.select(model.probability("inputs")))
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for (score,) in scores
    )
    filtered_df = model.keep_good(docs_df).where("doc_id BETWEEN 0 AND 239")
    assert_same_rows(
        filtered_df,
        collect_tuples(docs_df.where("doc_id BETWEEN 0 AND 239 AND doc_id % 4 > 0")),
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.ones(3), 8000, bandwidth=2.0)(
        points
    )[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert features @ features.T == pytest.approx(kernel, abs=0.05)
    regularised = kernel + np.eye(20)
    assert positive_definite_inverse(regularised) @ regularised == pytest.approx(
        np.eye(20)
    )


def test_isotonic_calibration_pools_adjacent_violators():
    knots, rates = isotonic_fit(
        np.arange(4.0), np.array([2, 1, 3, 2]), np.array([0, 1, 1, 2])
    )
    assert (knots.tolist(), rates.tolist()) == ([0, 1.75, 3], [0, 0.5, 1])
