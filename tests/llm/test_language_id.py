"""Tests for language identification accuracy on held-out data. The dialects here are synthetic."""

import zlib

import pytest

from tallyhouse.llm.documents import read_corpus_table
from tallyhouse.llm.language_id import LanguageIdentifier
from tallyhouse.llm.queries import document_languages
from tests.llm.corpora import edge_case_rows, generate_text
from tests.support import collect_tuples

DIALECTS = {
    "da": lambda text: text.replace("ko", "kø"),
    "sv": lambda text: text.replace("ko", "kö"),
    "no": lambda text: text.replace("ko", "kå"),
    "es": lambda text: text.replace("n", "ñ"),
    "unlisted": lambda text: text.translate(str.maketrans("aeiou", "αειου")),
}


def collect_predictions(model, docs):
    predictions = docs.select("doc_id", model.predict("text").alias("found"))
    return collect_tuples(predictions.select("doc_id", "found.*"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, DIALECTS[lang](generate_text((lang, n), 20)))
        for lang in DIALECTS
        for n in range(80)
    ]
    rows += [
        (None, generate_text("no label")),
        ("da", None),
        ("fi", "123"),
        ("et", ""),
        *[rows[0]] * 200,
    ]
    return LanguageIdentifier.fit(spark.createDataFrame(rows, ["lang", "text"]))


def test_identifies_language_of_held_out_sample_documents(
    spark, sample_book, sample_documents
):
    docs = read_corpus_table(spark, sample_book, "documents").select("doc_id", "lang")
    predictions = document_languages(spark, sample_book).join(docs, "doc_id").collect()
    assert len(predictions) == len(sample_documents) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [row.lang == row.lang_pred for row in predictions if row.held_out]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_distinguishes_similar_languages_within_a_family(corpus, model):
    assert ["da", "no", "sv"] in model.languages and ["unlisted"] in model.languages
    labels = list(DIALECTS) * 30
    docs = corpus(
        (n, DIALECTS[lang](generate_text(("new", n), 20)))
        for n, lang in enumerate(labels)
    )
    assert sum(
        labels[n] == lang for n, lang, _ in collect_predictions(model, docs)
    ) > 0.95 * len(labels)


def test_only_texts_without_letters_are_undetermined(corpus, model):
    predictions = collect_predictions(model, corpus(edge_case_rows()))
    assert len(predictions) == len(edge_case_rows()) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert {doc_id for doc_id, lang, _ in predictions if lang == "und"} == {
        9000,
        9001,
        9002,
        9008,
    }


@pytest.mark.parametrize(("rows", "lang"), [([], "und"), ([("eo", "saluton")], "eo")])
def test_fit_handles_empty_or_single_language_training_data(spark, corpus, rows, lang):
    model = LanguageIdentifier.fit(
        spark.createDataFrame(rows, "lang string, text string")
    )
    assert collect_predictions(model, corpus([(1, "words")])) == [(1, lang, len(rows))]
