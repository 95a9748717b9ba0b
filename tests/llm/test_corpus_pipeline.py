"""Tests for each pipeline stage and for queries on empty tables. Low-quality text is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.documents import read_corpus_table
from tallyhouse.workspace import materialize
from tests.llm.corpora import edge_case_rows, generate_text, write_corpus_tables
from tests.support import assert_same_rows, collect_tuples

QUERIES = [
    queries.benchmark_leaks,
    queries.secret_spans,
    queries.personal_data_spans,
    queries.packed_documents,
    queries.jaccard_components,
    queries.document_languages,
    queries.passage_dedup,
    queries.quality_scores,
    queries.line_run_dedup,
    queries.quality_verdicts,
    corpus_pipeline.run,
]

ITEM = generate_text("item", 2)
NOTICE = generate_text("notice", 3)
ONE_LINE = generate_text("one line", 1, 200)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 1 + doc_id % 9, 8 + doc_id * 7 % 150))
    for doc_id in range(90)
]
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id).replace(" ", "$$$ ")) for doc_id in range(100, 130)
]
INJECTED_DOCS = [
    (200, f"{generate_text(200)}\n{NOTICE}"),
    (201, f"{NOTICE}\n{generate_text(201)}"),
    (202, CLEAN_DOCS[5][1]),
    (203, ONE_LINE),
    (204, f"Once more {ONE_LINE}"),
    (205, f"{generate_text(205)} {ITEM}"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    documents = [
        (doc_id, text, "xx", len(text))
        for doc_id, text in CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS
    ]
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus_tables(
        data_dir, documents=documents, labels=labels, benchmark=[(1, ITEM)]
    )


def test_each_stage_removes_only_targeted_documents(spark, folder):
    docs = read_corpus_table(spark, folder, "documents")
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_docs = materialize(stage(spark, docs, folder))
        assert filtered_docs.dtypes == docs.dtypes
        removed_by_stage[name] = sorted(
            collect_tuples(
                docs.select("doc_id").exceptAll(filtered_docs.select("doc_id"))
            )
        )
        docs = filtered_docs
    assert removed_by_stage == {
        "quality_classifier": [(doc_id,) for doc_id, _ in LOW_QUALITY_DOCS],
        "line_dedup": [(202,)],
        "jaccard_join": [(204,)],
        "decontamination": [(205,)],
    }
    expected = dict(
        [*CLEAN_DOCS, INJECTED_DOCS[0], (201, generate_text(201)), INJECTED_DOCS[3]]
    )
    assert sorted(collect_tuples(docs)) == [
        (doc_id, text, "xx", len(text)) for doc_id, text in expected.items()
    ]
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == set(
        expected
    )


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("line_dedup", {-(2**63), 2**63 - 1}),
        ("jaccard_join", {2**63 - 1}),
        ("decontamination", ()),
    ],
)
def test_stages_preserve_edge_case_rows_and_conflicting_columns(
    spark, corpus, folder, name, gone
):
    docs = corpus(edge_case_rows()).withColumns(
        {"row": F.lit(1), "n_chars": F.lit(None).cast("long")}
    )
    filtered_docs = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert filtered_docs.dtypes == docs.dtypes
    expected = [row for row in collect_tuples(docs) if row[0] not in gone]
    assert sorted(collect_tuples(filtered_docs), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_null_and_blank_inputs_return_one_row_per_document(spark, tmp_path, query):
    documents = [(1,), (2, ""), (3, " \n", "xx"), (None,)]
    data_dir = write_corpus_tables(
        tmp_path, documents=documents, labels=[(), (2, 1)], benchmark=[()]
    )
    assert_same_rows(
        materialize(query(spark, data_dir)).select("doc_id"),
        [doc[:1] for doc in documents],
    )
