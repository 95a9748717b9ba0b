"""Small corpus fixtures for the text operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def corpus(spark):
    """Build documents from (doc_id, text) pairs, with extra columns to expose name collisions."""
    conflicting_columns = "text_hash doc start end tokens lines repeats inputs spans votes size count".split()

    def build_corpus(rows):
        table = pa.Table.from_pylist(
            [dict(doc_id=doc_id, text=text) for doc_id, text in rows], DOCUMENT_SCHEMA
        )
        for name in conflicting_columns:
            table = table.append_column(
                name, pa.array([name] * len(table), pa.string())
            )
        return spark.createDataFrame(table)

    return build_corpus


@pytest.fixture(scope="session")
def sample_documents(sample_book):
    """Return the (doc_id, text) pairs in the sample dataset."""
    table = pq.read_table(f"{sample_book}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
