"""Document keys and helpers for joining per-document results back to their source rows.

A document is identified by its ``doc_id`` and text; null is a valid id. Duplicate rows count as one
document and share its result, while rows with the same id but different text are distinct.
Documents are ordered by ascending id, nulls first, with the text hash as a tie-breaker.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.texts import sanitize_text
from tallyhouse.operators.joins import lookup_join, salted_lookup_join
from tallyhouse.session import overridden_settings
from tallyhouse.sources.paths import resolve
from tallyhouse.workspace import ScratchSpace

DOC_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``conversations`` from ``data_dir``."""
    return spark.read.parquet(resolve(data_dir, f"{name}.parquet"))


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and a sanitized, non-null ``text`` column."""
    return docs.select(*_key_columns(), sanitize_text("text").alias("text"))


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join ``findings`` on ``DOC_KEY``, nesting the columns of ``docs`` in a ``doc`` struct.

    Findings are never broadcast: their arrays grow with the corpus and use far more memory than
    their file size suggests. A shuffle hash join avoids sorting the texts.
    """
    return lookup_join(
        _wrap_documents(docs),
        findings.hint("shuffle_hash"),
        DOC_KEY,
        how,
        nulls_match=True,
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_docs`` on ``DOC_KEY``, preserving all columns."""
    remaining_docs = lookup_join(
        _wrap_documents(docs),
        excluded_docs.select(*DOC_KEY),
        DOC_KEY,
        "left_anti",
        nulls_match=True,
    )
    return remaining_docs.select("doc.*")


def hash_fraction(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def sample_texts(docs: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct texts deterministically, regardless of partitioning."""
    fraction = size / max(docs.count(), 1)
    sampled_df = docs.where(hash_fraction("text") < fraction).select(
        sanitize_text("text").alias("text")
    )
    return sampled_df.distinct().orderBy(hash_fraction("text")).limit(size)


def find_duplicate_occurrences(
    df: DataFrame, content_cols: Sequence[str], position_col: str
) -> DataFrame:
    """Return rows whose content already occurs in an earlier document or at an earlier position.

    Each row is joined only to the first occurrence, which avoids a pairwise join explosion on
    frequent content.
    """
    location = F.struct(*DOC_KEY, position_col)
    first_occurrences = df.groupBy(*content_cols).agg(
        F.min(location).alias("earliest"), F.count("*").alias("n")
    )
    duplicates_df = first_occurrences.where(F.col("n") > 1).drop("n")
    matched_df = salted_lookup_join(df, duplicates_df, content_cols, "inner")
    return matched_df.where(location > F.col("earliest")).drop("earliest")


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[ScratchSpace]:
    """Yield a scratch space that cleans up shuffle files as soon as each table is written."""
    with overridden_settings(spark, _SHUFFLE_CLEANUP_CONF), ScratchSpace(
        spark, purpose
    ) as scratch:
        yield scratch


def _wrap_documents(docs: DataFrame) -> DataFrame:
    return docs.select(*_key_columns(), F.struct("*").alias("doc"))


def _key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]
