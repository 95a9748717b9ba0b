"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_leaks
from tallyhouse.llm.documents import read_corpus_table
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.line_dedup import delete_repeated_lines
from tallyhouse.llm.queries import train_quality_classifier, build_packing_manifest
from tallyhouse.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows using a classifier trained on the labelled documents in ``sf_dir``.

    Null text is treated as empty. If there are no labels, all rows are kept.
    """
    return train_quality_classifier(spark, sf_dir).keep_good(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines and drop rows that become blank as a result.

    A run qualifies if it has at least three lines or three words, or spans both documents entirely.
    ``n_chars``, if present, is recomputed for modified text. Other rows are unchanged.
    """
    has_duplicates = F.size("repeated_lines") > 0
    updated_doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", length)
    deduped_df = delete_repeated_lines(docs).where(
        ~has_duplicates | F.col("text").rlike(r"\S")
    )
    row = F.when(has_duplicates, updated_doc).otherwise(F.col("doc"))
    return deduped_df.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents match at a Jaccard similarity of at least 80% over five-word shingles. Rows with no
    words or a null id never match and are always kept.
    """
    return drop_near_duplicates(docs, width=5, min_percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, one row per chunk. Null text counts as empty."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
