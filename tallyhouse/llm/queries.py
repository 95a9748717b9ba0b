"""Queries that run each operator over a full table in a data directory, with production parameters.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality) and
``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import surrogates
from tallyhouse.llm.decontamination import find_leaks
from tallyhouse.llm.documents import read_corpus_table
from tallyhouse.llm.jaccard_join import near_duplicate_classes
from tallyhouse.llm.language_id import LanguageIdentifier
from tallyhouse.llm.line_dedup import delete_repeated_lines
from tallyhouse.llm.packing import (
    SequenceLimits,
    build_document_examples,
    pack_examples,
)
from tallyhouse.llm.personal_data import PII_PATTERNS, find_personal_data
from tallyhouse.llm.quality_classifier import QualityClassifier, quality_inputs
from tallyhouse.llm.quality_rules import score_with_rules
from tallyhouse.llm.secret_scan import (
    SECRET_PATTERNS,
    RandomnessModel,
    find_secrets,
    generate_labelled_samples,
)
from tallyhouse.llm.skip_chain import SkipChainTagger
from tallyhouse.llm.spans import Pattern, count_kind, format_spans
from tallyhouse.llm.suffix_dedup import delete_repeated_passages
from tallyhouse.llm.tokenization import load_encoder
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize

END_OF_DOCUMENT = 1
PRETRAINING_LIMITS = SequenceLimits(
    tokens=2048, segments=256, loss_tokens=2048, max_padding=8
)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document is ``contaminated`` and count the benchmark items it matches.

    ``matched_tokens`` is the largest overlap with any single item. ``reparameterised`` is true if
    the document contains an item with different numbers, names or units.
    """
    docs = _read_documents(spark, data_dir)
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    summary = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.max("matched_tokens").alias("matched_tokens"),
        F.max("changed_slots").alias("changed_slots"),
    )
    return lookup_join(
        docs.select("doc_id"), summary, ["doc_id"], nulls_match=True
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("matched_tokens").alias("matched_tokens"),
        (F.zeroifnull("changed_slots") > 0).alias("reparameterised"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts by pattern, a digest of those matches, and all spans."""
    docs = _read_documents(spark, data_dir)
    model = RandomnessModel.fit(generate_labelled_samples(docs))
    return _build_span_report(find_secrets(docs, model), SECRET_PATTERNS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts by pattern, a digest of those matches, and all spans."""
    docs = _read_documents(spark, data_dir)
    tagger = SkipChainTagger.fit(
        surrogates.generate_surrogate_examples(docs), surrogates.KINDS
    )
    return _build_span_report(find_personal_data(docs, tagger), PII_PATTERNS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return the position of each segment."""
    return build_packing_manifest(_read_documents(spark, data_dir))


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each segment's document and sequence offsets, and a checksum of its token IDs."""
    encode = load_encoder(tokenizer_path)
    return pack_examples(
        build_document_examples(docs), encode, PRETRAINING_LIMITS, END_OF_DOCUMENT
    ).select(
        F.col("example_id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity of 4-word shingles."""
    return near_duplicate_classes(
        _read_documents(spark, data_dir), width=4, min_percent=85
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the rows ``held_out`` from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    prediction = LanguageIdentifier.fit(docs.where(~held_out)).predict("text")
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words across the corpus, keeping the first occurrence."""
    deduped_df = delete_repeated_passages(
        _read_documents(spark, data_dir), min_words=50
    )
    spans = F.transform(
        "passages", lambda passage: F.concat_ws(":", passage.start, passage.end)
    )
    return deduped_df.select(
        "doc.doc_id",
        F.size("passages").cast("long").alias("n_passages"),
        "removed_words",
        F.array_join(spans, ",").alias("removed_spans"),
        "text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of quality 1, with a third of the labels ``held_out``."""
    features_df = materialize(_extract_quality_inputs(_read_documents(spark, data_dir)))
    classifier = QualityClassifier.fit(
        features_df, _read_training_labels(spark, data_dir)
    )
    return features_df.select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        classifier.probability("inputs").alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the classifier used by :func:`quality_scores` so it can be applied to other texts."""
    features_df = _extract_quality_inputs(_read_documents(spark, data_dir))
    return QualityClassifier.fit(features_df, _read_training_labels(spark, data_dir))


def line_run_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of consecutive lines across the corpus, keeping the first occurrence.

    A run qualifies if it has at least three lines or three words, or covers both documents in full.
    """
    deduped_df = delete_repeated_lines(
        _read_documents(spark, data_dir), min_lines=3, min_words=3
    )
    removed_lines = F.size("repeated_lines").cast("long").alias("removed_lines")
    return deduped_df.select("doc.doc_id", removed_lines, "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as ``kept`` if it passes two hard filters and the label model.

    The hard filters require at least ten words, with at most 20% of them in repeated phrases.
    """
    scored_df, _ = score_with_rules(_read_documents(spark, data_dir))
    fails_hard_filters = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return scored_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails_hard_filters.alias("base_failed"),
        (~fails_hard_filters & (F.col("probability") >= 0.5)).alias("kept"),
        "probability",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _extract_quality_inputs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", quality_inputs("text").alias("inputs"))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(~_in_fold(1, of=3))


def _in_fold(fold: int, of: int) -> Column:
    """Test whether the CRC32 of ``doc_id`` as text, modulo ``of``, is ``fold``. False if null."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _build_span_report(spans_df: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    pattern_spans = F.col("pattern_spans")
    return spans_df.select(
        "doc_id",
        *(
            count_kind(pattern_spans, pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in patterns
        ),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )
