"""Corpus-wide deduplication of runs of consecutive lines, using winnowing.

In each window of ``min_lines`` lines, the line with the smallest hash is selected as a fingerprint
(Schleimer, Wilkerson and Aiken, SIGMOD 2003). Identical windows select the same line, so no
duplicate run is missed. Occurrences are joined on fingerprint, duplicates are extended in both
directions to a full window, and overlapping windows together cover the whole run.

A line may be an entire paragraph, so runs shorter than a window are checked by word count. Such a
run is fingerprinted as a whole if it has at least ``min_words`` words or spans its entire document.
In scripts without spaces, each character counts as a word.

Lines are trimmed of whitespace and compared by 64-bit hash. Blank lines neither count towards a run
nor break it, and are removed along with the run that surrounds them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import evaluate_once
from tallyhouse.llm.documents import (
    DOC_KEY,
    select_keyed_text,
    find_duplicate_occurrences,
    staging,
    join_findings,
)
from tallyhouse.llm.spans import let
from tallyhouse.llm.texts import UNSPACED_SCRIPTS
from tallyhouse.operators.joins import salted_lookup_join
from tallyhouse.workspace import materialize

_WHITE_SPACE = " \t\v\f\r"
_UNSPACED_CHAR_RANGES = "".join(
    f"{chr(first)}-{chr(last)}" for first, last in UNSPACED_SCRIPTS
)
_WORD_BREAK = rf"\s+|(?<=\S)(?=[{_UNSPACED_CHAR_RANGES}])"


def repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 3
) -> DataFrame:
    """Return sorted, zero-based ``repeated_lines`` numbers for each document with duplicates.

    A line is a duplicate if it is part of a run of at least ``min_lines`` lines or ``min_words``
    words that also starts earlier, in either a previous document or the same one. A document below
    both thresholds is a duplicate if an earlier document consists of exactly the same lines.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    with staging(docs.sparkSession, "lines") as scratch:
        matches = _filter_duplicate_fingerprints(scratch.store(winnow(docs, min_lines)))
        runs = scratch.store(_extend_matches(matches, min_lines))
        if min_lines > 1:
            short_runs = _filter_duplicate_fingerprints(
                scratch.store(_find_short_runs(docs, min_lines - 1, min_words))
            )
            short_runs = scratch.store(short_runs).withColumn(
                "content", F.col("fingerprint")
            )
            runs = runs.unionByName(short_runs)
        duplicates = find_duplicate_occurrences(
            runs, ["fingerprint", "content"], "first_line"
        )
        lines = duplicates.select(
            *DOC_KEY, F.explode(F.sequence("first_line", "last_line")).alias("line")
        )
        line_numbers = F.sort_array(F.collect_set("line")).alias("repeated_lines")
        return materialize(lines.groupBy(*DOC_KEY).agg(line_numbers))


def delete_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 3
) -> DataFrame:
    """Return each row as a ``doc`` struct with its ``repeated_lines`` and deduplicated ``text``.

    Texts without duplicate lines, including null and blank texts, are unchanged. See
    :mod:`tallyhouse.llm.documents` for how ties, null ids and duplicate rows are handled.
    """
    duplicate_indices = F.col("repeated_lines")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), duplicate_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    text = F.col("doc.text").cast("string")
    return join_findings(docs, repeated_lines(docs, min_lines, min_words)).select(
        "doc",
        F.coalesce(duplicate_indices, F.array()).alias("repeated_lines"),
        F.when(duplicate_indices.isNull(), text)
        .otherwise(let(F.split(text, "\n"), join_remaining_lines))
        .alias("text"),
    )


def winnow(docs: DataFrame, width: int) -> DataFrame:
    """Select each document's fingerprints, with the lines that share a window in ``around``."""
    lines, hashes = F.col("lines"), F.col("hashes")

    def find_min_hash_position(start: Column) -> Column:
        window = F.slice(hashes, start, width)
        return (start + F.array_position(window, F.array_min(window)) - 1).cast("int")

    def build_fingerprint(position: Column) -> Column:
        start = F.greatest(position - width + 1, F.lit(1))
        context = F.slice(lines, start, position + width - start)
        return F.struct(
            F.element_at(hashes, position).alias("fingerprint"), context.alias("around")
        )

    window_starts = F.sequence(F.lit(1), F.size(lines) - width + 1)
    positions = F.array_distinct(F.transform(window_starts, find_min_hash_position))
    return (
        select_keyed_text(docs)
        .select(*DOC_KEY, evaluate_once(_hash_lines(F.col("text"))).alias("lines"))
        .where(F.size(lines) >= width)
        .withColumn("hashes", evaluate_once(lines["hash"]))
        .select(*DOC_KEY, F.inline(F.transform(positions, build_fingerprint)))
    )


def _find_short_runs(docs: DataFrame, max_lines: int, min_words: int) -> DataFrame:
    """Find runs of up to ``max_lines`` lines that meet ``min_words`` or span a whole document."""
    lines = F.col("lines")

    def build_runs(length: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(lines) - length + 1)
        return F.transform(starts, lambda start: F.slice(lines, start, length))

    def is_eligible(run: Column) -> Column:
        word_count = F.aggregate(run["words"], F.lit(0), lambda acc, x: acc + x)
        return (word_count >= min_words) | (F.size(run) == F.size(lines))

    def build_fingerprint(run: Column) -> Column:
        return F.struct(
            F.xxhash64(run["hash"]).alias("fingerprint"),
            F.array_min(run["number"]).alias("first_line"),
            F.array_max(run["number"]).alias("last_line"),
        )

    lengths = F.sequence(F.lit(1), F.least(F.size(lines), F.lit(max_lines)))
    runs = F.filter(F.flatten(F.transform(lengths, build_runs)), is_eligible)
    return (
        select_keyed_text(docs)
        .select(
            *DOC_KEY,
            evaluate_once(_hash_lines(F.col("text"), min_words)).alias("lines"),
        )
        .where(F.size(lines) > 0)
        .select(*DOC_KEY, F.inline(F.transform(runs, build_fingerprint)))
    )


def _filter_duplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Keep rows whose ``fingerprint`` occurs more than once."""
    duplicates = fingerprints.groupBy("fingerprint").count().where(F.col("count") > 1)
    return salted_lookup_join(fingerprints, duplicates, ["fingerprint"], "left_semi")


def _hash_lines(text: Column, max_word_count: int | None = None) -> Column:
    """Return the ``number`` and ``hash`` of each non-blank line.

    If ``max_word_count`` is set, also include a ``words`` count capped at that value.
    """

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(_WHITE_SPACE))
        fields = [line_number.alias("number"), F.xxhash64(trimmed).alias("hash")]
        if max_word_count is not None:
            fields.append(
                F.size(F.split(trimmed, _WORD_BREAK, max_word_count)).alias("words")
            )
        return F.struct(*fields)

    lines = F.transform(F.split(text, "\n"), hash_line)
    return F.filter(lines, lambda line: line["hash"] != F.xxhash64(F.lit("")))


def _extend_matches(matches: DataFrame, width: int) -> DataFrame:
    """Expand each match into every ``width``-line window that selected its fingerprint."""
    window_starts = F.sequence(F.lit(1), F.size("around") - width + 1)
    runs = F.explode(
        F.transform(window_starts, lambda start: F.slice("around", start, width))
    )
    return (
        matches.select(*DOC_KEY, "fingerprint", runs.alias("run"))
        .where(F.array_min("run.hash") == F.col("fingerprint"))
        .select(
            *DOC_KEY,
            "fingerprint",
            F.xxhash64("run.hash").alias("content"),
            F.array_min("run.number").alias("first_line"),
            F.array_max("run.number").alias("last_line"),
        )
    )
