"""Locate regex matches in text using only built-in Spark functions.

A span is a struct of ``start``, ``end`` and ``kind``. Offsets are zero-based code points, and the
end is exclusive. All operations are row-local and run in near-linear time in the number of matches.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start:int,end:int,kind:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


@dataclass(frozen=True)
class Pattern:
    """A Java regex with an optional match validator. The regex must not produce empty matches.

    ``hint`` is a substring of every match, used as a prefilter to skip texts that cannot match.
    """

    kind: str
    regex: str
    accepts: Callable[[Column], Column] | None = None
    hint: str = ""

    def spans(self, text: Column) -> Column:
        """Return the spans of the leftmost non-overlapping matches that pass ``accepts``."""

        def locate_matches(matches: Column) -> Column:
            gaps = F.slice(F.split(text, self.regex), 1, F.size(matches))
            strides = F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
            spans = F.zip_with(matches, _prefix_scan(strides, operator.add), self._span)
            valid_spans = F.filter(spans, F.isnotnull)
            return F.when(F.size(matches) > 0, valid_spans).otherwise(
                F.array().cast(SPANS_TYPE)
            )

        matches = F.regexp_extract_all(text, F.lit(self.regex), 0)
        return let(F.when(text.contains(self.hint), matches), locate_matches)

    def _span(self, match: Column, end: Column) -> Column:
        start = end - F.length(match)
        kind = F.lit(self.kind)
        span = F.struct(start.alias("start"), end.alias("end"), kind.alias("kind"))
        return span if self.accepts is None else F.when(self.accepts(match), span)


def pattern_spans(text: Column, patterns: Sequence[Pattern]) -> Column:
    """Return the spans of all ``patterns``, sorted by start offset and then by pattern order."""
    return _sort_by_start(F.concat(*(pattern.spans(text) for pattern in patterns)))


def add_uncontained_spans(spans: Column, candidates: Column) -> Column:
    """Return ``spans`` plus the ``candidates`` not contained in any of them, sorted by start.

    The spans in ``candidates`` must not overlap each other.
    """

    def drop_contained(entries: Column) -> Column:
        def filter_entries(max_ends: Column) -> Column:
            def should_keep(entry: Column, index: Column) -> Column:
                is_uncontained = entry.span.end > F.coalesce(
                    F.get(max_ends, index - 1), F.lit(0)
                )
                return (entry.place < F.size(spans)) | is_uncontained

            return F.filter(entries, should_keep).span

        return let(_prefix_scan(entries.span.end, F.greatest), filter_entries)

    return let(_sorted_entries(F.concat(spans, candidates)), drop_contained)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace the sorted ``spans`` in ``text`` with ``<kind>``. Overlapping spans share one tag."""

    def build_redacted_text(max_ends: Column) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, index - 1))
            gap = F.substr(text, prev_end + 1, span.start - prev_end)
            return F.when(
                span.start >= prev_end, F.format_string("%s<%s>", gap, span.kind)
            )

        tail = F.substr(text, F.zeroifnull(F.array_max(max_ends)) + 1)
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), tail)

    return let(_prefix_scan(spans.end, F.greatest), build_redacted_text)


def count_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given ``kind``."""
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format ``spans`` as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def _sort_by_start(spans: Column) -> Column:
    return _sorted_entries(spans).span


def _sorted_entries(spans: Column) -> Column:
    def to_entry(span: Column, index: Column) -> Column:
        return F.struct(
            span.start.alias("start"), index.alias("place"), span.alias("span")
        )

    return F.sort_array(F.transform(spans, to_entry))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda x, index: combine(x, F.zeroifnull(F.get(acc, index - stride)))
        )

    exponents = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    return F.aggregate(exponents, values.cast("array<int>"), scan_step)
