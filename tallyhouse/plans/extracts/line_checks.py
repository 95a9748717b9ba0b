"""Detect malformed lines and header mismatches that the permissive reader would silently accept.

Headers are found by aggregating to one row per chunk. This avoids sorting the lines, and avoids
shuffling them as long as Spark can broadcast the headers.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import evaluate_once
from tallyhouse.functions.text import is_blank_line
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizes import materialize_for_size_stats
from tallyhouse.sources.catalog import EXTRACTS, Table
from tallyhouse.sources.fields import (
    declared_names,
    parse_header_names,
    passes_fast_validation,
    parse_field,
    split_fields,
)
from tallyhouse.sources.landing import CHUNK_KEYS, header_line
from tallyhouse.sources.parquet import read_table, write_parquet
from tallyhouse.workspace import output_path

MALFORMED_FOLDER = "quarantine/malformed-lines"

_FILE_NAMES = [table.file_name for table in EXTRACTS.values()]


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return data lines with the wrong field count or an invalid number, each with a ``reason``.

    ``bad_column`` is the first non-empty numeric column that fails to parse, regardless of
    ``reason``. Most lines pass a per-file regex check, and only the rest are split into fields.
    """
    lines = lines.where(F.col("file_name").isin(_FILE_NAMES))
    field_count = F.col("field_count")
    expected_count = _dispatch_by_file(lambda table: F.lit(len(table.columns)))
    reason = (
        F.when(field_count < expected_count, "too_few_fields")
        .when(field_count > expected_count, "too_many_fields")
        .when(F.col("bad_column").isNotNull(), "bad_number")
    )
    passes_fast_check = _dispatch_by_file(
        lambda table: passes_fast_validation("line_text", table)
    )
    malformed_lines = (
        lines.where(~passes_fast_check & ~is_blank_line("line_text"))
        .withColumn("fields", evaluate_once(split_fields("line_text")))
        .withColumns(
            {
                "field_count": F.size("fields"),
                "bad_column": _dispatch_by_file(_first_invalid_numeric_column),
            }
        )
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "line_id", "file_name", "reason", "field_count", "bad_column", "line_text"
        )
    )
    header_ids = (
        lines.groupBy(*CHUNK_KEYS)
        .agg(header_line().line_id.alias("line_id"))
        .select("line_id")
    )
    return lookup_join(
        malformed_lines,
        materialize_for_size_stats(header_ids),
        ["line_id"],
        "left_anti",
    )


def classify_headers(lines: DataFrame) -> DataFrame:
    """Classify each chunk's header as ``ok``, ``reordered``, ``different`` or ``empty``.

    Column names are compared ignoring enclosing quotes and ASCII case. The result also counts each
    chunk's ``data_lines`` and the ``repeated_headers`` among them.
    """
    lines = lines.where(F.col("file_name").isin(_FILE_NAMES))
    chunks = materialize_for_size_stats(
        lines.groupBy(*CHUNK_KEYS).agg(
            header_line().line_text.alias("line_text"),
            F.count_if(~is_blank_line("line_text")).alias("text_lines"),
        )
    )
    header_keys = [*CHUNK_KEYS, "line_text"]
    header_matches = lookup_join(
        lines, chunks.select(*header_keys), header_keys, "left_semi"
    )

    header_names = parse_header_names("line_text")
    expected_names = _dispatch_by_file(declared_names)
    header_status = (
        F.when(F.col("line_text").isNull(), "empty")
        .when(header_names == expected_names, "ok")
        .when(F.sort_array(header_names) == F.sort_array(expected_names), "reordered")
        .otherwise("different")
    )
    return chunks.join(
        header_matches.groupBy(*CHUNK_KEYS).count(), CHUNK_KEYS, "left"
    ).select(
        *CHUNK_KEYS,
        header_status.alias("verdict"),
        F.greatest(F.col("text_lines") - 1, F.lit(0)).alias("data_lines"),
        F.greatest(F.col("count") - 1, F.lit(0)).alias("repeated_headers"),
    )


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write malformed extract lines and their failure reasons to the quarantine folder."""
    malformed_lines = find_malformed_lines(read_table(spark, data_dir, "extract_lines"))
    return write_parquet(
        malformed_lines, output_path(spark, output_root, MALFORMED_FOLDER)
    )


def check_extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each chunk's header, since the reader ignores it and maps fields by position."""
    return classify_headers(read_table(spark, data_dir, "extract_lines"))


def _dispatch_by_file(build_expr: Callable[[Table], Column]) -> Column:
    """Return a column that evaluates ``build_expr`` for the table matching each line's file name."""
    file_name = F.col("file_name")
    return F.coalesce(
        *(
            F.when(file_name == table.file_name, build_expr(table))
            for table in EXTRACTS.values()
        )
    )


def _first_invalid_numeric_column(table: Table) -> Column:
    checks = []
    for index, (column, data_type) in enumerate(table.types.items()):
        if data_type != "string":
            field = F.get("fields", index)
            checks.append(
                F.when((field != "") & parse_field(field, data_type).isNull(), column)
            )
    return F.coalesce(*checks)
