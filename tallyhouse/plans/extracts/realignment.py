"""Read extracts whose chunks may have a different column order from the declared schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import is_blank_line
from tallyhouse.operators.joins import salted_lookup_join
from tallyhouse.operators.sizes import materialize_for_size_stats
from tallyhouse.sources.catalog import EXTRACTS
from tallyhouse.sources.fields import (
    declared_names,
    parse_header_names,
    parse_field,
    split_fields,
)
from tallyhouse.sources.landing import header_line
from tallyhouse.sources.parquet import read_table


def read_by_header(lines: DataFrame, table_name: str) -> DataFrame:
    """Parse the ``table_name`` extract, mapping fields to columns by each chunk's header.

    A header is used only if it has exactly the declared column names, in any order. Other chunks
    fall back to positional parsing. ``realigned`` flags the rows from chunks with reordered columns.
    """
    table = EXTRACTS[table_name]
    table_lines = lines.where(
        (F.col("file_name") == table.file_name) & ~is_blank_line("line_text")
    )
    header_names = parse_header_names("header.line_text")
    expected_names = declared_names(table)
    column_order = F.when(
        F.sort_array(header_names) == F.sort_array(expected_names), header_names
    ).otherwise(expected_names)
    chunks = (
        table_lines.groupBy("chunk_id")
        .agg(header_line().alias("header"))
        .select(
            "chunk_id",
            F.col("header.line_id").alias("header_id"),
            column_order.alias("layout"),
        )
    )

    def parse_column(column: str) -> Column:
        position = F.array_position("layout", column.upper()).cast("int")
        return parse_field(
            F.try_element_at("fields", position), table.types[column]
        ).alias(column)

    return (
        salted_lookup_join(
            table_lines, materialize_for_size_stats(chunks), ["chunk_id"]
        )
        .where(F.col("line_id") != F.col("header_id"))
        .withColumn("fields", split_fields("line_text"))
        .select(
            *map(parse_column, table.columns),
            (F.col("layout") != expected_names).alias("realigned")
        )
    )


def scan_loans_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loans extract, realigning chunks whose header has a different column order."""
    return read_by_header(read_table(spark, data_dir, "extract_lines"), "loans")
