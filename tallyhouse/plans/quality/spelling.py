"""Detection of misspelt codes as candidates for new cleaning rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import ascii_upper
from tallyhouse.operators.joins import drop_null_rows, lookup_join
from tallyhouse.operators.similarity import find_fuzzy_matches
from tallyhouse.sources.parquet import read_table
from tallyhouse.workspace import materialize

CODE_COLUMNS = ("type", "operation", "k_symbol")


def find_likely_misspellings(
    df: DataFrame,
    columns: Sequence[str],
    max_distance: int = 2,
    min_frequency_ratio: int = 10,
) -> DataFrame:
    """Find values with a fuzzy match that is at least ``min_frequency_ratio`` times as frequent.

    Values are matched within each column by edit distance, ignoring surrounding spaces and ASCII
    case. The most frequent match is suggested, with ties broken by the smallest value.
    """
    if min_frequency_ratio < 2:
        raise ValueError(
            "A suggestion must be at least twice as frequent as the value it replaces."
        )
    values = drop_null_rows(
        df.unpivot([], list(columns), "column_name", "found_value"), "found_value"
    )
    value_counts = materialize(
        values.groupBy("column_name", "found_value")
        .agg(F.count("*").alias("found_rows"))
        .withColumn("text", ascii_upper(F.trim("found_value")))
    )
    # Negate the count so min() picks the most frequent spelling, then the smallest value.
    ranked_spelling = F.struct(
        (-F.col("found_rows")).alias("rank"), F.col("found_value").alias("value")
    )
    targets = (
        value_counts.where(F.col("found_rows") >= min_frequency_ratio)
        .groupBy("column_name", F.col("text").alias("target"))
        .agg(F.min(ranked_spelling).alias("spelling"))
    )
    max_counts = value_counts.groupBy("column_name").agg(
        F.max("found_rows").alias("most_rows")
    )
    rare_values = lookup_join(value_counts, max_counts, ["column_name"]).where(
        min_frequency_ratio * F.col("found_rows") <= F.col("most_rows")
    )
    fuzzy_matches = find_fuzzy_matches(
        rare_values, targets, ["column_name"], max_distance
    )
    suggestions = (
        lookup_join(fuzzy_matches, targets, ["column_name", "target"], "inner")
        .groupBy("column_name", "text")
        .agg(F.min(F.struct("spelling", "distance")).alias("best"))
    )
    return (
        lookup_join(value_counts, suggestions, ["column_name", "text"], "inner")
        .select(
            "column_name",
            "found_value",
            "found_rows",
            F.col("best.spelling.value").alias("suggested_value"),
            (-F.col("best.spelling.rank")).alias("suggested_rows"),
            "best.distance",
        )
        .where(F.col("suggested_rows") >= min_frequency_ratio * F.col("found_rows"))
    )


def misspelt_code_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for rare spellings of transaction codes."""
    return find_likely_misspellings(
        read_table(spark, data_dir, "transactions"), CODE_COLUMNS
    )
