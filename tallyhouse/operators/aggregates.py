"""Aggregations that reduce each group map-side, which makes them robust to skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``keys``, treating nulls as equal."""
    return df.select(*keys).distinct()


def mean_by(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    alias: str,
    scale: int | None = None,
) -> DataFrame:
    """Return the mean of ``value_col`` per group, or null if the group has no non-null values.

    If ``scale`` is set, values are rounded to that many decimal places and summed exactly. The mean
    is then bit-identical under any partitioning, but non-finite values are skipped.
    """
    if scale is None:
        mean = F.avg(value_col)
    else:
        rounded = F.col(value_col).try_cast(f"decimal(28,{scale})")
        mean = F.try_divide(F.sum(rounded).cast("double"), F.count(rounded))
    return df.groupBy(*keys).agg(mean.alias(alias))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order_by`` (nulls lowest)."""
    non_key_cols = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*non_key_cols), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order_by``, with a 1-based rank in ``place``.

    For limits below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), each map
    task keeps only its local top rows per group, so the rest are never shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= limit)


def column_profile(df: DataFrame, columns: Sequence[str], **metrics) -> DataFrame:
    """Return ``column_name``, ``row_count`` and ``null_count`` for each column, in a single scan.

    Each of ``metrics`` is a function that takes a column name and returns an additional aggregate.
    """
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            *(metric(column).alias(name) for name, metric in metrics.items()),
        )
        for column in columns
    ]
    return df.agg(F.array(*column_stats).alias("entries")).select(F.inline("entries"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null.

    A union followed by a group-by on the common key replaces a chain of outer joins with a single
    shuffle, and avoids join fan-out from duplicate keys.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
