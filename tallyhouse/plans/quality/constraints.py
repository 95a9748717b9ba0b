"""Checks for constraints that are declared on the extract tables but not enforced.

Each check takes the eight extract tables keyed by name, as returned by ``_read_extract_tables``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.operators.aggregates import column_profile, union_by_name
from tallyhouse.operators.joins import drop_null_rows, salted_lookup_join
from tallyhouse.sources.catalog import EXTRACTS, TABLE_RELATIONSHIPS
from tallyhouse.sources.parquet import read_table
from tallyhouse.workspace import materialize


def count_null_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and ``passed`` flag for each required column."""
    profiles = union_by_name(
        column_profile(df, EXTRACTS[name].required).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )
    return profiles.withColumn("passed", F.col("null_count") == 0)


def count_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count child rows, null foreign keys and orphans for each table relationship.

    All child and parent keys are unioned and aggregated together to avoid skewed joins.
    """
    key_dfs = []
    for child, parent in TABLE_RELATIONSHIPS:
        relationship_columns = [
            F.lit(child.name).alias("child_table"),
            F.lit(parent.key).alias("child_column"),
        ]
        key = F.col(parent.key).alias("key")
        child_df = tables[child.name]
        parent_df = tables[parent.name]
        key_dfs += [
            child_df.select(*relationship_columns, key, F.lit(True).alias("in_child")),
            parent_df.select(
                *relationship_columns, key, F.lit(False).alias("in_child")
            ),
            # Add a placeholder row so the relationship is reported even if both tables are empty.
            child_df.sparkSession.range(1, numPartitions=1).select(
                *relationship_columns
            ),
        ]
    key_stats = (
        union_by_name(key_dfs)
        .groupBy("child_table", "child_column", "key")
        .agg(
            F.count_if("in_child").alias("uses"),
            F.bool_and("in_child").alias("no_parent"),
        )
    )
    reference_count = F.col("uses")
    is_orphan = F.col("key").isNotNull() & F.col("no_parent")
    return key_stats.groupBy("child_table", "child_column").agg(
        total(reference_count).alias("child_rows"),
        total(F.when(F.col("key").isNull(), reference_count)).alias("null_rows"),
        total(F.when(is_orphan, reference_count)).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def summarize_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows (``copies``) and distinct rows (``versions``) per duplicate primary key.

    Duplicates are detected from the key columns alone; only matching rows are compared in full.
    """
    key_columns = ["table_name", "key_value"]
    keyed_dfs = [
        drop_null_rows(df, EXTRACTS[name].key).withColumns(
            {"table_name": F.lit(name), "key_value": F.col(EXTRACTS[name].key)}
        )
        for name, df in tables.items()
    ]
    key_counts = (
        union_by_name(df.select(*key_columns) for df in keyed_dfs)
        .groupBy(*key_columns)
        .count()
    )
    duplicate_keys = materialize(key_counts.where(F.col("count") > 1).drop("count"))
    versions = union_by_name(
        salted_lookup_join(df, duplicate_keys, key_columns, "left_semi")
        .groupBy(*df.columns)
        .count()
        .select(*key_columns, "count")
        for df in keyed_dfs
    )
    return (
        versions.groupBy(*key_columns)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))
        .withColumn("conflicting", F.col("versions") > 1)
    )


def required_column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column that is declared required."""
    return count_null_violations(_read_extract_tables(spark, data_dir))


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign key violations for each relationship between the extract tables."""
    return count_foreign_key_violations(_read_extract_tables(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in all extract tables, distinguishing exact duplicates from conflicts."""
    return summarize_duplicate_keys(_read_extract_tables(spark, data_dir))


def _read_extract_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in EXTRACTS}
