"""Idempotent streaming sinks: replaying a batch does not change the output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.parquet import GZIP_LEVEL
from tallyhouse.sources.paths import is_complete, list_names, resolve

BATCH_ID = "batch_id"


def append_to_parquet(rows: DataFrame, path: str) -> DataStreamWriter:
    """Append gzip Parquet files. The sink's metadata log hides failed batches from Spark."""
    return rows.writeStream.format("parquet").options(
        path=path, compression="gzip", **GZIP_LEVEL
    )


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows that a stream has appended to ``path``."""
    return spark.read.parquet(path).drop(BATCH_ID)


def batch_folder(path: str, batch_id: int) -> str:
    """Return the partition directory for one batch of the table at ``path``."""
    return resolve(path, f"{BATCH_ID}={batch_id}")


def latest_batch_folder(spark: SparkSession, path: str) -> str:
    """Return the :func:`batch_folder` of the latest batch fully written to ``path``."""
    partition_names = [
        name for name in list_names(spark, path) if name.startswith(BATCH_ID)
    ]
    for batch_id in sorted(
        (int(name.partition("=")[2]) for name in partition_names), reverse=True
    ):
        if is_complete(spark, batch_folder(path, batch_id)):
            return batch_folder(path, batch_id)
    raise FileNotFoundError(f"No batch has been written to {path}.")


def open_result_table(
    spark: SparkSession, path: str, keys: Sequence[str]
) -> KeyedTable:
    """Open a stream's result table, which keeps the row from the latest batch for each key."""
    return KeyedTable(spark, path, keys, [BATCH_ID])


def upsert_results(
    aggregates: DataFrame, path: str, keys: Sequence[str]
) -> DataStreamWriter:
    """Upsert only the changed groups of an aggregation (see :func:`open_result_table`)."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        open_result_table(batch_df.sparkSession, path, keys).merge(
            with_batch_id(batch_df, batch_id)
        )

    return aggregates.writeStream.outputMode("update").foreachBatch(merge_batch)


def read_results(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Read the current rows of a result table (see :func:`open_result_table`)."""
    return open_result_table(spark, path, keys).read().drop(BATCH_ID)


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add the batch ID column that a result table requires (see :func:`open_result_table`)."""
    return rows.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
