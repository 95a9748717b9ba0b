"""Start streaming pipelines and replay stored tables through them."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.operators.sizes import estimate_size_bytes
from tallyhouse.session import overridden_settings
from tallyhouse.sources.catalog import TABLES
from tallyhouse.sources.parquet import (
    TIMESTAMP_PUSHDOWN_SETTINGS,
    read_table,
    write_partitions_unsorted,
)
from tallyhouse.sources.paths import exists, list_names, move, resolve
from tallyhouse.workspace import unique_folder_path

Pipeline = Callable[..., DataStreamWriter]

# RocksDB keeps state on disk, with changelog checkpointing, so state can exceed executor memory.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Target input size range per state partition.
_MIN_PARTITION_BYTES = 512 * 1024
_MAX_PARTITION_BYTES = 128 * 1024**2


def read_file_stream(
    spark: SparkSession, input_dir: str, table: str, max_batch_bytes: int = 64 * 1024**3
) -> DataFrame:
    """Stream the Parquet files that arrive under ``input_dir``, using the schema of ``table``.

    A backlog is processed in batches of about ``max_batch_bytes``, each committed separately.
    """
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, recursiveFileLookup=True
    )
    return reader.schema(TABLES[table].schema).parquet(input_dir)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    num_partitions: int | None = None,
) -> StreamingQuery:
    """Start a pipeline, or resume it from ``checkpoint_dir``.

    ``num_partitions`` is the number of state partitions, which cannot change after the first run.
    """
    partition_settings = (
        {"spark.sql.shuffle.partitions": str(num_partitions)} if num_partitions else {}
    )
    with overridden_settings(
        spark, _STATE_SETTINGS | TIMESTAMP_PUSHDOWN_SETTINGS | partition_settings
    ):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    num_partitions: int | None = None,
) -> None:
    """Resume a pipeline, process all available data, and stop. Intended for scheduled runs."""
    start(
        spark, writer.trigger(availableNow=True), checkpoint_dir, num_partitions
    ).awaitTermination()


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    pipeline: Pipeline,
    *static_dfs: DataFrame,
    to: str,
    num_deliveries: int = 3,
) -> None:
    """Replay a typed table from ``data_dir`` through ``pipeline`` as several file deliveries.

    The pipeline receives the stream, ``static_dfs`` and the output path ``to``. That path must not
    exist: the stream starts from a new checkpoint and would mistake existing batches for its own.

    Rows are assigned round-robin in a single pass, so deliveries are evenly sized and overlap in
    time. After each is moved to the input directory, the stream catches up from its checkpoint.
    """
    if exists(spark, to):
        raise FileExistsError(
            f"A backfill needs a new place to write to, but {to} exists."
        )
    source_df = read_table(spark, data_dir, table)
    work_dir = unique_folder_path(spark, "stream")
    staging_dir, input_dir, checkpoint_dir = (
        resolve(work_dir, name) for name in ("staged", "inbox", "checkpoint")
    )
    delivery_id = F.pmod(
        source_df.metadataColumn("_metadata").row_index, F.lit(num_deliveries)
    )
    write_partitions_unsorted(
        source_df.withColumn("delivery", delivery_id), staging_dir, "delivery"
    )
    delivery_dirs = [
        name for name in list_names(spark, staging_dir) if name.startswith("delivery")
    ]
    if not delivery_dirs:
        delivery_dirs = ["nothing"]
        source_df.write.parquet(resolve(staging_dir, *delivery_dirs))
    for name in delivery_dirs:
        move(spark, resolve(staging_dir, name), resolve(input_dir, name))
        writer = pipeline(read_file_stream(spark, input_dir, table), *static_dfs, to)
        run_available_now(
            spark, writer, checkpoint_dir, _choose_state_partition_count(source_df)
        )


def _choose_state_partition_count(df: DataFrame) -> int:
    """Choose one partition per core, more for large tables, or fewer to limit small files."""
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    parallelism = min(num_cores, math.ceil(size_bytes / _MIN_PARTITION_BYTES))
    return max(1, parallelism, math.ceil(size_bytes / _MAX_PARTITION_BYTES))
