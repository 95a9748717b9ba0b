"""Read the bank's typed tables from Parquet and write results to Parquet."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import overridden_settings
from tallyhouse.sources.catalog import TABLES
from tallyhouse.sources.paths import resolve

# On transactions, gzip level 4 writes a third faster than the default 6, with 1% larger output.
GZIP_LEVEL = {"zlib.compress.level": "FOUR"}

# Spark's default timestamp encoding has no statistics, so timestamp filters could not skip files.
TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# Each open file buffers a row group in memory, so use small row groups with concurrent writers.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "128"}
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(16 * 1024**2)}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the typed table ``name`` under ``data_dir``."""
    return resolve(data_dir, f"bank_{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a typed table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLES[name].schema).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several typed tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def write_parquet(df: DataFrame, path: str, compression: str = "gzip") -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame that reads the written files."""
    df.write.options(**GZIP_LEVEL).parquet(
        str(path), mode="overwrite", compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def write_partitions_unsorted(
    df: DataFrame,
    path: str,
    partition_col: str,
    mode: str = "errorifexists",
    **options: str,
) -> None:
    """Write ``df`` partitioned by ``partition_col``, without a shuffle or sort.

    By default, a task buffers all its rows uncompressed to sort them by partition. Here it keeps
    one file open per partition instead, and sorts the remaining rows only if it reaches the limit
    on concurrent writers.
    """
    with overridden_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        writer = df.write.options(**_SMALL_ROW_GROUP_OPTIONS, **options)
        writer.parquet(str(path), mode=mode, partitionBy=partition_col)


def write_partitioned(
    df: DataFrame, path: str, partition_col: str, *, keep_other_partitions: bool = False
) -> DataFrame:
    """Write ``df`` partitioned by ``partition_col`` and return a DataFrame of the whole table.

    Overwrites the whole table, or only the partitions in ``df`` with ``keep_other_partitions``.
    """
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    write_partitions_unsorted(
        df, path, partition_col, "overwrite", partitionOverwriteMode=overwrite_mode
    )
    return df.sparkSession.read.schema(df.schema).parquet(str(path))
