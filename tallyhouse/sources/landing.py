"""Reconstruct source files from a table of raw lines.

Each file arrives in chunks. A chunk consists of the lines that share a ``file_name`` and
``chunk_id``, ordered by ``line_no``, then ``line_id``. Its first non-blank line is the header.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import is_blank_line
from tallyhouse.operators.joins import salted_lookup_join
from tallyhouse.operators.sizes import (
    get_shuffle_partitions,
    materialize_for_size_stats,
)
from tallyhouse.operators.skew import get_max_group_rows
from tallyhouse.sources.catalog import EXTRACTS
from tallyhouse.sources.delimited import CONTINUED
from tallyhouse.sources.paths import get_file_system, move, resolve

CHUNK_KEYS = ["file_name", "chunk_id"]


def line_with_position() -> Column:
    """Return a struct of a line's position and text that sorts by position within the chunk."""
    return F.struct("line_no", "line_id", "line_text")


def header_line() -> Column:
    """Aggregate a chunk to its header's :func:`line_with_position`; null if all lines are blank."""
    return F.min(F.when(~is_blank_line("line_text"), line_with_position()))


def land_extracts(
    lines: DataFrame, root: str, names: Iterable[str] = tuple(EXTRACTS)
) -> None:
    """Write each named extract as a directory under ``root``. None of them may already exist.

    Chunks are split into pieces spanning ``spark.tallyhouse.maxGroupRows`` line numbers, so no
    single task writes a very large chunk. Concatenating the pieces in order reproduces the chunk
    byte for byte. Pieces after the one containing the header go to the continuation partition.
    """
    spark = lines.sparkSession
    file_names = [EXTRACTS[name].file_name for name in names]
    piece_index = F.floor(
        (F.col("line_no").cast("bigint") - 1) / get_max_group_rows(spark)
    )
    extract_lines = lines.where(F.col("file_name").isin(file_names)).withColumn(
        "piece", piece_index
    )
    header_pieces = extract_lines.where(~is_blank_line("line_text")).groupBy(
        *CHUNK_KEYS
    )
    header_pieces = materialize_for_size_stats(
        header_pieces.agg(F.min("piece").alias("opening"))
    )
    partition_cols = ["file_name", CONTINUED, "chunk_id", "piece"]
    (
        salted_lookup_join(extract_lines, header_pieces, CHUNK_KEYS)
        .withColumn(CONTINUED, (F.col("piece") > F.col("opening")).eqNullSafe(True))
        .repartition(get_shuffle_partitions(spark), *partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no", "line_id")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .mode("append")
        .text(str(root))
    )
    for file_name in file_names:
        partition_uri = resolve(root, f"file_name={file_name}")
        fs, partition_path = get_file_system(spark, partition_uri)
        fs.mkdirs(partition_path)
        move(spark, partition_uri, resolve(root, file_name))
