"""Reading and writing delimited text with a header line."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.catalog import EXTRACTS
from tallyhouse.sources.paths import exists, resolve

SEPARATOR = ";"

# For files written in chunks, this partition column marks the headerless continuation chunks.
CONTINUED = "continued"


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, sep: str = SEPARATOR
) -> DataFrame:
    """Read a file, or a directory recursively, without dropping any data lines.

    Blank lines and each file's header are skipped, and fields map to ``schema`` by position.
    Empty, missing and unparsable fields are null, extra fields are dropped, and strings are not
    trimmed. A missing path fails immediately, before any row is read. Continuation chunks have no
    header, so their first line is read as data.
    """
    reader = spark.read.schema(schema).options(
        sep=sep, mode="PERMISSIVE", recursiveFileLookup=True
    )
    first_chunk_path, continuation_path = (
        resolve(path, f"{CONTINUED}={flag}") for flag in ("false", "true")
    )
    if not exists(spark, continuation_path):
        return reader.csv(str(path), header=True)
    return reader.csv(first_chunk_path, header=True).union(
        reader.csv(continuation_path, header=False)
    )


def write_delimited(df: DataFrame, path: str, sep: str = SEPARATOR) -> DataFrame:
    """Overwrite ``path`` with uncompressed delimited text, and return a DataFrame that reads it back.

    Every file has a header. Nulls become empty fields, strings are trimmed, and values containing
    the separator or a quote are quoted. Sort order is preserved across files in file name order.
    """
    df.write.csv(str(path), mode="overwrite", sep=sep, header=True, compression="none")
    return read_delimited(df.sparkSession, path, df.schema, sep)


def load_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the extract table ``name`` from its file under ``root``, using its catalog schema."""
    table = EXTRACTS[name]
    return read_delimited(spark, resolve(root, table.file_name), table.schema)


def load_extracts(
    spark: SparkSession, root: str, names: Iterable[str] = tuple(EXTRACTS)
) -> dict[str, DataFrame]:
    """Read the named extract tables, by default all eight. Fails if any of their files is missing."""
    return {name: load_extract(spark, root, name) for name in names}
