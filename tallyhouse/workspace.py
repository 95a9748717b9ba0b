"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Lineage is cut by writing a Parquet table there. Such a table survives the loss of any executor,
and its true size is known to the optimizer, which broadcasts it only if it really is small.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import overridden_settings
from tallyhouse.sources.parquet import write_partitioned
from tallyhouse.sources.paths import get_file_system, list_names, resolve

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PARENT_FOLDER_SETTING = "spark.tallyhouse.enclosingFolder"


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def unique_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path under the shared root."""
    root = spark.conf.get(_PARENT_FOLDER_SETTING, None) or get_shared_root(spark)
    return resolve(root, f"tallyhouse-{purpose}-{uuid.uuid4().hex}")


def output_path(spark: SparkSession, output_root: str | None, folder: str) -> str:
    """Resolve ``folder`` under ``output_root``, defaulting to a new shared directory."""
    return resolve(output_root or unique_folder_path(spark, "output"), folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a table that persists after the call, and read it back."""
    return _write_and_read_back(rows, unique_folder_path(rows.sparkSession, "table"))


class ScratchSpace:
    """Context manager that stores an iterative job's intermediate tables and deletes them on exit.

    Use :func:`materialize` for results that must outlive the block. With ``keep_on_error``, the
    tables are retained after a failure, for cases where they may be the only copy of the data.
    """

    def __init__(
        self, spark: SparkSession, purpose: str, *, keep_on_error: bool = False
    ):
        self._spark = spark
        self._keep_on_error = keep_on_error
        self._own_folder = unique_folder_path(spark, purpose)

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self, _type: object, error: BaseException | None, _traceback: object
    ) -> None:
        if error and self._keep_on_error:
            error.add_note(f"The intermediate tables are kept in {self._own_folder}.")
            return
        fs, path = get_file_system(self._spark, self._own_folder)
        fs.delete(path, True)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and read them back to truncate lineage."""
        return _write_and_read_back(rows, resolve(self._own_folder, uuid.uuid4().hex))

    def store_split(
        self, rows: DataFrame, partition_col: str
    ) -> tuple[DataFrame, dict[str, DataFrame]]:
        """Like :meth:`store`, but also return a DataFrame for each value of ``partition_col``.

        Partitions are keyed by their value as a string. Reading one directly, rather than
        filtering the whole table, gives the optimizer its actual size.
        """
        spark = rows.sparkSession
        path = resolve(self._own_folder, uuid.uuid4().hex)
        table = write_partitioned(rows, path, partition_col)
        reader = spark.read.schema(rows.schema).option("basePath", path)
        return table, {
            unquote(name.partition("=")[2]): reader.parquet(resolve(path, name))
            for name in list_names(spark, path)
            if name.startswith(f"{partition_col}=")
        }

    def store_measured(
        self, rows: DataFrame, agg_expr: Column
    ) -> tuple[DataFrame, Any]:
        """Like :meth:`store`, but also return ``agg_expr`` evaluated on the stored table."""
        table = self.store(rows)
        return table, table.agg(agg_expr).first()[0]

    def store_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`store`, but also return the row count."""
        return self.store_measured(rows, F.count("*"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that jobs wrote to the shared directory inside the block.

    DataFrames returned by those jobs may read from these files, so use them inside the block.
    """
    with (
        ScratchSpace(spark, "run") as scratch,
        overridden_settings(spark, {_PARENT_FOLDER_SETTING: scratch._own_folder}),
    ):
        yield


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
