"""Test helpers for building small banking datasets and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli import parse_arguments
from tallyhouse.operators.skew import MAX_GROUP_ROWS_SETTING
from tallyhouse.sources.catalog import TABLES
from tallyhouse.sources.parquet import table_path
from tallyhouse.specifications import with_shared_views

# Force small inputs through the large-scale code paths: no broadcast joins, and many hot keys.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MAX_GROUP_ROWS_SETTING: "6",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def build_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the declared schema of table ``name``."""
    types = TABLES[name].types
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in types.items())
    return pa.Table.from_pylist(list(rows), schema)


def write_dataset(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(
                f"bank_{name}"
            )
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement with the shared views available and return its rows."""
    return collect_tuples(run_sql(data_dir, with_shared_views(statement)))


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert rows are equal as multisets, tolerating floating-point error from summation order."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match."""
    actual_table = actual.toArrow()
    assert _get_column_types(actual_table) == _get_column_types(
        expected
    ), f"{_get_column_types(actual_table)} != {_get_column_types(expected)}"
    assert_same_rows(actual_table, collect_tuples(expected))


def run_command(spark: SparkSession, *argv: object) -> int:
    """Run a CLI command in the given session and return its exit code."""
    arguments = parse_arguments([str(arg) for arg in argv])
    return arguments.action(spark, arguments)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def task_memory(spark: SparkSession, folder: Path) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with each task's peak execution memory in bytes."""
    peaks = []
    with _capture_task_metrics(spark, folder) as tasks:
        yield peaks
    peaks += [task["Peak Execution Memory"] for task in tasks]


@contextmanager
def rows_read(spark: SparkSession, folder: Path) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the number of rows each task read from files."""
    counts = []
    with _capture_task_metrics(spark, folder) as tasks:
        yield counts
    counts += [task["Input Metrics"]["Records Read"] for task in tasks]


@contextmanager
def _capture_task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    tasks = []
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    log_args = "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    listener_class = jvm.org.apache.spark.scheduler.EventLoggingListener
    listener = listener_class(*log_args, conf, context.hadoopConfiguration())
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield tasks
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(
        json.loads, (folder / "events").read_text(encoding="utf-8").splitlines()
    )
    tasks += [event["Task Metrics"] for event in events if "Task Metrics" in event]


def list_part_files(folder: Path | str) -> list[Path]:
    """Recursively list the Spark part files under ``folder``, sorted by path."""
    return sorted(Path(folder).rglob("part-*"))


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def edit_distance(source: str, target: str) -> int:
    """Compute the Levenshtein distance over code points."""
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_char != target_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    """Compare doubles last and at reduced precision, so rounding errors do not reorder rows."""
    normalised = [
        value.timestamp() if isinstance(value, datetime) else value for value in row
    ]
    exact_key = [
        repr(value)
        for value, original in zip(normalised, row)
        if not isinstance(original, float)
    ]
    return exact_key, [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    ]


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right
