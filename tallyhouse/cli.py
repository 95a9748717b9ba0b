"""The command line: run the nightly batch, load extract files, or run a single job or stream."""

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from tallyhouse.jobs import get_all_jobs
from tallyhouse.plans.batch.job import SUCCESS, run_job
from tallyhouse.plans.extracts.loading import ingest_extract_files
from tallyhouse.session import build_session
from tallyhouse.sources.catalog import EXTRACTS
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.parquet import read_table, write_parquet
from tallyhouse.sources.paths import resolve
from tallyhouse.streaming.scheduled import STREAMS
from tallyhouse.workspace import temporary_tables


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session. Return exit code 0 only on success."""
    arguments = parse_arguments(argv)
    if arguments.command == "list":
        for name, job in get_all_jobs().items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    with build_session(arguments.master) as spark, temporary_tables(spark):
        return arguments.action(spark, arguments)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse CLI arguments. The result's ``action(spark, arguments)`` returns an exit code."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default, spark-submit decides"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs that 'run' accepts")

    for name, action in (("batch", _run_batch), ("load", _load_extracts)):
        subparser = subparsers.add_parser(name, help=action.__doc__)
        subparser.add_argument(
            "input_root", help="URI of the folder with the eight extract files"
        )
        subparser.add_argument("output_root", help="URI of the folder to write under")
        subparser.set_defaults(action=action)

    subparser = subparsers.add_parser("run", help=_run_job.__doc__)
    subparser.add_argument(
        "job", choices=get_all_jobs(), metavar="job", help="a name from 'list'"
    )
    subparser.add_argument("data_dir", help="URI of the folder with the typed tables")
    subparser.add_argument("output_root", help="URI of the folder to write under")
    subparser.set_defaults(action=_run_job)

    subparser = subparsers.add_parser("stream", help=_run_stream.__doc__)
    subparser.add_argument("stream", choices=STREAMS)
    subparser.add_argument(
        "inbox", help="URI of the folder in which Parquet files arrive"
    )
    subparser.add_argument(
        "home", help="URI of the folder for this stream's output and checkpoint"
    )
    subparser.add_argument(
        "--data-dir", help="URI of the typed tables, if accounts are needed"
    )
    subparser.set_defaults(action=_run_stream)

    subparser = subparsers.add_parser("superseded", help=_list_superseded_files.__doc__)
    subparser.add_argument(
        "table", help="URI of a table that merges or streams keep up to date"
    )
    subparser.add_argument(
        "--keep", type=int, default=1, help="how many versions stay readable"
    )
    subparser.set_defaults(action=_list_superseded_files)
    return parser.parse_args(argv)


def _run_batch(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Publish the cleaned transactions and the average loan per district."""
    result = run_job(spark, arguments.input_root, arguments.output_root)
    print(
        json.dumps(
            {key: value for key, value in asdict(result).items() if value is not None}
        )
    )
    return 0 if result.status == SUCCESS else 1


def _load_extracts(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Store the extract files as the typed tables that the jobs read."""
    report = ingest_extract_files(spark, arguments.input_root, arguments.output_root)
    report.show(sum(len(table.columns) for table in EXTRACTS.values()), truncate=False)
    return 0


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run one job. A report is stored as Parquet in a folder with the job's name."""
    job = get_all_jobs()[arguments.job]
    if "output_root" in inspect.signature(job).parameters:
        job(spark, arguments.data_dir, arguments.output_root)
    else:
        write_parquet(
            job(spark, arguments.data_dir),
            resolve(arguments.output_root, arguments.job),
        )
    return 0


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Resume a stream, process all available files, and stop."""
    accounts = (
        read_table(spark, arguments.data_dir, "accounts")
        if arguments.data_dir
        else None
    )
    stream = STREAMS[arguments.stream]
    stream.run(spark, arguments.inbox, arguments.home, accounts)
    return 0


def _list_superseded_files(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """List the files of a stored table that its newest versions no longer need."""
    for uri in KeyedTable(spark, arguments.table, keys=(), order=()).expire(
        arguments.keep
    ):
        print(uri)
    return 0
