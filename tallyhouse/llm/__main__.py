"""Apply one text operator to the tables of a data folder, and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from tallyhouse.jobs import get_module_jobs
from tallyhouse.llm import queries
from tallyhouse.session import build_session
from tallyhouse.workspace import temporary_tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query in its own Spark session."""
    jobs = get_module_jobs(queries)
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default, spark-submit decides"
    )
    parser.add_argument("query", choices=jobs)
    parser.add_argument("data_dir", help="URI of the folder with the documents")
    parser.add_argument("output", help="URI of a new folder for the result")
    arguments = parser.parse_args(argv)
    with build_session(arguments.master) as spark, temporary_tables(spark):
        jobs[arguments.query](spark, arguments.data_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
