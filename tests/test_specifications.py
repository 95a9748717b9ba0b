"""Check that every job with a SQL specification matches its result on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.jobs import get_all_jobs
from tallyhouse.session import overridden_settings
from tallyhouse.specifications import load_specification, find_specification_files
from tests.support import LARGE_SCALE_SETTINGS, assert_same_table, run_sql

JOBS = get_all_jobs()
SPECIFIED_QUERIES = list(find_specification_files())
SETTINGS_BY_DATASET = {
    "sample_book": {},
    "messy_book": LARGE_SCALE_SETTINGS,
    "empty_book": {},
}


def compare(spark, name, book, settings):
    session = spark.newSession()
    with overridden_settings(session, settings):
        assert_same_table(
            JOBS[name](session, book), run_sql(book, load_specification(name))
        )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for item in selected:
        name = item.callspec.params["name"]
        dataset = item.callspec.params["kind"]
        data_dir = request.getfixturevalue(dataset)
        futures[name, dataset] = pool.submit(
            compare, spark, name, data_dir, SETTINGS_BY_DATASET[dataset]
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SPECIFIED_QUERIES)
@pytest.mark.parametrize("kind", SETTINGS_BY_DATASET)
def test_job_matches_sql_specification(comparisons, name, kind):
    comparisons[name, kind].result()


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in SPECIFIED_QUERIES]
)
def test_job_without_specification_handles_empty_dataset(spark, empty_book, name):
    rows = JOBS[name](spark, empty_book).collect()
    if name == "approx_column_profile":
        assert [row[1:] for row in rows] == [(0, 0, 0)] * 11
    else:
        assert rows == []
