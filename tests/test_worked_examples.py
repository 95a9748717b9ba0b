"""Test reports on a four-account dataset against hand-calculated results."""

from datetime import UTC, date, datetime

import pytest

from tallyhouse.jobs import get_all_jobs
from tallyhouse.plans.network.transfers import compute_account_pagerank
from tallyhouse.sources.catalog import TABLES
from tallyhouse.sources.parquet import read_tables
from tests.support import assert_same_rows, at, write_dataset

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)
MOVE_TIMESTAMP = datetime(2023, 1, 20, 0, 1, tzinfo=UTC)

# Values follow the schema's column order. Account 2 is duplicated, and account 9 is an orphan key.
INPUT_TABLES = {
    "districts": [
        (10, "Tor", "North", 100),
        (20, "Dale", "North", 300),
        (30, "Bay", "South", 200),
    ],
    "accounts": [(1, 10), (2, 20), (2, 30), (3, 30), (4, None)],
    "clients": [
        (1, "F", "1993-03-01", 10),
        (2, "M", "1993-04-11", 99),
        (3, None, "?", None),
    ],
    "dispositions": [
        (1, 1, 1, "OWNER"),
        (2, 2, 2, "OWNER"),
        (3, 1, 2, "USER"),
        (3, 1, 2, "USER"),
    ],
    "cards": [(1, 1, "BASIC"), (2, 3, "PREMIUM"), (3, 2, "gold"), (4, 7, "YOUTH")],
    "orders": [(1, 2), (2, 9), (3, 9), (4, None)],
    "loans": [
        (1, 1, "2023-03-01", 100.0, 12, 10.0, "C"),
        (2, 1, "2023-01-10", 300.0, 12, 30.0, "D"),
        (3, 2, "2023-04-10", 600.0, 24, 30.0, "A"),
        (4, 9, "2023-02-30", None, 12, 10.0, "B"),
    ],
    "transactions": [
        (1, 1, "2023-01-10", "PRJIEM", "CASH", 50.0, 50.0, None, "B1"),
        (2, 1, "2023-01-20", "DEBIT", "TRANSFER", 60.0, -10.0, None, "B1", "OWN", 2),
        (3, 1, "2023-02-05", "DEBIT", "TRANSFER", 20.0, -30.0, None, "B1", "OWN", 3),
        (4, 2, "2023-01-09", "PRIJEM", "CASH", 5.0, 5.0, None, "B1"),
        (5, 9, "2023-01-15", "PRJIEM", "CASH", 7.0, 7.0, None, "B2"),
    ],
    "account_updates": [
        (1, "U", MOVE_TIMESTAMP, 1, 20),
        (2, "D", MOVE_TIMESTAMP, 2),
        (3, "U", MOVE_TIMESTAMP, 9, 10),
    ],
    "transaction_feed": [
        (1, "I", at(0), at(1), 6, 3, "2024-01-01", "DEBIT", "CARD", 1.0),
        (1, "I", at(0), at(1), 6, 3, "2024-01-01", "DEBIT", "CARD", 1.0),
        (2, "I", at(0), at(61)),
        (3, "D", at(0), at(3000), 3),
    ],
}

# Expected rows, keyed by job name with an optional filter on the job's result.
EXPECTED = {
    "client_overview": [
        (1, 2, 2, 3, 1000.0, 1, 4, date(2023, 2, 5)),
        (2, 1, 1, 1, 600.0, 1, 1, date(2023, 1, 9)),
        (3, 0, 0, 0, 0.0, 0, 0, None),
    ],
    "card_adoption_by_district": [
        (10, 1, 1, 1, 0, 0, 1.0),
        (20, 1, 1, 0, 0, 1, 1.0),
        (30, 1, 0, 0, 0, 0, 0.0),
        (None, 1, 0, 0, 0, 0, 0.0),
    ],
    "branch_activity_cube where rolled_up IN (5, 7)": [
        (5, None, "CASH", None, 2, 2, 55.0, 0.0),
        (5, None, "TRANSFER", None, 2, 1, 0.0, 80.0),
        (7, None, None, None, 4, 2, 55.0, 80.0),
    ],
    "district_cash_flow_as_of": [
        (10, JANUARY, 2, 50.0, 60.0),
        (20, JANUARY, 1, 5.0, 0.0),
        (20, FEBRUARY, 1, 0.0, 20.0),
    ],
    "cleaned_transactions_delta": [
        (
            2,
            4,
            "2023-01-09",
            "PRIJEM",
            "CASH",
            5.0,
            5.0,
            None,
            "B1",
            None,
            None,
            "removed",
        ),
        (
            9,
            5,
            "2023-01-15",
            "PRIJEM",
            "CASH",
            7.0,
            7.0,
            None,
            "B2",
            None,
            None,
            "added",
        ),
    ],
    "pre_loan_account_features": [
        (1, 1, date(2023, 3, 1), 3, 50.0, 80.0, -30.0, 10 / 3, 2),
        (2, 1, date(2023, 1, 10), 0, 0.0, 0.0, None, None, 0),
        (3, 2, date(2023, 4, 10), 0, 0.0, 0.0, None, None, 0),
    ],
    "feed_delay_profile": [("I", 1, 1, 0.5), ("I", 120, 1, 1.0), ("D", None, 1, 1.0)],
    "loan_portfolio_rollup": [
        ("district", "North", 10, 2, 400.0, 200.0, 0.5),
        ("district", "North", 20, 1, 600.0, 600.0, 0.0),
        ("district", None, None, 1, 0.0, None, 1.0),
        ("region", "North", None, 3, 1000.0, 1000 / 3, 1 / 3),
        ("region", None, None, 1, 0.0, None, 1.0),
        ("bank", None, None, 4, 1000.0, 1000 / 3, 0.5),
    ],
    "loan_vintage_default_rates": [
        (JANUARY, 12, 2, 1, 0.5, 0.75),
        (date(2023, 4, 1), 24, 1, 0, 0.0, 0.0),
    ],
    "top_loans_per_district": [
        (10, 1, 2, 1, 300.0, 1.5),
        (10, 2, 1, 1, 100.0, 0.5),
        (20, 1, 3, 2, 600.0, 1.0),
    ],
    "district_indicator_correlations where indicator IN ('a4', 'a5')": [
        ("a4", 3, 0.75**0.5),
        ("a5", 0, None),
    ],
    "avg_loan_by_owner_profile": [
        ("F", 30, 1, 100.0),
        ("F", 20, 1, 300.0),
        ("M", 20, 1, 600.0),
        (None, None, 1, None),
    ],
    "required_column_violations where table_name = 'clients'": [
        ("clients", "client_id", 3, 0, True),
        ("clients", "gender", 3, 1, False),
        ("clients", "birth_date", 3, 0, True),
        ("clients", "district_id", 3, 1, False),
    ],
    "referential_integrity_report": [
        ("transactions", "account_id", 5, 0, 1, 1),
        ("loans", "account_id", 4, 0, 1, 1),
        ("orders", "account_id", 4, 1, 2, 1),
        ("dispositions", "account_id", 4, 0, 0, 0),
        ("dispositions", "client_id", 4, 0, 0, 0),
        ("cards", "disp_id", 4, 0, 1, 1),
        ("accounts", "district_id", 5, 1, 0, 0),
        ("clients", "district_id", 3, 1, 1, 1),
    ],
    "duplicate_key_report": [
        ("accounts", 2, 2, 2, True),
        ("dispositions", 3, 2, 1, False),
    ],
    "purge_closed_accounts": [
        ("accounts", 5, 2, 3, 0),
        ("dispositions", 4, 3, 1, 0),
        ("loans", 4, 1, 3, 0),
        ("orders", 4, 1, 3, 0),
        ("transactions", 5, 1, 4, 1),
        ("cards", 4, 2, 2, 0),
        ("clients", 3, 1, 2, 0),
    ],
    "expire_ledger_versions where month_start > DATE '2023-01-01'": [
        (date(2024, 1, 1), FEBRUARY, 1, 0.0, 20.0),
        (date(2024, 1, 1), date(2024, 1, 1), 1, 0.0, 1.0),
        (date(2024, 1, 3), date(2024, 1, 1), 1, 0.0, 1.0),
    ],
}


@pytest.fixture(scope="module")
def small_book(tmp_path_factory):
    tables = {
        name: [dict(zip(TABLES[name].columns, row, strict=False)) for row in rows]
        for name, rows in INPUT_TABLES.items()
    }
    return write_dataset(tmp_path_factory.mktemp("small"), **tables)


@pytest.mark.parametrize("case", EXPECTED)
def test_report_matches_expected_rows(spark, small_book, case):
    name, _, condition = case.partition(" where ")
    assert_same_rows(
        get_all_jobs()[name](spark, small_book).where(condition or "true"),
        EXPECTED[case],
    )


def test_single_pagerank_iteration_distributes_score_by_transfer_amount(
    spark, small_book
):
    tables = read_tables(spark, small_book, "transactions", "accounts")
    base_score = 0.2 / 4 + 0.8 * (3 / 4) / 4
    expected = [
        (1, base_score),
        (2, base_score + 0.15),
        (3, base_score + 0.05),
        (4, base_score),
    ]
    assert_same_rows(
        compute_account_pagerank(*tables, iterations=1, damping=0.8), expected
    )
