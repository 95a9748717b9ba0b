"""Report tests with varied parameters, on examples small enough to verify by hand."""

from datetime import date

import pytest

from tallyhouse.plans.accounts import activity, balances, holding_time, spending
from tallyhouse.plans.clients.guarantee import compute_guaranteed_deposits
from tallyhouse.plans.clients.households import assign_households
from tallyhouse.plans.extracts.line_checks import find_malformed_lines
from tallyhouse.plans.extracts.realignment import read_by_header
from tallyhouse.plans.lending import repayment
from tallyhouse.plans.payments import monitoring, recurring, settlement
from tallyhouse.plans.quality.deliveries import compute_monthly_drift
from tallyhouse.plans.quality.reconciliation import find_balance_mismatches
from tallyhouse.plans.warehouse.accounts import build_account_history
from tests.support import assert_same_rows, at


@pytest.fixture
def accounts(table):
    return table("accounts", {"account_id": 1}, {"account_id": 1}, {"account_id": 2})


@pytest.fixture
def ledger(table):
    """Build 2023 transactions from (MM-DD, fields) pairs, defaulting to debits on account 1."""

    def build(*entries):
        rows = [
            {
                "trans_id": trans_id,
                "account_id": 1,
                "type": "DEBIT",
                "date": f"2023-{day}",
            }
            | fields
            for trans_id, (day, fields) in enumerate(entries, start=1)
        ]
        return table("transactions", *rows)

    return build


def on(month_day):
    return date.fromisoformat(f"2023-{month_day}")


def test_monthly_statements_carry_balance_through_inactive_month(ledger, accounts):
    transactions = ledger(
        ("01-10", {"type": "PRJIEM", "amount": 100.0, "balance": 100.0}),
        ("03-05", {"amount": 30.0, "balance": 70.0}),
        ("03-06", {"amount": 5.0}),
    )
    assert_same_rows(
        balances.build_monthly_statements(transactions, accounts),
        [
            (1, on("01-01"), 1, 100.0, 0.0, None, 100.0),
            (1, on("02-01"), 0, 0.0, 0.0, 100.0, 100.0),
            (1, on("03-01"), 2, 0.0, 35.0, 100.0, 70.0),
        ],
    )


def test_balance_is_forward_filled_across_month_end_to_reporting_date(ledger, accounts):
    transactions = ledger(
        ("01-30", {"balance": 999.0}),
        ("01-30", {"balance": -10.0}),
        ("02-03", {"balance": 40.0}),
        ("02-09", {"balance": -5.0}),
    )
    assert_same_rows(
        balances.compute_monthly_average_balances(transactions, accounts, on("02-05")),
        [(1, on("01-01"), 2, 2, -10.0), (1, on("02-01"), 5, 2, 20.0)],
    )
    assert_same_rows(
        balances.find_overdraft_episodes(transactions, accounts),
        [(1, on("01-30"), on("02-03"), 4, -10.0), (1, on("02-09"), None, None, -5.0)],
    )


def test_missing_transaction_causes_balance_mismatch(ledger, accounts):
    transactions = ledger(
        ("01-01", {"type": "PRIJEM", "amount": 0.1, "balance": 0.1}),
        ("01-01", {"type": "PRJIEM", "amount": 0.2, "balance": 0.3}),
        ("01-02", {"amount": 1.0, "balance": -5.7}),
    )
    mismatches = find_balance_mismatches(transactions.union(transactions), accounts)
    assert_same_rows(mismatches, [(1, 3, on("01-02"), 2, -0.7, -5.7, -5.0)])


def test_dormancy_check_ignores_fees(ledger, accounts):
    transactions = ledger(("01-01", {}), ("01-20", {"k_symbol": "FEE"}), ("06-01", {}))
    dormant = activity.find_dormant_accounts(
        accounts, transactions, on("01-31"), min_days=30
    )
    assert_same_rows(dormant, [(1, on("01-01"), 30), (2, None, None)])


def test_outlier_debit_must_exceed_multiple_of_lower_median(ledger, accounts):
    transactions = ledger(
        *(("01-01", {"amount": value}) for value in (-9.0, 0.05, 0.1, 0.3, 0.31))
    )
    outliers = spending.find_outlier_debits(
        transactions, accounts, factor=3, min_debits=4
    )
    assert_same_rows(outliers, [(1, 5, "2023-01-01", None, 0.31, 0.1, 4)])


def test_arrears_and_roll_rates_track_missed_and_late_payments(table, ledger):
    loan = {"account_id": 1, "date": "2023-01-31", "duration": 12, "payments": 100.0}
    loans = table("loans", loan, loan)
    transactions = ledger(
        ("02-28", {"k_symbol": "LOAN", "amount": 100.0}),
        ("05-02", {"k_symbol": "LOAN", "amount": 250.0}),
    )
    assert_same_rows(
        repayment.arrears(loans, transactions, on("04-30")), [(1, 3, 3e2, 1e2, 2e2)]
    )
    assert_same_rows(
        repayment.compute_roll_rates(loans, transactions, on("05-31")).drop(
            "accounts", "roll_rate"
        ),
        [
            (on("02-01"), 0, 0),
            (on("03-01"), 0, 1),
            (on("04-01"), 1, 2),
            (on("05-01"), 2, 0),
        ],
    )


def test_transfer_legs_are_paired_in_order(ledger):
    debit = {"bank": "OWN", "account": 2, "amount": 5.0}
    credit = debit | {"type": "PRJIEM", "account_id": 2, "account": 1}
    transactions = ledger(
        ("01-01", debit),
        ("01-02", credit),
        ("01-05", debit),
        ("01-07", credit),
        ("01-09", debit),
    )
    assert_same_rows(
        settlement.pair_transfer_legs(transactions, max_lag_days=1).drop(
            *settlement.TRANSFER_KEYS
        ),
        [
            (1, 1, 2, 1, "matched"),
            (2, 3, 4, 2, "out_of_time"),
            (3, 5, None, None, "no_credit"),
        ],
    )


def test_standing_order_with_missed_month_and_duplicate_payment(
    table, ledger, accounts
):
    payment = {"operation": "ORDER", "bank": "AB", "account": 7, "amount": 9.99}
    transactions = ledger(
        *((day, payment) for day in ("01-05", "02-05", "02-06", "04-05"))
    )
    orders = table(
        "orders", {"account_id": 1, "bank_to": "AB", "account_to": 7, "amount": 9.99}
    )
    assert_same_rows(
        recurring.reconcile_orders(orders, transactions),
        [(None, 1, "AB", 7, 9.99, 3, on("01-05"), on("04-05"), 1)],
    )
    assert_same_rows(
        recurring.find_monthly_payment_series(
            transactions, accounts, orders, min_run=2
        ),
        [(1, "AB", 7, 9.99, 2, 3, on("04-05"), True)],
    )
    assert_same_rows(
        monitoring.find_duplicate_payments(
            transactions.union(transactions), accounts, days=1
        ),
        [(1, "AB", 7, 9.99, 3, on("02-06"), 2, 1)],
    )


def test_joint_account_links_household_and_splits_deposit_guarantee(
    table, ledger, accounts
):
    links = [
        (10, 1, "OWNER"),
        (20, 1, "OWNER"),
        (20, 2, "OWNER"),
        (30, 2, "USER"),
        (1, 10, "USER"),
    ]
    columns = ("client_id", "account_id", "type")
    dispositions = table(
        "dispositions", *(dict(zip(columns, link, strict=True)) for link in links)
    )
    assert_same_rows(
        assign_households(dispositions),
        [(10, 10, 3, 2), (20, 10, 3, 2), (30, 10, 3, 2), (1, 1, 1, 1)],
    )
    transactions = ledger(
        ("01-01", {"balance": 80.01}), ("01-01", {"account_id": 2, "balance": 70.0})
    )
    assert_same_rows(
        compute_guaranteed_deposits(transactions, accounts, dispositions, limit=100),
        [(10, 1, 40.0, 40.0, 0.0), (20, 2, 110.0, 100.0, 10.0)],
    )


def test_account_history_handles_noop_update_delete_and_reopen(table):
    def make_update(update_id, minutes, change_kind, district_id):
        change = {
            "update_id": update_id,
            "changed_at": at(minutes),
            "change_kind": change_kind,
        }
        return change | {"account_id": 1, "district_id": district_id}

    updates = [
        make_update(1, 1, "U", 7),
        make_update(2, 2, "U", 8),
        make_update(3, 2, "D", None),
        make_update(4, 3, "U", 7),
    ]
    snapshot = table("accounts", {"account_id": 1, "district_id": 7}, {"account_id": 1})
    assert_same_rows(
        build_account_history(snapshot, table("account_updates", *updates)),
        [(1, None, at(2), 7, None), (1, at(3), None, 7, None)],
    )


def test_monthly_drift_measures_shift_in_value_distribution(ledger):
    january = [("01-01", {"operation": operation}) for operation in ("CASH", "CARD")]
    february = [
        ("02-01", {"operation": operation})
        for operation in ("CASH", "CARD", None, None)
    ]
    drift = compute_monthly_drift(
        ledger(*january, *february, ("04-01", {})), ["operation"]
    )
    assert_same_rows(drift, [("operation", on("02-01"), 4, 0.5, None, 0.5)])


def test_chunk_is_realigned_only_if_header_has_all_declared_columns(table):
    # Synthetic extract lines.
    chunks = [
        ['"TYPE";issued;disp_id;card_id', '"a;b";;2;1'],
        ["kind;issued;disp;card", "3;4;c"],
    ]
    lines = [
        {
            "file_name": "card.csv",
            "chunk_id": chunk_id,
            "line_no": line_no,
            "line_text": text,
        }
        | {"line_id": 10 * chunk_id + line_no}
        for chunk_id, texts in enumerate(chunks)
        for line_no, text in enumerate(texts, start=1)
    ]
    cards = read_by_header(table("extract_lines", *lines), "cards")
    assert_same_rows(cards, [(1, 2, "a;b", None, True), (3, 4, "c", None, False)])


@pytest.mark.parametrize(
    ("repaid_on", "moves"),
    [
        (["02-15", "03-15"], [(0, 0), (0, 0)]),
        ([], [(0, 1), (1, 2), (2, 2), (2, 2), (2, 2)]),
        (["03-15", "05-02"], [(0, 1), (1, 1), (1, 1), (1, 0)]),
    ],
    ids=["on time", "never", "late"],
)
def test_roll_rates_span_first_instalment_to_full_repayment(
    table, ledger, repaid_on, moves
):
    loans = table(
        "loans", {"account_id": 1, "date": "2023-01-15", "duration": 2, "payments": 9.0}
    )
    repayments = ledger(
        *((day, {"k_symbol": "LOAN", "amount": 9.0}) for day in repaid_on)
    )
    expected = [
        (on(f"0{month}-01"), *transition, 1, 1.0)
        for month, transition in enumerate(moves, start=2)
    ]
    assert_same_rows(
        repayment.compute_roll_rates(loans, repayments, on("06-30")), expected
    )


def test_numeric_field_is_quarantined_iff_it_parses_as_null(table):
    # Synthetic malformed lines.
    texts = ["header", "1;1;d;nan;1;1;A", "2;1;d;-inf;1;1;A", "3;1;d;12d;１２;1;A"]
    rows = [
        {"line_id": n, "line_no": n, "line_text": text} for n, text in enumerate(texts)
    ]
    lines = table(
        "extract_lines", *({"file_name": "loan.csv", "chunk_id": 1} | r for r in rows)
    )
    malformed = find_malformed_lines(lines).select("line_id", "bad_column")
    assert_same_rows(malformed, [(1, "amount"), (2, "amount")])
    loans = read_by_header(lines, "loans").select("loan_id", "amount", "duration")
    assert_same_rows(loans, [(1, None, 1), (2, None, 1), (3, 12.0, 12)])


def test_debits_consume_credits_fifo_and_shortfalls_are_not_carried_forward(
    ledger, accounts
):
    transactions = ledger(
        ("01-01", {"type": "PRIJEM", "amount": 10.0}),
        ("01-09", {"type": "PRJIEM", "amount": 30.0}),
        ("01-11", {"amount": 20.0}),
        ("02-08", {"amount": 25.0}),
        ("03-01", {"amount": 1.0}),
        ("04-01", {"amount": 3.0}),
        ("04-01", {"type": "PRIJEM", "amount": 50.0}),
    )
    assert_same_rows(
        holding_time.compute_holding_times(transactions, accounts),
        [
            (1, on("01-01"), 20.0, 0.0, 10.0, 6.0),
            (1, on("02-01"), 20.0, 5.0, 0.0, 30.0),
            (1, on("03-01"), 0.0, 1.0, 0.0, None),
            (1, on("04-01"), 3.0, 0.0, 3.0, 0.0),
        ],
    )


def test_amortisation_schedule_at_ten_percent_monthly_interest(table):
    loan = {"date": "2022-12-31", "amount": 210.0, "duration": 2, "payments": 121.0}
    loans = table("loans", loan, loan, loan | {"duration": 0}, loan | {"date": "?"})
    assert_same_rows(
        repayment.build_amortisation_schedules(loans).drop(
            "loan_id", "granted_on", *loan
        ),
        [(1, on("01-31"), 210.0, 21.0, 100.0), (2, on("02-28"), 110.0, 11.0, 110.0)],
    )
