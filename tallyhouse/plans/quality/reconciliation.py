"""Reconciliation checks: cleaning control totals, balance continuity and the impact of duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions.dates import month_start, parse_iso_date
from tallyhouse.functions.money import from_cents, sum_cents, to_cents, total
from tallyhouse.operators.aggregates import distinct_keys
from tallyhouse.operators.joins import drop_null_rows
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.plans.batch.loan_averages import (
    compute_district_averages,
    compare_district_averages,
)
from tallyhouse.plans.ledger import (
    ACCOUNT_KEY,
    correct_transaction_types,
    filter_windowed_by_known_accounts,
    is_credit,
    is_debit,
    get_known_account_flags,
    filter_valid_dates,
    with_home_district,
)
from tallyhouse.sources.parquet import read_tables


def compute_control_totals(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute monthly control totals for the transactions kept, dropped and corrected by cleaning.

    Transactions without a valid date are grouped under a null month.
    """
    month = month_start(parse_iso_date("date")).alias("month_start")
    account_totals = transactions.groupBy(*ACCOUNT_KEY, month).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("type").isin(*codes.TYPE_CORRECTIONS)).alias("misspelt"),
        sum_cents(to_cents("amount")).alias("cents"),
    )
    row_count = F.col("rows")
    is_known_account = F.col("known").isNotNull()
    is_null_account = F.isnull("account_id")
    return (
        account_totals.join(get_known_account_flags(accounts), ACCOUNT_KEY, "left")
        .groupBy("month_start")
        .agg(
            total(row_count).alias("rows_in"),
            total(F.when(is_known_account, row_count)).alias("rows_kept"),
            total(F.when(is_null_account, row_count)).alias("rows_null_account"),
            total(F.when(~is_known_account & ~is_null_account, row_count)).alias(
                "rows_unknown_account"
            ),
            total(F.when(is_known_account, F.col("misspelt"))).alias("rows_corrected"),
            from_cents(sum_cents("cents", is_known_account)).alias("amount_kept"),
            from_cents(sum_cents("cents", ~is_known_account)).alias("amount_dropped"),
        )
    )


def find_balance_mismatches(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find entries whose balance differs from the previous balance plus their signed amount.

    Entries are cleaned, deduplicated credits and debits with a valid date and a non-null id, amount
    and balance. Balances are compared in cents. ``gap`` is the discrepancy, which may indicate a
    missing or incorrect transaction.
    """
    sort_columns = ["booked_on", "trans_id", "type", "amount", "balance"]
    complete_rows = drop_null_rows(
        correct_transaction_types(transactions), "trans_id", "amount", "balance"
    )
    valid_entries = filter_valid_dates(complete_rows.where(is_credit() | is_debit()))
    entries = OrderedGroups.of(
        distinct_keys(valid_entries, [*ACCOUNT_KEY, *sort_columns]),
        ACCOUNT_KEY,
        sort_columns,
    )
    entries_with_previous = entries.with_previous("previous", "trans_id", "balance")

    signed_cents = F.when(is_debit(), -1).otherwise(1) * to_cents("amount")
    expected_cents = to_cents("previous.balance") + signed_cents
    mismatches = entries_with_previous.rows.select(
        *ACCOUNT_KEY,
        "trans_id",
        "booked_on",
        F.col("previous.trans_id").alias("previous_trans_id"),
        from_cents(expected_cents).alias("expected_balance"),
        "balance",
        from_cents(to_cents("balance") - expected_cents).alias("gap"),
    ).where(F.col("gap") != 0)
    return filter_windowed_by_known_accounts(mismatches, accounts)


def measure_duplicate_impact(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compare the published district averages with those from deduplicated loans and accounts."""
    deduplicated = (
        with_home_district(loans.distinct(), accounts)
        .groupBy("district_id")
        .agg(F.count("*").alias("loans"), F.avg("amount").alias("average_amount"))
    )
    return compare_district_averages(
        reported=compute_district_averages(loans, accounts), deduplicated=deduplicated
    )


def cleaning_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and amounts before and after cleaning."""
    return compute_control_totals(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose running balance is inconsistent with the previous transaction."""
    return find_balance_mismatches(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )


def loan_average_duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows distort the published district averages."""
    return measure_duplicate_impact(*read_tables(spark, data_dir, "loans", "accounts"))
