"""Transaction monitoring for compliance: structuring, shared payees and duplicate payments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.operators.aggregates import distinct_keys
from tallyhouse.operators.joins import drop_null_rows
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.operators.similarity import find_overlapping_sets
from tallyhouse.plans.ledger import (
    ACCOUNT_KEY,
    filter_summary_by_known_accounts,
    select_distinct_for_known_accounts,
    filter_windowed_by_known_accounts,
    is_credit,
    is_debit,
    filter_valid_dates,
)
from tallyhouse.plans.payments.recurring import SERIES_KEYS
from tallyhouse.sources.parquet import read_tables

# Cash deposits at or above the limit must be reported; those in the range just below suggest structuring.
REPORTING_LIMIT = 10_000
STRUCTURING_LOWER_BOUND = 9_000


def detect_structured_deposits(
    transactions: DataFrame, accounts: DataFrame, days: int = 7, min_deposits: int = 3
) -> DataFrame:
    """Flag rolling windows with at least ``min_deposits`` cash deposits just under the limit.

    Each window spans ``days`` days and ends on the date of a qualifying deposit. Windows may
    overlap, and duplicate deposits are counted once.
    """
    amount = F.col("amount")
    deposits = transactions.where(
        is_credit()
        & (F.col("operation") == codes.CASH)
        & (amount >= STRUCTURING_LOWER_BOUND)
        & (amount < REPORTING_LIMIT)
    )
    daily_deposits = (
        distinct_keys(
            filter_valid_dates(deposits),
            [*ACCOUNT_KEY, "trans_id", "booked_on", "amount"],
        )
        .groupBy(*ACCOUNT_KEY, "booked_on")
        .agg(F.count("*").alias("count"), F.sum(amount).alias("amount"))
        .withColumn("day_number", F.unix_date("booked_on"))
    )
    rolling_window = (
        Window.partitionBy(*ACCOUNT_KEY).orderBy("day_number").rangeBetween(1 - days, 0)
    )
    return (
        filter_summary_by_known_accounts(daily_deposits, accounts)
        .select(
            *ACCOUNT_KEY,
            F.col("booked_on").alias("alert_on"),
            F.min("booked_on").over(rolling_window).alias("first_deposit_on"),
            F.sum("count").over(rolling_window).alias("deposits"),
            F.sum(amount).over(rolling_window).alias("total_amount"),
        )
        .where(F.col("deposits") >= min_deposits)
    )


def find_accounts_sharing_payees(
    transactions: DataFrame,
    accounts: DataFrame,
    max_payers: int = 50,
    min_shared: int = 3,
) -> DataFrame:
    """Find all account pairs that share at least ``min_shared`` uncommon external payees.

    The report treats payees with more than ``max_payers`` payers as common billers that do not
    indicate a relationship. ``similarity`` is the Jaccard index of the accounts' uncommon payees.
    """
    external_debits = drop_null_rows(transactions, "account").where(
        is_debit() & (F.col("bank") != codes.OWN_BANK)
    )
    payments = select_distinct_for_known_accounts(
        external_debits, accounts, "bank", "account"
    )
    pairs = find_overlapping_sets(
        payments, "account_id", ["bank", "account"], min_shared, max_payers
    )
    return pairs.toDF("account_a", "account_b", "shared_payees", "similarity")


def find_duplicate_payments(
    transactions: DataFrame, accounts: DataFrame, days: int = 3
) -> DataFrame:
    """Find debits with the same payer, payee and amount as another up to ``days`` days earlier.

    Rows with the same ``trans_id`` are treated as redeliveries of a single transaction.
    """
    debits = filter_valid_dates(transactions.where(is_debit())).withColumn(
        "cents", to_cents("amount")
    )
    payments = (
        drop_null_rows(debits, *SERIES_KEYS, "trans_id")
        .where(F.col("cents") > 0)
        .groupBy(*SERIES_KEYS, "trans_id")
        .agg(F.min("booked_on").alias("booked_on"))
    )
    sort_columns = ["booked_on", "trans_id"]
    duplicates = (
        OrderedGroups.of(payments, SERIES_KEYS, sort_columns)
        .with_previous("earlier", *sort_columns)
        .rows.withColumn("days_apart", F.datediff("booked_on", "earlier.booked_on"))
        .where(F.col("days_apart") <= days)
    )
    return filter_windowed_by_known_accounts(duplicates, accounts).select(
        *ACCOUNT_KEY,
        "bank",
        "account",
        from_cents("cents").alias("amount"),
        "trans_id",
        "booked_on",
        F.col("earlier.trans_id").alias("earlier_trans_id"),
        "days_apart",
    )


def cash_structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts with three or more cash deposits just under the reporting limit in a week."""
    return detect_structured_deposits(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )


def shared_payee_account_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potentially related accounts based on shared uncommon payees."""
    return find_accounts_sharing_payees(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )


def repeated_payment_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate payments."""
    return find_duplicate_payments(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )
