"""Deposit guarantee coverage per client."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions.money import from_cents, sum_cents, to_cents
from tallyhouse.operators.aggregates import distinct_keys
from tallyhouse.operators.joins import drop_null_rows, lookup_join
from tallyhouse.plans.ledger import (
    ACCOUNT_KEY,
    REPORTING_DAY,
    filter_summary_by_known_accounts,
    filter_valid_dates,
)
from tallyhouse.sources.parquet import read_tables

GUARANTEE_LIMIT = 100_000


def compute_guaranteed_deposits(
    transactions: DataFrame,
    accounts: DataFrame,
    dispositions: DataFrame,
    as_of_date: date = REPORTING_DAY,
    limit: float = GUARANTEE_LIMIT,
) -> DataFrame:
    """Return each owner's ``deposits`` on ``as_of_date``, split into ``covered`` and ``uncovered``.

    An account's latest reported balance is split equally among its owners, rounded down to whole
    cents. ``limit`` applies per client across all accounts. Overdrafts are not netted against deposits.
    """
    account_owners = distinct_keys(
        drop_null_rows(dispositions, "client_id").where(F.col("type") == codes.OWNER),
        ["client_id", *ACCOUNT_KEY],
    )
    balances = (
        filter_valid_dates(drop_null_rows(transactions, "balance"))
        .where(F.col("booked_on") <= as_of_date)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.max(F.struct("booked_on", "trans_id", "balance")).balance.alias("balance")
        )
        .where(F.col("balance") > 0)
    )
    owner_shares = (
        filter_summary_by_known_accounts(balances, accounts)
        .join(account_owners.groupBy(*ACCOUNT_KEY).count(), ACCOUNT_KEY)
        .select(
            *ACCOUNT_KEY, F.floor(to_cents("balance") / F.col("count")).alias("cents")
        )
    )
    covered_cents = F.least("cents", F.lit(round(limit * 100)))
    return (
        lookup_join(account_owners, owner_shares, ACCOUNT_KEY, "inner")
        .groupBy("client_id")
        .agg(F.count("*").alias("accounts"), sum_cents("cents").alias("cents"))
        .select(
            "client_id",
            "accounts",
            from_cents("cents").alias("deposits"),
            from_cents(covered_cents).alias("covered"),
            from_cents(F.col("cents") - covered_cents).alias("uncovered"),
        )
    )


def deposit_guarantee_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's total and guaranteed deposits across joint and individual accounts."""
    tables = read_tables(spark, data_dir, "transactions", "accounts", "dispositions")
    return compute_guaranteed_deposits(*tables)
