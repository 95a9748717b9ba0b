"""Individual batch steps exposed as standalone jobs, to inspect or run in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import distinct_keys, mean_by
from tallyhouse.operators.ordered import sort_with_tiebreaker
from tallyhouse.plans.batch.loan_averages import select_loan_amounts
from tallyhouse.plans.ledger import (
    ACCOUNT_KEY,
    correct_transaction_types,
    filter_by_known_accounts,
)
from tallyhouse.sources.delimited import write_delimited
from tallyhouse.sources.parquet import read_table, read_tables, write_parquet
from tallyhouse.workspace import output_path


def recode_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all transactions, including orphans, with the credit code corrected."""
    return correct_transaction_types(read_table(spark, data_dir, "transactions"))


def distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct account IDs that transactions are validated against."""
    return distinct_keys(read_table(spark, data_dir, "accounts"), ACCOUNT_KEY)


def known_account_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw transactions of known accounts."""
    return filter_by_known_accounts(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )


def project_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ID, account and amount of every loan."""
    return select_loan_amounts(read_table(spark, data_dir, "loans"))


def mean_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the loan amounts per status. The result is independent of partitioning."""
    loans = read_table(spark, data_dir, "loans")
    return mean_by(loans, ["status"], "amount", "average_amount", scale=2)


def sort_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort accounts by district (nulls first, as in the district report), then by account ID."""
    accounts = read_table(spark, data_dir, "accounts")
    return sort_with_tiebreaker(
        accounts, [F.asc_nulls_first("district_id"), "account_id"]
    )


def parquet_gzip_sink(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Archive the raw transactions as gzip Parquet and return the written data."""
    path = output_path(spark, output_root, "archive/transactions")
    return write_parquet(read_table(spark, data_dir, "transactions"), path)


def csv_sink(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export the loans as delimited text and return the written data."""
    path = output_path(spark, output_root, "exports/loans.csv")
    return write_delimited(read_table(spark, data_dir, "loans"), path)
