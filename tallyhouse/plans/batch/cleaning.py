"""Transaction cleaning and quarantine of rejected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import drop_orphans, keep_orphans
from tallyhouse.plans.ledger import ACCOUNT_KEY, correct_transaction_types
from tallyhouse.sources.catalog import TRANSACTIONS
from tallyhouse.sources.parquet import read_tables, write_parquet
from tallyhouse.workspace import output_path

CLEANED_FOLDER = "cleaned-transactions.parquet.gzip"
ORPHANS_FOLDER = "quarantine/orphan-transactions"
CLEANED_COLUMNS = [
    *ACCOUNT_KEY,
    *(name for name in TRANSACTIONS.columns if name not in ACCOUNT_KEY),
]


def clean(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Drop orphan transactions, correct the credit code and make ``account_id`` the first column.

    Duplicate transactions are preserved, and duplicate account rows do not cause join fan-out.
    """
    return correct_transaction_types(
        drop_orphans(transactions, accounts, ACCOUNT_KEY)
    ).select(*CLEANED_COLUMNS)


def get_rejected_transactions(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the raw transactions that :func:`clean` drops, each with a rejection ``reason``."""
    reason = F.when(F.col("account_id").isNull(), "null_account").otherwise(
        "unknown_account"
    )
    return keep_orphans(transactions, accounts, ACCOUNT_KEY).withColumn(
        "reason", reason
    )


def read_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed tables in ``data_dir`` and return the cleaned transactions."""
    return clean(*read_tables(spark, data_dir, "transactions", "accounts"))


def clean_transactions(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the cleaned transactions as gzip Parquet and return the written data."""
    path = output_path(spark, output_root, CLEANED_FOLDER)
    return write_parquet(read_cleaned(spark, data_dir), path)


def quarantine_orphan_transactions(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Quarantine transactions without a known account so that none are silently dropped."""
    orphans = get_rejected_transactions(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )
    return write_parquet(orphans, output_path(spark, output_root, ORPHANS_FOLDER))
