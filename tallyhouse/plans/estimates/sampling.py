"""Stratified sampling of transactions for audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import distinct_keys, top_per_group
from tallyhouse.operators.joins import drop_null_rows, lookup_join, salted_lookup_join
from tallyhouse.plans.ledger import ACCOUNT_KEY, get_home_districts
from tallyhouse.sources.parquet import read_tables


def sample_by_district(
    transactions: DataFrame, accounts: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` transactions per home district and add its ``population`` count.

    Transactions are deduplicated by account and transaction id. Those with the smallest seeded
    hashes are selected, so the sample is uniform and independent of row order and partitioning.
    """
    transaction_key = [*ACCOUNT_KEY, "trans_id"]
    district_key = ["district_id"]
    distinct_transactions = distinct_keys(
        drop_null_rows(transactions, *transaction_key), transaction_key
    )
    home_districts = get_home_districts(accounts)
    with_district = salted_lookup_join(
        distinct_transactions, home_districts, ACCOUNT_KEY, "inner", probe=transactions
    )
    sample = top_per_group(
        with_district,
        district_key,
        [F.xxhash64(F.lit(seed), *transaction_key), *transaction_key],
        sample_size,
    )
    populations = with_district.groupBy(*district_key).agg(
        F.count("trans_id").alias("population")
    )
    return lookup_join(
        sample.select(*district_key, *transaction_key),
        populations,
        district_key,
        nulls_match=True,
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of up to 50 transactions from each district."""
    return sample_by_district(*read_tables(spark, data_dir, "transactions", "accounts"))
