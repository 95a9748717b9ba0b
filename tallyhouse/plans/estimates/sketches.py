"""Approximate aggregates based on sketches that are built per partition and then merged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.aggregates import column_profile
from tallyhouse.operators.joins import drop_null_rows
from tallyhouse.plans.ledger import (
    correct_transaction_types,
    filter_by_known_accounts,
    filter_valid_dates,
)
from tallyhouse.sources.parquet import read_table, read_tables

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a quantile is about 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def active_accounts(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count transactions and estimate distinct accounts over a cube of branch and month.

    Coarser grains merge the branch-month sketches, so the transactions are scanned only once.
    """
    grains = F.lit(["branch_month", "branch", "month", "bank"])
    return (
        filter_by_known_accounts(filter_valid_dates(transactions), accounts)
        .groupBy("branch", month_start("booked_on").alias("month_start"))
        .agg(
            F.count("*").alias("bookings"),
            F.hll_sketch_agg("account_id", _HLL_PRECISION).alias("sketch"),
        )
        .cube("branch", "month_start")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("bookings").alias("bookings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
                "active_accounts"
            ),
        )
        .select("grain", "branch", "month_start", "bookings", "active_accounts")
    )


def estimate_amount_quantiles(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts of cleaned transactions by type and operation."""
    with_amount = drop_null_rows(transactions, "amount").where(~F.isnan("amount"))
    quantiles = F.percentile_approx(
        "amount", list(_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        correct_transaction_types(filter_by_known_accounts(with_amount, accounts))
        .groupBy("type", "operation")
        .agg(
            F.count("*").alias("bookings"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_counterparties(
    transactions: DataFrame, accounts: DataFrame, threshold_denominator: int = 200
) -> DataFrame:
    """Find counterparties with a relative frequency of at least ``1 / threshold_denominator``.

    Only cleaned transactions with a counterparty are counted, and the counts are exact. Map-side
    aggregation already reduces each frequent counterparty to one row per task, whereas a sketch
    would need a second pass over the transactions to recover the keys.
    """
    counts = (
        filter_by_known_accounts(
            drop_null_rows(transactions, "bank", "account"), accounts
        )
        .groupBy("bank", "account")
        .agg(F.count("*").alias("estimated_bookings"))
    )
    total_count = counts.agg(F.sum("estimated_bookings")).scalar()
    return counts.where(
        F.col("estimated_bookings") * threshold_denominator >= total_count
    )


def compute_column_stats(df: DataFrame) -> DataFrame:
    """Compute each column's exact row and null counts and approximate distinct count in one scan."""

    def estimate_distinct_count(column: str) -> Column:
        value_hash = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, _HLL_PRECISION))

    return column_profile(df, df.columns, distinct_values=estimate_distinct_count)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct active accounts per branch and month, with subtotals."""
    return active_accounts(*read_tables(spark, data_dir, "transactions", "accounts"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of transaction amounts."""
    return estimate_amount_quantiles(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )


def approx_frequent_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counterparties that appear in at least 0.5% of the transactions with a counterparty."""
    return find_frequent_counterparties(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw transactions."""
    return compute_column_stats(read_table(spark, data_dir, "transactions"))
