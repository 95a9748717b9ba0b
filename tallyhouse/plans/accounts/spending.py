"""Spending reports for known accounts: rolling totals, breakdown by purpose and outliers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions.money import from_cents, is_positive, sum_cents, to_cents
from tallyhouse.functions.text import is_null_or_blank
from tallyhouse.operators.aggregates import distinct_keys
from tallyhouse.operators.joins import drop_null_rows, salted_lookup_join
from tallyhouse.operators.ordered import compute_lower_medians
from tallyhouse.operators.sizes import materialize_for_size_stats
from tallyhouse.plans.ledger import (
    ACCOUNT_KEY,
    filter_summary_by_known_accounts,
    is_debit,
    filter_valid_dates,
)
from tallyhouse.sources.parquet import read_tables


def compute_rolling_spend(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute daily spend and rolling 7-day and 30-day totals per account and day with a debit."""
    daily_spend = (
        filter_valid_dates(drop_null_rows(transactions, "amount").where(is_debit()))
        .groupBy(*ACCOUNT_KEY, "booked_on")
        .agg(sum_cents(to_cents("amount")).alias("cents"), F.count("*").alias("debits"))
        .withColumn("day_number", F.unix_date("booked_on"))
    )
    window = Window.partitionBy(*ACCOUNT_KEY).orderBy("day_number")

    def rolling_sum(column: str, num_days: int) -> Column:
        return F.try_sum(column).over(window.rangeBetween(1 - num_days, 0))

    return filter_summary_by_known_accounts(daily_spend, accounts).select(
        *ACCOUNT_KEY,
        "booked_on",
        from_cents("cents").alias("spend_day"),
        from_cents(rolling_sum("cents", 7)).alias("spend_7d"),
        from_cents(rolling_sum("cents", 30)).alias("spend_30d"),
        rolling_sum("debits", 30).alias("debits_30d"),
    )


def pivot_yearly_spend_by_purpose(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Pivot each account's yearly debits by purpose. Every debit counts in exactly one column."""
    purpose = F.col("k_symbol")
    category = (
        F.when(purpose.isin(*codes.SPENDING_PURPOSES), purpose)
        .when(is_null_or_blank(purpose), "unlabelled")
        .otherwise("other_purpose")
    )
    agg_exprs = [
        from_cents(sum_cents("cents", F.col("heading") == name)).alias(name.lower())
        for name in (*codes.SPENDING_PURPOSES, "unlabelled", "other_purpose")
    ]
    yearly_spend = (
        filter_valid_dates(transactions.where(is_debit()))
        .withColumns({"heading": category, "cents": to_cents("amount")})
        .groupBy(*ACCOUNT_KEY, F.year("booked_on").alias("booking_year"))
        .agg(*agg_exprs)
    )
    return filter_summary_by_known_accounts(yearly_spend, accounts)


def find_outlier_debits(
    transactions: DataFrame, accounts: DataFrame, factor: int = 10, min_debits: int = 10
) -> DataFrame:
    """Return debits above ``factor`` times the exact median for their account and operation.

    Refunds are excluded, as are groups under ``min_debits`` debits, whose median is unreliable.
    """
    group_keys = [*ACCOUNT_KEY, "operation"]
    debits = transactions.where(is_debit() & is_positive("amount"))
    medians = compute_lower_medians(debits, group_keys, "amount").where(
        F.col("size") >= min_debits
    )
    baselines = materialize_for_size_stats(
        medians.join(distinct_keys(accounts, ACCOUNT_KEY), ACCOUNT_KEY)
    )
    return (
        salted_lookup_join(debits, baselines, group_keys, "inner", nulls_match=True)
        .where(to_cents("amount") > F.try_multiply(to_cents("median"), F.lit(factor)))
        .select(
            *ACCOUNT_KEY,
            "trans_id",
            "date",
            "operation",
            "amount",
            F.col("median").alias("median_amount"),
            F.col("size").alias("group_debits"),
        )
    )


def rolling_account_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each account's daily spending, with rolling 7-day and 30-day totals."""
    return compute_rolling_spend(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )


def spend_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each account's yearly spending by payment purpose."""
    return pivot_yearly_spend_by_purpose(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )


def unusual_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag debits far above the median for their account and operation type."""
    return find_outlier_debits(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )
