"""Balances of known accounts over time: statements, daily averages and overdrafts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, months_spanned
from tallyhouse.functions.money import from_cents, sum_cents, to_cents, total
from tallyhouse.operators.joins import drop_null_rows
from tallyhouse.plans.ledger import (
    ACCOUNT_KEY,
    REPORTING_DAY,
    filter_summary_by_known_accounts,
    cash_flow_aggregates,
    filter_valid_dates,
)
from tallyhouse.sources.parquet import read_tables


def get_closing_balances(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's end-of-day ``balance`` for every day with a non-null balance.

    The day's last transaction is the one with the highest ID, with ties broken by highest balance.
    """
    daily_balances = (
        filter_valid_dates(drop_null_rows(transactions, "balance"))
        .groupBy(*ACCOUNT_KEY, "booked_on")
        .agg(F.max(F.struct("trans_id", "balance")).balance.alias("balance"))
    )
    return filter_summary_by_known_accounts(daily_balances, accounts)


def build_monthly_statements(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute monthly credits, debits and balances from each account's first to last active month.

    The balance is forward-filled for months with no transactions or no reported balance.
    """
    balance_record = F.when(
        F.col("balance").isNotNull(), F.struct("booked_on", "trans_id", "balance")
    )
    active_months = (
        filter_valid_dates(transactions)
        .groupBy(*ACCOUNT_KEY, month_start("booked_on").alias("active_month"))
        .agg(*cash_flow_aggregates(), F.max(balance_record).balance.alias("balance"))
    )
    window = _account_window("active_month")

    def get_last_balance(frame_end: int) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.last("balance", ignorenulls=True).over(frame)

    def when_active(column: str, default: Column | int = 0) -> Column:
        is_active = F.col("month_start") == F.col("active_month")
        return F.when(is_active, F.col(column)).otherwise(default)

    fill_end_month = F.coalesce(
        F.add_months(F.lead("active_month").over(window), -1), "active_month"
    )
    return (
        filter_summary_by_known_accounts(active_months, accounts)
        .withColumns(
            {
                "opening": get_last_balance(-1),
                "closing": get_last_balance(0),
                "until": fill_end_month,
            }
        )
        .withColumn("month_start", F.explode(months_spanned("active_month", "until")))
        .select(
            *ACCOUNT_KEY,
            "month_start",
            when_active("bookings").alias("bookings"),
            from_cents(when_active("credit_cents")).alias("credits"),
            from_cents(when_active("debit_cents")).alias("debits"),
            when_active("opening", F.col("closing")).alias("opening_balance"),
            F.col("closing").alias("closing_balance"),
        )
    )


def compute_monthly_average_balances(
    transactions: DataFrame, accounts: DataFrame, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Compute the mean end-of-day balance per account and month, through ``as_of``.

    Each closing balance is valid until the next one. Validity intervals are split at month
    boundaries and weighted by length, which avoids exploding to one row per day.
    """
    day_before_next = F.date_sub(
        F.lead("booked_on").over(_account_window("booked_on")), 1
    )
    interval_start = F.greatest("booked_on", "month_start")
    interval_end = F.least("held_until", F.last_day("month_start"))
    days = F.col("days")
    return (
        get_closing_balances(transactions, accounts)
        .where(F.col("booked_on") <= as_of)
        .withColumn("held_until", F.coalesce(day_before_next, F.lit(as_of)))
        .withColumn("month_start", F.explode(months_spanned("booked_on", "held_until")))
        .withColumn("days", F.datediff(interval_end, interval_start) + 1)
        .groupBy(*ACCOUNT_KEY, "month_start")
        .agg(
            F.sum(days).cast("int").alias("covered_days"),
            total(F.when(F.col("balance") < 0, days))
            .cast("int")
            .alias("overdrawn_days"),
            (
                from_cents(sum_cents(F.try_multiply(days, to_cents("balance"))))
                / F.sum(days)
            ).alias("average_balance"),
        )
    )


def find_overdraft_episodes(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find runs of consecutive negative closing balances; ``ended_on`` is null if ongoing."""
    window = _account_window("booked_on")
    is_overdrawn = F.col("balance") < 0
    episode_id = F.count_if(~is_overdrawn).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        get_closing_balances(transactions, accounts)
        .withColumns(
            {"episode": episode_id, "next_on": F.lead("booked_on").over(window)}
        )
        .where(is_overdrawn)
        .groupBy(*ACCOUNT_KEY, "episode")
        .agg(
            F.min("booked_on").alias("started_on"),
            F.max_by("next_on", "booked_on").alias("ended_on"),
            F.min("balance").alias("lowest_balance"),
        )
        .withColumn("length_days", F.datediff("ended_on", "started_on"))
        .select(*ACCOUNT_KEY, "started_on", "ended_on", "length_days", "lowest_balance")
    )


def monthly_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly statements for every account, including months with no transactions."""
    return build_monthly_statements(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the end-of-day balance per account and month, as a basis for interest and fees."""
    return compute_monthly_average_balances(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each period in which an account was overdrawn, with its duration and lowest balance."""
    return find_overdraft_episodes(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )


def _account_window(order_col: str) -> WindowSpec:
    return Window.partitionBy(*ACCOUNT_KEY).orderBy(order_col)
