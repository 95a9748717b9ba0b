"""Holding time of funds per account, matching debits to credits first in, first out (FIFO).

Matching uses running totals instead of a queue. Cumulative credits and cumulative funded debits, in
cents, define intervals on a shared axis, each with one credit date and one debit date. Transactions
are pre-aggregated by day, so window size is bounded by the date range, not by transaction volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import from_cents, is_positive, sum_cents
from tallyhouse.operators.joins import drop_null_rows
from tallyhouse.plans.ledger import (
    ACCOUNT_KEY,
    filter_summary_by_known_accounts,
    cash_flow_aggregates,
    is_debit,
    filter_valid_dates,
)
from tallyhouse.sources.parquet import read_tables

# Emit two interval end markers per day: cumulative credits and cumulative funded debits.
_FIFO_MARKERS_EXPR = """stack(
    2,
    credited, booked_on, NULL, 0L,
    funded, NULL, IF(has_debit, booked_on, NULL), unfunded
) AS (position, day_in, day_out, unfunded)"""


def compute_holding_times(
    transactions: DataFrame, accounts: DataFrame, pass_through_days: int = 2
) -> DataFrame:
    """Compute FIFO funding and holding time metrics per known account and month with a debit.

    Each day's credits are applied before its debits, which consume the oldest unspent funds. The
    covered amount is ``funded``; the rest is ``unfunded`` and never matched to later credits.
    ``passed_through`` is the funded amount held for at most ``pass_through_days``, and
    ``mean_days_held`` is weighted by amount. Only positive amounts with a valid date are included,
    at cent precision.
    """
    daily_totals = (
        filter_valid_dates(transactions.where(is_positive("amount")))
        .groupBy(*ACCOUNT_KEY, "booked_on")
        .agg(*cash_flow_aggregates(), F.bool_or(is_debit()).alias("has_debit"))
    )
    markers = _with_running_totals(
        filter_summary_by_known_accounts(daily_totals, accounts)
    ).selectExpr(*ACCOUNT_KEY, _FIFO_MARKERS_EXPR)

    # Match the interval ending at each marker to the nearest credit and debit at or above it.
    # When markers tie on position, the earliest debit sorts last and is assigned the interval.
    sort_order = F.desc("position"), F.desc_nulls_first("day_out")
    desc_window = Window.partitionBy(*ACCOUNT_KEY).orderBy(*sort_order)
    intervals = markers.select(
        *ACCOUNT_KEY,
        "unfunded",
        (F.col("position") - F.lead("position", default=0).over(desc_window)).alias(
            "cents"
        ),
        F.min("day_in").over(desc_window).alias("came"),
        F.min("day_out").over(desc_window).alias("went"),
    )
    days_held = F.datediff("went", "came")
    cents = F.col("cents").cast("double")
    return (
        drop_null_rows(intervals, "went")
        .groupBy(*ACCOUNT_KEY, month_start("went").alias("month_start"))
        .agg(
            from_cents(sum_cents("cents")).alias("funded"),
            from_cents(sum_cents("unfunded")).alias("unfunded"),
            from_cents(sum_cents("cents", days_held <= pass_through_days)).alias(
                "passed_through"
            ),
            F.try_divide(F.sum(cents * days_held), F.sum(cents)).alias(
                "mean_days_held"
            ),
        )
    )


def _with_running_totals(daily_totals: DataFrame) -> DataFrame:
    """Add cumulative ``credited`` and ``funded`` cents, and each day's ``unfunded`` cents."""
    window = Window.partitionBy(*ACCOUNT_KEY).orderBy("booked_on")
    running_total_cols = {"credited": "credit_cents", "debited": "debit_cents"}
    # The cumulative unfunded amount is the running maximum of cumulative debits minus credits.
    max_shortfall = F.greatest(
        F.max(F.col("debited") - F.col("credited")).over(window), F.lit(0)
    )
    return (
        daily_totals.withColumns(
            {
                name: F.try_sum(source_col).over(window)
                for name, source_col in running_total_cols.items()
            }
        )
        .withColumn("ahead", max_shortfall)
        .withColumn("funded", F.col("debited") - F.col("ahead"))
        .withColumn("unfunded", F.col("ahead") - F.lag("ahead", default=0).over(window))
    )


def funds_holding_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each account holds funds, to help identify pass-through accounts."""
    return compute_holding_times(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )
