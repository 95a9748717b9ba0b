"""Standing order reconciliation and detection of recurring monthly payments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions.dates import month_index
from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.operators.aggregates import distinct_keys
from tallyhouse.operators.joins import drop_null_rows, lookup_join
from tallyhouse.plans.ledger import (
    ACCOUNT_KEY,
    filter_windowed_by_known_accounts,
    is_debit,
    filter_valid_dates,
)
from tallyhouse.sources.parquet import read_tables

# A payment series is identified by its payer, payee and amount.
SERIES_KEYS = [*ACCOUNT_KEY, "bank", "account", "cents"]


def reconcile_orders(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count the paid and skipped months for each distinct standing order."""
    order_columns = ["order_id", *ACCOUNT_KEY, "bank_to", "account_to", "amount"]
    order_payments = transactions.where(F.col("operation") == codes.STANDING_ORDER)
    payment_summary = (
        _get_paid_months(order_payments)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").cast("int").alias("months"),
            F.min("first_paid_on").alias("first_paid_on"),
            F.max("last_paid_on").alias("last_paid_on"),
        )
    )
    expected_months = month_index("last_paid_on") - month_index("first_paid_on") + 1
    return lookup_join(
        _with_series_keys(distinct_keys(orders, order_columns)),
        payment_summary,
        SERIES_KEYS,
    ).select(
        *order_columns,
        F.coalesce("months", F.lit(0)).alias("paid_months"),
        "first_paid_on",
        "last_paid_on",
        (expected_months - F.col("months")).alias("skipped_months"),
    )


def find_monthly_payment_series(
    transactions: DataFrame, accounts: DataFrame, orders: DataFrame, min_run: int = 4
) -> DataFrame:
    """Find payments made by a known account in at least ``min_run`` consecutive months.

    ``has_order`` indicates whether a standing order has the same payer, payee and amount.
    """
    # Gaps and islands: month index minus row number is constant across consecutive months.
    run_id = F.col("month") - F.row_number().over(
        Window.partitionBy(*SERIES_KEYS).orderBy("month")
    )
    series = (
        _get_paid_months(transactions)
        .where(F.col("cents") > 0)
        .withColumn("run", run_id)
        .groupBy(*SERIES_KEYS, "run")
        .agg(F.count("*").alias("months"), F.max("last_paid_on").alias("last_paid_on"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max("months").cast("int").alias("longest_run"),
            F.sum("months").cast("int").alias("paid_months"),
            F.max("last_paid_on").alias("last_paid_on"),
        )
        .where(F.col("longest_run") >= min_run)
    )
    order_flags = distinct_keys(_with_series_keys(orders), SERIES_KEYS).withColumn(
        "ordered", F.lit(True)
    )
    flagged_series = series.join(order_flags, SERIES_KEYS, "left")
    return filter_windowed_by_known_accounts(flagged_series, accounts).select(
        *ACCOUNT_KEY,
        "bank",
        "account",
        from_cents("cents").alias("amount"),
        "longest_run",
        "paid_months",
        "last_paid_on",
        F.col("ordered").isNotNull().alias("has_order"),
    )


def standing_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each standing order against its booked payments."""
    return reconcile_orders(*read_tables(spark, data_dir, "orders", "transactions"))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect recurring monthly payments and flag whether each has a matching standing order."""
    return find_monthly_payment_series(
        *read_tables(spark, data_dir, "transactions", "accounts", "orders")
    )


def _get_paid_months(transactions: DataFrame) -> DataFrame:
    """Aggregate debits to one row per series and month, which bounds the row count per series."""
    debits = filter_valid_dates(transactions.where(is_debit())).withColumn(
        "cents", to_cents("amount")
    )
    return (
        drop_null_rows(debits, *SERIES_KEYS)
        .groupBy(*SERIES_KEYS, month_index("booked_on").alias("month"))
        .agg(
            F.min("booked_on").alias("first_paid_on"),
            F.max("booked_on").alias("last_paid_on"),
        )
    )


def _with_series_keys(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "bank": F.col("bank_to"),
            "account": F.col("account_to"),
            "cents": to_cents("amount"),
        }
    )
