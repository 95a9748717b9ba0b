"""Running event-time aggregates of new bookings: hourly totals, balances and velocity alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import minutes_between
from tallyhouse.functions.money import exact_sum
from tallyhouse.operators.joins import drop_null_rows
from tallyhouse.plans.ledger import (
    ACCOUNT_KEY,
    filter_summary_by_known_accounts,
    is_credit,
    is_debit,
)
from tallyhouse.plans.warehouse.transactions import MESSAGE_ORDER
from tallyhouse.sources.parquet import read_table
from tallyhouse.streaming.feed import get_new_bookings
from tallyhouse.streaming.runner import replay
from tallyhouse.streaming.sinks import read_results, upsert_results
from tallyhouse.workspace import output_path

HOURLY_KEYS = ["hour_start", "operation"]
ALERT_KEYS = [*ACCOUNT_KEY, "window_start"]


def hourly_totals_pipeline(
    feed: DataFrame, path: str, late_after_minutes: int = 120
) -> DataStreamWriter:
    """Upsert booking counts, credits and debits per UTC hour and operation to ``path``.

    A message received more than ``late_after_minutes`` after posting counts only toward
    ``late_bookings``. Lateness uses message timestamps, not a watermark, so it is deterministic.
    """
    is_late = minutes_between("posted_at", "received_at") > late_after_minutes
    totals = (
        get_new_bookings(feed)
        .groupBy(F.window("posted_at", "1 hour"), "operation")
        .agg(
            F.count_if(~is_late).alias("bookings"),
            exact_sum("amount", ~is_late & is_credit()).alias("credits"),
            exact_sum("amount", ~is_late & is_debit()).alias("debits"),
            F.count_if(is_late).alias("late_bookings"),
        )
        .select(F.col("window.start").alias("hour_start"), "*")
        .drop("window")
    )
    return upsert_results(totals, path, HOURLY_KEYS)


def latest_balance_pipeline(
    feed: DataFrame, accounts: DataFrame, path: str
) -> DataStreamWriter:
    """Upsert each known account's latest balance, lowest balance and booking count to ``path``."""
    balances = (
        get_new_bookings(drop_null_rows(feed, *ACCOUNT_KEY, "balance"))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.max(F.struct(*MESSAGE_ORDER, "balance", "trans_id")).alias("latest"),
            F.count("*").alias("bookings"),
            F.min("balance").alias("lowest_balance"),
        )
        .select(
            *ACCOUNT_KEY,
            "latest.balance",
            "latest.trans_id",
            "latest.posted_at",
            "bookings",
            "lowest_balance",
        )
    )
    return upsert_results(
        filter_summary_by_known_accounts(balances, accounts), path, ACCOUNT_KEY
    )


def velocity_alert_pipeline(
    feed: DataFrame, path: str, min_debits: int = 5
) -> DataStreamWriter:
    """Upsert an alert to ``path`` for each account and window with at least ``min_debits`` debits.

    Windows are one hour long and slide every 15 minutes. Counts only increase, so a late debit may
    update an alert but never retracts it.
    """
    alerts = (
        get_new_bookings(drop_null_rows(feed, *ACCOUNT_KEY).where(is_debit()))
        .groupBy(*ACCOUNT_KEY, F.window("posted_at", "60 minutes", "15 minutes"))
        .agg(F.count("*").alias("debits"), exact_sum("amount").alias("total_amount"))
        .where(F.col("debits") >= min_debits)
        .select(
            *ACCOUNT_KEY,
            F.col("window.start").alias("window_start"),
            "debits",
            "total_amount",
        )
    )
    return upsert_results(alerts, path, ALERT_KEYS)


def stream_hourly_totals(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Aggregate new bookings by hour and operation, counting late arrivals separately."""
    path = output_path(spark, output_root, "streams/hourly-totals")
    replay(spark, data_dir, "transaction_feed", hourly_totals_pipeline, to=path)
    return read_results(spark, path, HOURLY_KEYS)


def stream_latest_balance(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Track each known account's latest balance as bookings arrive out of order."""
    accounts = read_table(spark, data_dir, "accounts")
    path = output_path(spark, output_root, "streams/balances")
    replay(
        spark, data_dir, "transaction_feed", latest_balance_pipeline, accounts, to=path
    )
    return read_results(spark, path, ACCOUNT_KEY)


def stream_debit_velocity_alerts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Raise an alert when an account makes five or more debits in a one-hour sliding window."""
    path = output_path(spark, output_root, "streams/velocity-alerts")
    replay(spark, data_dir, "transaction_feed", velocity_alert_pipeline, to=path)
    return read_results(spark, path, ALERT_KEYS)
