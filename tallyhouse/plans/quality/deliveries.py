"""Monitoring of incoming data: distribution drift in code columns and feed latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import minutes_between, month_start
from tallyhouse.operators.aggregates import union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.ledger import filter_valid_dates
from tallyhouse.sources.parquet import read_table
from tallyhouse.workspace import materialize

MONITORED_COLUMNS = ("type", "operation", "k_symbol", "branch", "bank")
DELAY_BUCKETS_MINUTES = (1, 10, 60, 120, 24 * 60, 48 * 60)


def compute_monthly_drift(
    transactions: DataFrame, columns: Sequence[str] = MONITORED_COLUMNS
) -> DataFrame:
    """Compute month-over-month drift in each column's value distribution, including nulls.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    ``top_value`` is the value whose share changed most. A month is reported only if both it and
    the previous month have transactions.
    """
    group_keys = ["column_name", "month_start"]
    counts = materialize(
        filter_valid_dates(transactions)
        .withColumn("month_start", month_start("booked_on"))
        .unpivot("month_start", list(columns), "column_name", "value")
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("now"))
    )
    previous_counts = counts.withColumn("month_start", F.add_months("month_start", 1))
    combined_counts = union_by_name(
        [counts, previous_counts.withColumnRenamed("now", "before")]
    ).fillna(0)
    value_counts = combined_counts.groupBy(*group_keys, "value").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before")
    )
    totals = (
        combined_counts.groupBy(*group_keys)
        .agg(F.sum("now").alias("bookings"), F.sum("before").alias("bookings_before"))
        .where(F.least("bookings", "bookings_before") > 0)
    )
    share_change = F.col("now") / F.col("bookings") - F.col("before") / F.col(
        "bookings_before"
    )
    largest_change = F.max(
        F.struct(F.abs(share_change), "value", share_change.alias("change"))
    )
    return (
        lookup_join(value_counts, totals, group_keys, "inner")
        .groupBy(*group_keys, "bookings")
        .agg(
            (F.sum(F.abs(share_change)) / 2).alias("drift"),
            largest_change.value.alias("top_value"),
            largest_change.change.alias("top_change"),
        )
    )


def compute_delay_histogram(
    feed: DataFrame, upper_bounds: Sequence[int] = DELAY_BUCKETS_MINUTES
) -> DataFrame:
    """Count messages per change kind and arrival delay bucket, ignoring redeliveries.

    ``within_minutes`` is the smallest of ``upper_bounds`` that covers the delay, or null if none
    does. ``share_so_far`` is the cumulative share of the change kind's messages that a stream would
    receive by waiting that long.
    """
    delay = minutes_between("posted_at", "received_at")
    bucket = F.coalesce(
        *(F.when(delay <= bound, bound) for bound in sorted(upper_bounds))
    )
    kind_window = Window.partitionBy("change_kind")
    message_count = F.sum("messages")
    cumulative_window = kind_window.orderBy(F.asc_nulls_last("within_minutes"))
    return (
        feed.groupBy("change_kind", bucket.alias("within_minutes"))
        .agg(F.count_distinct("feed_id").alias("messages"))
        .withColumn(
            "share_so_far",
            message_count.over(cumulative_window) / message_count.over(kind_window),
        )
    )


def code_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in transaction codes to detect upstream changes."""
    return compute_monthly_drift(read_table(spark, data_dir, "transactions"))


def feed_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delay of feed messages to help choose a watermark."""
    return compute_delay_histogram(read_table(spark, data_dir, "transaction_feed"))
