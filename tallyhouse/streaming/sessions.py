"""Sessionization of account activity.

Spark's built-in session window shuffles all of an account's messages to one task, and without a
watermark it re-emits every session in every batch. Instead, each batch is pre-aggregated by account
and time bucket, one session gap wide, since messages in one bucket always share a session. These
partial sessions are then merged with the stored sessions they could extend, and only changed
sessions are written.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import add_minutes, minutes_between, period_start
from tallyhouse.functions.money import from_cents, sum_cents, to_cents
from tallyhouse.operators.aggregates import distinct_keys, union_by_name
from tallyhouse.operators.joins import drop_null_rows
from tallyhouse.plans.ledger import ACCOUNT_KEY
from tallyhouse.streaming.feed import get_new_bookings
from tallyhouse.streaming.runner import replay
from tallyhouse.streaming.sinks import read_results, open_result_table, with_batch_id
from tallyhouse.workspace import ScratchSpace, output_path

# The timestamp is the leading key so that later batches can skip files containing old sessions.
SESSION_KEYS = ["started_at", *ACCOUNT_KEY]


def session_pipeline(
    feed: DataFrame, path: str, gap_minutes: int = 30
) -> DataStreamWriter:
    """Maintain each account's sessions at ``path``. A gap over ``gap_minutes`` starts a new one.

    A late message can move the start of a session or merge two sessions.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = open_result_table(batch_df.sparkSession, path, SESSION_KEYS)
        batch_label = f"batch-{batch_id}"
        with ScratchSpace(batch_df.sparkSession, "sessions") as scratch:
            min_start = F.min(F.unix_micros("started_at"))
            partial_sessions, min_start_micros = scratch.store_measured(
                _build_partial_sessions(batch_df, gap_minutes), min_start
            )
            # A replayed batch must still be fully consumed so that Spark can commit its state.
            if table.has_merged(batch_label):
                return
            if table.exists():
                cutoff = add_minutes(
                    F.timestamp_micros(F.lit(min_start_micros)), -gap_minutes
                )
                recent_sessions = table.read().where(F.col("ended_at") >= cutoff)
                candidate_sessions = recent_sessions.join(
                    distinct_keys(partial_sessions, ACCOUNT_KEY),
                    ACCOUNT_KEY,
                    "left_semi",
                )
                partial_sessions = union_by_name([partial_sessions, candidate_sessions])
            changes = with_batch_id(
                _compute_session_changes(partial_sessions, gap_minutes), batch_id
            )
            table.merge(
                changes,
                F.col("absorbed"),
                changes.drop("absorbed").columns,
                batch_label,
            )

    return get_new_bookings(
        drop_null_rows(feed, *ACCOUNT_KEY)
    ).writeStream.foreachBatch(merge_batch)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read the current sessions with their start, end, ``bookings`` and ``total_amount``."""
    sessions = read_results(spark, path, SESSION_KEYS)
    return sessions.withColumn("total_amount", from_cents("cents")).drop("cents")


def stream_account_sessions(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Sessionize each account's new bookings and return all sessions, including open ones."""
    path = output_path(spark, output_root, "streams/sessions")
    replay(spark, data_dir, "transaction_feed", session_pipeline, to=path)
    return read_sessions(spark, path)


def _build_partial_sessions(bookings: DataFrame, gap_minutes: int) -> DataFrame:
    return (
        bookings.groupBy(
            *ACCOUNT_KEY, period_start("posted_at", gap_minutes).alias("period")
        )
        .agg(
            F.min("posted_at").alias("started_at"),
            F.max("posted_at").alias("ended_at"),
            F.count("*").alias("bookings"),
            sum_cents(to_cents("amount")).alias("cents"),
            F.lit(True).alias("is_new"),
        )
        .drop("period")
    )


def _compute_session_changes(
    partial_sessions: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return sessions with new data, plus stored sessions merged into them (``absorbed``)."""
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("started_at", "is_new")
    max_previous_end = F.max("ended_at").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_index = F.count_if("after_pause").over(
        account_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    session_window = Window.partitionBy(*ACCOUNT_KEY, "session")
    is_session_start = F.coalesce("after_pause", F.lit(True))
    is_absorbed = F.col("is_new").isNull() & (
        F.col("started_at") > F.min("started_at").over(session_window)
    )
    return (
        partial_sessions.withColumn(
            "after_pause", minutes_between(max_previous_end, "started_at") > gap_minutes
        )
        .withColumn("session", session_index)
        .select(
            *ACCOUNT_KEY,
            "started_at",
            F.max("ended_at").over(session_window).alias("ended_at"),
            F.sum("bookings").over(session_window).alias("bookings"),
            F.try_sum("cents").over(session_window).alias("cents"),
            is_absorbed.alias("absorbed"),
            (is_session_start & F.bool_or("is_new").over(session_window)).alias(
                "changed"
            ),
        )
        .where(F.col("changed") | F.col("absorbed"))
        .drop("changed")
    )
