"""Match internal transfer debits to the credits that confirm them.

A stream-stream outer join requires a watermark and would drop credits that arrive after it, so the
transfer legs are persisted instead. Each batch is joined to the stored legs in the time range it
can affect, and a debit remains unconfirmed until a matching credit arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import add_minutes, minutes_between, period_start
from tallyhouse.operators.aggregates import union_by_name
from tallyhouse.operators.joins import salted_lookup_join
from tallyhouse.plans.payments.settlement import TRANSFER_KEYS, get_transfer_legs
from tallyhouse.sources.parquet import write_parquet
from tallyhouse.sources.paths import resolve
from tallyhouse.streaming.feed import get_new_bookings
from tallyhouse.streaming.runner import replay
from tallyhouse.streaming.sinks import (
    BATCH_ID,
    batch_folder,
    read_results,
    open_result_table,
    with_batch_id,
)
from tallyhouse.workspace import output_path

_LEGS_FOLDER = "legs"
_RESULTS_FOLDER = "confirmations"
_KEYS = ["debit_feed_id", "credit_feed_id"]
_COLUMNS = [*_KEYS, *TRANSFER_KEYS, "debited_at", "credited_at"]


def confirmation_pipeline(
    feed: DataFrame, root: str, within_minutes: int = 60
) -> DataStreamWriter:
    """Maintain a table of debit-credit matches under ``root``; see :func:`read_confirmations`.

    A credit confirms every debit with the same payer, payee and amount that was posted from 0 to
    ``within_minutes`` minutes before it.
    """

    def upsert_confirmations(batch_df: DataFrame, batch_id: int) -> None:
        legs = _store_and_load_legs(
            batch_df, resolve(root, _LEGS_FOLDER), batch_id, within_minutes
        )
        changes = with_batch_id(
            _compute_confirmation_changes(legs, within_minutes), batch_id
        )
        result_table = open_result_table(
            batch_df.sparkSession, resolve(root, _RESULTS_FOLDER), _KEYS
        )
        result_table.merge(changes, F.col("withdrawn"), [*_COLUMNS, BATCH_ID])

    legs = get_new_bookings(get_transfer_legs(feed)).select(
        "feed_id", "posted_at", "is_debit", *TRANSFER_KEYS
    )
    return legs.writeStream.foreachBatch(upsert_confirmations)


def read_confirmations(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per debit-credit match, and one with a null credit per unconfirmed debit."""
    return read_results(spark, resolve(root, _RESULTS_FOLDER), _KEYS)


def stream_transfer_confirmations(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Match the feed's internal debits to credits, reporting those not credited within an hour."""
    root = output_path(spark, output_root, "streams/confirmations")
    replay(spark, data_dir, "transaction_feed", confirmation_pipeline, to=root)
    return read_confirmations(spark, root)


def _store_and_load_legs(
    batch_df: DataFrame, path: str, batch_id: int, margin_minutes: int
) -> DataFrame:
    """Write a batch and return all legs posted within ``margin_minutes`` of its time range."""
    written_df = write_parquet(batch_df, batch_folder(path, batch_id), "snappy")
    bounds = written_df.agg(
        *(F.unix_micros(agg_fn("posted_at")) for agg_fn in (F.min, F.max))
    ).first()
    min_ts, max_ts = (F.timestamp_micros(F.lit(bound)) for bound in bounds)
    in_range = F.col("posted_at").between(
        add_minutes(min_ts, -margin_minutes), add_minutes(max_ts, margin_minutes)
    )
    stored_legs = batch_df.sparkSession.read.schema(batch_df.schema).parquet(path)
    return stored_legs.where(in_range).withColumn("is_new", F.col(BATCH_ID) == batch_id)


def _compute_confirmation_changes(legs: DataFrame, within_minutes: int) -> DataFrame:
    """Return matches involving a new leg, plus unconfirmed rows to add or delete (``withdrawn``).

    A matching credit falls in the debit's time bucket or the next one, so even for a hot join key
    a debit is compared only with credits posted at about the same time.
    """
    debit_legs = legs.where("is_debit").select(
        F.col("feed_id").alias("debit_feed_id"),
        *TRANSFER_KEYS,
        F.col("posted_at").alias("debited_at"),
        "is_new",
    )
    credit_legs = legs.where(~F.col("is_debit")).select(
        F.col("feed_id").alias("credit_feed_id"),
        *TRANSFER_KEYS,
        F.col("posted_at").alias("credited_at"),
        F.col("is_new").alias("is_new_credit"),
        period_start("posted_at", within_minutes).alias("period"),
    )
    debit_period = period_start("debited_at", within_minutes)
    candidate_periods = F.explode(
        F.array(debit_period, add_minutes(debit_period, within_minutes))
    )
    exploded_debits = debit_legs.withColumn("period", candidate_periods)
    matches = (
        salted_lookup_join(
            exploded_debits, credit_legs, [*TRANSFER_KEYS, "period"], "inner"
        )
        .where(minutes_between("debited_at", "credited_at").between(0, within_minutes))
        .where(F.col("is_new") | F.col("is_new_credit"))
    )
    unconfirmed = (
        union_by_name([debit_legs.where("is_new"), matches])
        .groupBy("debit_feed_id", *TRANSFER_KEYS, "debited_at")
        .agg((F.count("credit_feed_id") > 0).alias("withdrawn"))
    )
    return union_by_name([matches, unconfirmed])
