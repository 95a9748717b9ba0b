"""Deduplicate the booking CDC feed and maintain the current state of each booking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse import codes
from tallyhouse.operators.aggregates import latest_per_key
from tallyhouse.operators.joins import drop_null_rows
from tallyhouse.plans.ledger import correct_transaction_types
from tallyhouse.plans.warehouse.transactions import (
    MESSAGE_ORDER,
    open_transaction_table,
)
from tallyhouse.sources.catalog import TRANSACTIONS
from tallyhouse.streaming.runner import replay
from tallyhouse.streaming.sinks import append_to_parquet, read_appended
from tallyhouse.workspace import output_path


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Drop redelivered messages, no matter how late they arrive.

    A redelivery is an exact duplicate, so ``posted_at`` can be part of the deduplication key. If
    the feed guarantees a maximum delay, pass it in with a watermark on ``posted_at``. Spark then
    evicts state for older keys and closed downstream windows instead of keeping it on disk. It
    also drops messages that exceed the delay, counting them in ``numRowsDroppedByWatermark``.
    """
    return feed.dropDuplicates(["feed_id", "posted_at"])


def get_new_bookings(feed: DataFrame) -> DataFrame:
    """Return the deduplicated insert messages, which represent new bookings."""
    return deduplicate_messages(feed.where(F.col("change_kind") == codes.CDC_INSERT))


def landing_pipeline(feed: DataFrame, path: str) -> DataStreamWriter:
    """Append deduplicated messages with corrected transaction types to Parquet at ``path``."""
    return append_to_parquet(
        correct_transaction_types(deduplicate_messages(feed)), path
    )


def upsert_pipeline(feed: DataFrame, path: str) -> DataStreamWriter:
    """Merge new, corrected and cancelled bookings into the transaction table at ``path``.

    The stream is stateless. The table orders messages by posting time and keeps tombstones for
    cancellations, so late, redelivered or replayed messages cannot overwrite newer changes.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        open_transaction_table(batch_df.sparkSession, path).merge(
            latest_per_key(batch_df, ["trans_id"], MESSAGE_ORDER),
            removed=F.col("change_kind") == codes.CDC_DELETE,
            columns=[*TRANSACTIONS.columns, "feed_id", "posted_at"],
        )

    return correct_transaction_types(
        drop_null_rows(feed, "trans_id")
    ).writeStream.foreachBatch(upsert_batch)


def read_bookings(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest state of each booking, excluding cancelled bookings."""
    return open_transaction_table(spark, path).read()


def stream_deduplicate_feed(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write each feed message to the landing table exactly once, and return that table."""
    path = output_path(spark, output_root, "streams/messages")
    replay(spark, data_dir, "transaction_feed", landing_pipeline, to=path)
    return read_appended(spark, path)


def stream_upsert_feed(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain the current state of every booking in the feed, and return the final table."""
    path = output_path(spark, output_root, "streams/bookings")
    replay(spark, data_dir, "transaction_feed", upsert_pipeline, to=path)
    return read_bookings(spark, path)
