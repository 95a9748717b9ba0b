"""Incrementally update the two outputs of the nightly batch as files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.batch.cleaning import clean
from tallyhouse.plans.batch.loan_averages import (
    REPORT_FOLDER,
    merge_district_sums,
    compute_averages_from_sums,
    compute_district_sums,
    write_averages_report,
)
from tallyhouse.sources.parquet import read_table, write_parquet
from tallyhouse.sources.paths import resolve
from tallyhouse.streaming.runner import replay
from tallyhouse.streaming.sinks import batch_folder, latest_batch_folder, read_appended
from tallyhouse.workspace import output_path

SUMS_FOLDER = "aggregations/loan-sums-by-district"


def cleaning_pipeline(
    transactions: DataFrame, accounts: DataFrame, path: str
) -> DataStreamWriter:
    """Append each batch's cleaned transactions to the gzip Parquet table at ``path``.

    Each micro-batch reuses the batch cleaning logic, including its skew handling for hot accounts.
    Every batch writes to its own partition, which is overwritten if the batch is retried.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_parquet(clean(batch_df, accounts), batch_folder(path, batch_id))

    return transactions.writeStream.foreachBatch(append_batch)


def loan_average_pipeline(
    loans: DataFrame, accounts: DataFrame, root: str
) -> DataStreamWriter:
    """Republish the district report under ``root`` after each batch of loans.

    Each batch adds its loans to the previous batch's running totals and stores the result under
    its own batch ID, so retries do not double-count.
    """
    sums_path = resolve(root, SUMS_FOLDER)

    def refresh_report(batch_df: DataFrame, batch_id: int) -> None:
        sums = compute_district_sums(batch_df, accounts)
        if batch_id > 0:
            previous_sums = batch_df.sparkSession.read.parquet(
                batch_folder(sums_path, batch_id - 1)
            )
            sums = merge_district_sums(previous_sums, sums)
        stored_sums = write_parquet(sums, batch_folder(sums_path, batch_id))
        write_averages_report(
            compute_averages_from_sums(stored_sums), resolve(root, REPORT_FOLDER)
        )

    return loans.writeStream.foreachBatch(refresh_report)


def read_loan_averages(spark: SparkSession, root: str) -> DataFrame:
    """Return ``loans`` and ``average_amount`` per district for the loans processed so far."""
    latest_path = latest_batch_folder(spark, resolve(root, SUMS_FOLDER))
    return compute_averages_from_sums(spark.read.parquet(latest_path))


def stream_clean_transactions(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Clean the transactions as a stream, appending each exactly once, and return the output."""
    accounts = read_table(spark, data_dir, "accounts")
    path = output_path(spark, output_root, "streams/cleaned-transactions")
    replay(spark, data_dir, "transactions", cleaning_pipeline, accounts, to=path)
    return read_appended(spark, path)


def stream_avg_loan_by_district(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Update the average loan per district as loans arrive, and return the final averages."""
    accounts = read_table(spark, data_dir, "accounts")
    root = output_path(spark, output_root, "streams/loan-averages")
    replay(spark, data_dir, "loans", loan_average_pipeline, accounts, to=root)
    return read_loan_averages(spark, root)
