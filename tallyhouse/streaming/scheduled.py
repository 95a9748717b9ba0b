"""Registry of streaming pipelines for scheduled, incremental runs over an input directory."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.ledger import ACCOUNT_KEY
from tallyhouse.sources.catalog import TRANSACTION_FEED
from tallyhouse.sources.paths import resolve
from tallyhouse.streaming import confirmations, extracts, feed, sessions, totals
from tallyhouse.streaming.runner import read_file_stream, run_available_now
from tallyhouse.streaming.sinks import read_appended, read_results

OUTPUT_FOLDER = "output"
CHECKPOINT_FOLDER = "checkpoint"


@dataclass(frozen=True)
class ScheduledStream:
    """A streaming pipeline with its output reader and required inputs."""

    pipeline: Callable[..., DataStreamWriter]
    reader: Callable[[SparkSession, str], DataFrame]
    table: str = TRANSACTION_FEED.name
    needs_accounts: bool = False

    def run(
        self,
        spark: SparkSession,
        input_dir: str,
        work_dir: str,
        accounts: DataFrame | None = None,
    ) -> None:
        """Process the files added to ``input_dir`` since the last run with this ``work_dir``."""
        if self.needs_accounts and accounts is None:
            raise ValueError("This stream needs the table of accounts.")
        stream_df = read_file_stream(spark, input_dir, self.table)
        static_dfs = [accounts] if self.needs_accounts else []
        writer = self.pipeline(stream_df, *static_dfs, resolve(work_dir, OUTPUT_FOLDER))
        run_available_now(spark, writer, resolve(work_dir, CHECKPOINT_FOLDER))

    def read(self, spark: SparkSession, work_dir: str) -> DataFrame:
        """Return the cumulative output of all runs with this ``work_dir``."""
        return self.reader(spark, resolve(work_dir, OUTPUT_FOLDER))


STREAMS = {
    "clean_transactions": ScheduledStream(
        extracts.cleaning_pipeline, read_appended, "transactions", needs_accounts=True
    ),
    "avg_loan_by_district": ScheduledStream(
        extracts.loan_average_pipeline,
        extracts.read_loan_averages,
        "loans",
        needs_accounts=True,
    ),
    "deduplicate_feed": ScheduledStream(feed.landing_pipeline, read_appended),
    "upsert_feed": ScheduledStream(feed.upsert_pipeline, feed.read_bookings),
    "hourly_totals": ScheduledStream(
        totals.hourly_totals_pipeline, partial(read_results, keys=totals.HOURLY_KEYS)
    ),
    "latest_balance": ScheduledStream(
        totals.latest_balance_pipeline,
        partial(read_results, keys=ACCOUNT_KEY),
        needs_accounts=True,
    ),
    "debit_velocity_alerts": ScheduledStream(
        totals.velocity_alert_pipeline, partial(read_results, keys=totals.ALERT_KEYS)
    ),
    "account_sessions": ScheduledStream(
        sessions.session_pipeline, sessions.read_sessions
    ),
    "transfer_confirmations": ScheduledStream(
        confirmations.confirmation_pipeline, confirmations.read_confirmations
    ),
}
