"""Tests for late data, crash recovery and watermarks in the streaming pipelines."""

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.batch.job import read_outputs
from tallyhouse.sources.parquet import read_table, table_path
from tallyhouse.specifications import load_specification
from tallyhouse.streaming.runner import read_file_stream, run_available_now, replay
from tallyhouse.streaming.scheduled import CHECKPOINT_FOLDER, OUTPUT_FOLDER, STREAMS
from tallyhouse.streaming.sinks import append_to_parquet, read_appended
from tests.messy_book import HOT_ACCOUNT
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    assert_same_table,
    at,
    list_part_files,
    run_command,
    run_sql,
    task_memory,
    collect_tuples,
)


class StreamHarness:
    """Run a stream on its own input directory, resuming from the checkpoint for each batch."""

    def __init__(self, spark, home, name, **options):
        self.home = home
        self.inbox = home / "inbox"
        self.table = STREAMS[name].table
        self.run = partial(STREAMS[name].run, spark, str(self.inbox), home, **options)
        self.read = partial(STREAMS[name].read, spark, home)
        self.count = 0
        self.inbox.mkdir()

    def deposit(self, *rows):
        pq.write_table(
            build_arrow_table(self.table, rows), self.inbox / f"{self.count}.parquet"
        )
        self.count += 1

    def deliver(self, *rows):
        self.deposit(*rows)
        self.run()

    def crash_before_commit(self):
        """Simulate a crash between writing the last batch and committing it to the checkpoint."""
        for commit_file in (self.home / CHECKPOINT_FOLDER / "commits").glob(
            f"*{self.count - 1}*"
        ):
            commit_file.unlink()


@pytest.fixture
def stream_of(spark, tmp_path):
    return partial(StreamHarness, spark, tmp_path)


def message(feed_id, minutes, **payload):
    timestamps = {"posted_at": at(minutes), "received_at": at(minutes)}
    defaults = {"feed_id": feed_id, "change_kind": "I", "account_id": 1, "amount": 1.0}
    return defaults | timestamps | payload


@pytest.mark.parametrize(
    ("name", "newest", "oldest"),
    [
        ("deduplicate_feed", "key.posted_at", "key.posted_at"),
        ("account_sessions", "key.posted_at", "key.posted_at"),
        ("debit_velocity_alerts", "key.window.start", "key.window.end"),
    ],
)
def test_input_watermark_bounds_state_without_changing_results(
    spark, sample_book, stream_of, name, newest, oldest
):
    stream = stream_of(name)
    feed = (
        pq.read_table(table_path(sample_book, stream.table))
        .sort_by("received_at")
        .to_pylist()
    )
    source_df = read_file_stream(spark, str(stream.inbox), stream.table)
    source_df = source_df.withWatermark("posted_at", "3 days")
    for batch in (feed[: len(feed) // 2], feed[len(feed) // 2 :]):
        stream.deposit(*batch)
        writer = STREAMS[name].pipeline(source_df, str(stream.home / OUTPUT_FOLDER))
        run_available_now(spark, writer, str(stream.home / CHECKPOINT_FOLDER))
    assert_same_table(
        stream.read(), run_sql(sample_book, load_specification(f"stream_{name}"))
    )
    state = spark.read.format("statestore").load(str(stream.home / CHECKPOINT_FOLDER))
    [(latest, earliest)] = collect_tuples(state.agg(F.max(newest), F.min(oldest)))
    assert latest - earliest <= timedelta(days=3) < latest - feed[0]["posted_at"]


def test_district_report_is_refreshed_after_each_batch(spark, table, stream_of):
    def read_report():
        return read_outputs(spark, stream.home / OUTPUT_FOLDER)["loan_averages"]

    accounts = table("accounts", {"account_id": 1, "district_id": 7})
    stream = stream_of("avg_loan_by_district", accounts=accounts)
    stream.deliver({"account_id": 1, "amount": 10.0})
    assert_same_rows(read_report(), [(7, 10.0)])
    stream.deliver({"account_id": 1, "amount": 30.0}, {"account_id": 2})
    assert_same_rows(read_report(), [(None, None), (7, 20.0)])


def test_late_message_merges_two_sessions(stream_of):
    stream = stream_of("account_sessions")
    stream.deliver(message(1, 0), message(2, 60), message(3, 90.01))
    assert stream.read().count() == 3
    stream.deliver(message(4, 30), message(5, -30), message(1, 0))
    assert_same_rows(
        stream.read(), [(1, at(-30), at(60), 4, 4.0), (1, at(90.01), at(90.01), 1, 1.0)]
    )


def test_late_credit_confirms_previously_unmatched_debit(stream_of):
    debit = partial(message, bank="OWN", type="DEBIT", account_id=1, account=2)
    credit = partial(message, bank="OWN", type="PRJIEM", account_id=2, account=1)
    stream = stream_of("transfer_confirmations")
    stream.deliver(debit(1, 10), credit(2, 70.01), credit(3, 9))
    assert collect_tuples(stream.read().select("credit_feed_id")) == [(None,)]
    stream.deliver(credit(4, 70))
    assert collect_tuples(stream.read().select("credit_feed_id")) == [(4,)]


def test_late_insert_does_not_restore_deleted_transaction(stream_of):
    stream = stream_of("upsert_feed")
    stream.deliver(
        message(2, 5, trans_id=1, change_kind="D"), message(4, 5, trans_id=2)
    )
    stream.deliver(message(1, 0, trans_id=1), message(3, 5, trans_id=2))
    assert collect_tuples(stream.read().select("trans_id", "feed_id")) == [(2, 4)]


def test_stream_command_processes_only_new_files(spark, messy_book, stream_of):
    stream = stream_of("clean_transactions")
    command = ["stream", "clean_transactions", stream.inbox, stream.home]
    with pytest.raises(ValueError, match="accounts"):
        run_command(spark, *command)
    for trans_id in (1, 2):
        stream.deposit(
            {"trans_id": trans_id, "account_id": HOT_ACCOUNT}, {"account_id": 99}
        )
        assert run_command(spark, *command, "--data-dir", messy_book) == 0
    assert_same_rows(stream.read().select("trans_id"), [(1,), (2,)])


def test_new_batch_skips_reading_old_sessions(stream_of):
    stream = stream_of("account_sessions")
    stream.deliver(*(message(i, i, account_id=i) for i in range(200)))
    originals = {
        file: file.read_bytes() for file in list_part_files(stream.home / OUTPUT_FOLDER)
    }
    for file, content in originals.items():
        # Corrupt the data pages but keep the Parquet footer, so a batch that reads the rows fails.
        file.with_name(f".{file.name}.crc").unlink()
        footer_size = pq.read_metadata(file).serialized_size + 8
        file.write_bytes(
            content[:4].ljust(len(content) - footer_size, b"\xff")
            + content[-footer_size:]
        )
    stream.deliver(*(message(1000 + i, 10_000, account_id=i) for i in range(10)))
    for file, content in originals.items():
        file.write_bytes(content)
    assert stream.read().count() == 210


def test_message_arriving_a_year_late_is_still_counted(stream_of):
    stream = stream_of("hourly_totals")
    stream.deliver(message(1, 600_000))
    stream.deliver(message(2, 0, received_at=at(600_000)))
    assert_same_rows(
        stream.read().select("bookings", "late_bookings"), [(1, 0), (0, 1)]
    )


def test_backfill_batching_does_not_buffer_rows_for_sorting(
    spark, messy_book, tmp_path
):
    path = str(tmp_path / "output")
    with task_memory(spark, tmp_path) as memory_peaks:
        replay(spark, messy_book, "transactions", append_to_parquet, to=path)
    assert max(memory_peaks) == 0
    expected = collect_tuples(read_table(spark, messy_book, "transactions"))
    assert_same_rows(read_appended(spark, path), expected)


def test_backfill_writes_under_output_root_and_fails_if_output_exists(
    spark, messy_book, tmp_path
):
    assert (
        run_command(spark, "run", "stream_clean_transactions", messy_book, tmp_path)
        == 0
    )
    assert list_part_files(tmp_path / "streams" / "cleaned-transactions")
    with pytest.raises(FileExistsError):
        run_command(spark, "run", "stream_clean_transactions", messy_book, tmp_path)
