"""Tests for the on-disk output and rerun behavior of jobs that write tables."""

import csv
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import get_all_jobs
from tallyhouse.operators.skew import MAX_GROUP_ROWS_SETTING
from tallyhouse.plans.batch.cleaning import read_cleaned
from tallyhouse.plans.batch.job import read_outputs
from tallyhouse.plans.batch.loan_averages import avg_loan_by_district
from tallyhouse.plans.extracts.loading import COMPLETENESS_REPORT_FOLDER
from tallyhouse.plans.warehouse import accounts, retention, transactions
from tallyhouse.session import overridden_settings
from tallyhouse.sources.parquet import read_table, read_tables
from tallyhouse.specifications import load_specification
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    assert_same_table,
    at,
    list_part_files,
    rows_read,
    run_command,
    run_sql,
    collect_tuples,
    write_dataset,
)


@pytest.mark.parametrize(
    "name",
    [
        "account_history",
        "deduplicate_transactions",
        "export_transactions_csv",
        "load_extract_catalog",
        "merge_transaction_feed",
        "publish_transactions_by_month",
        "quarantine_malformed_lines",
        "quarantine_orphan_transactions",
        "upsert_accounts",
    ],
)
def test_rerun_overwrites_previous_output(
    spark, messy_book, empty_book, tmp_path, name
):
    job = get_all_jobs()[name]
    job(spark, messy_book, str(tmp_path))
    assert list_part_files(tmp_path)
    df = job(spark, empty_book, str(tmp_path))
    assert (df.where("row_count > 0") if "row_count" in df.columns else df).isEmpty()


def test_month_reload_leaves_other_partitions_unchanged(spark, messy_book, tmp_path):
    def list_other_partition_files():
        return [
            file
            for file in list_part_files(tmp_path)
            if file.parent.name != "booking_month=2024-03"
        ]

    cleaned_df = read_cleaned(spark, messy_book)
    assert transactions.load_all_months(cleaned_df, tmp_path) == "2024-03"
    files_before = list_other_partition_files()
    stored_df = transactions.reload_months(
        cleaned_df.withColumn("branch", F.lit("new")), tmp_path, ["2024-03"]
    )
    assert (
        list_other_partition_files() == files_before
        and stored_df.count() == cleaned_df.count()
    )
    reloaded_months_df = (
        stored_df.where("branch = 'new'").select("booking_month").distinct()
    )
    assert collect_tuples(reloaded_months_df) == [("2024-03",)]


def test_csv_export_is_sorted_across_part_files(spark, messy_book, tmp_path):
    with overridden_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        transactions.export_transactions_csv(spark, messy_book, str(tmp_path))
    files, keys = list_part_files(tmp_path), []
    for file in files:
        lines = file.read_text(encoding="utf-8").splitlines()
        header, *rows = csv.reader(lines, delimiter=";", escapechar="\\")
        assert header[:2] == ["account_id", "trans_id"]
        keys += [
            [int(field) if field else float("-inf") for field in row[:2]]
            for row in rows
        ]
    assert len(files) > 1 and keys == sorted(keys)


def test_feed_merge_is_idempotent_on_full_or_partial_replay(
    spark, messy_book, tmp_path
):
    merged_rows = collect_tuples(
        transactions.merge_transaction_feed(spark, messy_book, str(tmp_path))
    )
    table = transactions.open_transaction_table(
        spark, str(tmp_path / transactions.CURRENT_FOLDER)
    )
    feed_df, accounts_df = read_tables(
        spark, messy_book, "transaction_feed", "accounts"
    )
    transactions.merge_feed(table, feed_df, accounts_df)
    table.compact()
    transactions.merge_feed(
        table, feed_df.where(F.col("posted_at") < at(0)), accounts_df
    )
    assert_same_rows(table.read().drop(*transactions.MESSAGE_ORDER), merged_rows)


def test_account_upsert_is_idempotent(spark, messy_book, tmp_path):
    merged_rows = collect_tuples(
        accounts.upsert_accounts(spark, messy_book, str(tmp_path))
    )
    table = accounts.open_account_table(spark, str(tmp_path / accounts.CURRENT_FOLDER))
    accounts.merge_updates(table, read_table(spark, messy_book, "account_updates"))
    assert_same_rows(table.read().drop("update_id"), merged_rows)


def test_refresh_drops_district_with_no_remaining_loans(spark, tmp_path):
    base_update = {"changed_at": at(0), "change_kind": "U"}
    dataset = write_dataset(
        tmp_path / "book",
        accounts=[
            {"account_id": 1, "district_id": 7},
            {"account_id": 2, "district_id": 8},
        ],
        loans=[{"account_id": 1, "amount": 10.0}, {"account_id": 2, "amount": 30.0}],
        account_updates=[
            base_update | {"update_id": 1, "account_id": 1, "district_id": 8},
            base_update | {"update_id": 2, "account_id": 2, "change_kind": "D"},
        ],
    )
    output_root = str(tmp_path / "output")
    avg_loan_by_district(spark, dataset, output_root)
    report_df = accounts.refresh_avg_loan_by_district(spark, dataset, output_root)
    assert_same_rows(
        report_df,
        [(None, 0, None, 1, 30.0), (7, 1, 10.0, 0, None), (8, 1, 30.0, 1, 10.0)],
    )
    assert collect_tuples(read_outputs(spark, output_root)["loan_averages"]) == [
        (None, 30.0),
        (8, 10.0),
    ]


@pytest.mark.parametrize(
    ("name", "folder"),
    [
        ("refresh_avg_loan_by_district", accounts.REFRESH_FOLDER),
        ("load_extract_catalog", COMPLETENESS_REPORT_FOLDER),
    ],
)
def test_cli_writes_reports_alongside_tables(spark, messy_book, tmp_path, name, folder):
    assert run_command(spark, "run", name, messy_book, tmp_path) == 0
    stored_df = spark.read.parquet(str(tmp_path / folder))
    assert_same_table(stored_df, run_sql(messy_book, load_specification(name)))


def test_cli_lists_previous_run_files_as_superseded(
    spark, messy_book, tmp_path, capsys
):
    accounts.upsert_accounts(spark, messy_book, str(tmp_path))
    current_files = accounts.upsert_accounts(
        spark, messy_book, str(tmp_path)
    ).inputFiles()
    assert run_command(spark, "superseded", tmp_path / accounts.CURRENT_FOLDER) == 0
    superseded = capsys.readouterr().out.splitlines()
    remaining = [
        file.as_uri()
        for file in list_part_files(tmp_path)
        if str(file) not in superseded
    ]
    assert superseded and remaining == sorted(current_files)


@pytest.fixture
def corrected_ledger(spark, table, tmp_path):
    """Build a 1,000-transaction ledger with four days of corrections across its key range."""
    base_row = {"account_id": 1, "amount": 0.0}
    extract_df = table(
        "transactions", *(base_row | {"trans_id": trans_id} for trans_id in range(1000))
    )
    messages = [
        base_row
        | {"feed_id": 1000 * day + trans_id, "change_kind": "U", "trans_id": trans_id}
        | {"amount": float(day), "posted_at": at(day), "received_at": at(day * 24 * 60)}
        for day in range(1, 5)
        for trans_id in (0, *range(day, 1000, 100))
    ]
    ledger = transactions.open_transaction_table(spark, str(tmp_path))
    transactions.load_transactions(ledger, extract_df)
    feed_df = table("transaction_feed", *messages)
    accounts_df = table("accounts", {"account_id": 1})
    return ledger, retention.merge_daily_versions(ledger, feed_df, accounts_df)


def count_stored_rows(folder):
    return sum(pq.read_metadata(file).num_rows for file in list_part_files(folder))


def test_daily_versions_rewrite_the_ledger_only_once(corrected_ledger):
    ledger, days = corrected_ledger
    loaded_rows = 1000
    rewritten_rows = 1000
    delta_rows = 3 * 11
    assert count_stored_rows(ledger.path) == loaded_rows + rewritten_rows + delta_rows
    for day_num, day in enumerate(days, 1):
        prior_counts = [(float(prior_day), 10) for prior_day in range(1, day_num)]
        counts_df = retention.read_ledger_as_of(ledger, day).groupBy("amount").count()
        assert_same_rows(
            counts_df, [(0.0, 999 - 10 * day_num), *prior_counts, (float(day_num), 11)]
        )


@pytest.mark.usefixtures("as_if_huge")
def test_expiration_keeps_only_rows_of_retained_versions(corrected_ledger):
    ledger, days = corrected_ledger
    assert ledger.expire(keep=2) == [] and count_stored_rows(ledger.path) == 1000 + 11
    retained_files = list_part_files(ledger.path)
    assert (
        ledger.expire(keep=2) == [] and list_part_files(ledger.path) == retained_files
    )
    totals = [
        retention.read_ledger_as_of(ledger, day).agg(F.count("*"), F.sum("amount"))
        for day in days[2:]
    ]
    assert [collect_tuples(df) for df in totals] == [[(1000, 63.0)], [(1000, 104.0)]]
    with pytest.raises(FileNotFoundError, match=str(days[1])):
        retention.read_ledger_as_of(ledger, days[1])


def make_correction_message(feed_id, day, trans_id, **overrides):
    """Build a feed message received on ``day``. A higher ``feed_id`` takes precedence."""
    base_row = {
        "trans_id": trans_id,
        "account_id": 1,
        "date": "2023-06-01",
        "type": "PRJIEM",
    }
    timestamps = {"posted_at": at(feed_id), "received_at": at(day * 24 * 60)}
    return (
        {"feed_id": feed_id, "change_kind": "U", "amount": feed_id / 4}
        | base_row
        | timestamps
        | overrides
    )


def test_daily_versions_write_and_aggregate_unchanged_rows_once(spark, tmp_path):
    row_count = 5000
    dataset = write_dataset(
        tmp_path / "book",
        accounts=[{"account_id": 1}],
        transactions=[
            {"trans_id": trans_id, "account_id": 1} for trans_id in range(row_count)
        ],
        transaction_feed=[
            make_correction_message(day, day, 1000 * day) for day in range(4)
        ],
    )
    with rows_read(spark, tmp_path) as read_counts:
        report_df = retention.expire_ledger_versions(spark, dataset)
    load_reads = row_count
    aggregation_reads = row_count
    feed_reads = 100
    assert sum(read_counts) <= load_reads + aggregation_reads + feed_reads
    assert_same_table(
        report_df, run_sql(dataset, load_specification("expire_ledger_versions"))
    )


def test_daily_merges_read_the_accounts_once(spark, tmp_path):
    account_rows = [{"account_id": account_id} for account_id in range(5000)]
    feed = [make_correction_message(day, day, 7) for day in range(3)]
    dataset = write_dataset(
        tmp_path / "book", accounts=account_rows, transaction_feed=feed
    )
    ledger = transactions.open_transaction_table(spark, str(tmp_path / "ledger"))
    tables = read_tables(spark, dataset, "transaction_feed", "accounts")
    with rows_read(spark, tmp_path) as read_counts:
        retention.merge_daily_versions(ledger, *tables)
    assert sum(read_counts) < 2 * len(account_rows)
    assert collect_tuples(ledger.read().select("trans_id", "amount")) == [(7, 0.5)]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_daily_versions_handle_null_duplicate_and_late_rows(spark, tmp_path, settings):
    # These malformed transactions and feed messages are synthetic test data.
    base_row = {"account_id": 1, "date": "2023-05-31", "type": "DEBIT", "amount": 1.25}
    extract = [
        base_row | {"trans_id": trans_id}
        for trans_id in [None] * 9 + [1] * 9 + [2, 2, 3, 4, 5]
    ]
    extract += [{"trans_id": 6, "account_id": 1, "date": "31.5."}, {"trans_id": 7}, {}]
    feed = [
        make_correction_message(10, 0, 3),
        make_correction_message(11, 0, 4, change_kind="D"),
        make_correction_message(12, 0, 8, posted_at=None),
        make_correction_message(13, 1, None),
        *[make_correction_message(14, 2, 1, date=None)] * 2,
        make_correction_message(15, 2, 5, account_id=None),
        make_correction_message(16, 2, 7, amount=None),
        make_correction_message(1, 3, 3),
        make_correction_message(2, 3, 4),
        make_correction_message(3, 3, 8, posted_at=None),
        make_correction_message(17, 3, 1, account_id=99),
    ]
    account_rows = [{"account_id": 1}, {"account_id": 1}, {}]
    dataset = write_dataset(
        tmp_path / "book",
        accounts=account_rows,
        transactions=extract,
        transaction_feed=feed,
    )
    with overridden_settings(spark, settings):
        report_df = retention.expire_ledger_versions(
            spark, dataset, str(tmp_path), keep=3
        )
    jan_2, jan_3, jan_4 = (date(2024, 1, day) for day in (2, 3, 4))
    may, june = date(2023, 5, 1), date(2023, 6, 1)
    totals = {
        jan_2: [(may, 21, 0.0, 26.25), (june, 2, 5.5, 0.0), (None, 1, 0.0, 0.0)],
        jan_3: [(may, 11, 0.0, 13.75), (june, 3, 5.5, 0.0), (None, 2, 3.5, 0.0)],
        jan_4: [(may, 11, 0.0, 13.75), (june, 3, 3.25, 0.0), (None, 1, 0.0, 0.0)],
    }
    assert_same_rows(report_df, [(day, *row) for day in totals for row in totals[day]])
    loaded, changed, expired = 24, 10, 2
    assert (
        count_stored_rows(tmp_path / retention.VERSIONS_FOLDER)
        == loaded + changed - expired
    )


def test_large_feed_with_few_corrections_rewrites_only_corrected_rows(spark, tmp_path):
    hot_key = 1
    regular_key = 2
    new_ids = range(10_000, 15_000)
    stored_ids = [*range(5000), *[hot_key] * 200, *[None] * 200]
    feed = [make_correction_message(trans_id, 0, trans_id) for trans_id in new_ids]
    feed += [
        make_correction_message(trans_id, 1, trans_id)
        for trans_id in (hot_key, regular_key)
    ]
    dataset = write_dataset(
        tmp_path / "book",
        accounts=[{"account_id": 1}],
        transactions=[
            {"trans_id": trans_id, "account_id": 1} for trans_id in stored_ids
        ],
        transaction_feed=feed,
    )
    # The full feed's IDs exceed this broadcast threshold, but the corrected IDs alone do not.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "8k",
        MAX_GROUP_ROWS_SETTING: "50",
    }
    with overridden_settings(spark, settings):
        report_df = retention.expire_ledger_versions(spark, dataset, str(tmp_path))
    assert_same_table(
        report_df, run_sql(dataset, load_specification("expire_ledger_versions"))
    )
    assert count_stored_rows(tmp_path / retention.VERSIONS_FOLDER) == len(
        stored_ids
    ) + len(feed)
    assert len(list((tmp_path / retention.VERSIONS_FOLDER).glob("*-snapshot"))) == 1
    assert count_stored_rows(next(tmp_path.rglob("*-snapshot"))) == len(stored_ids)


def test_empty_feed_preserves_ledger_and_creates_no_daily_versions(spark, tmp_path):
    rows = [{"account_id": 1}]
    dataset = write_dataset(tmp_path / "book", accounts=rows, transactions=rows * 2)
    assert retention.expire_ledger_versions(spark, dataset, str(tmp_path)).isEmpty()
    ledger = transactions.open_transaction_table(
        spark, str(tmp_path / retention.VERSIONS_FOLDER)
    )
    assert ledger.read().count() == 2


def test_builds_versions_from_feed_when_extract_is_empty(spark, tmp_path):
    feed = [make_correction_message(day, day, 7) for day in range(2)]
    dataset = write_dataset(
        tmp_path, accounts=[{"account_id": 1}], transaction_feed=feed
    )
    report_df = retention.expire_ledger_versions(spark, dataset)
    assert_same_table(
        report_df, run_sql(dataset, load_specification("expire_ledger_versions"))
    )


def test_purge_is_idempotent(spark, sample_book, tmp_path):
    first_run = retention.purge_closed_accounts(
        spark, sample_book, str(tmp_path)
    ).collect()
    updates_df = read_table(spark, sample_book, "account_updates")
    rerun_df = retention.purge(
        spark, str(tmp_path / retention.PURGED_FOLDER), updates_df
    )
    assert any(row.rows_removed for row in first_run)
    assert_same_rows(
        rerun_df,
        [(name, remaining, 0, remaining, 0) for name, _, _, remaining, _ in first_run],
    )
