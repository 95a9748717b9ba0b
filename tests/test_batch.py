"""End-to-end tests for the nightly batch job. The malformed extracts are synthetic."""

import json
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import tallyhouse
from tallyhouse.cli import main
from tallyhouse.jobs import get_all_jobs
from tallyhouse.operators.aggregates import mean_by
from tallyhouse.plans.batch.cleaning import (
    CLEANED_FOLDER,
    clean,
    get_rejected_transactions,
)
from tallyhouse.plans.batch.job import JobResult, read_outputs, run_job
from tallyhouse.plans.batch.loan_averages import (
    REPORT_FOLDER,
    compute_district_averages,
    join_loan_districts,
)
from tallyhouse.session import overridden_settings
from tallyhouse.sources.catalog import EXTRACTS
from tallyhouse.sources.parquet import read_tables
from tests.support import (
    assert_same_rows,
    list_part_files,
    rows_read,
    run_command,
    collect_tuples,
)

INPUT_FILES = {
    "account.csv": """\
1;10;MONTHLY;930101
2;10;WEEKLY;930215
2;10;WEEKLY;930215
3;2;MONTHLY;940301
3;30;MONTHLY;940301
4;;MONTHLY;950101
5;40;MONTHLY;960101
6;50;MONTHLY;970101
;60;MONTHLY;970102
""",
    "loan.csv": """\
1;1;940101;1000;10;100;A
2;2;940201;4000;20;200;A
3;3;950101;600;12;50;B
4;4;960101;300;12;25;C
5;99;960201;900;12;75;C
6;5;970101;?;12;10;D
7;1;970201;;12;10;A
8;;970301;1200;12;100;A
""",
    "trans.csv": """\
1;1;930105;PRIJEM;CASH;700;700;;;;
2;1;930106;PRJIEM;PRJIEM;50.5;750.5;FEE;B1;AB;12345678
3;3;940305;prjiem;CASH;20;20;;;;
4;99;940306;PRJIEM;CASH;30;30;;;;
5;;940307;PRIJEM;CASH;40;40;;;;
6;2;940308;;CASH;?;-5;;;;
7;1;940309;DEBIT;CARD;10;740.5;;;;
7;1;940309;DEBIT;CARD;10;740.5;;;;
8;4;950105;"PRJIEM ";"a;b";10;10;;;;2147483648
9;5;960105;PRJIEM
""",
}
EXPECTED_CLEANED_ROWS = [
    (1, 1, "930105", "PRIJEM", "CASH", 700.0, 700.0, None, None, None, None),
    (1, 2, "930106", "PRIJEM", "PRJIEM", 50.5, 750.5, "FEE", "B1", "AB", 12345678),
    (3, 3, "940305", "prjiem", "CASH", 20.0, 20.0, None, None, None, None),
    (2, 6, "940308", None, "CASH", None, -5.0, None, None, None, None),
    (1, 7, "940309", "DEBIT", "CARD", 10.0, 740.5, None, None, None, None),
    (1, 7, "940309", "DEBIT", "CARD", 10.0, 740.5, None, None, None, None),
    (4, 8, "950105", "PRJIEM ", "a;b", 10.0, 10.0, None, None, None, 2147483648),
    (5, 9, "960105", "PRIJEM", None, None, None, None, None, None, None),
]
EXPECTED_REPORT_LINES = [";800.0", "2;600.0", "10;3000.0", "30;600.0", "40;"]


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "input"
    folder.mkdir()
    for table in EXTRACTS.values():
        header = ";".join(table.columns)
        (folder / table.file_name).write_text(
            f"{header}\n{INPUT_FILES.get(table.file_name, '')}"
        )
    return folder


@pytest.fixture
def outbox(tmp_path):
    return tmp_path / "output"


def assert_published(spark, output_dir):
    assert_same_rows(
        read_outputs(spark, output_dir)["transactions"], EXPECTED_CLEANED_ROWS
    )
    assert read_report_lines(output_dir) == EXPECTED_REPORT_LINES


def read_report_lines(output_dir):
    files = [
        file.read_text().splitlines()
        for file in list_part_files(output_dir / REPORT_FOLDER)
    ]
    assert {lines[0] for lines in files} == {"district_id;average_amount"}
    return [line for lines in files for line in lines[1:]]


def test_job_publishes_both_outputs_and_is_idempotent(spark, inbox, outbox):
    for _ in range(2):
        assert run_job(spark, inbox.as_uri(), outbox.as_uri()) == JobResult("success")
        assert_published(spark, outbox)
    for file in list_part_files(outbox / CLEANED_FOLDER):
        first_column = pq.read_metadata(file).row_group(0).column(0)
        assert (first_column.path_in_schema, first_column.compression) == (
            "account_id",
            "GZIP",
        )


@pytest.mark.usefixtures("as_if_huge")
def test_transactions_csv_is_read_once_without_broadcast_joins(
    spark, inbox, outbox, monkeypatch
):
    def delete_csv_and_clean(transactions_df, accounts_df):
        (inbox / "trans.csv").unlink()
        return clean(transactions_df, accounts_df)

    monkeypatch.setattr("tallyhouse.plans.batch.job.clean", delete_csv_and_clean)
    assert run_job(spark, inbox, outbox) == JobResult("success")
    assert_published(spark, outbox)


def test_large_account_file_does_not_trigger_extra_transaction_scan(
    spark, inbox, outbox, tmp_path
):
    n_dormant_accounts = 2000
    n_orphan_transactions = 20_000
    with (inbox / "account.csv").open("a") as file:
        file.writelines(
            f"{1000 + n};?;{'MONTHLY ' * 12};930101\n"
            for n in range(n_dormant_accounts)
        )
    with (inbox / "trans.csv").open("a") as file:
        file.writelines(
            f"{1000 + n};99;930105;DEBIT\n" for n in range(n_orphan_transactions)
        )
    with (
        overridden_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}),
        rows_read(spark, tmp_path) as counts,
    ):
        assert run_job(spark, inbox, outbox) == JobResult("success")
    assert sum(counts) < 2 * n_orphan_transactions
    assert_published(spark, outbox)


@pytest.mark.usefixtures("as_if_huge")
def test_empty_accounts_yield_no_transactions_and_null_loan_districts(
    spark, inbox, outbox
):
    (inbox / "account.csv").write_text("account_id;district_id;frequency;date\n")
    assert run_job(spark, inbox, outbox) == JobResult("success")
    assert read_outputs(spark, outbox)["transactions"].isEmpty()
    assert read_report_lines(outbox) == [f";{8000 / 6}"]


def test_missing_input_file_fails_job_before_any_write(spark, inbox, outbox):
    (inbox / "card.csv").unlink()
    result = run_job(spark, inbox, outbox)
    assert result.status == "error" and "card.csv" in result.message
    assert not outbox.exists()


def test_first_output_is_preserved_when_second_write_fails(spark, inbox, outbox):
    outbox.mkdir()
    (outbox / "aggregations").write_text("a file where the report's folder belongs")
    result = run_job(spark, inbox, outbox)
    assert result.status == "error" and result.message
    assert list(read_outputs(spark, outbox)) == ["transactions"]

    (outbox / "aggregations").unlink()
    assert run_job(spark, inbox, outbox).status == "success"
    assert_published(spark, outbox)


def test_cleaning_is_idempotent_and_row_counts_reconcile(spark, messy_book):
    transactions_df, accounts_df = read_tables(
        spark, messy_book, "transactions", "accounts"
    )
    cleaned_df = clean(transactions_df, accounts_df)
    assert_same_rows(clean(cleaned_df, accounts_df), collect_tuples(cleaned_df))
    assert (
        cleaned_df.count()
        + get_rejected_transactions(transactions_df, accounts_df).count()
        == transactions_df.count()
    )


def test_district_averages_match_mean_of_joined_loans(spark, messy_book, table):
    loans_df, accounts_df = read_tables(spark, messy_book, "loans", "accounts")
    loans_df = loans_df.union(
        table("loans", {"account_id": 99, "amount": float("nan")})
    )
    expected_df = mean_by(
        join_loan_districts(loans_df, accounts_df), ["district_id"], "amount", "mean"
    )
    assert_same_rows(
        compute_district_averages(loans_df.repartition(5), accounts_df).drop("loans"),
        collect_tuples(expected_df),
    )


def test_cli_runs_jobs_on_loaded_extracts(spark, inbox, outbox, tmp_path, capsys):
    assert run_command(spark, "batch", inbox, tmp_path / "nightly") == 0
    assert json.loads(capsys.readouterr().out) == {"status": "success"}

    assert run_command(spark, "load", inbox, tmp_path / "book") == 0
    for job in ("clean_transactions", "avg_loan_by_district", "distinct_accounts"):
        assert run_command(spark, "run", job, tmp_path / "book", outbox) == 0
    assert_published(spark, outbox)
    assert spark.read.parquet(str(outbox / "distinct_accounts")).count() == 7


def test_cli_lists_all_jobs(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )


def test_documentation_lists_all_jobs():
    text = (Path(tallyhouse.__file__).parents[1] / "JOBS.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in get_all_jobs() if f"`{name}`" not in text] == []


def test_failed_batch_exits_with_error_code(tmp_path, outbox):
    command = [
        sys.executable,
        "-m",
        "tallyhouse",
        "--master",
        "local[1]",
        "batch",
        tmp_path,
        outbox,
    ]
    project_root = Path(tallyhouse.__file__).parents[1]
    result = subprocess.run(
        command, cwd=project_root, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 1
    assert json.loads(result.stdout.splitlines()[-1])["status"] == "error"
