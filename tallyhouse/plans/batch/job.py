"""The end-to-end batch job, from the eight extract files to the two published outputs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import distinct_keys, union_by_name
from tallyhouse.operators.sizes import is_broadcastable
from tallyhouse.plans.batch.cleaning import CLEANED_COLUMNS, CLEANED_FOLDER, clean
from tallyhouse.plans.batch.loan_averages import (
    REPORT_FOLDER,
    compute_district_averages,
    write_averages_report,
)
from tallyhouse.plans.ledger import ACCOUNT_KEY
from tallyhouse.sources.catalog import TRANSACTIONS
from tallyhouse.sources.delimited import load_extracts, read_delimited
from tallyhouse.sources.landing import land_extracts
from tallyhouse.sources.parquet import read_table, write_parquet
from tallyhouse.sources.paths import is_complete, resolve
from tallyhouse.workspace import ScratchSpace, unique_folder_path

SUCCESS = "success"
ERROR = "error"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """Outcome of a job run: ``success``, or ``error`` with a message."""

    status: str
    message: str | None = None


def run_job(spark: SparkSession, input_root: str, output_root: str) -> JobResult:
    """Clean transactions and compute loan averages from the extract files under ``input_root``.

    If any of the eight files is missing, the job fails before writing anything. The cleaned
    transactions are written first and are not rolled back if the report fails. Each write
    overwrites its whole directory, so the job can safely be rerun after any failure.
    """
    try:
        extracts = load_extracts(spark, input_root)
        with ScratchSpace(spark, "accounts") as scratch:
            accounts = _prepare_account_districts(extracts["accounts"], scratch)
            _clean_and_write_transactions(
                extracts["transactions"], accounts, output_root
            )
            averages = compute_district_averages(extracts["loans"], accounts)
            write_averages_report(averages, resolve(output_root, REPORT_FOLDER))
    except Exception as error:
        _log.debug("The batch over %s failed.", input_root, exc_info=True)
        return JobResult(ERROR, str(error))
    return JobResult(SUCCESS)


def read_outputs(spark: SparkSession, output_root: str) -> dict[str, DataFrame]:
    """Read the ``transactions`` and ``loan_averages`` outputs, skipping any that are incomplete."""
    cleaned_path = resolve(output_root, CLEANED_FOLDER)
    report_path = resolve(output_root, REPORT_FOLDER)
    outputs = {}
    if is_complete(spark, cleaned_path):
        transactions = spark.read.schema(TRANSACTIONS.schema).parquet(cleaned_path)
        outputs["transactions"] = transactions.select(*CLEANED_COLUMNS)
    if is_complete(spark, report_path):
        schema = "district_id bigint, average_amount double"
        outputs["loan_averages"] = read_delimited(spark, report_path, schema)
    return outputs


def bank_batch_job(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Land the raw extract lines as files, run the batch and return the union of both outputs."""
    input_root = unique_folder_path(spark, "extracts")
    output_root = output_root or unique_folder_path(spark, "output")
    land_extracts(read_table(spark, data_dir, "extract_lines"), input_root)
    result = run_job(spark, input_root, output_root)
    if result.status != SUCCESS:
        raise RuntimeError(f"The batch failed: {result.message}")
    return union_by_name(
        df.select(F.lit(name).alias("output_name"), "*")
        for name, df in read_outputs(spark, output_root).items()
    )


def _prepare_account_districts(accounts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Select account and district IDs, materializing them if they appear too large to broadcast.

    The text file size is a poor estimate for the ID columns. Once materialized, they are often
    broadcastable, which lets the much larger transactions table be cleaned in a single pass.
    """
    account_districts = accounts.select(*ACCOUNT_KEY, "district_id")
    return (
        account_districts
        if is_broadcastable(distinct_keys(account_districts, ACCOUNT_KEY))
        else scratch.store(account_districts)
    )


def _clean_and_write_transactions(
    transactions: DataFrame, accounts: DataFrame, output_root: str
) -> None:
    """Clean and write the transactions, scanning the source text only once.

    If the accounts are too large to broadcast, cleaning scans the join key first. Text files would
    need a second full scan for that, so the rows are first staged in a columnar format.
    """
    with ScratchSpace(transactions.sparkSession, "batch") as scratch:
        if not is_broadcastable(distinct_keys(accounts, ACCOUNT_KEY)):
            transactions = scratch.store(transactions)
        write_parquet(
            clean(transactions, accounts), resolve(output_root, CLEANED_FOLDER)
        )
