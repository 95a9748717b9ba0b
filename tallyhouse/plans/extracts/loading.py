"""Load raw extracts into typed tables. Malformed lines are kept, with nulls for invalid fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import column_profile, union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import EXTRACTS, Table
from tallyhouse.sources.delimited import load_extract, load_extracts
from tallyhouse.sources.landing import land_extracts
from tallyhouse.sources.parquet import read_table, table_path, write_parquet
from tallyhouse.sources.paths import qualify_uri, resolve
from tallyhouse.workspace import unique_folder_path

COMPLETENESS_REPORT_FOLDER = "reports/extract-fill"


def ingest_extract_files(
    spark: SparkSession, input_root: str, output_root: str
) -> DataFrame:
    """Load the eight files under ``input_root`` into typed tables and report column completeness.

    Existing tables are overwritten. ``output_root`` can then be used as any job's ``data_dir``.
    """
    extracts = load_extracts(spark, input_root)

    def write_and_profile(table_name: str) -> DataFrame:
        written_df = write_parquet(
            extracts[table_name], table_path(output_root, table_name)
        )
        return _build_completeness_report(EXTRACTS[table_name], written_df)

    return union_by_name(run_concurrently(spark, write_and_profile, extracts))


def load_extract_catalog(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Land the raw lines as files, then write all eight tables and a report of their null counts."""
    input_root = unique_folder_path(spark, "extracts")
    land_extracts(read_table(spark, data_dir, "extract_lines"), input_root)
    output_root = output_root or unique_folder_path(spark, "output")
    report = ingest_extract_files(spark, input_root, output_root)
    return write_parquet(
        report.coalesce(1), resolve(output_root, COMPLETENESS_REPORT_FOLDER)
    )


def scan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and read the accounts extract."""
    return _land_and_read(spark, data_dir, "accounts")


def scan_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and read the cards extract."""
    return _land_and_read(spark, data_dir, "cards")


def scan_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and read the clients extract."""
    return _land_and_read(spark, data_dir, "clients")


def scan_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and read the dispositions extract (clients' access rights to accounts)."""
    return _land_and_read(spark, data_dir, "dispositions")


def scan_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and read the districts extract."""
    return _land_and_read(spark, data_dir, "districts")


def scan_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and read the loans extract."""
    return _land_and_read(spark, data_dir, "loans")


def scan_payment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and read the standing orders extract."""
    return _land_and_read(spark, data_dir, "orders")


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and read the transactions extract."""
    return _land_and_read(spark, data_dir, "transactions")


def _land_and_read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    input_root = qualify_uri(spark, unique_folder_path(spark, "extracts"))
    land_extracts(
        read_table(spark, data_dir, "extract_lines"), input_root, [table_name]
    )
    return load_extract(spark, input_root, table_name)


def _build_completeness_report(table: Table, df: DataFrame) -> DataFrame:
    profile = column_profile(
        df,
        table.columns,
        ordinal=lambda column: F.lit(table.columns.index(column) + 1),
        data_type=lambda column: F.lit(table.types[column]),
    )
    return profile.select(
        F.lit(table.name).alias("table_name"),
        "column_name",
        "ordinal",
        "data_type",
        "row_count",
        "null_count",
    )
