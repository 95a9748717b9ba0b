"""Cleaned transaction outputs: deduplication, monthly partitioning, CDC merge and CSV export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions.dates import may_be_in_months, parse_date
from tallyhouse.operators.aggregates import latest_per_key
from tallyhouse.operators.joins import drop_null_rows, salted_lookup_join
from tallyhouse.operators.ordered import sort_with_tiebreaker
from tallyhouse.operators.sizes import materialize_for_size_stats
from tallyhouse.plans.batch.cleaning import CLEANED_COLUMNS, read_cleaned
from tallyhouse.plans.ledger import (
    ACCOUNT_KEY,
    correct_transaction_types,
    get_known_account_flags,
)
from tallyhouse.sources.catalog import TRANSACTIONS
from tallyhouse.sources.delimited import write_delimited
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.parquet import read_tables, write_parquet, write_partitioned
from tallyhouse.sources.paths import list_names
from tallyhouse.workspace import output_path

UNIQUE_FOLDER = "tables/unique-transactions"
MONTHLY_FOLDER = "tables/transactions-by-month"
CURRENT_FOLDER = "tables/current-transactions"
EXPORT_FOLDER = "exports/transactions.csv"

UNKNOWN_MONTH = "unknown"

# Ordering columns for feed messages about the same transaction; the highest value takes precedence.
MESSAGE_ORDER = ["posted_at", "feed_id"]


def deduplicate_by_id(transactions: DataFrame) -> DataFrame:
    """Keep one whole row per non-null ``trans_id``, with its occurrence count in ``copies``.

    The row with the fewest nulls is kept; ties are broken in ascending order, nulls last. Duplicates
    are rare, so duplicate ids are first found from the key columns and only their rows are ranked.
    """
    columns = [name for name in TRANSACTIONS.columns if name != "trans_id"]
    sort_keys = [sum(F.isnull(name).cast("int") for name in columns).alias("nulls")]
    for name in columns:
        sort_keys += [F.isnull(name).alias(f"{name}_is_null"), F.col(name)]
    df = drop_null_rows(transactions, "trans_id")
    key = ["trans_id"]
    duplicate_ids = materialize_for_size_stats(
        df.groupBy(*key).count().where(F.col("count") > 1).select(*key)
    )
    unique_rows = salted_lookup_join(df, duplicate_ids, key, "left_anti").select(
        *key, *columns, F.lit(1)
    )
    return (
        salted_lookup_join(df, duplicate_ids, key, "left_semi")
        .groupBy(*key)
        .agg(F.min(F.struct(*sort_keys)).alias("best"), F.count("*").alias("copies"))
        .select(*key, *(f"best.{name}" for name in columns), "copies")
        .union(unique_rows)
    )


def with_booking_month(transactions: DataFrame) -> DataFrame:
    """Add ``booked_on``, parsed from any supported date format, and ``booking_month`` as yyyy-MM."""
    month = F.substring(F.col("booked_on").cast("string"), 1, len("yyyy-MM"))
    return transactions.withColumn("booked_on", parse_date("date")).withColumn(
        "booking_month", F.coalesce(month, F.lit(UNKNOWN_MONTH))
    )


def load_all_months(cleaned: DataFrame, path: str) -> str | None:
    """Overwrite the table at ``path``, partitioned by month, and return its latest month, if any."""
    write_partitioned(with_booking_month(cleaned), path, "booking_month")
    months = {name.partition("=")[2] for name in list_names(cleaned.sparkSession, path)}
    return max(months - {"", UNKNOWN_MONTH}, default=None)


def filter_by_months(cleaned: DataFrame, months: Sequence[str]) -> DataFrame:
    """Apply :func:`with_booking_month` and filter to ``months``, with predicate pushdown if possible."""
    if UNKNOWN_MONTH not in months:
        cleaned = cleaned.where(may_be_in_months("date", months))
    return with_booking_month(cleaned).where(F.col("booking_month").isin(list(months)))


def reload_months(cleaned: DataFrame, path: str, months: Sequence[str]) -> DataFrame:
    """Overwrite the ``months`` partitions that have rows in ``cleaned``, and return the full table."""
    df = filter_by_months(cleaned, months)
    return write_partitioned(df, path, "booking_month", keep_other_partitions=True)


def open_transaction_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the keyed table at ``path`` that holds the latest state of each transaction."""
    return KeyedTable(spark, path, ["trans_id"], MESSAGE_ORDER)


def load_transactions(
    table: KeyedTable, cleaned: DataFrame, *, upcoming: DataFrame | None = None
) -> None:
    """Load the cleaned extract into a table from :func:`open_transaction_table`.

    Any feed message takes precedence over the loaded row.
    """
    provenance = {
        "origin": F.lit("extract"),
        "posted_at": F.lit(None).cast("timestamp"),
        "feed_id": F.lit(None).cast("bigint"),
    }
    table.load(cleaned.withColumns(provenance), upcoming=upcoming)


def with_known_flag(
    messages: DataFrame, accounts: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Add a ``known`` flag, which is null unless the message's account is in ``accounts``."""
    return salted_lookup_join(
        messages, get_known_account_flags(accounts), ACCOUNT_KEY, probe=probe
    )


def merge_feed(
    table: KeyedTable,
    feed: DataFrame,
    accounts: DataFrame | None,
    label: str = "changes",
    *,
    upcoming: DataFrame | None = None,
    announced: bool = False,
) -> None:
    """Merge inserts, updates and deletes into a table from :func:`open_transaction_table`.

    Cleaning rules still apply: an update that assigns a transaction to an unknown account deletes it.
    ``upcoming`` and ``announced`` are for a series of merges, as in :meth:`KeyedTable.merge`.
    To look up accounts once per series, call :func:`with_known_flag` and pass None for ``accounts``.
    """
    messages = drop_null_rows(feed, "trans_id")
    if accounts is not None:
        latest_messages = latest_per_key(messages, ["trans_id"], MESSAGE_ORDER)
        messages = with_known_flag(latest_messages, accounts, probe=feed)
    table.merge(
        correct_transaction_types(messages).withColumn("origin", F.lit("feed")),
        removed=(F.col("change_kind") == codes.CDC_DELETE) | F.col("known").isNull(),
        columns=[*CLEANED_COLUMNS, "origin", *MESSAGE_ORDER],
        label=label,
        upcoming=upcoming,
        announced=announced,
    )


def deduplicate_transactions(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the cleaned transactions, deduplicated by id."""
    deduplicated = deduplicate_by_id(read_cleaned(spark, data_dir))
    return write_parquet(
        deduplicated, output_path(spark, output_root, UNIQUE_FOLDER), "snappy"
    )


def publish_transactions_by_month(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write cleaned transactions partitioned by month, then reload the latest, still open month."""
    cleaned = read_cleaned(spark, data_dir)
    path = output_path(spark, output_root, MONTHLY_FOLDER)
    latest_month = load_all_months(cleaned, path)
    return reload_months(cleaned, path, [latest_month] if latest_month else [])


def merge_transaction_feed(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the cleaned extract, merge the transaction feed into it, and return the merged table."""
    table = open_transaction_table(
        spark, output_path(spark, output_root, CURRENT_FOLDER)
    )
    load_transactions(table, read_cleaned(spark, data_dir))
    merge_feed(table, *read_tables(spark, data_dir, "transaction_feed", "accounts"))
    return table.read().drop(*MESSAGE_ORDER)


def export_transactions_csv(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export the cleaned transactions as delimited text, sorted by account and id across files."""
    sorted_df = sort_with_tiebreaker(
        read_cleaned(spark, data_dir), ["account_id", "trans_id"]
    )
    return write_delimited(sorted_df, output_path(spark, output_root, EXPORT_FOLDER))
