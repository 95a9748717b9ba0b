"""Data retention: expiring old ledger versions and purging closed accounts."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions.dates import month_start, to_utc_date, parse_iso_date
from tallyhouse.operators.aggregates import distinct_keys, union_by_name
from tallyhouse.operators.joins import drop_null_rows, lookup_join, salted_lookup_join
from tallyhouse.plans.batch.cleaning import read_cleaned
from tallyhouse.plans.ledger import (
    ACCOUNT_KEY,
    cash_flow_aggregates,
    cash_flow_rollup_aggregates,
)
from tallyhouse.plans.warehouse.accounts import get_latest_updates
from tallyhouse.plans.warehouse.transactions import (
    load_transactions,
    merge_feed,
    open_transaction_table,
    with_known_flag,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.keyed_table import NEXT_MERGE_COLUMN, KeyedTable
from tallyhouse.sources.parquet import (
    read_table,
    read_tables,
    table_path,
    write_parquet,
)
from tallyhouse.workspace import ScratchSpace, output_path

VERSIONS_FOLDER = "tables/ledger-versions"
PURGED_FOLDER = "tables/purged-book"

# The delete key for each table. Dispositions are purged last: they determine which cards and
# clients to delete, so an interrupted purge can find the same rows on retry.
_PURGE_KEY_BY_TABLE = {
    "cards": "disp_id",
    "clients": "client_id",
    "accounts": "account_id",
    "loans": "account_id",
    "orders": "account_id",
    "transactions": "account_id",
    "dispositions": "account_id",
}
_PURGE_REPORT_SCHEMA = "table_name string, rows_before long, rows_removed long, rows_after long, rows_masked long"
_VERSION_REPORT_SCHEMA = (
    "version_day date, month_start date, bookings long, credits double, debits double"
)


def merge_daily_versions(
    ledger: KeyedTable,
    feed: DataFrame,
    accounts: DataFrame,
    extract: DataFrame | None = None,
) -> list[date]:
    """Create a ledger version for each UTC day on which messages arrived, and return those days.

    The first merge partitions transactions by the day they next change, so the ledger is fully
    rewritten at most once, regardless of the number of days or how scattered the corrections are.
    If a cleaned ``extract`` is given, it is loaded first and the load does the partitioning instead.
    """
    with ScratchSpace(feed.sparkSession, "feed-days") as scratch:
        dated_feed = feed.withColumn("day", to_utc_date("received_at"))
        dated_feed, messages_by_day = scratch.store_split(
            with_known_flag(dated_feed, accounts), "day"
        )
        days = sorted(day for (day,) in distinct_keys(dated_feed, ["day"]).collect())
        schedule, changes_by_previous_day = scratch.store_split(
            _get_change_days(dated_feed), "previous_day"
        )
        first_changes = schedule.where(F.isnull("previous_day"))
        if extract is not None:
            load_transactions(
                ledger,
                extract,
                upcoming=first_changes.select("trans_id", NEXT_MERGE_COLUMN),
            )
        for day in days:
            is_prepartitioned = extract is not None or day != days[0]
            next_changes = changes_by_previous_day.get(str(day), schedule.limit(0))
            if not is_prepartitioned:
                next_changes = next_changes.unionByName(
                    first_changes.where(F.col("day") > day)
                )
            upcoming = next_changes.select("trans_id", NEXT_MERGE_COLUMN)
            messages = messages_by_day.get(str(day), dated_feed.limit(0))
            merge_feed(
                ledger,
                messages,
                None,
                str(day),
                upcoming=upcoming,
                announced=is_prepartitioned,
            )
    return days


def read_ledger_as_of(
    ledger: KeyedTable, day: date, *, without: Collection[str] = ()
) -> DataFrame:
    """Read the ledger snapshot as of the end of ``day``. Fails if that version has expired.

    ``without`` excludes files that have already been read, as in :meth:`KeyedTable.read`.
    """
    return ledger.read(str(day), without=without)


def purge(spark: SparkSession, data_dir: str, updates: DataFrame) -> DataFrame:
    """Delete closed accounts from the tables in ``data_dir``, and return row counts per table.

    An account is closed if its latest update is a delete. It is retained while it has a loan that
    is not known to be repaid. Cards and clients are deleted with their last disposition, and purged
    account numbers are masked in other accounts' transfers. Tables are fully overwritten, so no old
    files remain.
    """
    tables = {name: read_table(spark, data_dir, name) for name in _PURGE_KEY_BY_TABLE}
    with ScratchSpace(spark, "purge", keep_on_error=True) as scratch:
        purge_ids = _find_ids_to_purge(tables, updates, scratch)

        def purge_table(name: str) -> tuple:
            df, key = tables[name], _PURGE_KEY_BY_TABLE[name]
            retained = salted_lookup_join(df, purge_ids[key], [key], "left_anti")
            retained = (
                _mask_counterparties(retained, purge_ids["account_id"], df)
                if name == "transactions"
                else retained
            )
            staged, rows_masked = scratch.store_measured(
                retained, F.count(_mask_flag(retained))
            )
            rows_before = df.count()
            rows_after = write_parquet(
                staged.select(*df.columns), table_path(data_dir, name)
            ).count()
            return name, rows_before, rows_before - rows_after, rows_after, rows_masked

        *other_tables, last_table = _PURGE_KEY_BY_TABLE
        counts = [
            *run_concurrently(spark, purge_table, other_tables),
            purge_table(last_table),
        ]
    return spark.createDataFrame(counts, _PURGE_REPORT_SCHEMA)


def expire_ledger_versions(
    spark: SparkSession, data_dir: str, output_root: str | None = None, keep: int = 7
) -> DataFrame:
    """Write daily ledger versions, retain the latest ``keep``, and report their monthly totals."""
    ledger = open_transaction_table(
        spark, output_path(spark, output_root, VERSIONS_FOLDER)
    )
    extract = read_cleaned(spark, data_dir)
    feed, accounts = read_tables(spark, data_dir, "transaction_feed", "accounts")
    days = merge_daily_versions(ledger, feed, accounts, extract)
    ledger.expire(keep)
    totals = [spark.createDataFrame([], _VERSION_REPORT_SCHEMA)]
    if days:
        totals.append(_compute_monthly_totals(ledger, days[-keep:]))
    return write_parquet(
        union_by_name(totals),
        output_path(spark, output_root, "reports/ledger-versions"),
    )


def purge_closed_accounts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Copy the source tables, purge closed accounts from the copies, and report the row counts."""
    purged_dir = output_path(spark, output_root, PURGED_FOLDER)

    def copy_table(name: str) -> None:
        write_parquet(
            read_table(spark, data_dir, name), table_path(purged_dir, name), "snappy"
        )

    run_concurrently(spark, copy_table, _PURGE_KEY_BY_TABLE)
    report = purge(spark, purged_dir, read_table(spark, data_dir, "account_updates"))
    return write_parquet(
        report.coalesce(1), output_path(spark, output_root, "reports/purge")
    )


def _get_change_days(dated_feed: DataFrame) -> DataFrame:
    """Return each ``day`` a transaction changes, with its merge label and ``previous_day``, if any."""
    previous_day = F.lag("day").over(Window.partitionBy("trans_id").orderBy("day"))
    changes = distinct_keys(drop_null_rows(dated_feed, "trans_id"), ["trans_id", "day"])
    return changes.withColumns(
        {"previous_day": previous_day, NEXT_MERGE_COLUMN: F.col("day").cast("string")}
    )


def _compute_monthly_totals(ledger: KeyedTable, days: list[date]) -> DataFrame:
    """Compute monthly totals per version in ``days``, aggregating files common to all only once."""
    shared_df, shared_files = ledger.read_shared([str(day) for day in days])
    version_dfs = [
        read_ledger_as_of(ledger, day, without=shared_files).withColumn(
            "day", F.lit(day)
        )
        for day in days
    ]
    daily_totals = (
        union_by_name([*version_dfs, shared_df])
        .groupBy("day", "date")
        .agg(*cash_flow_aggregates())
    )
    version_days = F.when(F.isnull("day"), F.lit(days)).otherwise(F.array("day"))
    return (
        daily_totals.withColumn("version_day", F.explode(version_days))
        .groupBy(
            "version_day", month_start(parse_iso_date("date")).alias("month_start")
        )
        .agg(*cash_flow_rollup_aggregates())
    )


def _find_ids_to_purge(
    tables: Mapping[str, DataFrame], updates: DataFrame, scratch: ScratchSpace
) -> dict[str, DataFrame]:
    """Return the ``account_id``, ``disp_id`` and ``client_id`` values to purge."""
    closed_accounts = (
        get_latest_updates(updates)
        .where(F.col("change_kind") == codes.CDC_DELETE)
        .select(*ACCOUNT_KEY)
    )
    unsettled_loans = tables["loans"].where(
        ~F.col("status").eqNullSafe(codes.LOAN_REPAID)
    )
    accounts = scratch.store(
        closed_accounts.join(
            distinct_keys(unsettled_loans, ACCOUNT_KEY), ACCOUNT_KEY, "left_anti"
        )
    )
    purge_ids = {"account_id": accounts}
    for key in ("disp_id", "client_id"):
        account_links = distinct_keys(tables["dispositions"], [key, *ACCOUNT_KEY])
        flagged = lookup_join(
            account_links, accounts.withColumn("goes", F.lit(True)), ACCOUNT_KEY
        )
        purge_flags = flagged.groupBy(key).agg(
            F.bool_and(F.isnotnull("goes")).alias("all_go")
        )
        purge_ids[key] = scratch.store(purge_flags.where("all_go").select(key))
    return purge_ids


def _mask_counterparties(
    transactions: DataFrame, accounts: DataFrame, probe: DataFrame
) -> DataFrame:
    """Null out counterparty account numbers found in ``accounts``, and set ``masked`` on those rows."""
    counterparties = accounts.select(F.lit(codes.OWN_BANK), *ACCOUNT_KEY, F.lit(True))
    join_keys = ["bank", "account"]
    flagged = salted_lookup_join(
        transactions, counterparties.toDF(*join_keys, "masked"), join_keys, probe=probe
    )
    return flagged.withColumn("account", F.when(F.isnull("masked"), F.col("account")))


def _mask_flag(df: DataFrame) -> Column:
    return F.col("masked") if "masked" in df.columns else F.lit(None)
