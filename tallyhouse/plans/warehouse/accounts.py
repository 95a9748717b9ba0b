"""Account CDC updates: the current account table, its history, and downstream output refreshes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions.dates import ceil_to_utc_date, month_start
from tallyhouse.operators.aggregates import distinct_keys, latest_per_key, union_by_name
from tallyhouse.operators.joins import (
    join_as_of,
    drop_null_rows,
    lookup_join,
    salted_lookup_join,
)
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.operators.sizes import materialize_for_size_stats
from tallyhouse.plans.batch.cleaning import CLEANED_COLUMNS
from tallyhouse.plans.batch.loan_averages import (
    REPORT_FOLDER,
    compute_district_averages,
    write_averages_report,
    compare_district_averages,
)
from tallyhouse.plans.ledger import (
    ACCOUNT_KEY,
    correct_transaction_types,
    cash_flow_aggregates,
    cash_flow_rollup_aggregates,
    get_home_districts,
    get_known_account_flags,
    filter_valid_dates,
)
from tallyhouse.sources.catalog import ACCOUNTS
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.parquet import read_tables, write_parquet
from tallyhouse.workspace import output_path

CURRENT_FOLDER = "tables/current-accounts"
HISTORY_FOLDER = "tables/account-history"
REFRESH_FOLDER = "aggregations/avg-loan-by-district-changes"

# Ordering columns for updates to the same account; the highest value takes precedence.
UPDATE_ORDER = ["changed_at", "update_id"]


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each account."""
    return latest_per_key(
        drop_null_rows(updates, *ACCOUNT_KEY), ACCOUNT_KEY, UPDATE_ORDER
    )


def get_current_accounts(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the accounts with all updates applied. Accounts without updates are unchanged."""
    unchanged = lookup_join(
        accounts, distinct_keys(updates, ACCOUNT_KEY), ACCOUNT_KEY, "left_anti"
    )
    upserts = get_latest_updates(updates).where(~_is_removal())
    return unchanged.unionByName(upserts.select(*accounts.columns))


def open_account_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the keyed table at ``path`` that holds the latest state of each account."""
    return KeyedTable(spark, path, ACCOUNT_KEY, UPDATE_ORDER)


def load_accounts(table: KeyedTable, accounts: DataFrame) -> None:
    """Load the extract into a table from :func:`open_account_table`. Any update overrides it."""
    null_ordering = {
        "changed_at": F.lit(None).cast("timestamp"),
        "update_id": F.lit(None).cast("bigint"),
    }
    table.load(accounts.withColumns(null_ordering))


def merge_updates(table: KeyedTable, updates: DataFrame) -> None:
    """Merge inserts, updates and deletes into a table from :func:`open_account_table`."""
    table.merge(
        get_latest_updates(updates), _is_removal(), [*ACCOUNTS.columns, *UPDATE_ORDER]
    )


def build_account_history(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each account's district and frequency.

    The version from the extract has a null ``valid_from``, and the current one a null ``valid_to``.
    A delete closes a version without opening a new one; an update that changes neither value is
    ignored.
    """
    tracked_columns = ["removed", "district_id", "frequency"]
    nulls_last = F.struct(
        F.isnull("district_id"), "district_id", F.isnull("frequency"), "frequency"
    )
    initial_versions = (
        drop_null_rows(accounts, *ACCOUNT_KEY)
        .groupBy(*ACCOUNT_KEY)
        .agg(F.min(nulls_last).alias("first"))
        .select(
            *ACCOUNT_KEY,
            F.lit(False).alias("removed"),
            "first.district_id",
            "first.frequency",
        )
    )
    changes = (
        latest_per_key(
            drop_null_rows(updates, *ACCOUNT_KEY),
            [*ACCOUNT_KEY, "changed_at"],
            ["update_id"],
        )
        .withColumn("removed", _is_removal())
        .select(*ACCOUNT_KEY, "changed_at", *tracked_columns)
    )
    return (
        OrderedGroups.of(
            union_by_name([initial_versions, changes]), ACCOUNT_KEY, ["changed_at"]
        )
        .with_previous("previous", *tracked_columns)
        .where(~F.struct(*tracked_columns).eqNullSafe(F.col("previous")))
        .with_next("next", "changed_at")
        .rows.where(~F.col("removed"))
        .select(
            *ACCOUNT_KEY,
            F.col("changed_at").alias("valid_from"),
            F.col("next.changed_at").alias("valid_to"),
            "district_id",
            "frequency",
        )
    )


def compute_cleaning_delta(
    transactions: DataFrame, accounts: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the transactions ``added`` to or ``removed`` from the cleaned set by the updates."""
    membership_changes = (
        get_latest_updates(updates.select(*ACCOUNT_KEY, "change_kind", *UPDATE_ORDER))
        .join(get_known_account_flags(accounts), ACCOUNT_KEY, "left")
        .where(_is_removal() == F.col("known").isNotNull())
        .select(
            *ACCOUNT_KEY,
            F.when(_is_removal(), "removed").otherwise("added").alias("effect"),
        )
    )
    affected = salted_lookup_join(
        transactions,
        materialize_for_size_stats(membership_changes),
        ACCOUNT_KEY,
        "inner",
    )
    return correct_transaction_types(affected).select(*CLEANED_COLUMNS, "effect")


def compute_cash_flow_by_district(
    transactions: DataFrame, accounts: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate monthly transaction counts, credits and debits by start-of-day account district.

    Deletes do not change an account's district. Before its first update, its home district applies.
    """
    daily_totals = (
        filter_valid_dates(transactions)
        .groupBy(*ACCOUNT_KEY, "booked_on")
        .agg(*cash_flow_aggregates())
    )
    district_updates = updates.where(~_is_removal()).select(
        *ACCOUNT_KEY,
        ceil_to_utc_date("changed_at").alias("booked_on"),
        "district_id",
        *UPDATE_ORDER,
    )
    daily_updates = latest_per_key(
        district_updates, [*ACCOUNT_KEY, "booked_on"], UPDATE_ORDER
    ).drop(*UPDATE_ORDER)
    as_of_update = F.col("move")
    district = F.when(as_of_update.isNotNull(), as_of_update.district_id).otherwise(
        F.col("district_id")
    )
    return (
        join_as_of(daily_totals, daily_updates, ACCOUNT_KEY, "booked_on", "move")
        .join(get_home_districts(accounts), ACCOUNT_KEY)
        .groupBy(
            district.alias("district_id"), month_start("booked_on").alias("month_start")
        )
        .agg(*cash_flow_rollup_aggregates())
    )


def upsert_accounts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the account table, merge the updates into it, and return the result."""
    accounts, updates = read_tables(spark, data_dir, "accounts", "account_updates")
    table = open_account_table(spark, output_path(spark, output_root, CURRENT_FOLDER))
    load_accounts(table, accounts)
    merge_updates(table, updates)
    return table.read().drop("update_id")


def account_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the versions of every account with their validity periods."""
    versions = build_account_history(
        *read_tables(spark, data_dir, "accounts", "account_updates")
    )
    return write_parquet(
        versions, output_path(spark, output_root, HISTORY_FOLDER), "snappy"
    )


def cleaned_transactions_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transactions that account updates add to or remove from the cleaned set."""
    tables = read_tables(spark, data_dir, "transactions", "accounts", "account_updates")
    return compute_cleaning_delta(*tables)


def refresh_avg_loan_by_district(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Republish the district averages after account updates, and write an old/new comparison."""
    loans, accounts, updates = read_tables(
        spark, data_dir, "loans", "accounts", "account_updates"
    )
    old_averages = compute_district_averages(loans, accounts)
    new_averages = compute_district_averages(
        loans, get_current_accounts(accounts, updates)
    )
    path = output_path(spark, output_root, REFRESH_FOLDER)
    comparison = write_parquet(
        compare_district_averages(old=old_averages, new=new_averages), path
    )
    report = comparison.where(F.col("new_loans") > 0).withColumnRenamed(
        "new_average", "average_amount"
    )
    write_averages_report(report, output_path(spark, output_root, REPORT_FOLDER))
    return comparison


def district_cash_flow_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cash flow by district and month, using each account's point-in-time district."""
    tables = read_tables(spark, data_dir, "transactions", "accounts", "account_updates")
    return compute_cash_flow_by_district(*tables)


def _is_removal() -> Column:
    return F.col("change_kind") == codes.CDC_DELETE
