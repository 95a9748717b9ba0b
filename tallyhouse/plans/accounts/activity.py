"""Account activity reports: dormancy, cohort retention and branch activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions.dates import month_index, month_start, parse_iso_date
from tallyhouse.operators.aggregates import distinct_keys
from tallyhouse.operators.joins import drop_null_rows, lookup_join
from tallyhouse.plans.ledger import (
    ACCOUNT_KEY,
    REPORTING_DAY,
    cash_flow_aggregates,
    cash_flow_rollup_aggregates,
    get_opening_dates,
    filter_valid_dates,
)
from tallyhouse.sources.parquet import read_tables


def find_dormant_accounts(
    accounts: DataFrame,
    transactions: DataFrame,
    as_of: date = REPORTING_DAY,
    min_days: int = 180,
) -> DataFrame:
    """Return accounts with no customer activity for at least ``min_days`` on the ``as_of`` date.

    Bank-initiated fees and interest do not count as activity. An account that was never used is
    idle from its opening date, and is included with null ``idle_days`` if that date is unknown.
    """
    purpose = F.col("k_symbol")
    is_customer_initiated = purpose.isNull() | ~purpose.isin(
        *codes.BANK_INITIATED_PURPOSES
    )
    last_activity = (
        filter_valid_dates(transactions.where(is_customer_initiated))
        .where(F.col("booked_on") <= as_of)
        .groupBy(*ACCOUNT_KEY)
        .agg(F.max("booked_on").alias("last_used_on"))
    )
    idle_days = F.datediff(F.lit(as_of), F.coalesce("last_used_on", "opened_on"))
    return (
        get_opening_dates(accounts)
        .join(last_activity, ACCOUNT_KEY, "left")
        .where(idle_days.isNull() | (idle_days >= min_days))
        .select(*ACCOUNT_KEY, "last_used_on", idle_days.alias("idle_days"))
    )


def compute_cohort_retention(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute each opening-month cohort's share of active accounts per month, from opening on."""
    cohorts = drop_null_rows(get_opening_dates(accounts), "opened_on").select(
        *ACCOUNT_KEY, month_start("opened_on").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    months_since = F.col("month") - month_index("cohort_month")
    return (
        filter_valid_dates(transactions)
        .select(*ACCOUNT_KEY, month_index("booked_on").alias("month"))
        .distinct()
        .join(cohorts, ACCOUNT_KEY)
        .where(months_since >= 0)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_accounts"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "active_accounts")
        .withColumn("retention", F.col("active_accounts") / F.col("cohort_size"))
    )


def build_branch_cube(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cube transaction counts, exact distinct accounts and amounts by branch, operation and year.

    Rolled-up dimensions are null. The ``rolled_up`` bitmask distinguishes them from null values: 4
    for branch, 2 for operation and 1 for year. Transactions are pre-aggregated per account, so the
    cube's eightfold row expansion applies to the aggregates rather than to raw transactions.
    """
    dimensions = ["branch", "operation", "booking_year"]
    account_totals = (
        transactions.withColumn("booking_year", F.year(parse_iso_date("date")))
        .groupBy(*ACCOUNT_KEY, *dimensions)
        .agg(*cash_flow_aggregates())
    )
    return (
        lookup_join(
            account_totals,
            distinct_keys(accounts, ACCOUNT_KEY),
            ACCOUNT_KEY,
            "left_semi",
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.count_distinct("account_id").alias("accounts"),
            *cash_flow_rollup_aggregates(),
        )
        .select("rolled_up", *dimensions, "bookings", "accounts", "credits", "debits")
    )


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts with no customer activity for at least 180 days."""
    return find_dormant_accounts(
        *read_tables(spark, data_dir, "accounts", "transactions")
    )


def account_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly account retention by opening-month cohort."""
    return compute_cohort_retention(
        *read_tables(spark, data_dir, "accounts", "transactions")
    )


def branch_activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cleaned transactions by every combination of branch, operation and year."""
    return build_branch_cube(*read_tables(spark, data_dir, "transactions", "accounts"))
