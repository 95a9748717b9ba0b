"""Transaction and account transformations shared across reports.

A *cleaned* transaction belongs to a known account and has any misspelled type corrected. Per-account
reports aggregate before filtering out unknown accounts: the result is the same, and hot account
keys are reduced before the join, which avoids skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions import evaluate_once
from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.money import from_cents, sum_cents, to_cents
from tallyhouse.operators.aggregates import distinct_keys
from tallyhouse.operators.joins import drop_null_rows, semi_join_parent, lookup_join
from tallyhouse.operators.values import recode

ACCOUNT_KEY = ["account_id"]

# The last date covered by the extracts, and the default as-of date for reports.
REPORTING_DAY = date(2023, 12, 31)


def correct_transaction_types(transactions: DataFrame) -> DataFrame:
    """Correct the misspelled credit code in the ``type`` column only."""
    return recode(transactions, codes.TYPE_CORRECTIONS, ["type"])


def filter_by_known_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Filter a source table to the rows whose ``account_id`` exists in ``accounts``."""
    return semi_join_parent(df, accounts, ACCOUNT_KEY)


def select_distinct_for_known_accounts(
    df: DataFrame, accounts: DataFrame, *columns: str
) -> DataFrame:
    """Return the distinct values of ``columns`` for each known account."""
    distinct_values = distinct_keys(df, [*ACCOUNT_KEY, *columns])
    return lookup_join(
        distinct_values, distinct_keys(accounts, ACCOUNT_KEY), ACCOUNT_KEY, "left_semi"
    )


def filter_summary_by_known_accounts(
    summary_df: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Like :func:`filter_by_known_accounts`, for aggregated data with few rows per account.

    There are no hot keys, so this uses a plain join, which can share its shuffle with a window
    partitioned by account.
    """
    return summary_df.join(
        distinct_keys(accounts, ACCOUNT_KEY), ACCOUNT_KEY, "left_semi"
    )


def filter_windowed_by_known_accounts(
    windowed_df: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Like :func:`filter_by_known_accounts`, for the few rows left after a window and a filter.

    Uses an inner join because Spark would push a semi join below the window and apply it to all rows.
    """
    return lookup_join(
        windowed_df, distinct_keys(accounts, ACCOUNT_KEY), ACCOUNT_KEY, "inner"
    )


def get_known_account_flags(accounts: DataFrame) -> DataFrame:
    """Return distinct account ids with a ``known`` flag, null for unmatched ids after a left join."""
    return distinct_keys(accounts, ACCOUNT_KEY).withColumn("known", F.lit(True))


def filter_valid_dates(df: DataFrame, output_column: str = "booked_on") -> DataFrame:
    """Parse ``date`` into ``output_column`` and drop rows without a valid date."""
    return drop_null_rows(
        df.withColumn(output_column, evaluate_once(parse_iso_date("date"))),
        output_column,
    )


def get_home_districts(accounts: DataFrame) -> DataFrame:
    """Return one ``district_id`` per account, taking the minimum if its rows conflict."""
    min_district_id = F.min("district_id").alias("district_id")
    return (
        drop_null_rows(accounts, *ACCOUNT_KEY)
        .groupBy(*ACCOUNT_KEY)
        .agg(min_district_id)
    )


def with_home_district(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the home ``district_id`` of each row's account; null if the account is unknown."""
    return lookup_join(df, get_home_districts(accounts), ACCOUNT_KEY)


def get_opening_dates(accounts: DataFrame) -> DataFrame:
    """Return each account's earliest valid date as ``opened_on``, or null if it has none."""
    opened_on = F.min(parse_iso_date("date")).alias("opened_on")
    return drop_null_rows(accounts, *ACCOUNT_KEY).groupBy(*ACCOUNT_KEY).agg(opened_on)


def is_credit() -> Column:
    """Return a predicate that matches credits, before or after type correction."""
    return _has_type(codes.CREDIT)


def is_debit() -> Column:
    """Return a predicate that matches debits, before or after type correction."""
    return _has_type(codes.DEBIT)


def is_bad_loan() -> Column:
    """Return a predicate that matches loans that ended unpaid or are in arrears."""
    return F.col("status").isin(*codes.BAD_LOAN_STATUSES)


def cash_flow_aggregates() -> list[Column]:
    """Return the transaction aggregates ``bookings``, ``credit_cents`` and ``debit_cents``."""
    cents = to_cents("amount")
    return [
        F.count("*").alias("bookings"),
        sum_cents(cents, is_credit()).alias("credit_cents"),
        sum_cents(cents, is_debit()).alias("debit_cents"),
    ]


def cash_flow_rollup_aggregates() -> list[Column]:
    """Return rollups of :func:`cash_flow_aggregates`: ``bookings``, ``credits`` and ``debits``."""
    return [
        F.coalesce(F.sum("bookings"), F.lit(0)).alias("bookings"),
        from_cents(sum_cents("credit_cents")).alias("credits"),
        from_cents(sum_cents("debit_cents")).alias("debits"),
    ]


def _has_type(code: str) -> Column:
    misspellings = [
        raw for raw, corrected in codes.TYPE_CORRECTIONS.items() if corrected == code
    ]
    return F.col("type").isin(code, *misspellings)
