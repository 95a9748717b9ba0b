"""Settlement reports: internal transfer leg matching and interbank net positions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions.money import from_cents
from tallyhouse.operators.aggregates import distinct_keys
from tallyhouse.operators.joins import drop_null_rows
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.plans.ledger import (
    cash_flow_aggregates,
    is_credit,
    is_debit,
    filter_by_known_accounts,
    filter_valid_dates,
)
from tallyhouse.sources.parquet import read_table, read_tables

TRANSFER_KEYS = ["payer", "payee", "amount"]


def get_transfer_legs(transactions: DataFrame) -> DataFrame:
    """Return internal debits and credits with ``is_debit``, ``payer`` and ``payee`` added."""
    account = F.col("account_id")
    counterparty = F.col("account")
    internal_transfers = transactions.where(
        (F.col("bank") == codes.OWN_BANK) & (is_credit() | is_debit())
    )
    return internal_transfers.withColumns(
        {
            "is_debit": is_debit(),
            "payer": F.when(is_debit(), account).otherwise(counterparty),
            "payee": F.when(is_debit(), counterparty).otherwise(account),
        }
    )


def pair_transfer_legs(transactions: DataFrame, max_lag_days: int = 2) -> DataFrame:
    """Match the n-th internal debit to the n-th credit for each payer, payee and amount (FIFO).

    ``outcome`` is ``matched`` if the credit follows within ``max_lag_days``, else ``out_of_time``.
    Unmatched legs are labelled ``no_credit`` or ``no_debit``. Legs are deduplicated first.
    """
    group_keys = [*TRANSFER_KEYS, "is_debit"]
    sort_columns = ["booked_on", "trans_id"]
    complete_rows = drop_null_rows(
        transactions, "trans_id", "account_id", "account", "amount"
    )
    legs = filter_valid_dates(get_transfer_legs(complete_rows))
    ordered_legs = OrderedGroups.of(
        distinct_keys(legs, [*group_keys, *sort_columns]), group_keys, sort_columns
    )

    def get_leg_value(column: str, debit: bool) -> Column:
        return F.max(F.when(F.col("is_debit") == debit, F.col(column)))

    outcome = (
        F.when(F.col("credit_trans_id").isNull(), "no_credit")
        .when(F.col("debit_trans_id").isNull(), "no_debit")
        .when(F.col("lag_days").between(0, max_lag_days), "matched")
        .otherwise("out_of_time")
    )
    lag_days = F.datediff(
        get_leg_value("booked_on", debit=False), get_leg_value("booked_on", debit=True)
    )
    return (
        ordered_legs.with_row_number("pair_no")
        .rows.groupBy(*TRANSFER_KEYS, F.col("pair_no").cast("int").alias("pair_no"))
        .agg(
            get_leg_value("trans_id", debit=True).alias("debit_trans_id"),
            get_leg_value("trans_id", debit=False).alias("credit_trans_id"),
            lag_days.alias("lag_days"),
        )
        .withColumn("outcome", outcome)
    )


def compute_interbank_positions(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute daily inflows, outflows and the cumulative net position per counterparty bank."""
    external_transfers = transactions.where(
        (F.col("bank") != codes.OWN_BANK) & (is_credit() | is_debit())
    )
    net_cents = F.try_subtract("credit_cents", "debit_cents")
    cumulative_window = Window.partitionBy("bank").orderBy("booked_on")
    return (
        filter_by_known_accounts(filter_valid_dates(external_transfers), accounts)
        .groupBy("bank", "booked_on")
        .agg(*cash_flow_aggregates())
        .select(
            "bank",
            "booked_on",
            "bookings",
            from_cents("credit_cents").alias("received"),
            from_cents("debit_cents").alias("sent"),
            from_cents(net_cents).alias("net"),
            from_cents(F.try_sum(net_cents).over(cumulative_window)).alias(
                "cumulative_net"
            ),
        )
    )


def match_internal_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match internal transfer legs one-to-one and report unmatched legs."""
    return pair_transfer_legs(read_table(spark, data_dir, "transactions"))


def interbank_daily_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and cumulative net position against each counterparty bank."""
    return compute_interbank_positions(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )
