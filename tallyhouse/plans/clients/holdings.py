"""Product holdings by client and account."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.money import total
from tallyhouse.operators.aggregates import distinct_keys, union_by_name
from tallyhouse.operators.joins import drop_null_rows, lookup_join
from tallyhouse.plans.ledger import ACCOUNT_KEY, get_home_districts
from tallyhouse.sources.parquet import read_tables
from tallyhouse.workspace import materialize

CLIENT_KEY = ["client_id"]

_ACTIVITY_COLUMNS = ("loans", "loan_amount", "standing_orders", "bookings")


def build_client_summaries(
    clients: DataFrame,
    dispositions: DataFrame,
    accounts: DataFrame,
    cards: DataFrame,
    loans: DataFrame,
    orders: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Summarize each client's accounts, cards, loans, standing orders and transactions in one row.

    A shared account counts in full for each client with access to it. Activity is aggregated per
    account before the join to dispositions, which avoids fanning out transaction rows.
    """
    account_activity = _aggregate_account_activity(
        accounts, loans, orders, transactions
    )
    holdings = [
        lookup_join(
            distinct_keys(dispositions, [*CLIENT_KEY, *ACCOUNT_KEY]),
            account_activity,
            ACCOUNT_KEY,
            "inner",
        ),
        _count_cards(dispositions, cards),
    ]
    return (
        union_by_name(
            [
                drop_null_rows(clients, *CLIENT_KEY).select(
                    *CLIENT_KEY, F.lit(True).alias("is_client")
                ),
                *holdings,
            ]
        )
        .groupBy(*CLIENT_KEY)
        .agg(
            F.max("is_client").alias("is_client"),
            *_activity_aggregates("accounts", "cards", *_ACTIVITY_COLUMNS),
        )
        .where("is_client")
        .drop("is_client")
    )


def compute_card_adoption(
    accounts: DataFrame, dispositions: DataFrame, cards: DataFrame
) -> DataFrame:
    """Count the accounts with a card in each home district, overall and by card type."""
    card_flags = {"with_card": F.lit(True)} | {
        f"with_{card_type.lower()}": F.col("type") == card_type
        for card_type in codes.CARD_TYPES
    }
    per_disposition = cards.groupBy("disp_id").agg(
        *(F.bool_or(condition).alias(name) for name, condition in card_flags.items())
    )
    per_account = (
        lookup_join(dispositions, per_disposition, ["disp_id"], "inner")
        .groupBy(*ACCOUNT_KEY)
        .agg(*(F.bool_or(name).alias(name) for name in card_flags))
    )
    return (
        get_home_districts(accounts)
        .join(per_account, ACCOUNT_KEY, "left")
        .groupBy("district_id")
        .agg(
            F.count("*").alias("accounts"),
            *(F.count_if(name).alias(name) for name in card_flags),
        )
        .withColumn("adoption", F.col("with_card") / F.col("accounts"))
    )


def client_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each client's products and activity in one wide row."""
    table_names = (
        "clients",
        "dispositions",
        "accounts",
        "cards",
        "loans",
        "orders",
        "transactions",
    )
    return build_client_summaries(*read_tables(spark, data_dir, *table_names))


def card_adoption_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of accounts with a payment card in each district."""
    return compute_card_adoption(
        *read_tables(spark, data_dir, "accounts", "dispositions", "cards")
    )


def _aggregate_account_activity(
    accounts: DataFrame, loans: DataFrame, orders: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Aggregate loans, standing orders and transactions to one row per known account."""
    one = F.lit(1)
    booked_on = parse_iso_date("date").alias("last_booked_on")
    activity_dfs = [
        accounts.select(*ACCOUNT_KEY, one.alias("accounts")),
        loans.select(
            *ACCOUNT_KEY, one.alias("loans"), F.col("amount").alias("loan_amount")
        ),
        orders.select(*ACCOUNT_KEY, one.alias("standing_orders")),
        transactions.select(*ACCOUNT_KEY, one.alias("bookings"), booked_on),
    ]
    is_known = F.max("accounts").alias("accounts")
    return drop_null_rows(
        union_by_name(activity_dfs)
        .groupBy(*ACCOUNT_KEY)
        .agg(is_known, *_activity_aggregates(*_ACTIVITY_COLUMNS)),
        "accounts",
    )


def _count_cards(dispositions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return partial ``cards`` counts that sum to the distinct cards on each client's dispositions.

    Cards are pre-aggregated by their main disposition (the one with the most holders), so a hot
    disposition does not cause a many-to-many join between cards and holders. The rare card with
    secondary dispositions is then counted once for each of their holders not on the main one.
    """
    holders = distinct_keys(dispositions, [*CLIENT_KEY, "disp_id"])
    card_dispositions = distinct_keys(
        drop_null_rows(cards, "card_id"), ["card_id", "disp_id"]
    )
    main_dispositions = materialize(
        lookup_join(
            card_dispositions, holders.groupBy("disp_id").count(), ["disp_id"], "inner"
        )
        .groupBy("card_id")
        .agg(F.max_by("disp_id", "count").alias("main"))
    )
    main_holders = holders.withColumnRenamed("disp_id", "main")
    main_card_counts = lookup_join(
        main_holders,
        main_dispositions.groupBy("main").agg(F.count("*").alias("cards")),
        ["main"],
    )

    secondary_dispositions = lookup_join(
        card_dispositions, main_dispositions, ["card_id"]
    ).where(F.col("disp_id") != F.col("main"))
    secondary_holders = (
        lookup_join(secondary_dispositions, holders, ["disp_id"], "inner")
        .drop("disp_id")
        .distinct()
    )
    uncounted_cards = lookup_join(
        secondary_holders, main_holders, [*CLIENT_KEY, "main"], "left_anti"
    )
    return union_by_name(
        [main_card_counts, uncounted_cards.withColumn("cards", F.lit(1))]
    )


def _activity_aggregates(*sum_columns: str) -> list[Column]:
    last_booked_on = F.max("last_booked_on").alias("last_booked_on")
    return [*(total(name).alias(name) for name in sum_columns), last_booked_on]
