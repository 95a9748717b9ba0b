"""Internal transfer graph analytics: PageRank, fund tracing, cycles and community detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions.money import is_positive
from tallyhouse.operators.aggregates import distinct_keys
from tallyhouse.operators.graph.communities import communities
from tallyhouse.operators.graph.pagerank import pagerank
from tallyhouse.operators.graph.strong_components import strong_components
from tallyhouse.operators.graph.temporal import find_earliest_arrivals
from tallyhouse.operators.joins import drop_null_rows, lookup_join
from tallyhouse.plans.ledger import (
    ACCOUNT_KEY,
    filter_summary_by_known_accounts,
    is_bad_loan,
    is_debit,
    filter_valid_dates,
)
from tallyhouse.sources.parquet import read_tables


def build_transfer_edges(
    transactions: DataFrame, accounts: DataFrame, *group_columns: str
) -> DataFrame:
    """Aggregate positive debits between different known accounts into directed edges.

    Returns one edge per account pair and ``group_columns`` value, with the total as ``weight``.
    """
    debits = transactions.where(
        is_debit()
        & (F.col("bank") == codes.OWN_BANK)
        & is_positive("amount")
        & (F.col("account") != F.col("account_id"))
    )
    endpoints = F.col("account_id").alias("src"), F.col("account").alias("dst")
    edges = debits.groupBy(*endpoints, *group_columns).agg(
        F.sum("amount").alias("weight")
    )
    known_accounts = distinct_keys(accounts, ACCOUNT_KEY)
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, known_accounts.toDF(endpoint), [endpoint], "left_semi"
        )
    return edges


def compute_account_pagerank(
    transactions: DataFrame,
    accounts: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each known account's PageRank ``score``, weighting edges by amount transferred."""
    nodes = distinct_keys(drop_null_rows(accounts, *ACCOUNT_KEY), ACCOUNT_KEY).toDF(
        "node"
    )
    edges = build_transfer_edges(transactions, accounts)
    return pagerank(nodes, edges, iterations, damping).withColumnRenamed(
        "node", "account_id"
    )


def find_reachable_from_defaulters(
    transactions: DataFrame, accounts: DataFrame, loans: DataFrame
) -> DataFrame:
    """Find accounts reachable by funds from a bad loan, with the earliest possible arrival date.

    Sources are known accounts with a bad loan, starting on the date of their first one. A path can
    follow any transfer dated on or after the day the funds reached the sending account.
    """
    defaults = filter_valid_dates(loans.where(is_bad_loan()), "day")
    first_defaults = defaults.groupBy(*ACCOUNT_KEY).agg(F.min("day").alias("day"))
    sources = filter_summary_by_known_accounts(first_defaults, accounts).toDF(
        "node", "day"
    )
    transfers = build_transfer_edges(
        filter_valid_dates(transactions, "day"), accounts, "day"
    )
    return (
        find_earliest_arrivals(transfers, sources)
        .join(sources.withColumnRenamed("day", "defaulted_on"), "node", "left")
        .select(
            F.col("node").alias("account_id"),
            F.col("day").alias("reached_on"),
            F.col("defaulted_on").isNotNull().alias("is_source"),
        )
    )


def find_circular_groups(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find the strongly connected components of the transfer graph, ignoring transfer dates."""
    components = strong_components(build_transfer_edges(transactions, accounts))
    return components.toDF("account_id", "group_id", "group_size")


def detect_account_communities(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the community id (smallest member id) and size for each account with a transfer."""
    members = communities(build_transfer_edges(transactions, accounts))
    members_with_size = lookup_join(
        members, members.groupBy("community").count(), ["community"]
    )
    return members_with_size.toDF("account_id", "community_id", "community_size")


def transfer_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by weighted PageRank on the internal transfer graph."""
    return compute_account_pagerank(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )


def trace_funds_from_defaulters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace possible fund flows from defaulted borrowers along time-ordered transfers."""
    return find_reachable_from_defaulters(
        *read_tables(spark, data_dir, "transactions", "accounts", "loans")
    )


def circular_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by transfer cycles."""
    return find_circular_groups(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )


def transfer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that transfer money mostly among themselves."""
    return detect_account_communities(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )
