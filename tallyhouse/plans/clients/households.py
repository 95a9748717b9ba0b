"""Households: clients who are connected through shared accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import distinct_keys
from tallyhouse.operators.graph.components import connected_components
from tallyhouse.operators.joins import drop_null_rows, lookup_join
from tallyhouse.plans.ledger import ACCOUNT_KEY
from tallyhouse.sources.parquet import read_table
from tallyhouse.workspace import materialize


def assign_households(dispositions: DataFrame) -> DataFrame:
    """Return the household id (its minimum client id) and size for each client with a disposition.

    Each account forms a star graph centered on its minimum client id. This gives the same connected
    components as linking all pairs of its clients, with at most one edge per disposition.
    """
    key_columns = ["client_id", *ACCOUNT_KEY]
    client_accounts = distinct_keys(
        drop_null_rows(dispositions, *key_columns), key_columns
    )
    min_client_ids = dispositions.groupBy(*ACCOUNT_KEY).agg(
        F.min("client_id").alias("dst")
    )
    edges = materialize(
        lookup_join(client_accounts, min_client_ids, ACCOUNT_KEY).select(
            F.col("client_id").alias("src"), "dst"
        )
    )

    # Attribute each account to its minimum client id so that the household counts it only once.
    clients = edges.groupBy(F.col("src").alias("node")).agg(
        F.count_if(F.col("src") == F.col("dst")).alias("anchored")
    )
    members = lookup_join(clients, connected_components(edges), ["node"]).select(
        F.col("node").alias("client_id"),
        F.coalesce("component", "node").alias("household_id"),
        "anchored",
    )
    household_sizes = members.groupBy("household_id").agg(
        F.count("*").alias("household_clients"),
        F.sum("anchored").alias("household_accounts"),
    )
    return lookup_join(members.drop("anchored"), household_sizes, ["household_id"])


def client_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients linked directly or transitively by shared accounts into households."""
    return assign_households(read_table(spark, data_dir, "dispositions"))
