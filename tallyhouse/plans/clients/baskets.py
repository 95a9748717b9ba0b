"""Market basket analysis of the payment purposes on each account."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import is_null_or_blank
from tallyhouse.operators.aggregates import distinct_keys
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizes import materialize_for_size_stats
from tallyhouse.plans.ledger import ACCOUNT_KEY, select_distinct_for_known_accounts
from tallyhouse.sources.parquet import read_tables
from tallyhouse.workspace import materialize


def mine_purpose_rules(
    transactions: DataFrame,
    accounts: DataFrame,
    min_support: Fraction = Fraction(5, 100),
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules between payment purposes with FP-growth, using one basket per account.

    ``min_support`` is a fraction of the accounts with at least one purpose. Infrequent purposes are
    dropped before baskets are collected: they cannot appear in a rule, and free text would make
    basket size unbounded. Rule length is not capped, so the rule count doubles with each purpose
    added to a frequent itemset. Raise ``min_support`` when there are very few accounts.
    """
    with_purpose = transactions.where(~is_null_or_blank("k_symbol"))
    items = materialize(
        select_distinct_for_known_accounts(with_purpose, accounts, "k_symbol")
    )
    basket_count = distinct_keys(items, ACCOUNT_KEY).count()
    min_accounts = max(1, math.ceil(min_support * basket_count))

    item_counts = items.groupBy("k_symbol").count()
    frequent_items = materialize_for_size_stats(
        item_counts.where(F.col("count") >= min_accounts)
    )
    item_if_frequent = F.when(F.col("count").isNotNull(), F.col("k_symbol"))
    basket_agg = F.collect_list(item_if_frequent).alias("items")
    baskets = (
        lookup_join(items, frequent_items, ["k_symbol"])
        .groupBy(*ACCOUNT_KEY)
        .agg(basket_agg)
    )

    # Subtract 0.5 so that floating-point rounding cannot change the minimum account count.
    support = (min_accounts - 0.5) / max(1, basket_count)
    model = FPGrowth(minSupport=support, minConfidence=min_confidence).fit(
        materialize(baskets)
    )
    return model.associationRules.select(
        F.array_join(F.sort_array("antecedent"), "+").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.rint(F.col("support") * basket_count).cast("bigint").alias("accounts"),
        "confidence",
        "lift",
    )


def purpose_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment purposes that frequently co-occur on an account, for cross-selling."""
    return mine_purpose_rules(*read_tables(spark, data_dir, "transactions", "accounts"))
