"""Recommend new products to each client based on the holdings of similar clients.

A product is a card type, a loan, or a standing order for a given purpose. There are few products,
so a client's holdings fit in a bitmask. Clients with the same peer group and bitmask are equivalent
to the model, so it scores a bounded number of distinct profiles and avoids pairwise client
comparisons.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions.dates import age_in_years, parse_iso_date
from tallyhouse.operators.aggregates import distinct_keys, union_by_name, top_per_group
from tallyhouse.operators.joins import drop_null_rows, lookup_join
from tallyhouse.operators.sizes import materialize_for_size_stats
from tallyhouse.plans.ledger import ACCOUNT_KEY, REPORTING_DAY
from tallyhouse.sources.parquet import read_tables
from tallyhouse.workspace import materialize

_ORDER_PURPOSES = ("RENT", "UTILITY", "INSURANCE", "MEDIA")
PRODUCTS = [
    *(f"CARD_{card_type}" for card_type in codes.CARD_TYPES),
    "LOAN",
    *(f"ORDER_{purpose}" for purpose in _ORDER_PURPOSES),
]

_CLIENT_KEY = ["client_id"]
_PEER_GROUP_KEYS = ["age_band", "activity"]
_PROFILE_KEYS = [*_PEER_GROUP_KEYS, "holdings"]

# Lower bounds of the age bands. Loans are not recommended to the youngest band.
_AGE_BANDS = (0, 18, 26, 40, 65)

# Ratio between the transaction counts of consecutive activity levels.
_ACTIVITY_STEP = 3.0

# Smoothing weight of the peer group prior, as an equivalent number of clients.
_PRIOR_WEIGHT = 20


def build_client_profiles(
    clients: DataFrame,
    dispositions: DataFrame,
    cards: DataFrame,
    loans: DataFrame,
    orders: DataFrame,
    transactions: DataFrame,
    as_of_date: date = REPORTING_DAY,
) -> DataFrame:
    """Return each client's ``age_band``, ``activity`` level and ``holdings`` bitmask of PRODUCTS."""
    holdings = F.bit_or("holdings").alias("holdings")
    transaction_count = F.sum("bookings").alias("bookings")
    account_sources = [
        loans.select(*ACCOUNT_KEY, _holding_bitmask(F.lit("LOAN"))),
        orders.select(
            *ACCOUNT_KEY, _holding_bitmask(F.concat(F.lit("ORDER_"), "k_symbol"))
        ),
        transactions.select(*ACCOUNT_KEY, F.lit(1).alias("bookings")),
    ]
    account_summary = (
        union_by_name(account_sources)
        .groupBy(*ACCOUNT_KEY)
        .agg(holdings, transaction_count)
    )
    card_holdings = cards.select(
        "disp_id", _holding_bitmask(F.concat(F.lit("CARD_"), "type"))
    )
    client_accounts = distinct_keys(dispositions, [*_CLIENT_KEY, *ACCOUNT_KEY])
    client_sources = [
        lookup_join(client_accounts, account_summary, ACCOUNT_KEY, "inner"),
        lookup_join(
            dispositions,
            card_holdings.groupBy("disp_id").agg(holdings),
            ["disp_id"],
            "inner",
        ),
    ]
    age = age_in_years("born_on", F.lit(as_of_date))
    return (
        drop_null_rows(clients, *_CLIENT_KEY)
        .groupBy(*_CLIENT_KEY)
        .agg(F.min(parse_iso_date("birth_date")).alias("born_on"))
        .join(
            union_by_name(client_sources)
            .groupBy(*_CLIENT_KEY)
            .agg(holdings, transaction_count),
            _CLIENT_KEY,
            "left",
        )
        .select(
            *_CLIENT_KEY,
            F.greatest(
                *(F.when(age >= min_age, min_age) for min_age in _AGE_BANDS)
            ).alias("age_band"),
            F.floor(F.log(_ACTIVITY_STEP, "bookings")).alias("activity"),
            F.coalesce("holdings", F.lit(0)).alias("holdings"),
        )
    )


def recommend_products(profiles: DataFrame, per_client: int = 3) -> DataFrame:
    """Rank up to ``per_client`` new products for each client from :func:`build_client_profiles`.

    ``score`` is the product's adoption rate among similar clients: those with the same age band,
    activity level and other holdings. For small samples, it is smoothed towards the rate of the
    whole peer group. Products that no peer holds are not recommended.
    """
    profiles = materialize(profiles)
    is_loan_to_minor = (F.col("product") == "LOAN") & F.col("age_band").eqNullSafe(
        _AGE_BANDS[0]
    )
    candidates = _score_products(profiles).where(
        ~F.col("held") & (F.col("score") > 0) & ~is_loan_to_minor
    )
    top_products = materialize_for_size_stats(
        top_per_group(
            candidates, _PROFILE_KEYS, [F.desc("score"), "product"], per_client
        )
    )
    return lookup_join(
        profiles, top_products, _PROFILE_KEYS, "inner", nulls_match=True
    ).select(*_CLIENT_KEY, "place", "product", "score", "similar_holders")


def next_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three cards, loans or standing orders that each client does not yet hold."""
    table_names = (
        "clients",
        "dispositions",
        "cards",
        "loans",
        "orders",
        "transactions",
    )
    return recommend_products(
        build_client_profiles(*read_tables(spark, data_dir, *table_names))
    )


def _score_products(profiles: DataFrame) -> DataFrame:
    """Return a ``score`` and a ``held`` flag for every profile and product pair."""
    peer_window = Window.partitionBy(*_PEER_GROUP_KEYS, "product")
    similar_window = Window.partitionBy(
        *_PEER_GROUP_KEYS, "product", F.col("holdings").bitwiseOR(F.col("bit"))
    )
    holder_count = F.sum(F.col("held").cast("int") * F.col("count"))
    client_count = F.sum("count")
    prior_holders = (
        _PRIOR_WEIGHT * holder_count.over(peer_window) / client_count.over(peer_window)
    )
    similar_holders = holder_count.over(similar_window)
    score = (similar_holders + prior_holders) / (
        client_count.over(similar_window) + _PRIOR_WEIGHT
    )
    return (
        profiles.groupBy(*_PROFILE_KEYS)
        .count()
        .select("*", F.explode(_product_bits()).alias("product", "bit"))
        .withColumn("held", F.col("holdings").bitwiseAND(F.col("bit")) != 0)
        .withColumns({"score": score, "similar_holders": similar_holders})
    )


def _product_bits() -> Column:
    return F.map_from_arrays(
        F.lit(PRODUCTS), F.lit([1 << i for i in range(len(PRODUCTS))])
    )


def _holding_bitmask(product: Column) -> Column:
    return F.try_element_at(_product_bits(), product).alias("holdings")
