"""Score how anomalous each transaction is for its account, to prioritize fraud reviews.

Each of the four components is a surprisal in nats, with 0 for typical values, so the components
can be summed. Accounts with little history get low scores.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.money import finite_or_null
from tallyhouse.operators.joins import (
    drop_null_rows,
    lookup_join,
    salted_lookup_join,
    hot_key_lookup_join,
)
from tallyhouse.operators.sizes import materialize_for_size_stats
from tallyhouse.operators.skew import HotKeys
from tallyhouse.plans.ledger import (
    ACCOUNT_KEY,
    filter_summary_by_known_accounts,
    correct_transaction_types,
    is_debit,
)
from tallyhouse.sources.parquet import read_tables
from tallyhouse.workspace import materialize

_SCORE_COMPONENTS = ["amount", "timing", "branch", "counterparty"]
_FLOW_KEYS = [*ACCOUNT_KEY, "outgoing"]
_PROFILE_KEYS = [*_FLOW_KEYS, "weekday", "branch", "counterparty"]
_MOMENT_COLUMNS = ["sizes", "sum", "squares"]

# Weight, in transactions, of the prior that amounts vary by a factor of e.
_PRIOR_WEIGHT = 2
_EPSILON = 1e-9


def compute_anomaly_scores(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return cleaned transactions with an ``anomaly_score``, its four components and main reason.

    ``amount_score`` increases with how far the amount exceeds the account's other transactions in
    the same direction. The timing (weekday), branch and counterparty scores increase with the
    value's rarity relative to the account's typical values.

    Transactions are scanned twice and shuffled at most once: they are aggregated by profile key,
    account statistics are derived from the aggregates, and the profiles are then joined back.
    """
    counterparty = F.when(F.col("account").isNotNull(), F.xxhash64("bank", "account"))
    transaction_features = correct_transaction_types(transactions).withColumns(
        {
            "outgoing": is_debit().eqNullSafe(True),
            "size": F.log1p(F.abs(finite_or_null("amount"))),
            "weekday": F.weekday(parse_iso_date("date")),
            "counterparty": counterparty,
        }
    )
    log_amount = F.col("size")
    profile_stats = materialize(
        transaction_features.groupBy(*_PROFILE_KEYS).agg(
            F.count("*").alias("count"),
            F.count(log_amount).alias("sizes"),
            F.sum(log_amount).alias("sum"),
            F.sum(log_amount * log_amount).alias("squares"),
        )
    )
    profiles = materialize_for_size_stats(_build_profiles(profile_stats, accounts))
    hot_keys = HotKeys.among(profile_stats, _PROFILE_KEYS)
    scored = hot_key_lookup_join(
        transaction_features, profiles, hot_keys, "inner", nulls_match=True
    )
    scored = scored.withColumn("amount_score", _amount_surprisal())

    score_names = [f"{component}_score" for component in _SCORE_COMPONENTS]
    scores = [F.col(name) for name in score_names]
    clipped_scores = [
        F.when(score > _EPSILON, score).otherwise(0.0) for score in scores
    ]
    max_position = F.array_position(F.array(*scores), F.greatest(*scores)).cast("int")
    return scored.withColumns(
        dict(zip(score_names, clipped_scores, strict=True))
    ).select(
        *ACCOUNT_KEY,
        "trans_id",
        "date",
        "type",
        "operation",
        "amount",
        *score_names,
        sum(scores).alias("anomaly_score"),
        F.when(
            sum(scores) > 0, F.element_at(F.lit(_SCORE_COMPONENTS), max_position)
        ).alias("main_reason"),
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cleaned transaction by how unusual its amount, timing, branch and payee are."""
    return compute_anomaly_scores(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )


def _build_profiles(profile_stats: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build known accounts' transaction profiles with flow moments and three categorical scores."""
    flow_stats = filter_summary_by_known_accounts(
        _compute_flow_statistics(profile_stats), accounts
    )
    timing_score = F.try_element_at("weekday_surprises", F.col("weekday")).alias(
        "timing_score"
    )
    profiles = salted_lookup_join(
        profile_stats.select(*_PROFILE_KEYS), flow_stats, _FLOW_KEYS, "inner"
    )
    profiles = profiles.select(*_PROFILE_KEYS, *_MOMENT_COLUMNS, timing_score)
    for component in ("branch", "counterparty"):
        rare_values = _find_rare_values(profile_stats, component)
        profiles = salted_lookup_join(
            profiles, rare_values, [*ACCOUNT_KEY, component], probe=profile_stats
        )
    return profiles


def _compute_flow_statistics(profile_stats: DataFrame) -> DataFrame:
    """Compute log-amount moments and weekday surprisals per account and direction."""
    count = F.col("count")
    flow_window = Window.partitionBy(*_FLOW_KEYS)
    mean_log_count = F.try_divide(
        F.sum(count * F.log(count)).over(flow_window), F.sum(count).over(flow_window)
    )
    has_weekday = F.col("weekday").isNotNull()
    map_entry = F.when(has_weekday, F.struct("weekday", "surprise"))
    moments = [F.sum(moment).alias(moment) for moment in _MOMENT_COLUMNS]
    return (
        profile_stats.groupBy(*_FLOW_KEYS, "weekday")
        .agg(F.sum(F.when(has_weekday, count)).alias("count"), *moments)
        .withColumn("surprise", mean_log_count - F.log(count))
        .groupBy(*_FLOW_KEYS)
        .agg(
            *moments,
            F.map_from_entries(F.collect_list(map_entry)).alias("weekday_surprises"),
        )
    )


def _amount_surprisal() -> Column:
    """Return half the squared z-score of the log amount, or 0 if it is below the mean.

    Uses leave-one-out statistics so that an outlier cannot skew its own baseline.
    """
    log_amount = F.col("size")
    n_others = F.nullif(F.col("sizes") - 1, F.lit(0))
    mean = (F.col("sum") - log_amount) / n_others
    sum_sq_deviations = F.greatest(
        F.col("squares") - log_amount * log_amount - n_others * mean * mean, F.lit(0.0)
    )
    variance = (
        (sum_sq_deviations + _PRIOR_WEIGHT)
        / (n_others + _PRIOR_WEIGHT)
        * (1 + 1 / n_others)
    )
    excess = F.greatest(log_amount - mean, F.lit(0.0))
    return F.try_divide(excess * excess, 2 * variance)


def _find_rare_values(profile_stats: DataFrame, component: str) -> DataFrame:
    """Return the values that are rarer than typical for their account, with their surprisal."""
    count = F.col("count")
    value_counts = (
        drop_null_rows(profile_stats, component)
        .groupBy(*ACCOUNT_KEY, component)
        .agg(F.sum(count).alias("count"))
    )
    mean_log_count = (F.sum(count * F.log(count)) / F.sum(count)).alias("usual")
    surprisal = F.col("usual") - F.log(count)
    return (
        lookup_join(
            value_counts,
            value_counts.groupBy(*ACCOUNT_KEY).agg(mean_log_count),
            ACCOUNT_KEY,
        )
        .where(surprisal > _EPSILON)
        .select(*ACCOUNT_KEY, component, surprisal.alias(f"{component}_score"))
    )
