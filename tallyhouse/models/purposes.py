"""Predict the purpose of a debit from its payee, payment method and amount.

The model consists of two frequency tables. The first gives the purpose distribution per debit type
(payment method, amount bin, and internal, external or missing payee). The second counts purposes
per payee. The first is the prior for the second, so frequent payees rely on their own counts and
unseen payees fall back to the debit type. Integer counts make training deterministic.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions.money import finite_or_null, signed_log
from tallyhouse.models.training import is_held_out
from tallyhouse.operators.joins import drop_null_rows, lookup_join, salted_lookup_join
from tallyhouse.operators.sizes import materialize_for_size_stats
from tallyhouse.plans.ledger import ACCOUNT_KEY, is_debit, filter_by_known_accounts
from tallyhouse.sources.parquet import read_tables
from tallyhouse.workspace import materialize

_DEBIT_TYPE_KEYS = ["means", "to_own_bank", "size_class"]
_PAYEE_KEYS = ["bank", "account"]
_PAYMENT_METHODS = (codes.CASH, codes.CARD, codes.TRANSFER, codes.STANDING_ORDER)
_AMOUNT_BINS_PER_LOG_UNIT = 3
_COUNT_COLUMNS = [f"{purpose.lower()}_count" for purpose in codes.SPENDING_PURPOSES]
_SHARE_COLUMNS = [f"{purpose.lower()}_share" for purpose in codes.SPENDING_PURPOSES]

# Smoothing weight of the prior, as an equivalent number of observed debits.
_PRIOR_WEIGHT = 2.0


def predict_purposes(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return known accounts' debits with ``known_purpose`` (if valid) and ``predicted_purpose``."""
    debits = materialize(
        _extract_debit_features(
            filter_by_known_accounts(transactions.where(is_debit()), accounts)
        )
    )
    training_data = drop_null_rows(debits, "known_purpose").where(~F.col("held_out"))
    counts_by_type = materialize(_count_purposes(training_data, _DEBIT_TYPE_KEYS))
    global_counts = [
        1 + (count or 0)
        for count in counts_by_type.agg(*map(F.sum, _COUNT_COLUMNS)).first()
    ]
    global_priors = [F.lit(count / sum(global_counts)) for count in global_counts]

    shares_by_type = counts_by_type.select(
        *_DEBIT_TYPE_KEYS,
        *(
            (
                _smoothed_count(count_col, prior) / (F.col("debits") + _PRIOR_WEIGHT)
            ).alias(share_col)
            for count_col, share_col, prior in zip(
                _COUNT_COLUMNS, _SHARE_COLUMNS, global_priors, strict=True
            )
        ),
    )
    counts_by_payee = materialize_for_size_stats(
        _count_purposes(training_data, _PAYEE_KEYS)
    )
    enriched = salted_lookup_join(debits, counts_by_payee, _PAYEE_KEYS)
    # Safe to broadcast: at most 5 methods x 3 payee types x 4,300 amount bins (a double's range).
    enriched = lookup_join(
        enriched, F.broadcast(shares_by_type), _DEBIT_TYPE_KEYS, nulls_match=True
    )

    scores = [
        _smoothed_count(count_col, F.coalesce(share_col, prior))
        for count_col, share_col, prior in zip(
            _COUNT_COLUMNS, _SHARE_COLUMNS, global_priors, strict=True
        )
    ]
    max_position = F.array_position("evidence", F.array_max("evidence")).cast("int")
    return enriched.withColumn("evidence", F.array(*scores)).select(
        *ACCOUNT_KEY,
        "trans_id",
        "held_out",
        "known_purpose",
        F.element_at(F.lit(list(codes.SPENDING_PURPOSES)), max_position).alias(
            "predicted_purpose"
        ),
    )


def impute_payment_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a purpose for every debit, including those where it is missing or invalid."""
    return predict_purposes(*read_tables(spark, data_dir, "transactions", "accounts"))


def _extract_debit_features(debits: DataFrame) -> DataFrame:
    purpose = F.col("k_symbol")
    operation = F.col("operation")
    return debits.select(
        *ACCOUNT_KEY,
        "trans_id",
        is_held_out("account_id").alias("held_out"),
        F.when(purpose.isin(*codes.SPENDING_PURPOSES), purpose).alias("known_purpose"),
        *_PAYEE_KEYS,
        F.when(operation.isin(*_PAYMENT_METHODS), operation).alias("means"),
        (F.col("bank") == codes.OWN_BANK).alias("to_own_bank"),
        F.floor(signed_log(finite_or_null("amount")) * _AMOUNT_BINS_PER_LOG_UNIT).alias(
            "size_class"
        ),
    )


def _count_purposes(training_data: DataFrame, keys: list[str]) -> DataFrame:
    return training_data.groupBy(*keys).agg(
        F.count("*").alias("debits"),
        *(
            F.count_if(F.col("known_purpose") == purpose).alias(count_col)
            for purpose, count_col in zip(
                codes.SPENDING_PURPOSES, _COUNT_COLUMNS, strict=True
            )
        ),
    )


def _smoothed_count(count_col: str, prior: Column) -> Column:
    return F.coalesce(count_col, F.lit(0)) + _PRIOR_WEIGHT * prior
