"""Predict which active accounts will churn."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions.money import signed_log
from tallyhouse.models.training import is_held_out, fit_predict_probability
from tallyhouse.plans.ledger import (
    ACCOUNT_KEY,
    is_credit,
    get_opening_dates,
    filter_valid_dates,
)
from tallyhouse.sources.parquet import read_tables

QUARTER_START = date(2023, 10, 1)

_LOOKBACK_DAYS = (14, 30, 60, 90, 180, 365)


def predict_churn(
    transactions: DataFrame, accounts: DataFrame, quarter_start: date = QUARTER_START
) -> DataFrame:
    """Predict the churn ``probability`` of each account active in the previous quarter.

    The ``churned`` label means no transactions in the quarter beginning on ``quarter_start``.
    Features use only earlier transactions and cover their recency, frequency, trend and type.
    """
    start = F.lit(quarter_start)
    booked_on = F.col("booked_on")
    age_days = F.datediff(start, "booked_on")
    in_last_quarter = (booked_on >= F.add_months(start, -3)) & (booked_on < start)
    type_filters = [
        is_credit(),
        F.col("k_symbol").isin(*codes.BANK_INITIATED_PURPOSES),
        *(
            F.col("operation") == method
            for method in (codes.CASH, codes.CARD, codes.STANDING_ORDER)
        ),
    ]
    history_features = [
        F.min(F.when(age_days > 0, age_days)),
        F.log(F.min(F.when(age_days > 0, age_days))),
        F.log(F.max(age_days)),
        signed_log(F.avg(F.when(in_last_quarter, F.col("balance")))),
        *(F.log1p(F.count_if(age_days.between(1, days))) for days in _LOOKBACK_DAYS),
        *(
            F.log1p(F.count_if(in_last_quarter & type_filter))
            for type_filter in type_filters
        ),
    ]
    feature_names = [f"history_{i}" for i in range(len(history_features))]
    active_accounts = (
        filter_valid_dates(transactions)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.bool_or(in_last_quarter).alias("was_active"),
            (
                ~F.bool_or((booked_on >= start) & (booked_on < F.add_months(start, 3)))
            ).alias("churned"),
            *(
                feature.alias(name)
                for feature, name in zip(history_features, feature_names, strict=True)
            ),
        )
        .where("was_active")
        .join(get_opening_dates(accounts), ACCOUNT_KEY)
        .withColumn("held_out", is_held_out("account_id"))
    )
    features = [*feature_names, F.log(F.datediff(start, "opened_on"))]
    return fit_predict_probability(
        active_accounts,
        [*ACCOUNT_KEY, "held_out", "churned"],
        features,
        F.col("churned"),
    )


def account_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which accounts active in Q3 2023 will churn in Q4."""
    return predict_churn(*read_tables(spark, data_dir, "transactions", "accounts"))
