"""Forecast cash withdrawals per branch.

Daily data for a single branch is too noisy, so seasonality is estimated from bank-wide totals.
The forecast is the product of the bank's recent daily mean, the branch's share of withdrawals,
a day-of-week factor and a part-of-month factor.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions.money import exact_sum
from tallyhouse.operators.joins import drop_null_rows
from tallyhouse.plans.ledger import (
    is_debit,
    filter_by_known_accounts,
    filter_valid_dates,
)
from tallyhouse.sources.parquet import read_tables
from tallyhouse.workspace import materialize

FORECAST_START = date(2023, 11, 1)

# Exponential decay half-lives in days: short for the bank-wide level, long for branch shares.
_LEVEL_HALF_LIFE = 28
_SHARE_HALF_LIFE = 180
_DAYS_PER_MONTH_PART = 4


def forecast_withdrawals(
    transactions: DataFrame,
    accounts: DataFrame,
    start: date = FORECAST_START,
    days: int = 28,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` withdrawals per branch for ``days`` days from ``start``.

    Only withdrawals before ``start`` are used for training. Branches without any are omitted.
    """
    withdrawals = transactions.where(is_debit() & (F.col("operation") == codes.CASH))
    daily_totals = materialize(
        filter_by_known_accounts(
            filter_valid_dates(drop_null_rows(withdrawals, "branch"), "day"), accounts
        )
        .groupBy("branch", "day")
        .agg(exact_sum("amount").alias("paid"))
    )
    history = daily_totals.where(F.col("day") < start).withColumn(
        "paid", F.greatest("paid", F.lit(0.0))
    )
    bank = materialize(_daily_bank_totals(history, start))

    horizon = [start + timedelta(days=offset) for offset in range(days)]
    forecast = _estimate_branch_levels(history, bank, start).withColumn(
        "day", F.explode(F.lit(horizon))
    )
    month_part = F.floor((F.dayofmonth("day") - 1) / _DAYS_PER_MONTH_PART)
    for season in (F.dayofweek("day"), month_part):
        forecast = _apply_seasonality(forecast, bank, season)
    return forecast.join(daily_totals, ["branch", "day"], "left").select(
        "branch",
        F.col("day").alias("forecast_day"),
        F.coalesce("paid", F.lit(0.0)).alias("actual"),
        F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
    )


def cash_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each branch's cash withdrawals for four weeks from 1 November 2023."""
    return forecast_withdrawals(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )


def _daily_bank_totals(history: DataFrame, start: date) -> DataFrame:
    """Sum ``paid`` bank-wide per day from the first withdrawal until ``start``, zero-filling gaps."""
    day_offsets = F.sequence(F.lit(1), F.datediff(F.lit(start), F.min("day")))
    calendar = history.agg(day_offsets.alias("ages")).select(
        F.explode("ages").alias("age")
    )
    zero_rows = calendar.select(
        F.date_sub(F.lit(start), "age").alias("day"), F.lit(0.0).alias("paid")
    )
    return (
        history.select("day", "paid")
        .union(zero_rows)
        .groupBy("day")
        .agg(F.sum("paid").alias("paid"))
    )


def _estimate_branch_levels(
    history: DataFrame, bank: DataFrame, start: date
) -> DataFrame:
    """Estimate each branch's baseline ``forecast`` as its share of the bank's recent daily mean."""
    age_days = F.datediff(F.lit(start), "day")
    decay_weight = F.pow(0.5, age_days / _LEVEL_HALF_LIFE)
    level = F.try_divide(F.sum(decay_weight * F.col("paid")), F.sum(decay_weight))
    volume = F.sum(F.pow(0.5, age_days / _SHARE_HALF_LIFE) * F.col("paid"))
    level_per_volume = bank.agg(F.try_divide(level, volume)).scalar()
    branch_volumes = history.groupBy("branch").agg(volume.alias("volume"))
    return branch_volumes.select(
        "branch", (F.col("volume") * level_per_volume).alias("forecast")
    )


def _apply_seasonality(
    forecast: DataFrame, bank: DataFrame, season: Column
) -> DataFrame:
    """Scale the forecast by the ratio of the bank's ``season`` mean to its overall daily mean."""
    seasonal_means = bank.groupBy(season.alias("season")).agg(
        F.avg("paid").alias("mean")
    )
    seasonal_factor = F.try_divide("mean", bank.agg(F.avg("paid")).scalar())
    return (
        forecast.join(seasonal_means, season == F.col("season"), "left")
        .withColumn(
            "forecast", F.col("forecast") * F.coalesce(seasonal_factor, F.lit(1.0))
        )
        .drop("season", "mean")
    )
