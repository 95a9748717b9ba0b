"""Predict loan defaults and amounts from the data available at origination."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.money import signed_log
from tallyhouse.models.training import (
    is_held_out,
    fit_predict_regression,
    fit_predict_probability,
)
from tallyhouse.operators.joins import drop_null_rows, lookup_join
from tallyhouse.plans.ledger import is_bad_loan, with_home_district
from tallyhouse.plans.lending.repayment import with_prior_activity
from tallyhouse.sources.parquet import read_tables
from tallyhouse.workspace import materialize

_INPUT_TABLES = ("loans", "transactions", "accounts", "districts")
_DISTRICT_INDICATORS = ("a4", "a10", "a11", "a12", "a13")


def default_probabilities(
    loans: DataFrame, transactions: DataFrame, accounts: DataFrame, districts: DataFrame
) -> DataFrame:
    """Predict the default ``probability`` of each loan with a valid date and no conflicting rows."""
    applications = drop_null_rows(
        _build_applications(loans, transactions, accounts, districts), "granted_on"
    )
    has_known_status = F.col("status").isin(
        *codes.GOOD_LOAN_STATUSES, *codes.BAD_LOAN_STATUSES
    )
    instalment_share = F.try_divide(
        "payments", F.abs("payments") + F.abs("credits") / 3
    )
    features = [
        *_borrower_features(),
        F.log("amount"),
        F.log("payments"),
        F.isnull("amount"),
        F.isnull("payments"),
        instalment_share,
    ]
    labeled = applications.withColumn("bad", F.when(has_known_status, is_bad_loan()))
    return fit_predict_probability(
        labeled, ["loan_id", "held_out", "bad"], features, F.col("bad")
    )


def amount_estimates(
    loans: DataFrame, transactions: DataFrame, accounts: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return an ``estimated_amount`` for each loan with no conflicting rows.

    Instalment and status are not used as features. The regression is fitted on the log amount, so
    estimates are positive and target the typical amount.
    """
    applications = _build_applications(loans, transactions, accounts, districts)
    passthrough_cols = ["loan_id", "held_out", "amount"]
    estimates = fit_predict_regression(
        applications, passthrough_cols, _borrower_features(), F.log("amount")
    )
    return estimates.select(
        *passthrough_cols, F.exp("estimate").alias("estimated_amount")
    )


def loan_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each loan's probability of default."""
    return default_probabilities(*read_tables(spark, data_dir, *_INPUT_TABLES))


def loan_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all loan amounts, including missing ones, from term and borrower features."""
    return amount_estimates(*read_tables(spark, data_dir, *_INPUT_TABLES))


def _build_applications(
    loans: DataFrame, transactions: DataFrame, accounts: DataFrame, districts: DataFrame
) -> DataFrame:
    """Deduplicate loans, drop IDs with conflicting rows, and join district and prior activity."""
    deduplicated_loans = (
        drop_null_rows(loans, "loan_id")
        .groupBy("loan_id")
        .agg(
            F.min(F.struct("*")).alias("least"), F.max(F.struct("*")).alias("greatest")
        )
        .where(F.col("least") == F.col("greatest"))
        .select("least.*")
        .withColumns(
            {"granted_on": parse_iso_date("date"), "held_out": is_held_out("loan_id")}
        )
    )
    indicators = districts.groupBy("district_id").agg(
        *(F.min(name).alias(name) for name in _DISTRICT_INDICATORS)
    )
    loans_with_district = lookup_join(
        with_home_district(deduplicated_loans, accounts), indicators, ["district_id"]
    )
    return with_prior_activity(materialize(loans_with_district), transactions)


def _borrower_features() -> list[Column]:
    """Return loan term, account history and district features, with missing-value indicators."""
    measures = ("duration", "bookings", "credits", "debits", "typical_income")
    log_features = [F.log(name) for name in (*measures, *_DISTRICT_INDICATORS)]
    return [
        *log_features,
        *(feature.isNull() for feature in log_features),
        signed_log("lowest_balance"),
        signed_log("mean_balance"),
        F.log1p("overdrawn_days"),
        F.try_divide("debits", F.abs("credits") + F.abs("debits")),
    ]
