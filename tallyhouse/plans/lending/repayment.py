"""Loan-level and borrower-level metrics: implied rates, amortisation, arrears and pre-loan activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions import evaluate_once
from tallyhouse.functions.annuity import (
    annual_growth_factor,
    instalments_due,
    monthly_log_growth,
    present_value,
)
from tallyhouse.functions.dates import month_index, month_start
from tallyhouse.functions.money import from_cents, sum_cents, to_cents
from tallyhouse.operators.aggregates import distinct_keys, union_by_name
from tallyhouse.operators.joins import drop_null_rows, lookup_join, salted_lookup_join
from tallyhouse.plans.ledger import (
    ACCOUNT_KEY,
    REPORTING_DAY,
    cash_flow_aggregates,
    cash_flow_rollup_aggregates,
    is_credit,
    is_debit,
    filter_valid_dates,
)
from tallyhouse.sources.parquet import read_table, read_tables

GRANT_KEYS = [*ACCOUNT_KEY, "granted_on"]


def arrears(
    loans: DataFrame, transactions: DataFrame, as_of_date: date = REPORTING_DAY
) -> DataFrame:
    """Compare instalments due with repayments booked as of ``as_of_date``, per borrowing account.

    Exact duplicates are removed from both inputs. Overpaid accounts have arrears of 0.
    """
    due_totals = (
        _get_instalments_due(loans, as_of_date)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.sum("due").alias("instalments_due"),
            sum_cents(F.try_multiply("due", "instalment")).alias("due_cents"),
        )
    )
    repayments = _get_repayments(transactions, as_of_date)
    paid_totals = repayments.groupBy(*ACCOUNT_KEY).agg(
        sum_cents("paid").alias("paid_cents")
    )
    paid_cents = F.coalesce("paid_cents", F.lit(0))
    return due_totals.join(paid_totals, ACCOUNT_KEY, "left").select(
        *ACCOUNT_KEY,
        "instalments_due",
        from_cents("due_cents").alias("amount_due"),
        from_cents(paid_cents).alias("amount_paid"),
        from_cents(F.greatest(F.col("due_cents") - paid_cents, F.lit(0))).alias(
            "arrears"
        ),
    )


def compute_roll_rates(
    loans: DataFrame,
    transactions: DataFrame,
    as_of_date: date = REPORTING_DAY,
    max_bucket: int = 3,
) -> DataFrame:
    """Compute monthly transition rates between delinquency buckets up to ``as_of_date``.

    An account's bucket, ``behind``, is its month-end arrears in whole multiples of its latest
    monthly amount due, capped at ``max_bucket``. ``roll_rate`` is the share of accounts in bucket
    ``behind_before`` that moved to ``behind``. Borrowers start in bucket 0 and are included in
    months that have an instalment due or begin in arrears.
    """
    months_since_grant = month_index(F.lit(as_of_date)) - month_index("granted_on")
    monthly_dues = (
        _get_instalments_due(loans, as_of_date)
        .where((F.col("instalment") > 0) & (months_since_grant > 0))
        .withColumn("number", F.explode(F.sequence(F.lit(1), months_since_grant)))
        .select(
            *ACCOUNT_KEY,
            F.add_months(month_start("granted_on"), "number").alias("month_start"),
            F.when(F.col("number") <= F.col("due"), F.col("instalment")).alias("owed"),
        )
    )
    repayments = _get_repayments(transactions, as_of_date).withColumn(
        "month_start", month_start("booked_on")
    )

    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("month_start")
    shortfall = F.sum(F.coalesce("owed", F.lit(0)) - F.col("paid")).over(account_window)
    missed = F.floor(shortfall / F.last("owed", ignorenulls=True).over(account_window))
    bucket = (
        F.when(missed < 0, 0)
        .when(missed > max_bucket, max_bucket)
        .otherwise(missed)
        .cast("int")
    )
    transitions = (
        union_by_name([monthly_dues, repayments])
        .groupBy(*ACCOUNT_KEY, "month_start")
        .agg(F.sum("owed").alias("owed"), sum_cents("paid").alias("paid"))
        .withColumns({"behind": bucket, "shortfall": shortfall})
        .withColumn("behind_before", F.zeroifnull(F.lag("behind").over(account_window)))
        .withColumn("began_in_arrears", F.lag("shortfall").over(account_window) > 0)
        .where(F.col("owed").isNotNull() | F.col("began_in_arrears"))
    )
    opening_bucket_size = F.sum("accounts").over(
        Window.partitionBy("month_start", "behind_before")
    )
    return (
        drop_null_rows(transitions, "behind")
        .groupBy("month_start", "behind_before", "behind")
        .agg(F.count("*").alias("accounts"))
        .withColumn("roll_rate", F.col("accounts") / opening_bucket_size)
    )


def with_prior_activity(
    loans: DataFrame, transactions: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Add point-in-time account features for the ``lookback_days`` before each loan's ``granted_on``.

    Transactions are filtered to the date range around each account's loans. Both sides are reduced
    to one row per account and day, so the range join is bounded by the number of days regardless
    of an account's transaction volume.
    """
    date_ranges = loans.groupBy(*ACCOUNT_KEY).agg(
        F.date_sub(F.min("granted_on"), lookback_days).alias("from_day"),
        F.max("granted_on").alias("to_day"),
    )
    is_income = is_credit() & F.col("k_symbol").isin(*codes.INCOME_PURPOSES)
    daily_activity = (
        salted_lookup_join(
            filter_valid_dates(transactions),
            date_ranges,
            ACCOUNT_KEY,
            "inner",
            probe=transactions,
        )
        .where(F.col("booked_on").between(F.col("from_day"), F.col("to_day")))
        .groupBy(F.col("account_id").alias("booked_for"), "booked_on")
        .agg(
            *cash_flow_aggregates(),
            F.min("balance").alias("lowest"),
            F.sum("balance").alias("balance_sum"),
            F.count("balance").alias("balances"),
            F.max(F.when(is_income, F.col("amount"))).alias("income"),
        )
    )
    days_before = F.datediff("granted_on", "booked_on")
    join_condition = (F.col("booked_for") == F.col("account_id")) & days_before.between(
        1, lookback_days
    )
    features = (
        distinct_keys(loans, GRANT_KEYS)
        .join(daily_activity, join_condition, "left")
        .groupBy(*GRANT_KEYS)
        .agg(
            *cash_flow_rollup_aggregates(),
            F.min("lowest").alias("lowest_balance"),
            F.try_divide(F.sum("balance_sum"), F.sum("balances")).alias("mean_balance"),
            F.count_if(F.col("lowest") < 0).alias("overdrawn_days"),
            F.avg("income").alias("typical_income"),
        )
    )
    return lookup_join(loans, features, GRANT_KEYS, nulls_match=True)


def compute_implied_rates(loans: DataFrame) -> DataFrame:
    """Return distinct loan terms with their implied ``annual_factor`` (1.08 means 8% a year)."""
    terms = distinct_keys(loans, ["loan_id", "amount", "duration", "payments"])
    return terms.withColumn(
        "annual_factor", annual_growth_factor("amount", "duration", "payments")
    )


def build_amortisation_schedules(loans: DataFrame) -> DataFrame:
    """Return one row per instalment for each distinct loan with a valid date and positive terms.

    ``opening_principal`` is the present value of the remaining instalments at the implied rate.
    The closed-form calculation keeps rows independent and avoids accumulating rounding errors.
    """
    term_columns = ["amount", "duration", "payments"]
    loan_columns = ["loan_id", "granted_on", *term_columns]
    loans_with_rate = distinct_keys(
        filter_valid_dates(loans, "granted_on"), loan_columns
    ).withColumn("growth", evaluate_once(monthly_log_growth(*term_columns)))
    opening_principal = present_value(
        "payments", "growth", F.col("duration") - F.col("instalment_no") + 1
    )
    return (
        drop_null_rows(loans_with_rate, "growth")
        .withColumn("instalment_no", F.explode(F.sequence(F.lit(1), "duration")))
        .withColumn("due_on", F.add_months("granted_on", "instalment_no"))
        .withColumn("opening_principal", opening_principal)
        .withColumn("interest", F.col("opening_principal") * F.expm1("growth"))
        .withColumn("principal", F.col("payments") - F.col("interest"))
        .drop("growth")
    )


def loan_amortisation_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each loan's instalments with due date, interest, principal and outstanding balance."""
    return build_amortisation_schedules(read_table(spark, data_dir, "loans"))


def loan_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare instalments due with booked repayments for each borrowing account."""
    return arrears(*read_tables(spark, data_dir, "loans", "transactions"))


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month roll rates between delinquency buckets."""
    return compute_roll_rates(*read_tables(spark, data_dir, "loans", "transactions"))


def pre_loan_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build account features from the 90 days before each loan, without look-ahead bias."""
    loans, transactions = read_tables(spark, data_dir, "loans", "transactions")
    valid_loans = filter_valid_dates(
        drop_null_rows(loans, "loan_id", *ACCOUNT_KEY), "granted_on"
    )
    features = with_prior_activity(
        distinct_keys(valid_loans, ["loan_id", *GRANT_KEYS]), transactions
    )
    return features.drop("typical_income")


def loan_implied_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interest rate implied by each loan's amount, term and instalment."""
    return compute_implied_rates(read_table(spark, data_dir, "loans"))


def _get_instalments_due(loans: DataFrame, as_of_date: date) -> DataFrame:
    """Return distinct valid loans with their ``instalment`` in cents and the number ``due``."""
    valid_loans = (
        drop_null_rows(loans, *ACCOUNT_KEY, "payments")
        .where(F.col("duration") > 0)
        .distinct()
    )
    return filter_valid_dates(valid_loans, "granted_on").select(
        *GRANT_KEYS,
        to_cents("payments").alias("instalment"),
        instalments_due("granted_on", "duration", F.lit(as_of_date)).alias("due"),
    )


def _get_repayments(transactions: DataFrame, as_of_date: date) -> DataFrame:
    """Return distinct repayments booked on or before ``as_of_date``, with ``paid`` in cents."""
    repayments = transactions.where(
        is_debit() & (F.col("k_symbol") == codes.LOAN_REPAYMENT)
    )
    return (
        filter_valid_dates(repayments.distinct())
        .where(F.col("booked_on") <= as_of_date)
        .select(*ACCOUNT_KEY, "booked_on", to_cents("amount").alias("paid"))
    )
