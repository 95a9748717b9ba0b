"""Loan portfolio analysis by location, vintage and borrower."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.functions.dates import age_in_years, parse_iso_date
from tallyhouse.functions.money import total
from tallyhouse.operators.aggregates import mean_by, union_by_name, top_per_group
from tallyhouse.operators.joins import drop_null_rows, lookup_join
from tallyhouse.plans.batch.loan_averages import (
    compute_district_averages,
    select_loan_amounts,
)
from tallyhouse.plans.ledger import (
    ACCOUNT_KEY,
    is_bad_loan,
    filter_valid_dates,
    with_home_district,
)
from tallyhouse.sources.catalog import DISTRICTS
from tallyhouse.sources.parquet import read_table, read_tables

DISTRICT_KEY = ["district_id"]
INDICATOR_COLUMNS = [
    name for name in DISTRICTS.optional if DISTRICTS.types[name] != "string"
]


def summarize_portfolio_by_location(
    loans: DataFrame, accounts: DataFrame, districts: DataFrame
) -> DataFrame:
    """Compute loan count, total, mean and bad loan share at district, region and bank level.

    Each loan row counts once, in its account's home district. Null districts and regions form
    their own groups.
    """
    regions = districts.groupBy(*DISTRICT_KEY).agg(F.min("a3").alias("region_name"))
    per_district = (
        with_home_district(loans, accounts)
        .groupBy(*DISTRICT_KEY)
        .agg(
            F.count("*").alias("loans"),
            F.count("amount").alias("amounts"),
            F.sum("amount").alias("lent"),
            F.count_if(is_bad_loan()).alias("bad_loans"),
        )
        .join(regions, DISTRICT_KEY, "left")
    )
    keys_by_grain = {
        "district": ["region_name", *DISTRICT_KEY],
        "region": ["region_name"],
        "bank": [],
    }
    return union_by_name(
        per_district.groupBy(*keys)
        .agg(
            total("loans").alias("loans"),
            total("lent").alias("total_amount"),
            F.try_divide(F.sum("lent"), F.sum("amounts")).alias("average_amount"),
            F.try_divide(F.sum("bad_loans"), F.sum("loans")).alias("bad_share"),
        )
        .select(F.lit(grain).alias("grain"), "*")
        for grain, keys in keys_by_grain.items()
    )


def compute_default_rates_by_vintage(loans: DataFrame) -> DataFrame:
    """Compute default rates by count and by amount for each origination quarter and loan term.

    Loans with an invalid date or unknown status are excluded, and exact duplicates are dropped.
    """
    with_known_status = loans.where(
        F.col("status").isin(*codes.GOOD_LOAN_STATUSES, *codes.BAD_LOAN_STATUSES)
    )
    bad_loan_amount = total(F.when(is_bad_loan(), F.col("amount")))
    return (
        filter_valid_dates(with_known_status.distinct(), "granted_on")
        .groupBy(F.trunc("granted_on", "quarter").alias("quarter_start"), "duration")
        .agg(
            F.count("*").alias("loans"),
            F.count_if(is_bad_loan()).alias("bad_loans"),
            (F.count_if(is_bad_loan()) / F.count("*")).alias("default_rate"),
            F.try_divide(bad_loan_amount, total("amount")).alias("amount_default_rate"),
        )
    )


def get_largest_loans(
    loans: DataFrame, accounts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each home district's ``top_n`` largest distinct loans and their ratio to its mean loan."""
    with_district = with_home_district(
        drop_null_rows(select_loan_amounts(loans), "amount").distinct(), accounts
    )
    order_by = [
        F.desc("amount"),
        F.asc_nulls_last("loan_id"),
        F.asc_nulls_last("account_id"),
    ]
    top_loans = top_per_group(with_district, DISTRICT_KEY, order_by, top_n)
    district_means = mean_by(with_district, DISTRICT_KEY, "amount", "mean")
    return lookup_join(
        top_loans, district_means, DISTRICT_KEY, nulls_match=True
    ).select(
        *DISTRICT_KEY,
        "place",
        "loan_id",
        "account_id",
        "amount",
        F.try_divide("amount", "mean").alias("ratio_to_average"),
    )


def compute_indicator_correlations(
    loans: DataFrame, accounts: DataFrame, districts: DataFrame
) -> DataFrame:
    """Compute each indicator's Pearson correlation with the published average loan across districts.

    The correlation is null if there are fewer than two districts or either variable is constant.
    """
    indicator_aggs = [
        F.min(name).cast("double").alias(name) for name in INDICATOR_COLUMNS
    ]
    averages = drop_null_rows(
        compute_district_averages(loans, accounts), "average_amount"
    )
    district_metrics = (
        districts.groupBy(*DISTRICT_KEY)
        .agg(*indicator_aggs)
        .join(averages, DISTRICT_KEY)
    )
    indicator_values = drop_null_rows(
        district_metrics.unpivot(
            "average_amount", INDICATOR_COLUMNS, "indicator", "value"
        ),
        "value",
    )
    all_indicators = districts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(INDICATOR_COLUMNS)).alias("indicator")
    )
    stddev_product = F.stddev_pop("value") * F.stddev_pop("average_amount")
    correlation = F.try_divide(F.covar_pop("value", "average_amount"), stddev_product)
    return (
        union_by_name([indicator_values, all_indicators])
        .groupBy("indicator")
        .agg(
            F.count("value").alias("districts"),
            F.when(
                _has_variance("value") & _has_variance("average_amount"), correlation
            ).alias("correlation"),
        )
    )


def average_loans_by_demographics(
    loans: DataFrame, dispositions: DataFrame, clients: DataFrame
) -> DataFrame:
    """Compute loan count and mean amount by owner gender and ten-year age band at origination.

    An account with several owners is attributed to the minimum client id. Missing demographics are
    grouped as null, so every loan row belongs to exactly one group.
    """
    owners = (
        dispositions.where(F.col("type") == codes.OWNER)
        .groupBy(*ACCOUNT_KEY)
        .agg(F.min("client_id").alias("client_id"))
    )
    demographics = clients.groupBy("client_id").agg(
        F.min("gender").alias("gender"),
        F.min(parse_iso_date("birth_date")).alias("born_on"),
    )
    age = F.col("age")
    return (
        lookup_join(
            lookup_join(loans, owners, ACCOUNT_KEY), demographics, ["client_id"]
        )
        .withColumn("granted_on", parse_iso_date("date"))
        .withColumn("age", age_in_years("born_on", "granted_on"))
        .groupBy("gender", F.when(age >= 0, age - age % 10).alias("age_band"))
        .agg(F.count("*").alias("loans"), F.avg("amount").alias("average_amount"))
    )


def loan_portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the loans by district, by region and for the whole bank."""
    return summarize_portfolio_by_location(
        *read_tables(spark, data_dir, "loans", "accounts", "districts")
    )


def loan_vintage_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by origination quarter and loan term."""
    return compute_default_rates_by_vintage(read_table(spark, data_dir, "loans"))


def top_loans_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten largest loans in each district."""
    return get_largest_loans(*read_tables(spark, data_dir, "loans", "accounts"))


def district_indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the average loan amount per district with each numeric district indicator."""
    return compute_indicator_correlations(
        *read_tables(spark, data_dir, "loans", "accounts", "districts")
    )


def avg_loan_by_owner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average loan amount by the account owner's gender and age."""
    return average_loans_by_demographics(
        *read_tables(spark, data_dir, "loans", "dispositions", "clients")
    )


def _has_variance(column: str) -> Column:
    """Return an aggregate that is true if values differ by more than the rounding error of a mean."""
    return F.max(column) - F.min(column) > 1e-13 * F.max(F.abs(column))
