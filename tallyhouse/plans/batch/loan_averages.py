"""Report of the average loan amount per district.

The extracts are not deduplicated: a loan is counted once per matching account row, and a loan
without a known account is counted once, under the null district.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.operators.aggregates import union_by_name
from tallyhouse.operators.joins import left_join_dimension
from tallyhouse.plans.ledger import ACCOUNT_KEY
from tallyhouse.sources.delimited import write_delimited
from tallyhouse.sources.parquet import read_tables
from tallyhouse.workspace import output_path

REPORT_FOLDER = "aggregations/avg-loan-by-district.csv"

_SUM_COLUMNS = ("loans", "amounts", "lent")


def select_loan_amounts(loans: DataFrame) -> DataFrame:
    """Select the three loan columns used by the district report."""
    return loans.select("loan_id", "account_id", "amount")


def join_loan_districts(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join loans to the district of every matching account row; unmatched loans get null."""
    return left_join_dimension(
        select_loan_amounts(loans), accounts, ACCOUNT_KEY, ["district_id"]
    )


def compute_district_averages(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the number of ``loans`` and their ``average_amount`` per ``district_id``."""
    return compute_averages_from_sums(compute_district_sums(loans, accounts))


def compute_district_sums(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute counts of ``loans`` and non-null ``amounts``, and the total ``lent``, per district.

    Equivalent to grouping :func:`join_loan_districts` by district, without the row-level join.
    Duplicate account rows become a weight, which avoids many-to-many join fan-out.
    """
    weights = accounts.groupBy(*ACCOUNT_KEY, "district_id").agg(
        F.count("*").alias("copies")
    )
    weight = F.coalesce("copies", F.lit(1))
    account_totals = loans.groupBy(*ACCOUNT_KEY).agg(
        F.count("*").alias("loans"),
        F.count("amount").alias("amounts"),
        F.sum("amount").alias("lent"),
    )
    return (
        account_totals.join(weights, ACCOUNT_KEY, "left")
        .groupBy("district_id")
        .agg(*(F.sum(weight * F.col(name)).alias(name) for name in _SUM_COLUMNS))
    )


def merge_district_sums(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two :func:`compute_district_sums` results by adding them per district."""
    combined = left.unionByName(right)
    return combined.groupBy("district_id").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def compute_averages_from_sums(sums: DataFrame) -> DataFrame:
    """Derive loan counts and averages from the result of :func:`compute_district_sums`."""
    average = F.try_divide("lent", "amounts").alias("average_amount")
    return sums.select("district_id", "loans", average)


def compare_district_averages(**averages_by_name: DataFrame) -> DataFrame:
    """Pivot several named sets of district averages into one row per district.

    Each input yields ``<name>_loans`` (0 if it lacks the district) and ``<name>_average``.
    """
    tagged = union_by_name(
        df.withColumn("reading", F.lit(name)) for name, df in averages_by_name.items()
    )
    agg_exprs = []
    for name in averages_by_name:
        matches_name = F.col("reading") == name
        agg_exprs += [
            total(F.when(matches_name, F.col("loans"))).alias(f"{name}_loans"),
            F.max(F.when(matches_name, F.col("average_amount"))).alias(
                f"{name}_average"
            ),
        ]
    return tagged.groupBy("district_id").agg(*agg_exprs)


def write_averages_report(averages: DataFrame, path: str) -> DataFrame:
    """Overwrite the delimited report at ``path``, sorted by district ascending with nulls first."""
    report = averages.select("district_id", "average_amount")
    return write_delimited(report.sort(F.asc_nulls_first("district_id")), path)


def avg_loan_by_district(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the average loan amount per district and return the written data."""
    averages = compute_district_averages(
        *read_tables(spark, data_dir, "loans", "accounts")
    )
    return write_averages_report(
        averages, output_path(spark, output_root, REPORT_FOLDER)
    )


def loans_with_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loans underlying the district report, each with its assigned district."""
    return join_loan_districts(*read_tables(spark, data_dir, "loans", "accounts"))
