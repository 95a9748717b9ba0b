"""Cluster accounts by usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.models.training import feature_array
from tallyhouse.plans.ledger import ACCOUNT_KEY, filter_summary_by_known_accounts
from tallyhouse.sources.parquet import read_tables
from tallyhouse.workspace import materialize


def cluster_accounts_by_usage(
    transactions: DataFrame, accounts: DataFrame, n_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return the transaction count and k-means ``segment`` of each known account with activity.

    Features are the total, cash, card and standing order transaction counts and the mean balance.
    Each is log-transformed and standardized so that no single feature dominates.
    """
    payment_methods = (codes.CASH, codes.CARD, codes.STANDING_ORDER)
    usage_metrics = [
        F.count("*"),
        *(F.count_if(F.col("operation") == operation) for operation in payment_methods),
        F.greatest(F.avg("balance"), F.lit(0.0)),
    ]
    account_summary = transactions.groupBy(*ACCOUNT_KEY).agg(
        F.count("*").alias("bookings"),
        feature_array([F.log1p(metric) for metric in usage_metrics]).alias("usage"),
    )
    profiles = materialize(filter_summary_by_known_accounts(account_summary, accounts))
    if profiles.isEmpty():
        return profiles.select(*ACCOUNT_KEY, "bookings", F.lit(0).alias("segment"))

    vectors = profiles.withColumn("usage", array_to_vector(F.col("usage")))
    scaler = StandardScaler(inputCol="usage", outputCol="features", withMean=True)
    scaled = scaler.fit(vectors).transform(vectors)
    # The default block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.02, solver="row")
    clustered = kmeans.fit(scaled).transform(scaled)
    return clustered.select(
        *ACCOUNT_KEY, "bookings", F.col("prediction").alias("segment")
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into six segments by usage."""
    return cluster_accounts_by_usage(
        *read_tables(spark, data_dir, "transactions", "accounts")
    )
