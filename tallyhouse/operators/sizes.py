"""DataFrame size estimates based on optimizer statistics."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.workspace import materialize


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` from its source files, without triggering a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces small ones."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def materialize_for_size_stats(summary: DataFrame) -> DataFrame:
    """Materialize ``summary`` for accurate size statistics, unless it is already broadcastable.

    Spark assumes that an aggregate has as many rows as its input. It learns the actual size only
    after it has started to shuffle the large side of the join, which a broadcast would avoid.
    """
    return summary if is_broadcastable(summary) else materialize(summary)
