"""Hot key detection and salting to distribute skewed data across tasks.

Row counts are estimated from a small sample. The estimates only affect the execution strategy for
each key; every row is processed, and the result is the same either way.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.sizes import is_broadcastable

MAX_GROUP_ROWS_SETTING = "spark.tallyhouse.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

SALT = "_salt"

# Only the most frequent keys are tracked, so any key beyond the cap has under 1/5,000 of the rows.
MAX_HOT_KEYS = 5_000

_SAMPLES_PER_FULL_GROUP = 500
_SALTS_PER_FULL_GROUP = 4


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, None) or DEFAULT_MAX_GROUP_ROWS)


@dataclass(frozen=True)
class HotKeys:
    """Skewed values of ``keys``; ``sizes`` maps each ``fingerprint`` to its estimated row count."""

    keys: Sequence[str]
    fingerprint: Column
    sizes: dict[int, int]
    max_rows: int = DEFAULT_MAX_GROUP_ROWS

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], unique_with: Sequence[str] = ()
    ) -> Self:
        """Sample ``df`` for keys above :func:`get_max_group_rows`, skipping broadcastable tables.

        If ``keys`` and ``unique_with`` identify a row, the sample is a filter on their hash. Spark
        pushes the filter below the aggregation that deduplicated them, making it very cheap.
        """
        if is_broadcastable(df):
            return cls(keys, _hash_keys(df, keys), {})
        stride = max(1, get_max_group_rows(df.sparkSession) // _SAMPLES_PER_FULL_GROUP)
        if unique_with:
            sample = df.where(
                F.pmod(F.xxhash64(*keys, *unique_with), F.lit(stride)) == 0
            )
        else:
            sample = df.select(*keys).sample(1 / stride, seed=0)
        return cls.among(
            sample.groupBy(*keys).agg((F.count("*") * stride).alias("count")), keys
        )

    @classmethod
    def among(cls, counts: DataFrame, keys: Sequence[str]) -> Self:
        """Detect hot keys from a precomputed row ``count`` per key."""
        spark = counts.sparkSession
        fingerprint = _hash_keys(counts, keys)
        hot_keys = counts.where(F.col("count") > get_max_group_rows(spark)).orderBy(
            F.desc("count")
        )
        sizes = dict(hot_keys.select(fingerprint, "count").take(MAX_HOT_KEYS))
        return cls(keys, fingerprint, sizes, get_max_group_rows(spark))

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def is_hot(self) -> Column:
        """Whether a row has one of the hot keys."""
        return self.fingerprint.isin(list(self.sizes))

    @property
    def salts(self) -> Column:
        """Number of salt buckets for a row's key: a power of two scaled to size if hot, else 1."""
        keys_by_num_salts = defaultdict(list)
        for fingerprint, size in self.sizes.items():
            min_salts = math.ceil(_SALTS_PER_FULL_GROUP * size / self.max_rows)
            keys_by_num_salts[1 << (min_salts - 1).bit_length()].append(fingerprint)
        cases = (
            F.when(self.fingerprint.isin(keys), num_salts)
            for num_salts, keys in keys_by_num_salts.items()
        )
        return F.coalesce(*cases, F.lit(1))

    def spread(self, facts: DataFrame) -> DataFrame:
        """Add a salt column that varies across the rows of a hot key and is 0 for other keys.

        The salt is derived from the partition ID. Unlike a row hash, it can separate exact
        duplicates; unlike a random number, it is stable across task retries.
        """
        return facts.withColumn(SALT, F.spark_partition_id() % self.salts)

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate the rows of hot keys once for each salt that :meth:`spread` can assign."""
        return dimension.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self.salts - 1))
        )


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys cast to their types in ``df``, so wider or narrower types hash identically."""
    return F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in keys))
