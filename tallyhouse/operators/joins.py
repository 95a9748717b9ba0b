"""Skew-tolerant joins for tables in which one key accounts for a large share of the rows.

None of them forces a broadcast. Spark broadcasts a side whose size is under its threshold, and
otherwise shuffles both. Hot keys are then split by adaptive query execution (AQE), or salted
beforehand.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import distinct_keys, union_by_name
from tallyhouse.operators.sizes import is_broadcastable
from tallyhouse.operators.skew import SALT, HotKeys, get_max_group_rows
from tallyhouse.workspace import materialize


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using a predicate that Spark can push down."""
    return df.where(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``dimension`` with few rows per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The column order of ``facts`` is
    preserved. Null keys never match unless ``nulls_match`` is set.

    AQE splits a skewed partition only if both sides come directly from the join's own shuffles and
    the next operator does not rely on their partitioning. A plain join adjacent to an aggregate on
    the same keys breaks both conditions. This join compares expressions of the keys instead of the
    bare columns, so it never shares a shuffle with an aggregate.
    """
    if not nulls_match:
        dimension = drop_null_rows(dimension, *keys)
        if how in ("inner", "left_semi"):
            facts = drop_null_rows(facts, *keys)
    dtypes = dict(dimension.dtypes)
    key_aliases = {key: f"_lookup_{key}" for key in keys}

    def build_key_condition(key: str) -> str:
        # Bitwise NOT keeps the key a single 64-bit integer, which gets Spark's fastest hash table.
        use_bitwise_not = dtypes[key] == "bigint" and not nulls_match
        return ("~`{}` = ~`{}`" if use_bitwise_not else "`{}` <=> `{}`").format(
            key, key_aliases[key]
        )

    condition = F.expr(" AND ".join(map(build_key_condition, keys)))
    joined = facts.join(dimension.withColumnsRenamed(key_aliases), condition, how)
    return joined.drop(*key_aliases.values())


def salted_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`lookup_join` on a very large fact table, salting hot keys before any shuffle.

    AQE detects skew by compressed size, so it underestimates keys with highly similar rows. This
    function counts rows instead, at the cost of scanning the key columns. If ``facts`` is expensive
    to compute, pass a cheaper table with the same keys as ``probe``.
    """
    if is_broadcastable(dimension):
        return lookup_join(facts, dimension, keys, how, nulls_match=nulls_match)
    hot_keys = HotKeys.of(facts if probe is None else probe, keys)
    return hot_key_lookup_join(facts, dimension, hot_keys, how, nulls_match=nulls_match)


def hot_key_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    hot_keys: HotKeys,
    how: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on ``hot_keys.keys`` like :func:`salted_lookup_join`, using precomputed hot keys."""
    if not hot_keys:
        return lookup_join(
            facts, dimension, hot_keys.keys, how, nulls_match=nulls_match
        )
    salted_facts = hot_keys.spread(facts)
    replicated_dimension = hot_keys.replicate(dimension)
    return lookup_join(
        salted_facts,
        replicated_dimension,
        [*hot_keys.keys, SALT],
        how,
        nulls_match=nulls_match,
    ).drop(SALT)


def semi_join_parent(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``child`` rows whose key exists in ``parent``. Duplicate parents cause no fan-out."""
    return salted_lookup_join(child, distinct_keys(parent, keys), keys, "left_semi")


def drop_orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows as :func:`semi_join_parent`, optimized for wide child rows.

    When the parent is too large to broadcast, a join against it would shuffle the whole child only
    to find a few orphans. Instead, the orphan keys are first computed from the key columns alone
    and materialized. They are far fewer than the parent's keys, and as long as their stored size is
    under the broadcast threshold, the wide rows are never shuffled.
    """
    return _filter_by_parent(child, parent, keys, "left_semi", "left_anti")


def keep_orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that :func:`drop_orphans` drops, including those with a null key."""
    return _filter_by_parent(child, parent, keys, "left_anti", "left_semi")


def left_join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Left join ``facts`` to ``dimension``: one row per match, or one with nulls if unmatched.

    The join keys come first in the result. Matched and unmatched rows are joined separately because
    Spark can split a hot key on either side of an inner join, but only on the left of a left join.
    """
    matched = lookup_join(facts, dimension.select(*keys, *columns), keys, "inner")
    unmatched = lookup_join(facts, distinct_keys(dimension, keys), keys, "left_anti")
    non_key_cols = [column for column in facts.columns if column not in keys]
    return union_by_name([matched, unmatched]).select(*keys, *non_key_cols, *columns)


def join_as_of(
    facts: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    date_col: str,
    output_col: str,
) -> DataFrame:
    """Join each fact to the latest ``states`` row with the same key on or before its ``date_col``.

    The other columns of ``states`` are returned in the struct ``output_col``, which is null if no
    row matches. Both sides must be aggregated to one row per key and day, so that the date range
    bounds the number of rows per key, even for hot keys.
    """
    value_cols = [
        column for column in states.columns if column not in (*keys, date_col)
    ]
    timeline = union_by_name(
        [
            facts.withColumn("_is_fact", F.lit(True)),
            drop_null_rows(states, *keys, date_col).select(
                *keys, date_col, F.struct(*value_cols).alias(output_col)
            ),
        ]
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, F.asc_nulls_first("_is_fact"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            output_col, F.last(output_col, ignorenulls=True).over(running_window)
        )
        .where("_is_fact")
        .drop("_is_fact")
    )


def _filter_by_parent(
    child: DataFrame,
    parent: DataFrame,
    keys: Sequence[str],
    parent_join_type: str,
    orphan_join_type: str,
) -> DataFrame:
    parent_keys = distinct_keys(parent, keys)
    if is_broadcastable(parent_keys):
        return lookup_join(child, parent_keys, keys, parent_join_type)

    # Find both orphan keys and hot keys in a single pass over the child's key columns.
    is_orphaned = F.isnull("known")
    is_hot = F.col("count") > get_max_group_rows(child.sparkSession)
    flagged_parent_keys = parent_keys.withColumn("known", F.lit(True))
    key_counts = (
        child.groupBy(*keys).count().join(flagged_parent_keys, list(keys), "left")
    )
    orphan_or_hot_keys = materialize(key_counts.where(is_orphaned | is_hot))
    orphan_keys = orphan_or_hot_keys.where(is_orphaned).select(*keys)
    if is_broadcastable(orphan_keys):
        return lookup_join(child, orphan_keys, keys, orphan_join_type, nulls_match=True)
    hot_keys = HotKeys.among(orphan_or_hot_keys, keys)
    return hot_key_lookup_join(
        child, orphan_keys, hot_keys, orphan_join_type, nulls_match=True
    )
