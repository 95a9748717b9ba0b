"""Exact similarity joins that avoid a full cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import distinct_keys
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize

# Signatures are built from a substring of consecutive chunks: the chunk count and chunk length.
_EXCERPT_PIECES, _PIECE_LENGTH = 3, 4


def find_overlapping_sets(
    memberships: DataFrame,
    owner_col: str,
    item_cols: Sequence[str],
    min_shared: int,
    max_owners: int,
) -> DataFrame:
    """Return owner pairs (``first`` < ``second``) that share at least ``min_shared`` rare items.

    ``memberships`` has one row per owner and item. An item is rare if it has at most ``max_owners``
    owners, which also bounds the number of pairs it generates. The result includes the count of
    ``shared`` rare items and the ``jaccard`` index of the two owners' rare items.
    """
    memberships = materialize(memberships)
    owner_counts = memberships.groupBy(*item_cols).agg(F.count("*").alias("owners"))
    rare_memberships = lookup_join(
        memberships,
        owner_counts.where(F.col("owners") <= max_owners),
        item_cols,
        "inner",
    )
    is_shared = F.col("owners") > 1
    eligible_owners = (
        rare_memberships.groupBy(owner_col)
        .agg(F.count("*").alias("size"), F.count_if(is_shared).alias("shared"))
        .where(F.col("shared") >= min_shared)
    )
    owner_struct = F.struct(F.col(owner_col).alias("id"), "size")
    subsequent_owners = F.slice("holders", F.col("position") + 2, max_owners)
    shared_count = F.col("count")
    return (
        lookup_join(
            rare_memberships.where(is_shared), eligible_owners, [owner_col], "inner"
        )
        .groupBy(*item_cols)
        .agg(F.sort_array(F.collect_list(owner_struct)).alias("holders"))
        .select("holders", F.posexplode("holders").alias("position", "first"))
        .select("first", F.explode(subsequent_owners).alias("second"))
        .groupBy("first", "second")
        .count()
        .where(shared_count >= min_shared)
        .select(
            F.col("first.id").alias("first"),
            F.col("second.id").alias("second"),
            shared_count.alias("shared"),
            (
                shared_count
                / (F.col("first.size") + F.col("second.size") - shared_count)
            ).alias("jaccard"),
        )
    )


def find_fuzzy_matches(
    texts: DataFrame,
    targets: DataFrame,
    blocking_keys: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Return all ``text`` and ``target`` pairs within Levenshtein distance ``max_distance``.

    ``texts`` needs a ``text`` column and ``targets`` a ``target`` column. Only values with equal
    ``blocking_keys`` are paired. The result has those keys, both values and their ``distance``.

    Candidates from :func:`find_fuzzy_candidates` are verified against the full strings.
    """
    texts = distinct_keys(texts, [*blocking_keys, "text"])
    targets = distinct_keys(targets, [*blocking_keys, "target"])
    pairs = (
        find_fuzzy_candidates(texts, targets, blocking_keys, max_distance)
        .drop("signature")
        .distinct()
    )
    for col_name, df in (("target", targets), ("text", texts)):
        hashed = df.withColumn(f"{col_name}_hash", F.xxhash64(col_name))
        pairs = lookup_join(
            pairs, hashed, [*blocking_keys, f"{col_name}_hash"], "inner"
        )
    distance = F.levenshtein("text", "target", max_distance).alias("distance")
    return pairs.select(*blocking_keys, "text", "target", distance).where(
        F.col("distance") >= 0
    )


def find_fuzzy_candidates(
    texts: DataFrame,
    targets: DataFrame,
    blocking_keys: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Return a ``text_hash`` and ``target_hash`` pair per shared ``signature`` of distinct inputs.

    Uses symmetric deletion. Take the substring at the same position from two values within distance
    k. Each edit costs either substring at most one character, so deleting k characters from both
    can make them equal. These deletion variants are the signatures. Each target uses the substring
    that best distinguishes it from other targets of the same length, so that boilerplate such as
    "INVOICE" or a long common sentence does not match every text.
    """
    target_substrings = materialize(_select_rarest_substrings(targets, blocking_keys))
    candidate_lengths = F.sequence(
        F.col("length") - max_distance, F.col("length") + max_distance
    )
    offsets = target_substrings.select(
        *blocking_keys, F.explode(candidate_lengths).alias("length"), "start"
    ).distinct()
    texts_with_length = texts.withColumn("length", F.length("text"))
    probes = lookup_join(
        texts_with_length, offsets, [*blocking_keys, "length"], "inner"
    )

    def explode_signatures(df: DataFrame, col_name: str) -> DataFrame:
        hashed = df.withColumn(f"{col_name}_hash", F.xxhash64(col_name))
        signature = F.explode(
            _deletion_signatures(F.col(col_name), max_distance)
        ).alias("signature")
        return hashed.select(*blocking_keys, f"{col_name}_hash", signature)

    target_index = explode_signatures(target_substrings, "target")
    return lookup_join(
        explode_signatures(probes, "text"),
        target_index,
        [*blocking_keys, "signature"],
        "inner",
    )


def _select_rarest_substrings(
    targets: DataFrame, blocking_keys: Sequence[str]
) -> DataFrame:
    """Return each ``target`` with its ``length`` and the ``start`` of its rarest run of chunks."""
    targets = targets.withColumns(
        {"length": F.length("target"), "hash": F.xxhash64("target")}
    )
    offsets = F.explode(F.sequence(F.lit(0), F.col("length"), F.lit(_PIECE_LENGTH)))
    chunk_text = F.substr("target", F.col("start") + 1, F.lit(_PIECE_LENGTH))
    position_keys = [*blocking_keys, "length", "start"]
    chunks = targets.withColumn("start", offsets).select(
        *position_keys, "hash", chunk_text.alias("piece")
    )
    counts = chunks.groupBy(*position_keys, "piece").count()
    totals = counts.groupBy(*position_keys).agg(F.sum("count").alias("total"))
    target_window = Window.partitionBy(*blocking_keys, "hash").orderBy("start")
    substring_frame = target_window.rowsBetween(Window.currentRow, _EXCERPT_PIECES - 1)
    rarity = F.round(
        F.sum(F.log(F.col("total") / F.col("count"))).over(substring_frame), 6
    )
    best_offsets = (
        lookup_join(
            chunks,
            lookup_join(counts, totals, position_keys),
            [*position_keys, "piece"],
        )
        .withColumn("rarity", rarity)
        .groupBy(*blocking_keys, "hash")
        .agg(F.min(F.struct(-F.col("rarity"), "start")).start.alias("start"))
    )
    return lookup_join(targets, best_offsets, [*blocking_keys, "hash"], "inner")


def _deletion_signatures(value: Column, num_deletions: int) -> Column:
    """Hash each way to delete ``num_deletions`` characters from the padded substring at ``start``."""

    def generate_single_deletions(variant: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(variant))
        return F.transform(positions, lambda pos: F.overlay(variant, F.lit(""), pos, 1))

    width = _EXCERPT_PIECES * _PIECE_LENGTH
    variants = F.array(
        F.rpad(F.substr(value, F.col("start") + 1, F.lit(width)), width, " ")
    )
    for _ in range(min(num_deletions, width)):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_single_deletions))
        )
    return F.transform(variants, lambda variant: F.xxhash64("start", variant))
