"""Test general-purpose DataFrame operators against pure-Python reference implementations."""

import itertools
import random
from collections import Counter, defaultdict
from statistics import median_low

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import distinct_keys, latest_per_key, mean_by
from tallyhouse.operators.joins import (
    left_join_dimension,
    join_as_of,
    drop_orphans,
    keep_orphans,
    semi_join_parent,
)
from tallyhouse.operators.ordered import OrderedGroups, compute_lower_medians
from tallyhouse.operators.similarity import find_fuzzy_matches, find_overlapping_sets
from tallyhouse.operators.values import recode
from tests.support import assert_same_rows, edit_distance, collect_tuples

KEYED_ROWS = st.lists(
    st.tuples(st.none() | st.integers(-1, 4), st.integers(0, 2)), max_size=40
)


def test_recode_replaces_exact_matches_once_in_selected_columns(spark):
    df = spark.createDataFrame(
        [(code, "a") for code in ("a", "b", "A", "a ", None)], ["x", "y"]
    )
    recoded_df = recode(df, {"a": "b", "b": "c"}, ["x"])
    assert collect_tuples(recoded_df) == [
        (code, "a") for code in ("b", "c", "A", "a ", None)
    ]


def test_distinct_keys_treats_nulls_as_one_key(spark):
    df = spark.createDataFrame(
        [(1, 1), (1, 2), (None, 3), (None, 4)], "key int, value int"
    )
    assert_same_rows(distinct_keys(df, ["key"]), [(1,), (None,)])


def test_mean_by_ignores_nulls_and_propagates_nan(spark):
    nan = float("nan")
    rows = [(1, 1.0), (1, 2.0), (1, None), (2, None), (None, 4.0), (3, nan), (3, 1.0)]
    means_df = mean_by(
        spark.createDataFrame(rows, "key int, value double"), ["key"], "value", "mean"
    )
    assert_same_rows(means_df, [(1, 1.5), (2, None), (None, 4.0), (3, nan)])


def test_scaled_mean_is_deterministic_across_partition_counts(spark):
    df = spark.range(5000).select(
        F.lit(1).alias("key"), (F.col("id") ** 2 / 100).alias("value")
    )
    means = {
        mean_by(df.repartition(n), ["key"], "value", "mean", 2).first().mean
        for n in (1, 3, 7)
    }
    assert means == {sum(number**2 for number in range(5000)) / 100 / 5000}


def test_latest_per_key_returns_entire_row(spark):
    rows = [("old", 1, 1), (None, 1, 2), ("undated", 1, None), ("only", None, None)]
    df = spark.createDataFrame(rows, "value string, key int, version int")
    assert_same_rows(latest_per_key(df, ["key"], ["version"]), [rows[1], rows[3]])


def check_joins(spark, child_rows, parent_rows):
    child_df = spark.createDataFrame(child_rows, "key long, value int")
    parent_df = spark.createDataFrame(parent_rows, "key long, detail int")
    parent_keys = {key for key, _ in parent_rows} - {None}
    matched_rows = [row for row in child_rows if row[0] in parent_keys]
    orphan_rows = [row for row in child_rows if row[0] not in parent_keys]
    assert_same_rows(semi_join_parent(child_df, parent_df, ["key"]), matched_rows)
    assert_same_rows(drop_orphans(child_df, parent_df, ["key"]), matched_rows)
    assert_same_rows(keep_orphans(child_df, parent_df, ["key"]), orphan_rows)
    joined_rows = [
        (*row, detail)
        for row in matched_rows
        for key, detail in parent_rows
        if key == row[0]
    ]
    assert_same_rows(
        left_join_dimension(child_df, parent_df, ["key"], ["detail"]),
        joined_rows + [(*row, None) for row in orphan_rows],
    )


@given(children=KEYED_ROWS, parents=KEYED_ROWS)
def test_joins_match_reference(spark, children, parents):
    check_joins(spark, children, parents)


@pytest.mark.usefixtures("as_if_huge")
def test_joins_handle_skew_in_matched_orphaned_and_null_keys(spark):
    child_rows = [(key, 0) for key in (1, 2, None) for _ in range(30)] + [
        (0, 1),
        (3, 1),
    ]
    check_joins(spark, child_rows, [(1, 7)] * 9 + [(0, 8), (None, 9)])


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("child_type", "parent_type"), [("int", "long"), ("long", "int")]
)
def test_skewed_join_key_matches_across_integer_types(spark, child_type, parent_type):
    child_df = spark.createDataFrame([(1,)] * 40 + [(2,)], f"key {child_type}")
    parent_df = spark.createDataFrame([(1,)], f"key {parent_type}")
    assert_same_rows(semi_join_parent(child_df, parent_df, ["key"]), [(1,)] * 40)


def test_as_of_join_returns_effective_state_even_if_null(spark):
    facts_df = spark.createDataFrame(
        [(1, 1), (1, 2), (1, 3), (1, 9), (2, 9), (None, 9)], "key int, day int"
    )
    states_df = spark.createDataFrame(
        [(1, 2, "a"), (1, 5, None), (None, 1, "b")], "key int, day int, x string"
    )
    result_df = join_as_of(facts_df, states_df, ["key"], "day", "state").sort(
        "key", "day"
    )
    expected = [None, None, {"x": "a"}, {"x": "a"}, {"x": None}, None]
    assert [state for *_, state in collect_tuples(result_df)] == expected


@pytest.mark.usefixtures("as_if_huge")
def test_window_functions_are_correct_across_slice_boundaries(spark):
    positions_by_key = {1: [None, *range(60)], None: list(range(25)), 2: [3, 4]}
    rows = [
        (key, position)
        for key, positions in positions_by_key.items()
        for position in positions
    ]
    groups = OrderedGroups.of(
        spark.createDataFrame(rows, "key long, place int"), ["key"], ["place"]
    )
    assert groups.whole.count() == 2 and groups.sliced.count() == 86

    windowed_groups = (
        groups.where(F.isnull("place") | ~F.col("place").between(10, 22))
        .with_previous("previous", "place")
        .with_next("next", "place")
        .with_row_number("number")
        .with_total("size", F.lit(1))
    )
    expected = []
    for key, positions in positions_by_key.items():
        filtered = [position for position in positions if position not in range(10, 23)]
        padded = [None, *({"place": position} for position in filtered), None]
        for i, position in enumerate(filtered):
            expected.append(
                (key, position, padded[i], padded[i + 2], i + 1, len(filtered))
            )
    assert_same_rows(windowed_groups.rows, expected)


@pytest.mark.usefixtures("as_if_huge")
def test_lower_medians_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(size + 1) for _ in range(size)]
        for size in (1, 2, 3, 10, 11, 200)
    }
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    medians_df = compute_lower_medians(
        spark.createDataFrame(rows, "key int, value int"), ["key"], "value"
    )
    assert_same_rows(
        medians_df, [(key, median_low(group), key) for key, group in groups.items()]
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_find_fuzzy_matches_agrees_with_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    alphabet = "ab🧾"

    def apply_random_edits(word):
        for _ in range(rng.randrange(5)):
            index = rng.randrange(len(word) + 1)
            word = (
                word[:index]
                + rng.choice(["", *alphabet])
                + word[index + rng.randrange(2) :]
            )
        return word

    targets = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(16), 30, 49, 70] * 2
    }
    texts = {apply_random_edits(target) for target in sorted(targets) for _ in range(8)}
    result_df = find_fuzzy_matches(
        spark.createDataFrame(
            [(scope, text) for text in texts for scope in "xy"], ["scope", "text"]
        ),
        spark.createDataFrame(
            [("x", target) for target in targets], ["scope", "target"]
        ),
        ["scope"],
        max_distance,
    )
    distances = [
        ("x", text, target, edit_distance(text, target))
        for text in texts
        for target in targets
    ]
    assert_same_rows(
        result_df, [pair for pair in distances if pair[-1] <= max_distance]
    )


def test_find_overlapping_sets_agrees_with_brute_force(spark):
    rng = random.Random(4)
    memberships = {(rng.randrange(25), int(40 * rng.random() ** 2)) for _ in range(400)}
    item_counts = Counter(item for _, item in memberships)
    rare_items_by_owner = defaultdict(set)
    for owner, item in memberships:
        if item_counts[item] <= 8:
            rare_items_by_owner[owner].add(item)
    expected = [
        (owner_a, owner_b, len(a & b), len(a & b) / len(a | b))
        for (owner_a, a), (owner_b, b) in itertools.combinations(
            sorted(rare_items_by_owner.items()), 2
        )
        if len(a & b) >= 3
    ]
    df = spark.createDataFrame(list(memberships), "owner long, item long")
    assert expected
    assert_same_rows(find_overlapping_sets(df, "owner", ["item"], 3, 8), expected)
