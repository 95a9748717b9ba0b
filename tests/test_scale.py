"""Scalability tests: efficient query plans, skew handling and shared scratch storage."""

import random
import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tallyhouse.models.anomalies import transaction_anomaly_scores
from tallyhouse.operators.aggregates import top_per_group
from tallyhouse.operators.graph.components import connected_components
from tallyhouse.operators.joins import semi_join_parent, lookup_join
from tallyhouse.operators.ordered import OrderedGroups, sort_with_tiebreaker
from tallyhouse.operators.similarity import find_fuzzy_candidates
from tallyhouse.operators.skew import MAX_GROUP_ROWS_SETTING, SALT, HotKeys
from tallyhouse.plans.accounts.balances import average_daily_balance
from tallyhouse.plans.accounts.spending import rolling_account_spend
from tallyhouse.plans.batch.cleaning import read_cleaned
from tallyhouse.plans.estimates.sampling import audit_sample
from tallyhouse.plans.warehouse.transactions import (
    deduplicate_by_id,
    load_all_months,
    merge_feed,
    reload_months,
    filter_by_months,
)
from tallyhouse.session import overridden_settings
from tallyhouse.sources.parquet import read_tables
from tallyhouse.sources.paths import exists
from tallyhouse.workspace import (
    ScratchSpace,
    materialize,
    get_shared_root,
    temporary_tables,
)
from tests.support import assert_same_rows, get_final_plan, task_memory, collect_tuples

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
ROWS = 90_000


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame (a third of rows have key 0), with shuffle partitions set to 16."""
    settings = {
        BROADCAST_LIMIT: "-1",
        MAX_GROUP_ROWS_SETTING: "2000",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden_settings(spark, settings):
        key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000 + 1)
        yield spark.range(ROWS, numPartitions=32).withColumn("key", key)


def max_task_row_fraction(df):
    max_row_hash = F.max(F.xxhash64("*"))
    by_task = df.withColumn("task", F.spark_partition_id()).groupBy("task")
    counts = [row[1] for row in by_task.agg(F.count("*"), max_row_hash).collect()]
    assert sum(counts) == ROWS
    return max(counts) / ROWS


def test_unsalted_join_sends_a_third_of_rows_to_one_task(lopsided):
    assert (
        max_task_row_fraction(lopsided.join(lopsided.groupBy("key").count(), "key"))
        > 0.33
    )


def test_hot_key_is_salted_across_tasks(lopsided):
    assert (
        max_task_row_fraction(
            semi_join_parent(lopsided.select("key"), lopsided, ["key"])
        )
        < 0.15
    )


def test_skewed_window_partition_is_split_across_tasks(lopsided):
    numbered = (
        OrderedGroups.of(lopsided, ["key"], ["id"]).with_row_number("number").rows
    )
    assert max_task_row_fraction(numbered) < 0.15


def test_sort_distributes_identical_rows_across_tasks(lopsided):
    assert (
        max_task_row_fraction(sort_with_tiebreaker(lopsided.select("key"), ["key"]))
        < 0.15
    )


def test_hot_key_replication_scales_with_row_count(spark):
    counts = spark.createDataFrame(
        [(1, 300_000), (2, 8_000_000), (3, 9)], "key long, count long"
    )
    with overridden_settings(spark, {"spark.sql.shuffle.partitions": "500000"}):
        replicas = collect_tuples(
            HotKeys.among(counts, ["key"]).replicate(counts).select("key")
        )
    assert Counter(replicas) == {(1,): 8, (2,): 128, (3,): 1}


def test_sort_caps_partition_count_to_preserve_file_name_order(spark):
    with overridden_settings(spark, {"spark.sql.shuffle.partitions": "500000"}):
        plan = sort_with_tiebreaker(
            spark.range(9).selectExpr("-id AS x"), ["x"]
        )._jdf.queryExecution()
        assert re.findall(r"rangepartitioning\(.*, (\d+)\)", plan.simpleString()) == [
            "100000"
        ]


@pytest.mark.usefixtures("as_if_huge")
def test_transaction_to_account_joins_are_salted(spark, messy_book):
    merged = []
    table = SimpleNamespace(merge=lambda changes, **_: merged.append(changes))
    merge_feed(table, *read_tables(spark, messy_book, "transaction_feed", "accounts"))
    assert all(
        SALT in get_final_plan(df) for df in (*merged, audit_sample(spark, messy_book))
    )


@pytest.mark.usefixtures("as_if_huge")
def test_anomaly_scoring_joins_transactions_once(spark, messy_book):
    plan = get_final_plan(transaction_anomaly_scores(spark, messy_book))
    assert plan.count("SortMergeJoin") == 1 and plan.count("FileScan") == 2


def test_month_filter_is_pushed_down(spark, sample_book):
    with overridden_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            filter_by_months(read_cleaned(spark, sample_book), ["2023-12"])
        )
    assert "Or(StringStartsWith(date,2023-12),StringEndsWith(date,.12.2023))" in plan


def test_month_partitioned_write_does_not_buffer_rows_for_sorting(spark, tmp_path):
    dates = F.format_string("2023-%02d-15", F.col("id") % 12 + 1)
    df = spark.range(1200, numPartitions=2).withColumn("date", dates)
    path = tmp_path / "table"
    with task_memory(spark, tmp_path) as memory_peaks:
        stored = reload_months(df, path, [load_all_months(df, path)])
    assert max(memory_peaks) == 0
    expected = [(f"2023-{month:02d}", 100) for month in range(1, 13)]
    assert_same_rows(stored.groupBy("booking_month").count(), expected)


def test_all_months_are_written_when_partitions_exceed_open_file_limit(spark, tmp_path):
    dates = F.expr("string(add_months(DATE '2000-01-15', int(id % 150)))")
    df = spark.range(300, numPartitions=1).withColumn("date", dates)
    stored = reload_months(df, tmp_path, [load_all_months(df, tmp_path)])
    expected = [(row_id, date, date[:7]) for row_id, date in collect_tuples(df)]
    assert_same_rows(stored.drop("booked_on"), expected)


def test_deduplication_ranks_only_rows_with_duplicate_ids(spark, sample_book):
    plan = get_final_plan(deduplicate_by_id(read_cleaned(spark, sample_book)))
    ranking_plan, passthrough_plan = plan.split("LeftAnti")
    assert "SortAggregate" in ranking_plan and "Sort" not in passthrough_plan


@pytest.mark.parametrize(
    "opening", ["INVOICE ", "Payment for services under the contract " * 3]
)
def test_numbered_texts_with_common_prefix_yield_few_fuzzy_candidates(spark, opening):
    numbers = random.Random(1).sample(range(100_000, 1_000_000), 2000)
    texts = spark.createDataFrame(
        [f"{opening}{number}" for number in numbers], "string"
    )
    candidates = find_fuzzy_candidates(texts.toDF("text"), texts.toDF("target"), [], 2)
    inexact_pair_counts = (
        candidates.where("text_hash != target_hash").groupBy("signature").count()
    )
    total_pairs, max_per_signature = inexact_pair_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_pairs < 50 * len(numbers) and max_per_signature < 500


def test_aqe_splits_skewed_lookup_join_between_aggregations_on_join_key(
    spark, lopsided
):
    tiny_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overridden_settings(spark, tiny_thresholds):
        joined = lookup_join(lopsided, lopsided.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(joined.groupBy("key").sum("id", "count"))


def test_top_per_group_limits_rows_before_shuffle(lopsided):
    map_side_plan = get_final_plan(top_per_group(lopsided, ["key"], ["id"], 3)).split(
        "Exchange"
    )[-1]
    assert "WindowGroupLimit" in map_side_plan


def test_cleaning_avoids_shuffle_by_broadcasting_small_accounts_table(
    spark, sample_book
):
    plan = get_final_plan(read_cleaned(spark, sample_book))
    assert (
        "BroadcastHashJoin" in plan
        and "SortMergeJoin" not in plan
        and "Python" not in plan
    )


def test_cleaning_avoids_shuffle_by_broadcasting_small_orphan_set(spark, large_book):
    with overridden_settings(spark, {BROADCAST_LIMIT: "5k"}):
        plan = get_final_plan(read_cleaned(spark, large_book).where("amount > 50000"))
    assert "LeftAnti, BuildRight" in plan and "hashpartitioning" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_book):
    with overridden_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(rolling_account_spend(spark, sample_book))
    assert "EqualTo(type,DEBIT)" in plan
    assert (
        "ReadSchema: struct<account_id:bigint,date:string,type:string,amount:double>"
        in plan
    )


@pytest.mark.usefixtures("as_if_huge")
def test_join_window_and_rollup_by_account_share_one_shuffle(spark, sample_book):
    by_day_shuffles = 1
    by_account_shuffles = 1
    accounts_table_shuffles = 1
    plan = get_final_plan(average_daily_balance(spark, sample_book))
    assert (
        plan.count("Exchange hashpartitioning")
        == by_day_shuffles + by_account_shuffles + accounts_table_shuffles
    )


def test_scratch_space_uses_shared_root_and_removes_only_its_own_tables(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    with ScratchSpace(spark, "trial") as scratch:
        scratch_df, row_count = scratch.store_counted(spark.range(5))
        result = materialize(scratch_df)
        assert row_count == 5 and list(root.glob("tallyhouse-trial-*"))
    assert not list(root.glob("tallyhouse-trial-*"))
    assert result.count() == 5 and all(
        str(root) in file for file in result.inputFiles()
    )


def test_temporary_tables_removes_only_tables_materialized_in_its_scope(spark):
    outer_df = materialize(spark.range(2))
    with temporary_tables(spark):
        files = materialize(spark.range(3)).inputFiles()
        assert all(exists(spark, file) for file in files)
    assert not any(exists(spark, file) for file in files) and outer_df.count() == 2


def test_ml_model_still_scores_after_graph_job(spark):
    connected_components(spark.createDataFrame([(1, 2)], "src long, dst long"))
    df = spark.range(8).selectExpr(
        "double(id > 3) AS label", "array(double(id)) AS features"
    )
    df = df.withColumn("features", array_to_vector("features"))
    assert (
        LogisticRegression(maxIter=3)
        .fit(df)
        .transform(df)
        .where("prediction = 1")
        .count()
    )


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir(
    monkeypatch, tmp_path
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=dirs.append,
        getCheckpointDir=lambda: dirs[-1],
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert [Path(get_shared_root(session)) for _ in range(2)] == list(
        tmp_path.iterdir()
    ) * 2


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
