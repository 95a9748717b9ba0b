"""Test sketch accuracy against exact aggregates, and stratified audit sampling."""

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.estimates import sampling, sketches
from tallyhouse.sources.catalog import TRANSACTIONS
from tallyhouse.sources.parquet import read_tables
from tests.support import assert_same_rows, fetch_sql_rows, collect_tuples


def test_approx_active_accounts_within_tolerance_at_every_grain(spark, book):
    exact_sql = """
        SELECT ['branch_month', 'branch', 'month', 'bank'][grouping(branch, month_start) + 1],
               branch, month_start, count(*), count(DISTINCT account_id)
        FROM cleaned WHERE day IS NOT NULL GROUP BY CUBE (branch, month_start)
    """
    estimates = {
        row[:-1]: row[-1]
        for row in collect_tuples(sketches.approx_active_accounts(spark, book))
    }
    exact_counts = {row[:-1]: row[-1] for row in fetch_sql_rows(book, exact_sql)}
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, book):
    exact_sql = """
        SELECT type, operation, list(amount ORDER BY amount)
        FROM cleaned WHERE amount IS NOT NULL GROUP BY ALL
    """
    amounts_by_group = {row[:2]: row[2] for row in fetch_sql_rows(book, exact_sql)}
    for txn_type, operation, row_count, *quantiles in collect_tuples(
        sketches.approx_amount_quantiles(spark, book)
    ):
        amounts = amounts_by_group.pop((txn_type, operation))
        assert row_count == len(amounts) and quantiles == sorted(quantiles)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
            )
            assert (
                min(abs(rank - probability * row_count) for rank in ranks)
                <= 0.001 * row_count + 1
            )
    assert not amounts_by_group


def test_column_profile_has_exact_null_counts_and_approx_distinct_counts(spark, book):
    profile = collect_tuples(sketches.approx_column_profile(spark, book))
    assert [column for column, *_ in profile] == TRANSACTIONS.columns
    for column, row_count, null_count, approx_distinct in profile:
        exact_sql = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM bank_transactions"
        [(total_count, non_null_count, exact_distinct)] = fetch_sql_rows(
            book, exact_sql
        )
        assert (row_count, null_count) == (total_count, total_count - non_null_count)
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.05, abs=2)


def test_audit_sample_draws_up_to_fifty_rows_uniformly_per_district(spark, book):
    population_sql = """
        SELECT district_id, account_id, trans_id, count(*) OVER district AS population,
               (row_number() OVER (district ORDER BY trans_id, account_id) - 0.5) / population
        FROM (SELECT DISTINCT account_id, trans_id FROM cleaned WHERE trans_id IS NOT NULL)
        JOIN homes USING (account_id)
        WINDOW district AS (PARTITION BY district_id)
    """
    percentile_ranks = {
        row[:-1]: row[-1] for row in fetch_sql_rows(book, population_sql)
    }
    sample = collect_tuples(sampling.audit_sample(spark, book))
    assert len(sample) == len(set(sample))
    assert Counter(row[0] for row in sample) == {
        row[0]: min(50, row[3]) for row in percentile_ranks
    }
    assert fmean(percentile_ranks[row] for row in sample) == pytest.approx(
        0.5, abs=1.2 / len(sample) ** 0.5
    )


def test_audit_sample_depends_on_seed_but_not_row_order(spark, messy_book):
    transactions_df, accounts_df = read_tables(
        spark, messy_book, "transactions", "accounts"
    )
    sample = collect_tuples(sampling.sample_by_district(transactions_df, accounts_df))
    shuffled_df = transactions_df.repartition(5).sortWithinPartitions(F.rand(1))
    assert_same_rows(sampling.sample_by_district(shuffled_df, accounts_df), sample)
    assert set(
        collect_tuples(
            sampling.sample_by_district(transactions_df, accounts_df, seed=1)
        )
    ) != set(sample)
