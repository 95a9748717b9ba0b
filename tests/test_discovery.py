"""Test misspelling detection, association rules and implied rates against brute-force results."""

import itertools
import math
import string
from collections import Counter

import pytest

from tallyhouse.plans.clients.baskets import (
    purpose_association_rules,
    mine_purpose_rules,
)
from tallyhouse.plans.lending.repayment import loan_implied_rates
from tallyhouse.plans.quality.spelling import (
    CODE_COLUMNS,
    find_likely_misspellings,
    misspelt_code_candidates,
)
from tests.support import (
    assert_same_rows,
    edit_distance,
    fetch_sql_rows,
    collect_tuples,
)

UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def reference_misspellings(column, counts):
    for value, row_count in counts.items():
        for target in sorted(counts, key=lambda code: (-counts[code], code)):
            if counts[target] < 10 * row_count:
                break
            distance = edit_distance(
                *(word.strip(" ").translate(UPPER) for word in (value, target))
            )
            if distance <= 2:
                yield column, value, row_count, target, counts[target], distance
                break


def rules(baskets):
    itemset_counts = Counter(
        frozenset(itemset)
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for itemset in itertools.combinations(basket, size)
    )
    for itemset, count in itemset_counts.items():
        for item in itemset if len(itemset) > 1 and 20 * count >= len(baskets) else ():
            confidence = count / itemset_counts[itemset - {item}]
            if confidence >= 0.5:
                lift = confidence * len(baskets) / itemset_counts[frozenset([item])]
                yield "+".join(sorted(itemset - {item})), item, count, confidence, lift


def test_misspelt_code_candidates_match_reference(spark, book):
    expected = []
    for column in CODE_COLUMNS:
        counts = Counter(
            value
            for (value,) in fetch_sql_rows(
                book, f"SELECT {column} FROM bank_transactions"
            )
        )
        del counts[None]
        expected += reference_misspellings(column, counts)
    assert expected
    assert_same_rows(misspelt_code_candidates(spark, book), expected)


def test_finds_misspellings_at_thresholds_and_in_long_strings(spark):
    # These misspellings are synthetic test data.
    long_text = "a long standing text " * 12
    counts = {
        "CASH": 20,
        "CARD": 20,
        "cash ": 10,
        "CAST": 2,
        "CARS": 3,
        "ČASH": 1,
        "X": 10,
        "": 1,
    }
    counts |= {
        long_text: 10,
        long_text[:-3] + "??": 1,
        "?" + long_text[:100] + long_text[101:-2] + "?": 1,
    }
    rows = [(value,) for value in Counter(counts).elements()] + [(None,)] * 30
    result_df = find_likely_misspellings(
        spark.createDataFrame(rows, "code string"), ["code"]
    )
    assert_same_rows(result_df, reference_misspellings("code", counts))


def test_association_rules_match_reference(spark, sample_book):
    baskets_sql = """
        SELECT list(DISTINCT k_symbol) FROM cleaned
        WHERE trim(k_symbol, ' ') <> '' GROUP BY account_id
    """
    expected = rules([basket for (basket,) in fetch_sql_rows(sample_book, baskets_sql)])
    assert_same_rows(purpose_association_rules(spark, sample_book), expected)


def test_association_rules_at_support_threshold(table):
    baskets = (
        [["a", "ž", "B"]] * 3
        + [["a"]] * 3
        + [["c", "d"]] * 2
        + [[str(n)] for n in range(52)]
    )
    transactions = [
        {"account_id": account_id, "k_symbol": purpose}
        for account_id, basket in enumerate([*baskets, [], ["c", "d"]])
        for purpose in [*basket, *basket, None, "", "  "]
    ]
    accounts_df = table(
        "accounts", *({"account_id": account_id} for account_id in range(61))
    )
    assert_same_rows(
        mine_purpose_rules(table("transactions", *transactions), accounts_df),
        rules(baskets),
    )


def test_present_value_at_implied_rate_equals_principal(spark, book):
    rates_df = loan_implied_rates(spark, book)
    terms_sql = "SELECT DISTINCT loan_id, amount, duration, payments FROM bank_loans"
    assert_same_rows(rates_df.drop("annual_factor"), fetch_sql_rows(book, terms_sql))
    for _, amount, duration, payments, factor in collect_tuples(rates_df):
        if all((term or 0) > 0 for term in (amount, duration, payments)):
            present_value = math.fsum(
                payments / factor ** (k / 12) for k in range(1, duration + 1)
            )
            assert present_value == pytest.approx(amount, rel=1e-10)
        else:
            assert factor is None
