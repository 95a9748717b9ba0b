"""Test column expressions against Python's date and decimal implementations."""

import math
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import annuity, dates, money, text
from tallyhouse.session import overridden_settings
from tests.messy_book import MALFORMED_DATES
from tests.support import collect_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, request):
    """Yield a helper that evaluates an expression on input rows, with and without ANSI mode."""

    def evaluate_expression(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            value
            for (value,) in collect_tuples(
                spark.createDataFrame(rows, schema).select(expression)
            )
        ]

    with overridden_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def test_parse_iso_date_accepts_only_valid_iso_dates(evaluate):
    valid_dates = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid_dates = [*MALFORMED_DATES, "1900-02-29", "2023-01-05\n", None]
    actual = evaluate(
        dates.parse_iso_date("text"), "text string", valid_dates + invalid_dates
    )
    assert actual == [date.fromisoformat(day) for day in valid_dates] + [None] * len(
        invalid_dates
    )


def test_parse_date_accepts_only_valid_dates_in_supported_formats(evaluate):
    valid_dates = ["2022-12-31", "2022-12-31 00:00:00", "31.12.2022"]
    invalid_dates = [
        "221231",
        "31.12.22",
        "30.02.2022",
        "31.12.2022 00:00:00",
        "2022-12-31 12:00:00",
    ]
    actual = evaluate(
        dates.parse_date("text"), "text string", valid_dates + invalid_dates
    )
    assert actual == [date(2022, 12, 31)] * 3 + [None] * 5


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(evaluate):
    as_of_dates = [
        date(2010, 2, 28),
        date(2010, 3, 1),
        date(2012, 2, 29),
        date(2000, 2, 28),
    ]
    rows = [(date(2000, 2, 29), day) for day in as_of_dates]
    ages = evaluate(dates.age_in_years("born", "day"), "born date, day date", rows)
    assert ages == [9, 10, 12, -1]


def test_ceil_to_utc_date_before_and_after_epoch(evaluate):
    timestamps = [
        datetime(2023, 5, 1, tzinfo=UTC),
        datetime(2023, 5, 1, microsecond=1, tzinfo=UTC),
        datetime(1969, 12, 30, 12, tzinfo=UTC),
    ]
    actual = evaluate(dates.ceil_to_utc_date("at"), "at timestamp", timestamps)
    assert actual == [date(2023, 5, 1), date(2023, 5, 2), date(1969, 12, 31)]


def test_to_cents_rounds_half_away_from_zero(evaluate):
    rng = random.Random(0)
    amounts = [1.005, -1.005, 2.675, 0.125, -0.004, 0.0, 123456789012.345, 9e15]
    amounts += [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(12), 3) for _ in range(2000)
    ]
    expected = [
        int((Decimal(repr(amount)) * 100).quantize(1, ROUND_HALF_UP))
        for amount in amounts
    ]
    assert evaluate(money.to_cents("amount"), "amount double", amounts) == expected


def test_to_cents_returns_null_for_invalid_amounts(evaluate):
    amounts = [None, math.nan, math.inf, -math.inf, 1e300]
    assert evaluate(money.to_cents("amount"), "amount double", amounts) == [None] * 5


def test_exact_sum_has_no_rounding_error(evaluate):
    assert evaluate(
        money.exact_sum("amount"), "amount double", [0.1] * 1000 + [None]
    ) == [100.0]
    assert evaluate(money.exact_sum("amount"), "amount double", [None]) == [0.0]


def test_nan_is_not_positive(evaluate):
    actual = evaluate(
        money.is_positive("amount"), "amount double", [0.01, 0.0, math.nan, None]
    )
    assert actual == [True, False, False, None]


def test_text_helpers_use_ascii_semantics(evaluate):
    values = [None, "", "  ", "\t", "\N{NO-BREAK SPACE}"]
    assert (
        evaluate(text.is_null_or_blank("text"), "text string", values)
        == [True] * 3 + [False] * 2
    )
    assert evaluate(text.ascii_upper("text"), "text string", ["príjem ß"]) == [
        "PRíJEM ß"
    ]


def test_instalment_due_dates_are_clamped_to_month_end(evaluate):
    grant_date = date(2023, 1, 31)
    as_of_dates = [
        date(2022, 1, 1),
        date(2023, 2, 27),
        date(2023, 2, 28),
        date(2023, 3, 30),
        date(2030, 1, 1),
    ]
    due_count = annuity.instalments_due(F.lit(grant_date), F.lit(12), F.col("day"))
    assert evaluate(due_count, "day date", as_of_dates) == [0, 0, 1, 1, 12]


def test_annual_growth_factor_recovers_known_rates(evaluate):
    monthly_rates = [-0.5, -0.02, -1e-9, 0.0, 1e-12, 1e-6, 0.004, 0.3, 40.0]
    cases = [(rate, months) for rate in monthly_rates for months in (1, 2, 12, 60, 600)]
    loans = [
        (math.fsum(250 * (1 + rate) ** -k for k in range(1, months + 1)), months, 250.0)
        for rate, months in cases
    ]
    max_term_loan = (1000.0, 2**31 - 1, 10.0)
    factor = annuity.annual_growth_factor("amount", "months", "instalment")
    actual = evaluate(
        factor, "amount double, months int, instalment double", [*loans, max_term_loan]
    )
    assert actual == pytest.approx(
        [(1 + rate) ** 12 for rate, _ in cases] + [1.01**12], rel=1e-11
    )


def test_annual_growth_factor_returns_null_for_invalid_terms(evaluate):
    invalid_values = [None, 0.0, -1.0, math.nan, math.inf]
    loans = [(amount, 12, 10.0) for amount in invalid_values] + [
        (100.0, 12, payment) for payment in invalid_values
    ]
    loans += [(100.0, months, 10.0) for months in (None, 0, -1)]
    factor = annuity.annual_growth_factor("amount", "months", "instalment")
    assert (
        evaluate(factor, "amount double, months int, instalment double", loans)
        == [None] * 13
    )
