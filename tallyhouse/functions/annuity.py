"""Annuity calculations for loans repaid in equal monthly instalments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.dates import month_index
from tallyhouse.functions.money import finite_or_null

# With the initial guesses below, five iterations reach double precision for any term and rate.
_NEWTON_STEPS = 5


def instalments_due(
    granted_on: ColumnOrName, duration: ColumnOrName, as_of_date: Column
) -> Column:
    """Count the monthly instalments due on or before ``as_of_date``, capped at ``duration``."""
    months = month_index(as_of_date) - month_index(granted_on)
    elapsed_months = months - (F.add_months(granted_on, months) > as_of_date).cast(
        "int"
    )
    return F.greatest(F.lit(0), F.least(elapsed_months, as_column(duration)))


def annual_growth_factor(
    amount: ColumnOrName, duration: ColumnOrName, instalment: ColumnOrName
) -> Column:
    """Return ``(1 + r) ** 12``, where r is the monthly rate from :func:`monthly_log_growth`."""
    return F.exp(12 * monthly_log_growth(amount, duration, instalment))


def present_value(
    instalment: ColumnOrName, log_growth: ColumnOrName, months: Column
) -> Column:
    """Return the present value of ``months`` monthly instalments, the first due in one month."""
    return F.exp(
        F.log(instalment)
        + _log_annuity_factor(as_column(log_growth), months.cast("double"))
    )


def monthly_log_growth(
    amount: ColumnOrName, duration: ColumnOrName, instalment: ColumnOrName
) -> Column:
    """Return ``ln(1 + r)`` for the monthly rate r that discounts the instalments to ``amount``.

    The result is null unless all inputs are positive and finite. Newton's method solves for
    ``ln(1 + r)``, in which the log present value is convex and nearly linear. The initial guess
    assumes a single repayment at mid-term, or a perpetuity if the payments are mostly interest.
    """
    months = as_column(duration).cast("double")
    target_log_factor = F.log(amount) - F.log(instalment)
    log_repayment_ratio = F.log(months) - target_log_factor
    perpetuity_guess = F.greatest(-target_log_factor, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(target_log_factor))
    )
    initial_guess = F.when(log_repayment_ratio > 1, perpetuity_guess).otherwise(
        2 * log_repayment_ratio / (months + 1)
    )

    def newton_step(guess: Column, _step: Column) -> Column:
        return guess + (
            _log_annuity_factor(guess, months) - target_log_factor
        ) / _macaulay_duration(guess, months)

    log_growth = F.aggregate(
        F.sequence(F.lit(1), F.lit(_NEWTON_STEPS)), initial_guess, newton_step
    )
    is_solvable = (
        (finite_or_null(amount) > 0) & (months > 0) & (finite_or_null(instalment) > 0)
    )
    return F.when(is_solvable, log_growth)


def _macaulay_duration(log_growth: Column, months: Column) -> Column:
    """Return the Macaulay duration in months: the negative derivative of the log annuity factor."""
    duration = 1 + 1 / F.expm1(log_growth) - months / F.expm1(log_growth * months)
    return F.when(F.abs(log_growth * months) < 1e-6, (months + 1) / 2).otherwise(
        duration
    )


def _log_annuity_factor(log_growth: Column, months: Column) -> Column:
    """Return the log present value of ``months`` unit payments, avoiding overflow."""
    abs_log_growth = F.greatest(F.abs(log_growth), F.lit(1e-300))
    max_log_term = F.greatest(-log_growth, -log_growth * months)
    return max_log_term + F.log(
        F.expm1(-abs_log_growth * months) / F.expm1(-abs_log_growth)
    )
