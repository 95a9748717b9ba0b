"""Exact arithmetic on monetary amounts stored as doubles in the extracts.

Amounts are converted to integer cents before they are summed or compared, so totals do not depend
on row order or partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

# Below this limit, the floating-point error from multiplying by 100 is well under 0.01 cents.
_FAST_ROUNDING_LIMIT = 1e11


def to_cents(amount: ColumnOrName) -> Column:
    """Convert ``amount`` to integer cents, rounding half away from zero, or null if not finite.

    Only very large amounts and those close to a half cent use the slower decimal cast.
    """
    amount = as_column(amount)
    rounded_cents = F.rint(amount * 100)
    use_fast_path = (F.abs(amount) < _FAST_ROUNDING_LIMIT) & (
        F.abs(amount * 100 - rounded_cents) < 0.49
    )
    exact_cents = (amount.try_cast("decimal(18,2)") * 100).cast("bigint")
    return F.when(use_fast_path, rounded_cents.try_cast("bigint")).otherwise(
        exact_cents
    )


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to currency units."""
    return as_column(cents) / 100.0


def sum_cents(cents: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``cents`` over rows matching ``where``. Return 0 if none match, or null on overflow."""
    filtered_cents = (
        as_column(cents) if where is None else F.when(where, as_column(cents))
    )
    return F.try_sum(F.coalesce(filtered_cents, F.lit(0)))


def exact_sum(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``amount`` in integer cents and return currency units, or 0 if there are no amounts."""
    return from_cents(sum_cents(to_cents(amount), where))


def total(amount: ColumnOrName) -> Column:
    """Sum ``amount`` without rounding, returning 0 if there are no amounts."""
    return F.coalesce(F.sum(amount), F.lit(0))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return F.when(F.abs(number) < float("inf"), number)


def is_positive(number: ColumnOrName) -> Column:
    """Check whether ``number`` is positive, excluding NaN, which Spark orders above zero."""
    number = as_column(number)
    return (number > 0) & ~F.isnan(number)


def signed_log(number: ColumnOrName) -> Column:
    """Apply a sign-preserving log1p transform, which maps 0 to 0."""
    return F.signum(number) * F.log1p(F.abs(number))
