"""Date arithmetic and parsing of the extracts' unvalidated date strings.

All functions are independent of the session time zone.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

_MICROS_PER_MINUTE = 60_000_000
_MINUTES_PER_DAY = 24 * 60

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_MIDNIGHT_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\d) 00:00:00\z"
_DOTTED_DATE_PATTERN = r"\A(\d\d)\.(\d\d)\.(\d{4})\z"


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse ``text`` strictly as yyyy-MM-dd, returning null for malformed or invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse like :func:`parse_iso_date`, also accepting ``yyyy-MM-dd 00:00:00`` and ``dd.MM.yyyy``.

    Two-digit years return null because the century is ambiguous.
    """
    return F.coalesce(
        parse_iso_date(text),
        parse_iso_date(F.regexp_replace(text, _MIDNIGHT_TIMESTAMP_PATTERN, "$1")),
        parse_iso_date(F.regexp_replace(text, _DOTTED_DATE_PATTERN, "$3-$2-$1")),
    )


def may_be_in_months(text: ColumnOrName, months: Iterable[str]) -> Column:
    """Build a cheap prefilter for date strings in ``months``, given as yyyy-MM.

    There are no false negatives for the formats that :func:`parse_date` accepts.
    """
    text, predicate = as_column(text), F.lit(False)
    for month in months:
        year, _, month_number = month.partition("-")
        predicate |= text.startswith(month) | text.endswith(f".{month_number}.{year}")
    return predicate


def month_start(day: ColumnOrName) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return F.trunc(day, "month")


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def months_spanned(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return an array of the first day of each month in an ascending, inclusive date range."""
    offsets = F.sequence(F.lit(0), month_index(end_date) - month_index(start_date))
    return F.transform(
        offsets, lambda offset: F.add_months(month_start(start_date), offset)
    )


def age_in_years(birth_date: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Return the age on ``as_of_date``. Leap-day birthdays fall on 1 March in non-leap years."""

    def month_day_key(date: ColumnOrName) -> Column:
        return F.month(date) * 100 + F.dayofmonth(date)

    is_before_birthday = month_day_key(as_of_date) < month_day_key(birth_date)
    return F.year(as_of_date) - F.year(birth_date) - is_before_birthday.cast("int")


def period_start(timestamp: ColumnOrName, minutes: int) -> Column:
    """Floor ``timestamp`` to the start of its UTC-aligned window of length ``minutes``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(minutes * _MICROS_PER_MINUTE))
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of ``timestamp``."""
    seconds = F.unix_seconds(period_start(timestamp, _MINUTES_PER_DAY))
    return F.date_from_unix_date((seconds / (60 * _MINUTES_PER_DAY)).cast("int"))


def ceil_to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the date of the first UTC midnight at or after ``timestamp``."""
    micros = F.unix_micros(timestamp)
    micros_per_day = _MINUTES_PER_DAY * _MICROS_PER_MINUTE
    return F.date_from_unix_date(
        ((micros + F.pmod(-micros, F.lit(micros_per_day))) / micros_per_day).cast("int")
    )


def add_minutes(timestamp: ColumnOrName, minutes: int) -> Column:
    """Add ``minutes`` of elapsed time to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + minutes * _MICROS_PER_MINUTE)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional minutes."""
    return (F.unix_micros(end) - F.unix_micros(start)) / _MICROS_PER_MINUTE
