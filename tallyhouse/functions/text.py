"""Locale-independent string predicates and case conversion."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column


def is_null_or_blank(text: ColumnOrName) -> Column:
    """Check whether ``text`` is null, empty or only spaces."""
    return as_column(text).isNull() | (F.trim(text) == "")


def is_blank_line(line: ColumnOrName) -> Column:
    """Check whether ``line`` has only spaces and control characters, so the CSV reader skips it."""
    return ~as_column(line).rlike(r"[^\x00-\x20]")


def ascii_upper(text: ColumnOrName) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
