"""Column expressions for dates, money and text, using only Spark built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that it is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every filter on it, doubling the cost of
    text parsing. Spark cannot push these filters below a generator, so a single-element explode
    acts as an optimization barrier.
    """
    return F.explode(F.array(value))
