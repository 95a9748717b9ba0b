"""Column value replacement."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def recode(
    df: DataFrame, mapping: Mapping[str, str], columns: Sequence[str]
) -> DataFrame:
    """Replace values in ``columns`` according to ``mapping``.

    Values must match exactly, including case and whitespace. Replacements are not chained, and
    nulls and other columns are unchanged.
    """
    return df.replace(dict(mapping), subset=list(columns))
