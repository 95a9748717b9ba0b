"""The delimited reader's rules as column expressions, for lines that are held in a table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.text import ascii_upper
from tallyhouse.sources.catalog import Table
from tallyhouse.sources.delimited import SEPARATOR

# One field with the separator after it. The group is the field without its enclosing quotes.
_QUOTED_PATTERN = rf'(?<=")(?:[^"\\]++|\\.)*+(?="{SEPARATOR})'
_UNQUOTED_PATTERN = rf'(?<!")[^{SEPARATOR}]*+'
_FIELD_PATTERN = rf'\G"?({_QUOTED_PATTERN}|{_UNQUOTED_PATTERN})"?{SEPARATOR}'

# Unquoted fields that are empty or certain to parse, by column type.
_SIMPLE_FIELD_PATTERNS = {
    "int": r"\d{0,9}+",
    "bigint": r"\d{0,18}+",
    "double": r"(?:-?\d++\.?\d*+)?",
    "string": rf'[^"{SEPARATOR}]*+',
}


def split_fields(line: ColumnOrName) -> Column:
    """An array with all fields of ``line``. Inside quotes, the separator is text."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(SEPARATOR)), F.lit(_FIELD_PATTERN), 1
    )


def parse_field(field: Column, data_type: str) -> Column:
    """One of :func:`split_fields` as a value; null if it is empty or does not parse.

    Any number that is not plain is given to the reader's own parser, so that the two agree.
    """
    if data_type == "string":
        return F.nullif(F.replace(field, F.lit('\\"'), F.lit('"')), F.lit(""))
    # Neither a separator nor a quote is part of a number, but the parser would act on them.
    alone = F.translate(field, f'{SEPARATOR}"', "??")
    parsed = F.from_csv(alone, f"value {data_type}", {"sep": SEPARATOR}).value
    is_plain = field.rlike(rf"\A{_SIMPLE_FIELD_PATTERNS[data_type]}\z")
    return F.when(is_plain, field.try_cast(data_type)).otherwise(parsed)


def passes_fast_validation(line: ColumnOrName, table: Table) -> Column:
    """A quick test that most sound lines of ``table`` pass, and that no damaged one does."""
    fields = SEPARATOR.join(
        _SIMPLE_FIELD_PATTERNS[data_type] for data_type in table.types.values()
    )
    return as_column(line).rlike(rf"\A{fields}\z")


def parse_header_names(line: ColumnOrName) -> Column:
    """The names in a header, in the form of :func:`declared_names`."""
    return split_fields(ascii_upper(line))


def declared_names(table: Table) -> Column:
    """An array with the columns of ``table``, in upper case."""
    return F.lit([column.upper() for column in table.columns])
