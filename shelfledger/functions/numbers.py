"""Number parsing, number formatting and monetary arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    regexp_substr,
    try_divide,
    zeroifnull,
)
from pyspark.sql.types import DataType

from shelfledger.functions.columns import ColumnOrName, to_column
from shelfledger.schemas import DOCUMENT_TOTAL

INTEGER_PATTERN = r"-?[0-9]{1,12}"
FRACTION_PATTERN = r"(?:\.[0-9]+)?"
NUMBER_PATTERN = INTEGER_PATTERN + FRACTION_PATTERN


def _extract_and_cast(
    text: ColumnOrName, pattern: str, dtype: DataType | str
) -> Column:
    return regexp_substr(text, lit(pattern)).try_cast(dtype)


def number(text: ColumnOrName, dtype: DataType | str) -> Column:
    """Parse a plain decimal number, optionally padded with spaces. Returns null for '12 pcs', '1,200' or '1e3'."""
    return _extract_and_cast(text, rf"^ *{NUMBER_PATTERN} *\z", dtype)


def parse_integer(text: ColumnOrName) -> Column:
    """Like `number`, but return null if the text has a decimal point."""
    return _extract_and_cast(text, rf"^ *{INTEGER_PATTERN} *\z", "bigint")


def parse_leading_number(text: ColumnOrName, dtype: DataType | str) -> Column:
    """Parse the leading number, e.g. 12.7 from '12.7 pcs'. Returns null if it is missing or overflows `dtype`."""
    return _extract_and_cast(text, rf"^ *-?[0-9]+{FRACTION_PATTERN}", dtype)


def parse_leading_integer(text: ColumnOrName) -> Column:
    """Parse the leading integer, e.g. 12 from '12.7 pcs'."""
    return _extract_and_cast(text, r"^ *-?[0-9]+", "bigint")


def format_plain_number(value: Column | str) -> Column:
    """Format a number as a string without trailing fractional zeros: 10, 10.5, 100."""
    return regexp_replace(
        to_column(value).cast("string"), r"\.0*$|(\.[0-9]*[1-9])0+$", "$1"
    )


def total(value: Column | str, dtype: str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return zeroifnull(F.sum(to_column(value))).cast(dtype)


def round_document_total(value: Column | str) -> Column:
    """Sum line amounts into a document total, rounded once to two decimal places, half away from zero."""
    return total(value, DOCUMENT_TOTAL)


def net_of_tax(gross: Column | str, percent: Column | str) -> Column:
    """Convert a tax-inclusive amount to a net amount, as a double. Returns null if the rate is -100."""
    return try_divide(to_column(gross).cast("double") * 100, to_column(percent) + 100)
