"""Strict parsers that convert raw strings to typed values, returning null for invalid input.

Spark's casts alone are too lenient: they accept `2025-7` as a date and `yes` as a boolean.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillwise.schemas import DATE, BOOLEAN, INT, MONEY

_ISO_DATE_PATTERN = r"^ *(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]|\z)"
_NUMBER_PATTERN = (
    r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,6})? *\z"
)
# Matches zero with any exponent, or a negative exponent large enough to stall a task if expanded.
_EFFECTIVELY_ZERO_PATTERN = (
    r"^ *[+-]?(?:(?:0++\.?0*+|\.0++)[eE][+-]?[0-9]++"
    r"|(?:[0-9]++\.?[0-9]*+|\.[0-9]++)[eE]-0*+[0-9]{6,}) *\z"
)


def parse_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, ignoring any suffix that starts with a space or `T`."""
    date_str = F.regexp_extract(text, _ISO_DATE_PATTERN, 1)
    return date_str.try_cast(DATE)


def _parse_decimal(text: Column, data_type: DataType | str) -> Column:
    number_str = F.when(text.rlike(_EFFECTIVELY_ZERO_PATTERN), "0").when(
        text.rlike(_NUMBER_PATTERN), text
    )
    return number_str.try_cast(data_type)


def parse_money(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent as a monetary amount.

    The result is rounded to two decimal places, with ties rounded away from zero.
    """
    return _parse_decimal(text, MONEY)


def parse_integer(text: Column) -> Column:
    """Parse the same formats as `parse_money` and round to a 32-bit integer, so `4.0` becomes 4."""
    return _parse_decimal(text, "decimal(10,0)").try_cast(INT)


def parse_flag(text: Column) -> Column:
    """Parse `true` or `false` as a boolean, ignoring ASCII case."""
    return F.when(text.rlike(r"(?i)^ *(?:true|false) *\z"), text).try_cast(BOOLEAN)


def single_line(text: Column) -> Column:
    """Replace each carriage return and each line feed with a space."""
    space = F.lit(" ")
    return F.replace(F.replace(text, F.lit("\r"), space), F.lit("\n"), space)


PARSERS = {
    DATE: parse_date,
    MONEY: parse_money,
    INT: parse_integer,
    BOOLEAN: parse_flag,
}
