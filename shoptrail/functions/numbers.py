"""Parse numbers from raw client strings. Invalid input and overflow return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, when
from pyspark.sql.types import DataType

from shoptrail.schemas import INT, MONEY, STRING

_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,4})?\s*\z"


def digits(text: Column, max_digits: int) -> Column:
    """Parse a string consisting solely of 1 to ``max_digits`` ASCII digits as a long."""
    return when(text.rlike(rf"^\d{{1,{max_digits}}}\z"), text.try_cast("long"))


def exact_integer(text: Column) -> Column:
    """Parse an integer literal as a long. Decimal notation such as ``'3.0'`` returns null."""
    return when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("long"))


def money(text: Column) -> Column:
    """Parse a monetary amount to four decimal places, rounding half away from zero."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(MONEY))


def nearest_integer(text: Column) -> Column:
    """Parse a number to the nearest 32-bit integer, rounding half to even."""
    return when(
        text.rlike(_DECIMAL_PATTERN),
        bround(text.try_cast("decimal(38,27)")).try_cast("int"),
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a raw string into a silver column value of type ``data_type``."""
    if data_type == STRING:
        return text
    return {MONEY: money, INT: nearest_integer}[data_type](text)
