"""Strict, non-raising number parsing, and rounding for comparing computed values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, when

# Spark's cast alone would also accept "NaN", "inf", "2d" and hexadecimal floats.
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
# Fast paths: these cover nearly all input and are far cheaper to check than the general pattern.
_SIMPLE_DECIMAL_PATTERN = r"\A[0-9]{0,20}[,.][0-9]{1,20}\z"
_COMMON_PERIOD_VALUES = [str(number) for number in (*range(1, 13), *range(2000, 2036))]

RANKING_DECIMALS = 6


def parse_number(text: Column) -> Column:
    """Parse a finite number that uses a decimal point, returning null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def is_decimal_comma(text: Column) -> Column:
    """Check for a finite number with a decimal comma or point and no thousands separator."""
    parsed = parse_number(replace(text, lit(","), lit(".")))
    return text.isNotNull() & (text.rlike(_SIMPLE_DECIMAL_PATTERN) | parsed.isNotNull())


def cast_decimal_comma(text: Column) -> Column:
    """Cast text already validated by :func:`is_decimal_comma` to a double."""
    return replace(text, lit(","), lit(".")).try_cast("double")


def parse_decimal_comma(text: Column) -> Column:
    """Parse a finite number that uses a decimal comma or point, returning null if invalid."""
    return when(is_decimal_comma(text), cast_decimal_comma(text))


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, including forms like ``2020.0``, returning null if invalid."""
    number = parse_number(text)
    fast_path = when(text.isin(_COMMON_PERIOD_VALUES), text.try_cast("int"))
    return fast_path.when(number % 1 == 0, number.try_cast("int"))


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to remove floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def round_for_ranking(value: Column | str) -> Column:
    """Round a value before ranking so that floating-point summation order never breaks a tie."""
    return F.round(value, RANKING_DECIMALS)
