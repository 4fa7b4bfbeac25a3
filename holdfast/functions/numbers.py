"""Lenient number parsing and exact arithmetic on counts."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.literals import sql_double

# Spark's built-in cast also accepts '88.5d', 'NaN' and hexadecimal, none of which is a valid amount.
_DECIMAL_TEXT = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER_TEXT = r"\A *+[+-]?[0-9]++ *+\z"


def is_finite(value: Column) -> Column:
    """Check that the value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse the text as a finite double, returning null if it is not a plain decimal number."""
    return F.when(text.rlike(_DECIMAL_TEXT), finite(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse the text as a 32-bit integer, returning null if it is invalid."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def to_decimal(count: Column) -> Column:
    """Cast a count to decimal to avoid overflow and rounding when multiplying counts."""
    return count.cast("decimal(38,0)")


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Return the exact integer quotient of non-negative numbers."""
    return F.call_function("div", numerator, F.lit(denominator))


def round_fraction(numerator: Column, denominator: Column, places: int) -> Column:
    """Round a ratio of counts exactly, using half-even rounding. Return null for a zero denominator."""
    scaled = to_decimal(numerator) * 10**places
    quotient = integer_divide(scaled, denominator)
    twice_remainder = scaled % denominator * 2
    rounds_up = (twice_remainder > denominator) | (
        (twice_remainder == denominator) & (quotient % 2 == 1)
    )
    return F.when(denominator > 0, (quotient + indicator(rounds_up)) / 10**places)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a 36-digit sort key for a fraction in [0, 1], distinguishing fractions that round to the same double."""
    divisor = F.greatest(denominator, F.lit(1))
    scaled = to_decimal(numerator) * 10**18
    return F.array(
        integer_divide(scaled, divisor),
        integer_divide(scaled % divisor * 10**18, divisor),
    )


def bucket_index(column: str, edges: Iterable[float], *, inclusive: bool) -> Column:
    """Count the ``edges`` below the column's value, including equal ones if ``inclusive``. Intended for few edges."""
    operator = ">=" if inclusive else ">"
    return F.expr(
        " + ".join(f"int(`{column}` {operator} {sql_double(edge)})" for edge in edges)
        or "0"
    )
