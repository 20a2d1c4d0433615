"""Numeric parsing and arithmetic that return null instead of raising or producing NaN or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from banktremor.functions.strings import trimmed

FIRST_YEAR, LAST_YEAR = 1, 9999

# Spark's cast alone would also accept "inf", "12d" and hexadecimal floats.
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Fast path: nearly all fields are plain integers, which are several times cheaper to parse.
_INTEGER_PATTERN = r"\A-?[0-9]{1,15}\z"
_YEAR_PATTERN = r"\A[1-9][0-9]{3}\z"


def is_finite(value: Column) -> Column:
    """Return whether the value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double. Values like "n/a", "1,200" or "(35)" become null."""
    stripped = trimmed(text)
    fast_path = F.when(
        text.rlike(_INTEGER_PATTERN), text.try_cast("bigint").cast("double")
    )
    return fast_path.when(
        stripped.rlike(_DECIMAL_PATTERN), finite_or_null(stripped.try_cast("double"))
    )


def parse_year(text: Column) -> Column:
    """Parse a whole number as a calendar year. "2020.0" is valid, while "2020.5" and "FY2020" become null."""
    stripped = trimmed(text)
    number = stripped.try_cast("double")
    is_year = (
        stripped.rlike(_DECIMAL_PATTERN)
        & number.between(FIRST_YEAR, LAST_YEAR)
        & (number % 1 == 0)
    )
    return F.when(text.rlike(_YEAR_PATTERN), text.try_cast("int")).when(
        is_year, number.try_cast("int")
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null on a null operand, division by zero or overflow."""
    return finite_or_null(F.try_divide(numerator, denominator))


def relative_change(value: Column, previous: Column) -> Column:
    """Return the change relative to ``previous``, dividing by its signed rather than absolute value."""
    return safe_ratio(value.cast("double") - previous, previous)


def clamp_non_negative(value: Column) -> Column:
    """Clamp negative values to zero. Unlike ``greatest``, this preserves nulls and never returns -0.0."""
    return F.when(value <= 0, 0.0).otherwise(value)


def downside_severity(change: Column) -> Column:
    """Return the magnitude of a decline, zero for an increase, or null if the change is null."""
    return clamp_non_negative(-change)
