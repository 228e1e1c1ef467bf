"""Numeric helpers for missing values, safe division and strict parsing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from riskloom.functions.columns import named

# Surrounding spaces are allowed. The capture groups are the sign, integer digits, fraction and exponent.
INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
DECIMAL_PATTERN = r"\A *+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *+\z"

# Relative differences up to this tolerance are treated as floating-point error.
ROUNDING_TOLERANCE = 1e-13


def differs_beyond_tolerance(low, high):
    """Check whether a minimum and maximum (scalars or Columns) differ by more than the relative tolerance."""
    return high - low > ROUNDING_TOLERANCE * (
        F.abs(high) if isinstance(high, Column) else abs(high)
    )


def finite(number: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = (named(number) if isinstance(number, str) else number).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def present(field: StructField) -> Column:
    """Return the column for a field of any type, replacing non-finite floating-point values with null."""
    is_float = isinstance(field.dataType, (DoubleType, FloatType))
    return finite(field.name) if is_float else named(field.name)


def zero_if_missing(number: Column | str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.coalesce(finite(number), F.lit(0.0))


def ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning 0 if the divisor is 0 or either input is null."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def to_indicator(condition: Column) -> Column:
    """Convert a boolean condition to a 0/1 indicator, preserving nulls."""
    return condition.cast("int")


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability. Extreme values saturate at 0 and 1."""
    return 1.0 / (1.0 + F.exp(-margin))


def magnitude_bucket(value: Column, resolution: int) -> Column:
    """Return a monotonic, log-scale bucket index with data-independent boundaries.

    Zero, the most common tied value, has its own bucket. Other buckets are ``1 / resolution`` wide
    near zero and widen with magnitude, so all doubles fit in about ``1420 * resolution`` buckets.
    """
    return F.signum(value).cast("long") * F.ceil(F.log1p(F.abs(value)) * resolution)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number such as ``-.5`` or ``1.5e3``, returning null if invalid.

    Spark's cast alone would also accept ``NaN``, ``1d`` and hexadecimal floats.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer, returning null if invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_whole_number(text: Column) -> Column:
    """Parse like :func:`parse_integer`, but also accept integral values such as ``2.0`` and ``2e3``."""
    # The higher-order function keeps the rare fallback out of the generated code, which would
    # otherwise exceed the JVM's size limit for compilation.
    return F.coalesce(
        parse_integer(text), F.transform(F.array(text), _parse_integral_decimal)[0]
    )


def _parse_integral_decimal(text: Column) -> Column:
    """Parse an integral decimal directly from its digits, since a double is only precise to 15 digits."""
    sign, integer_digits, fraction, exponent = (
        F.regexp_extract(text, DECIMAL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = F.regexp_extract(F.concat(integer_digits, fraction), r"\A\d*[1-9]", 0)
    shift = F.zeroifnull(exponent.try_cast("double"))
    trailing_zeros = F.length(integer_digits) + shift - F.length(digits)
    padding = F.repeat(
        F.lit("0"), F.when(trailing_zeros.between(0, 18), trailing_zeros).cast("int")
    )
    value = F.when(digits == "", 0).otherwise(
        F.concat(sign, digits, padding).try_cast("bigint")
    )
    return F.when(text.rlike(DECIMAL_PATTERN), value)
