"""Strict parsing and fast formatting of numbers, integer division and reproducible random numbers."""

import re
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    format_string,
    lit,
    lpad,
    rint,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallywick.functions.columns import as_column

# Spark's casts also accept padding, "NaN" and suffixes such as "1d"; the file formats do not.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null. Supports Parquet pushdown."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def int_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Apply SQL's ``div``: exact 64-bit integer division that truncates towards zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, returning null if invalid."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite double, returning null if invalid. Accepts exponents and normalizes -0.0 to 0.0."""
    number = text.try_cast("double")
    return when(
        text.rlike(DECIMAL_PATTERN) & (F.abs(number) <= sys.float_info.max),
        number + 0.0,
    )


def format_double(value: Column | str, java_format: str) -> Column:
    """Format like ``format_string(java_format, value)``, but several times faster for formats such as ``%.3f``.

    Values that round unambiguously use integer arithmetic. Values that are near a rounding tie, very large, zero or
    non-finite fall back to Java's formatter, which rounds the shortest decimal representation.
    """
    value = as_column(value)
    fallback = format_string(java_format, value)
    fixed_point_match = re.fullmatch(r"%\.([1-9])f", java_format)
    if not fixed_point_match:
        return fallback
    decimals = int(fixed_point_match[1])
    scaled = F.abs(value) * 10**decimals
    use_fast_path = (
        (value != 0) & (scaled < 1e11) & (F.abs(scaled - rint(scaled)) < 0.499)
    )
    rounded = rint(scaled).cast("bigint")
    int_part = int_div(rounded, 10**decimals)
    frac_part = lpad((rounded % 10**decimals).cast("string"), decimals, "0")
    sign = when(value < 0, "-").otherwise("")
    return when(
        use_fast_path, concat(sign, int_part.cast("string"), lit("."), frac_part)
    ).otherwise(fallback)


def hashed_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a number uniformly distributed on the open interval (0, 1).

    Unlike ``rand``, the result is deterministic across repartitioning and task retries.
    """
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52
