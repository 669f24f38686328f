"""Numeric parsing and validation. NaN and infinity count as missing; invalid input never raises."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from fundlens.functions import ColumnOrName, as_column
from fundlens.functions.text import strip

_INTEGER_PATTERN = r"[+-]?\d+"
_PLAIN_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_EXPONENT_PATTERN = r"(?:[eE][+-]?\d+)?"


def is_finite(value: ColumnOrName) -> Column:
    """Check for a finite value. Spark sorts NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def is_positive(value: ColumnOrName) -> Column:
    """Check for a finite, positive value, in a form that supports Parquet predicate pushdown."""
    return (as_column(value) > 0) & (as_column(value) < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinity with null."""
    return when(is_finite(value), as_column(value))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer as a BIGINT; null on invalid input or overflow."""
    return _parse(text, _INTEGER_PATTERN, "bigint")


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """Parse text like ``-12.5`` as a DOUBLE; null if it has separators, symbols or an exponent."""
    return finite_or_null(_parse(text, _PLAIN_DECIMAL_PATTERN, "double"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse like :func:`parse_plain_decimal`, but also accept scientific notation (``1.2e1``)."""
    return finite_or_null(
        _parse(text, _PLAIN_DECIMAL_PATTERN + _EXPONENT_PATTERN, "double")
    )


def _parse(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    stripped = strip(text)
    return when(stripped.rlike(rf"\A{pattern}\z"), stripped.try_cast(data_type))
