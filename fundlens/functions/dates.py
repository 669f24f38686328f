"""Date parsing and calendar arithmetic that do not depend on the session's time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    explode,
    expr,
    floor,
    last_day,
    lit,
    make_date,
    month,
    octet_length,
    regexp_replace,
    sequence,
    unix_seconds,
    when,
)

from fundlens.conventions import MARKET_PHASES, MarketPhase
from fundlens.functions import ColumnOrName, as_column

_SECONDS_PER_DAY = 86_400

_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_DAY_FIRST_PATTERN = r"(\d\d?)(-\d\d?-)((?!0000)\d{4})"
_YEAR_FIRST_PATTERN = r"((?!0000)\d{4}-\d\d-\d\d)"
_DATE_WITH_FALLBACK_PATTERN = rf"(?s)\A(?:{_WHITESPACE_PATTERN}(?:{_DAY_FIRST_PATTERN}|{_YEAR_FIRST_PATTERN}){_WHITESPACE_PATTERN}\z|.*)"


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` or ``d-M-yyyy``, returning null for other formats and invalid dates.

    The string is reordered year first and then cast, which is cheaper than trying date patterns
    that throw on failure. A fast path reorders the common ``dd-MM-yyyy`` by position and relies on
    the cast to validate the remaining digits. All other input falls back to a regular expression.
    """
    text = as_column(text)
    is_common_format = (
        (octet_length(text) == 10)
        & (text >= "0")
        & text.substr(2, 1).between("0", "9")
        & (text.substr(3, 1) == "-")
        & (text.substr(6, 2) == "-2")
    )
    reordered = concat(text.substr(7, 4), text.substr(3, 4), text.substr(1, 2))
    regex_fallback = regexp_replace(text, _DATE_WITH_FALLBACK_PATTERN, "$3$2$1$4")
    return when(is_common_format, reordered).otherwise(regex_fallback).try_cast("date")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def month_number(day: ColumnOrName) -> Column:
    """Return a date's absolute month index, so that consecutive months differ by 1."""
    return F.year(day) * 12 + month(day) - 1


def month_label(number: ColumnOrName) -> Column:
    """Format a :func:`month_number` as ``yyyy-MM``."""
    return date_format(month_end(number), "yyyy-MM")


def month_end(number: ColumnOrName) -> Column:
    """Return the last day of the month for a :func:`month_number`."""
    year = floor(as_column(number) / 12).cast("int")
    return last_day(make_date(year, as_column(number) % 12 + 1, lit(1)))


def explode_date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per day in an inclusive range. Fails if ``end`` is before ``start``."""
    return explode(sequence(start, end, expr("INTERVAL 1 DAY")))


def market_phase(
    day: ColumnOrName, phases: Sequence[MarketPhase] = MARKET_PHASES
) -> Column:
    """Return the name of the first phase that contains the date, or null if none does."""
    names = [
        when(as_column(day).between(phase.start, phase.end), phase.name)
        for phase in phases
    ]
    return coalesce(*names, lit(None).cast("string"))
