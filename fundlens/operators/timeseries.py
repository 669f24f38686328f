"""Operators for daily time series with a ``date`` column and at most one row per key and date.

A series' length is bounded by its date range, so window partitions stay small regardless of how
many raw rows a key had. When chained, all windows in this module share one shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    first,
    lag,
    last,
    lead,
    try_divide,
)

from fundlens.functions.dates import explode_date_range
from fundlens.functions.finance import relative_change

# The column or columns that identify a series.
Key = str | list[str]


def date_ordered_window(key: Key) -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by ascending date."""
    return Window.partitionBy(key).orderBy("date")


def expanding_window(key: Key) -> WindowSpec:
    """Return a window from the start of each series to the current row."""
    return date_ordered_window(key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def with_returns(series: DataFrame, key: Key, value_col: str) -> DataFrame:
    """Add ``daily_return`` versus the previous row, ignoring date gaps; null for the first row."""
    previous = lag(value_col).over(date_ordered_window(key))
    return series.withColumn("daily_return", relative_change(value_col, previous))


def with_drawdown(series: DataFrame, key: Key, value_col: str) -> DataFrame:
    """Add ``running_max`` and ``drawdown``, the fractional decline from that peak."""
    peaks = series.withColumn(
        "running_max", F.max(value_col).over(expanding_window(key))
    )
    return peaks.withColumn("drawdown", relative_change(value_col, "running_max"))


def fill_calendar(series: DataFrame, key: Key) -> DataFrame:
    """Fill missing dates between each series' first and last date by copying the previous row.

    Each row is exploded over the gap that follows it, which avoids joining a calendar table.
    """
    day_before_next = date_sub(lead("date").over(date_ordered_window(key)), 1)
    date_ranges = series.withColumn("_until", coalesce(day_before_next, "date"))
    return date_ranges.withColumn("date", explode_date_range("date", "_until")).drop(
        "_until"
    )


def forward_fill(series: DataFrame, key: Key, columns: Sequence[str]) -> DataFrame:
    """Replace nulls in each of ``columns`` with the most recent non-null value."""
    return series.withColumns(
        {
            name: last(name, ignorenulls=True).over(expanding_window(key))
            for name in columns
        }
    )


def rebase(series: DataFrame, key: Key, value_col: str, start_date: date) -> DataFrame:
    """Return rows from ``start_date`` on, with ``rebased_value`` starting at 100 in each series."""
    base_value = first(value_col).over(expanding_window(key))
    return series.filter(col("date") >= start_date).withColumn(
        "rebased_value", try_divide(value_col, base_value) * 100
    )
