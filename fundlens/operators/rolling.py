"""Rolling mean and standard deviation of daily series, at a cost nearly independent of window size.

Spark recomputes a sliding frame for every row, and differences of cumulative sums lose all
precision after one outlier. Instead, each row stores the moments of a short trailing segment, and
a few passes merge those into longer segments, e.g. 3, 18 and then 90 rows. The merge formula is
from Chan, Golub and LeVeque, "Algorithms for Computing the Sample Variance" (1983).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, try_divide

from fundlens.operators.timeseries import date_ordered_window

_SEGMENTS_PER_PASS = 5


class _Moments(NamedTuple):
    """Count, mean and sum of squared deviations for a segment of consecutive values."""

    size: int
    mean: Column
    squares: Column


def with_rolling_moments(
    series: DataFrame, key: str, value_col: str, window_size: int
) -> DataFrame:
    """Add ``rolling_mean`` and sample standard deviation ``rolling_std`` over a trailing window.

    Both are null unless all ``window_size`` rows have a value. Constant values have a standard
    deviation of exactly 0.
    """
    if window_size < 1:
        raise ValueError(f"A rolling window needs at least one row, not {window_size}")
    stddev = sqrt(try_divide("_squares", lit(window_size - 1)))
    moments = _with_window_moments(series, key, value_col, window_size)
    return moments.withColumn("rolling_std", stddev).drop("_squares")


def _with_window_moments(
    series: DataFrame, key: str, value_col: str, window_size: int
) -> DataFrame:
    """Add the window's moments by recursively merging equal-sized segments and remainder rows."""
    segment_size = window_size // _SEGMENTS_PER_PASS
    if segment_size:
        series = _with_window_moments(series, key, value_col, segment_size)
    segment_lags = [i * segment_size for i in range(_SEGMENTS_PER_PASS) if segment_size]
    remainder_lags = range(segment_size * _SEGMENTS_PER_PASS, window_size)

    window = date_ordered_window(key)
    lagged_cols = {
        **{
            f"_mean_{lag}": F.lag("rolling_mean", lag).over(window)
            for lag in segment_lags
        },
        **{
            f"_squares_{lag}": F.lag("_squares", lag).over(window)
            for lag in segment_lags
        },
        **{
            f"_value_{lag}": F.lag(value_col, lag).over(window)
            for lag in remainder_lags
        },
    }
    merged = _merge_moments(
        [
            _Moments(segment_size, col(f"_mean_{lag}"), col(f"_squares_{lag}"))
            for lag in segment_lags
        ]
        + [_Moments(1, col(f"_value_{lag}"), lit(0.0)) for lag in remainder_lags]
    )
    moments = {"rolling_mean": merged.mean, "_squares": merged.squares}
    return series.withColumns(lagged_cols).withColumns(moments).drop(*lagged_cols)


def _merge_moments(parts: Sequence[_Moments]) -> _Moments:
    """Merge segment moments. Means are centred on the first, so equal means cancel exactly."""
    size = sum(part.size for part in parts)
    deltas = [(part, part.mean - parts[0].mean) for part in parts]
    mean_delta = sum(part.size * delta for part, delta in deltas) / size
    sum_squares = sum(
        part.squares + part.size * delta * delta for part, delta in deltas
    )
    return _Moments(
        size, parts[0].mean + mean_delta, sum_squares - size * mean_delta * mean_delta
    )
