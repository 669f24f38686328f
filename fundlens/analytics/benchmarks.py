"""Market index closes and returns, and alignment of fund returns with benchmarks."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, lit, when

from fundlens.conventions import GILT_INDEX, MARKET_INDEX
from fundlens.functions.numbers import is_finite, is_positive
from fundlens.operators.timeseries import forward_fill, with_returns

MIN_ALIGNED_DAYS = 10


def get_index_closes(indices: DataFrame) -> DataFrame:
    """Return one row per index and date with a valid close: index_name, date and close_value."""
    valid_closes = indices.filter(is_positive("close_value"))
    return valid_closes.groupBy("index_name", "date").agg(
        F.max("close_value").alias("close_value")
    )


def find_conflicting_closes(indices: DataFrame) -> DataFrame:
    """Find the dates on which an index has more than one distinct close."""
    return (
        indices.filter(is_finite("close_value"))
        .groupBy("index_name", "date")
        .agg(
            F.min("close_value").alias("lowest"), F.max("close_value").alias("highest")
        )
        .filter(col("lowest") < col("highest"))
    )


def pivot_index_closes(indices: DataFrame) -> DataFrame:
    """Pivot closes to one row per date in ``indices`` and one column per index.

    Spark fails if the number of indices exceeds ``spark.sql.pivotMaxValues``. Its column names are
    case-insensitive, so a name that collides with an earlier one gets trailing underscores.
    """
    valid_close = when(is_positive("close_value"), col("close_value"))
    pivoted = indices.groupBy("date").pivot("index_name").agg(F.max(valid_close))
    column_names: dict[str, str] = {}
    for name in pivoted.columns:
        while name.lower() in column_names:
            name += "_"
        column_names[name.lower()] = name
    return pivoted.toDF(*column_names.values())


def compute_index_returns(
    indices: DataFrame, index_names: Collection[str]
) -> DataFrame:
    """Return each named index's ``close_value`` and ``daily_return`` for every date in ``indices``.

    Missing or invalid closes are forward-filled to compute returns: that day's return is 0, and
    the next valid close reflects the full change. Returns are null through an index's first close.
    """
    is_matching_close = (col("index_name") == col("wanted")) & is_positive(
        "close_value"
    )
    closes = (
        indices.withColumn("wanted", explode(lit(sorted(index_names))))
        .groupBy(col("wanted").alias("index_name"), "date")
        .agg(F.max(when(is_matching_close, col("close_value"))).alias("close_value"))
    )
    levels = forward_fill(
        closes.withColumn("level", col("close_value")), "index_name", ["level"]
    )
    return with_returns(levels, "index_name", "level").drop("level")


def compute_benchmark_returns(
    indices: DataFrame, market_index: str = MARKET_INDEX, gilt_index: str = GILT_INDEX
) -> DataFrame:
    """Pivot :func:`compute_index_returns` for the market and gilt indices to one row per date.

    The row count is bounded by the calendar, so the result is safe to broadcast at any data volume.
    """

    def get_index_value(index_name: str, column: str) -> Column:
        return F.max(when(col("index_name") == index_name, col(column)))

    return (
        compute_index_returns(indices, {market_index, gilt_index})
        .groupBy("date")
        .agg(
            get_index_value(market_index, "close_value").alias("nifty_close"),
            get_index_value(gilt_index, "close_value").alias("gilt_close"),
            get_index_value(market_index, "daily_return").alias("nifty_return"),
            get_index_value(gilt_index, "daily_return").alias("gilt_return"),
        )
    )


def align_with_benchmarks(
    prices: DataFrame,
    benchmarks: DataFrame,
    min_days: int = MIN_ALIGNED_DAYS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Inner-join fund returns to the output of :func:`compute_benchmark_returns` on date.

    Returns are computed before the join drops any dates. A fund's first price has no return and is
    excluded, as are funds with fewer than ``min_days`` matched rows. ``per`` lists additional key
    columns that distinguish multiple series for the same fund.
    """
    series_keys = ["amfi_code", *per]
    returns = with_returns(prices, series_keys, "nav").filter(
        col("daily_return").isNotNull()
    )
    benchmark_returns = broadcast(
        benchmarks.select("date", "nifty_return", "gilt_return")
    )
    return (
        returns.join(benchmark_returns, "date")
        .withColumn("days", count("*").over(Window.partitionBy(series_keys)))
        .filter(col("days") >= min_days)
        .select(
            *series_keys, "date", "nav", "daily_return", "nifty_return", "gilt_return"
        )
    )
