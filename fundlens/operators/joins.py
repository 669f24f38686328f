"""Joins that handle skewed join keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct

from fundlens.runtime import enable_skew_join_optimization


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to the result of a ``groupBy`` on the same key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle, and an
    aggregate is already partitioned by the key. The rebalance hint adds that shuffle and exposes
    the aggregate's actual size, so it is broadcast if small and the hot key is split otherwise.
    """
    enable_skew_join_optimization(df.sparkSession)
    return df.join(agg_df.hint("rebalance"), join_key, how)


def join_as_of(
    events: DataFrame, series: DataFrame, join_key: str, event_date_col: str
) -> DataFrame:
    """Join each event to the latest series row for its key on or before the event date.

    Unmatched events are kept with nulls. Only the distinct event dates per key are sorted with the
    series, and the matches are joined back on key and date. This avoids sending all events for a
    hot key through a single task.
    """
    series_cols = [name for name in series.columns if name != join_key]
    lookup_dates = (
        events.select(join_key, col(event_date_col).alias("date")).dropna().distinct()
    )
    observations = series.select(join_key, "date", struct(*series_cols).alias("_match"))
    as_of_window = (
        Window.partitionBy(join_key)
        .orderBy("date", col("_match").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        observations.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn("_latest", last("_match", ignorenulls=True).over(as_of_window))
        .filter(col("_match").isNull())
        .select(join_key, col("date").alias(event_date_col), "_latest.*")
    )
    return events.join(matches, [join_key, event_date_col], "left")
