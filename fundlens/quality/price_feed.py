"""Data-quality metrics for each fund's price series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag, when

from fundlens.cleaning.prices import is_restated
from fundlens.functions.dates import utc_date
from fundlens.operators.timeseries import (
    date_ordered_window,
    expanding_window,
    with_returns,
)

# A relative change above this between consecutive prices is most likely a data entry error.
PRICE_JUMP_THRESHOLD = 0.10


def price_feed_health(
    prices: DataFrame, jump_threshold: float = PRICE_JUMP_THRESHOLD
) -> DataFrame:
    """Report late and restated prices, the longest gap and stale period, and price jumps per fund.

    ``prices`` is the output of :func:`fundlens.cleaning.prices.deduplicate_deliveries`. Gaps and
    stale prices both understate a fund's risk and are hidden by calendar filling, so they are
    reported here. A price is late if no valid value arrived on its own date, regardless of later
    deliveries.
    """
    previous_date = lag("date").over(date_ordered_window("amfi_code"))
    has_changed = ~col("daily_return").eqNullSafe(0.0)
    last_change_date = F.max(when(has_changed, col("date"))).over(
        expanding_window("amfi_code")
    )
    return (
        with_returns(prices, "amfi_code", "nav")
        .withColumn("gap", datediff("date", previous_date))
        .withColumn("standstill", datediff("date", last_change_date))
        .groupBy("amfi_code")
        .agg(
            F.max("date").alias("last_date"),
            count("*").alias("price_count"),
            count_if(utc_date("first_fetched_at") > col("date")).alias("late_prices"),
            count_if(is_restated()).alias("restated_prices"),
            F.max("gap").alias("longest_gap_days"),
            F.max("standstill").alias("longest_standstill_days"),
            count_if(F.abs("daily_return") > jump_threshold).alias("suspect_moves"),
        )
    )
