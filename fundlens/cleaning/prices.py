"""Validation and deduplication of raw price deliveries to one price (NAV) per fund and day."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from fundlens.functions.numbers import is_positive
from fundlens.operators.repeats import split_duplicate_candidates
from fundlens.operators.timeseries import fill_calendar, with_returns

PRICE_COLUMNS = ("amfi_code", "date", "nav")


def filter_valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep deliveries with a non-null fund and date and a finite, positive price."""
    return deliveries.filter(
        col("amfi_code").isNotNull() & col("date").isNotNull() & is_positive("nav")
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return one price per fund and day, with the first fetch time, delivery count and price range.

    The most recently fetched price is kept, with ties going to the highest. An aggregate is used
    instead of a window so that duplicates are reduced to one row per task before the shuffle.
    """
    latest = F.max(struct("fetched_at", "nav"))
    return (
        filter_valid_deliveries(deliveries)
        .groupBy("amfi_code", "date")
        .agg(
            latest["nav"].alias("nav"),
            F.min("fetched_at").alias("first_fetched_at"),
            count("*").alias("deliveries"),
            F.min("nav").alias("lowest_nav"),
            F.max("nav").alias("highest_nav"),
        )
    )


def deduplicate_deliveries_low_shuffle(deliveries: DataFrame) -> DataFrame:
    """Deduplicate like :func:`deduplicate_deliveries`, without shuffling prices delivered once."""
    duplicate_candidates, unique_deliveries = split_duplicate_candidates(
        filter_valid_deliveries(deliveries), "amfi_code", "date"
    )
    unique_prices = unique_deliveries.select(
        *PRICE_COLUMNS,
        col("fetched_at").alias("first_fetched_at"),
        lit(1).alias("deliveries"),
        col("nav").alias("lowest_nav"),
        col("nav").alias("highest_nav"),
    )
    return unique_prices.unionByName(deduplicate_deliveries(duplicate_candidates))


def get_published_prices(deliveries: DataFrame) -> DataFrame:
    """Return the deduplicated price for each fund and day, projected to ``PRICE_COLUMNS``."""
    return deduplicate_deliveries(deliveries).select(*PRICE_COLUMNS)


def get_latest_prices(deliveries: DataFrame, as_of: date) -> DataFrame:
    """Return each fund's latest published price up to ``as_of``, using a single aggregation."""
    valid_deliveries = filter_valid_deliveries(deliveries).filter(col("date") <= as_of)
    latest = F.max(struct("date", "fetched_at", "nav"))
    return valid_deliveries.groupBy("amfi_code").agg(latest["nav"].alias("nav"))


def is_restated() -> Column:
    """Check whether a row from :func:`deduplicate_deliveries` had conflicting valid prices."""
    return col("lowest_nav") < col("highest_nav")


def find_conflicting_prices(deduplicated: DataFrame) -> DataFrame:
    """Return the rows from :func:`deduplicate_deliveries` that had conflicting valid prices."""
    return deduplicated.filter(is_restated()).drop("nav", "first_fetched_at")


def forward_fill_prices(prices: DataFrame) -> DataFrame:
    """Forward-fill prices over weekends, holidays and other gaps, up to each fund's last price."""
    return fill_calendar(prices, "amfi_code")


def calendar_returns(prices: DataFrame) -> DataFrame:
    """Compute ``daily_return`` for every calendar day from a fund's first price to its last.

    The return is null on the first day and 0 on days without a price; the next priced day reflects
    the full change. Returns are computed before filling gaps so that both steps share one sort.
    """
    returns = with_returns(prices, "amfi_code", "nav").withColumn(
        "priced_on", col("date")
    )
    daily_return = when(col("date") == col("priced_on"), col("daily_return")).otherwise(
        0.0
    )
    return fill_calendar(returns, "amfi_code").select(
        "amfi_code", "date", daily_return.alias("daily_return")
    )
