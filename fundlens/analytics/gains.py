"""Realised investor gains, with redemptions matched to purchase lots first in, first out (FIFO).

Each purchase and each redemption covers an interval of a position's cumulative units. Sorting the
endpoints of both splits that range into segments that each map to one purchase and one redemption,
so matching needs neither a queue nor a join. Transactions are pre-aggregated by day, so the rows
per position are bounded by the number of calendar days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    greatest,
    lag,
    last,
    lead,
    lit,
    stack,
    struct,
    try_divide,
    when,
    year,
)

from fundlens.analytics.positions import get_settled_transactions
from fundlens.conventions import VALUATION_DATE
from fundlens.functions.finance import total_purchased, total_redeemed
from fundlens.functions.vocabulary import is_redemption

# A gain is long-term if the units were held for more than this many days.
LONG_TERM_DAYS = 365

_POSITION_KEYS = ("investor_id", "amfi_code")
_UNIT_DECIMALS = 4


def compute_realised_gains(
    transactions: DataFrame,
    as_of: date = VALUATION_DATE,
    long_term_days: int = LONG_TERM_DAYS,
) -> DataFrame:
    """Compute units sold, proceeds and short- and long-term gains per investor, fund and sale year.

    Purchases are applied before redemptions on the same day. Units redeemed in excess of the
    balance at the time have no known cost basis and are excluded.
    """
    gain = col("units") * (col("sale.price") - col("lot.price"))
    is_long_term = datediff("sale.date", "lot.date") > long_term_days
    return (
        _match_fifo_lots(
            _compute_cumulative_units(get_settled_transactions(transactions, as_of))
        )
        .groupBy(*_POSITION_KEYS, year("sale.date").alias("year"))
        .agg(
            F.round(F.sum("units"), _UNIT_DECIMALS).alias("units_sold"),
            F.sum(col("units") * col("sale.price")).alias("proceeds"),
            F.sum(when(is_long_term, 0.0).otherwise(gain)).alias("short_term_gain"),
            F.sum(when(is_long_term, gain).otherwise(0.0)).alias("long_term_gain"),
        )
    )


def _compute_cumulative_units(transactions: DataFrame) -> DataFrame:
    """Return the cumulative units after each daily purchase (``lot``) and redemption (``sale``)."""
    date_window = Window.partitionBy(*_POSITION_KEYS).orderBy("date")
    daily_totals = transactions.groupBy(
        *_POSITION_KEYS, col("transaction_date").alias("date")
    ).agg(
        F.sum(when(is_redemption(), 0.0).otherwise(col("units"))).alias("bought"),
        F.sum(when(is_redemption(), col("units")).otherwise(0.0)).alias("sold"),
        total_purchased().alias("paid"),
        total_redeemed().alias("received"),
    )
    running_totals = daily_totals.withColumns(
        {
            "all_bought": F.sum("bought").over(date_window),
            "all_sold": F.sum("sold").over(date_window),
        }
    )
    oversold = F.max(greatest(col("all_sold") - col("all_bought"), lit(0.0))).over(
        date_window
    )
    endpoints = running_totals.withColumns(
        {
            "lot_end": F.round("all_bought", _UNIT_DECIMALS),
            "sale_end": F.round(col("all_sold") - oversold, _UNIT_DECIMALS),
        }
    )

    def build_trade(end_col: str, amount_col: str, units_col: str) -> Column:
        has_increased = col(end_col) > lag(end_col, 1, 0.0).over(date_window)
        return when(
            has_increased,
            struct("date", try_divide(amount_col, units_col).alias("price")),
        )

    trades = endpoints.withColumns(
        {
            "lot": build_trade("lot_end", "paid", "bought"),
            "sale": build_trade("sale_end", "received", "sold"),
        }
    )
    stack_expr = stack(
        lit(2), "lot_end", "lot", lit(None), "sale_end", lit(None), "sale"
    )
    intervals = trades.select(*_POSITION_KEYS, stack_expr.alias("end", "lot", "sale"))
    return intervals.dropna(how="all", subset=["lot", "sale"])


def _match_fifo_lots(intervals: DataFrame) -> DataFrame:
    """Return each sold segment with its ``units`` and its matching lot and sale."""
    descending_window = Window.partitionBy(*_POSITION_KEYS).orderBy(desc("end"))
    segments = intervals.withColumns(
        {
            "units": col("end") - lead("end", 1, 0.0).over(descending_window),
            "lot": last("lot", ignorenulls=True).over(descending_window),
            "sale": last("sale", ignorenulls=True).over(descending_window),
        }
    )
    return segments.filter(col("sale").isNotNull() & (col("units") > 0))
