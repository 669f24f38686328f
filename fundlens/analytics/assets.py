"""Monthly assets under management (AUM) per fund, derived from transactions and prices."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from fundlens.analytics.positions import get_settled_transactions, signed_units
from fundlens.cleaning.prices import filter_valid_deliveries
from fundlens.conventions import VALUATION_DATE
from fundlens.functions.dates import month_end, month_number
from fundlens.functions.finance import total_purchased, total_redeemed


def compute_aum_history(
    transactions: DataFrame, deliveries: DataFrame, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Compute month-end units and AUM, splitting each AUM change into net flow and market gain.

    A fund's history starts once it has both a transaction and a price, and runs to the month of
    ``as_of``. Units and prices are forward-filled through months with no activity. Both inputs are
    aggregated to one row per fund and month before any sorting.
    """
    monthly_flows = (
        get_settled_transactions(transactions, as_of)
        .groupBy("amfi_code", month_number("transaction_date").alias("month"))
        .agg(
            F.sum(signed_units()).alias("units"),
            (total_purchased() - total_redeemed()).alias("flow"),
        )
    )
    monthly_closes = (
        filter_valid_deliveries(deliveries)
        .filter(col("date") <= as_of)
        .groupBy("amfi_code", month_number("date").alias("month"))
        .agg(F.max(struct("date", "fetched_at", "nav"))["nav"].alias("nav"))
    )
    fund_window = Window.partitionBy("amfi_code").orderBy("month")
    net_units = F.round(F.sum("units").over(fund_window), 4)
    active_months = monthly_flows.join(
        monthly_closes, ["amfi_code", "month"], "full"
    ).withColumns(
        {
            "net_units": net_units,
            "aum_amount": net_units * last("nav", ignorenulls=True).over(fund_window),
            "until": coalesce(
                lead("month").over(fund_window) - 1, month_number(lit(as_of))
            ),
        }
    )
    gain = col("aum_amount") - lag("aum_amount").over(fund_window) - zeroifnull("flow")
    is_filled = col("shown") > col("month")
    return (
        active_months.withColumn("gain", gain)
        .filter(col("aum_amount").isNotNull())
        .withColumn("shown", explode(sequence("month", "until")))
        .select(
            "amfi_code",
            month_end("shown").alias("date_key"),
            "net_units",
            "aum_amount",
            when(is_filled, 0.0)
            .otherwise(F.round(zeroifnull("flow"), 2))
            .alias("net_flow"),
            when(is_filled, 0.0).otherwise(F.round("gain", 2)).alias("market_gain"),
        )
    )
