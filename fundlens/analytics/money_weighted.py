"""Money-weighted investor returns (XIRR), which account for the timing of cash flows."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    datediff,
    lit,
    struct,
)

from fundlens.analytics.positions import (
    get_settled_transactions,
    signed_units,
    with_market_value,
)
from fundlens.conventions import CALENDAR_DAYS_PER_YEAR, VALUATION_DATE
from fundlens.functions.finance import total_purchased, total_redeemed
from fundlens.runtime import register_module_by_value

register_module_by_value(__name__)

# Search interval for the annual rate: -99% to +1000%.
RATE_RANGE = (-0.99, 10.0)

# Enough iterations to narrow RATE_RANGE to an error below 1e-9.
_BISECTION_ITERATIONS = 34


def investor_xirr(
    transactions: DataFrame, closing_prices: DataFrame, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Compute the XIRR of every position that has a market value on ``as_of``.

    XIRR is the annual rate at which the net present value (NPV) of purchases, redemptions and the
    remaining value is zero. It is null if the NPV has the same sign at both ends of ``RATE_RANGE``.
    Cash flows are netted per day first, so each position's array is bounded by the number of
    calendar days, regardless of transaction volume.
    """
    position_keys = ["investor_id", "amfi_code"]
    daily_flows = (
        get_settled_transactions(transactions, as_of)
        .groupBy(
            *position_keys, datediff(lit(as_of), "transaction_date").alias("days_ago")
        )
        .agg(
            count("*").alias("transactions"),
            F.sum(signed_units()).alias("units"),
            (total_redeemed() - total_purchased()).alias("cash"),
        )
    )
    balances = daily_flows.groupBy(*position_keys).agg(
        F.sum("transactions").alias("transaction_count"),
        F.sum("units").alias("net_units"),
        collect_list(struct("days_ago", "cash")).alias("flows"),
    )
    xirr = arrow_udf(solve_rates, "double")(
        "flows.days_ago", "flows.cash", "market_value"
    )
    return (
        with_market_value(balances, closing_prices)
        .filter(col("market_value").isNotNull())
        .select(*position_keys, "transaction_count", "market_value", xirr.alias("xirr"))
    )


def solve_rates(days_ago: pa.Array, cash: pa.Array, final_value: pa.Array) -> pa.Array:
    """Solve for the XIRR of a batch of positions using vectorised bisection.

    ``days_ago`` and ``cash`` hold one non-empty list per position. Cash flows are compounded forward
    to the valuation date, which gives the same roots and signs as discounting them.
    """
    lengths = cash.value_lengths().to_numpy()
    end_offsets = np.cumsum(lengths)
    amounts = np.insert(cash.flatten().to_numpy(), end_offsets, final_value.to_numpy())
    years = (
        np.insert(days_ago.flatten().to_numpy(), end_offsets, 0)
        / CALENDAR_DAYS_PER_YEAR
    )
    position_idx = np.repeat(np.arange(len(lengths)), lengths + 1)
    start_offsets = end_offsets - lengths + np.arange(len(lengths))
    zero_flow_log_mask = np.where(amounts == 0, -np.inf, 0.0)

    def compute_npv_sign(rates: np.ndarray) -> np.ndarray:
        # Divide by each position's largest growth factor to avoid overflow on distant dates.
        log_growth = np.log1p(rates)[position_idx] * years + zero_flow_log_mask
        log_scale = np.nan_to_num(
            np.maximum.reduceat(log_growth, start_offsets), neginf=0.0
        )
        return np.sign(
            np.add.reduceat(
                amounts * np.exp(log_growth - log_scale[position_idx]), start_offsets
            )
        )

    low, high = (np.full(len(lengths), bound) for bound in RATE_RANGE)
    low_sign = compute_npv_sign(low)
    is_unbracketed = low_sign == compute_npv_sign(high)
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        root_is_higher = compute_npv_sign(mid) == low_sign
        low = np.where(root_is_higher, mid, low)
        high = np.where(root_is_higher, high, mid)
    return pa.array((low + high) / 2, mask=is_unbracketed)
