"""Investor positions, market values and look-through sector exposure."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide, when

from fundlens.conventions import VALUATION_DATE
from fundlens.functions.finance import total_purchased, total_redeemed
from fundlens.functions.numbers import is_positive
from fundlens.functions.vocabulary import is_redemption
from fundlens.operators.joins import join_aggregate, join_as_of
from fundlens.runtime import materialize

POSITION_COLUMNS = (
    "investor_id",
    "amfi_code",
    "transaction_date",
    "transaction_type",
    "amount",
    "units",
)


def join_prices_as_of(transactions: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each transaction to the price as of its date, if any, and compute the implied units."""
    return join_as_of(transactions, prices, "amfi_code", "transaction_date").select(
        "transaction_id",
        "amfi_code",
        "transaction_date",
        "amount",
        col("date").alias("nav_date"),
        "nav",
        try_divide("amount", "nav").alias("implied_units"),
    )


def get_settled_transactions(transactions: DataFrame, as_of: date) -> DataFrame:
    """Return transactions up to ``as_of`` with positive units and a non-null investor and fund."""
    return transactions.filter(
        col("investor_id").isNotNull()
        & col("amfi_code").isNotNull()
        & is_positive("units")
        & (col("transaction_date") <= as_of)
    )


def signed_units() -> Column:
    """Return a transaction's units, negated for redemptions."""
    return when(is_redemption(), -col("units")).otherwise(col("units"))


def with_market_value(balances: DataFrame, closing_prices: DataFrame) -> DataFrame:
    """Round ``net_units`` to 4 decimals and add ``market_value``, valuing negative units at 0."""
    return (
        join_aggregate(balances, closing_prices, "amfi_code", "left")
        .withColumn("net_units", F.round("net_units", 4))
        .withColumn("market_value", greatest("net_units", lit(0.0)) * col("nav"))
        .select(*balances.columns, "market_value")
    )


def compute_investor_positions(
    transactions: DataFrame, closing_prices: DataFrame, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Compute purchases, redemptions, net units and market value per investor and fund.

    Closed positions are included. ``closing_prices`` is the output of
    :func:`fundlens.cleaning.prices.get_latest_prices` for the same date. ``market_value`` is null
    for funds without a price.
    """
    balances = (
        get_settled_transactions(transactions, as_of)
        .groupBy("investor_id", "amfi_code")
        .agg(
            total_purchased().alias("purchased"),
            total_redeemed().alias("redeemed"),
            F.sum(signed_units()).alias("net_units"),
        )
    )
    return with_market_value(balances, closing_prices)


def get_open_positions(positions: DataFrame) -> DataFrame:
    """Return the investor, fund and market value of positions with a positive value."""
    return positions.filter(col("market_value") > 0).select(
        "investor_id", "amfi_code", "market_value"
    )


def compute_sector_exposure(positions: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Compute each investor's look-through sector exposure and its share of their total value.

    Funds without a portfolio count towards the total only, and weights are not rescaled. Holdings
    are pre-aggregated by sector, so the join fans out to a few sectors rather than to every stock.
    """
    # Materialize to compute the positions once and force a new shuffle that can split skewed funds.
    open_positions = materialize(get_open_positions(positions))
    sector_weights = (
        portfolios.filter(col("sector").isNotNull())
        .groupBy("amfi_code", "sector")
        .agg((F.sum("weight_pct") / 100).alias("fraction"))
    )
    exposures = (
        join_aggregate(open_positions, sector_weights, "amfi_code")
        .groupBy("investor_id", "sector")
        .agg(F.sum(col("market_value") * col("fraction")).alias("exposure"))
    )
    totals = open_positions.groupBy("investor_id").agg(
        F.sum("market_value").alias("total")
    )
    return exposures.join(totals, "investor_id").select(
        "investor_id",
        "sector",
        "exposure",
        (col("exposure") / col("total")).alias("share"),
    )
