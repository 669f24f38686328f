"""Formulas for returns, growth and risk-adjusted performance."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    regr_intercept,
    regr_slope,
    stddev_samp,
    try_divide,
    when,
)

from fundlens.conventions import RISK_FREE_RATE, TRADING_DAYS_PER_YEAR
from fundlens.functions import ColumnOrName, as_column
from fundlens.functions.vocabulary import is_redemption


def relative_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``value / base - 1``, or null if ``base`` is null or zero."""
    return try_divide(value, base) - 1


def compound_annual_growth_rate(
    start: ColumnOrName, end: ColumnOrName, years: Column
) -> Column:
    """Compute CAGR from ``start`` to ``end``; 0 unless ``years`` and ``start`` are positive."""
    is_defined = (years > 0) & (as_column(start) > 0)
    return when(is_defined, F.pow(try_divide(end, start), 1 / years) - 1).otherwise(0.0)


def annualised_volatility(daily_stddev: ColumnOrName) -> Column:
    """Scale the standard deviation of daily returns to a trading year."""
    return as_column(daily_stddev) * math.sqrt(TRADING_DAYS_PER_YEAR)


def risk_adjusted_return(
    daily_mean: ColumnOrName,
    daily_stddev: ColumnOrName,
    risk_free_rate: float = RISK_FREE_RATE,
) -> Column:
    """Compute annualised excess return per unit of volatility; null if volatility is 0 or null.

    Pass the standard deviation of all returns for the Sharpe ratio, or that of negative returns
    only for the Sortino ratio.
    """
    excess_return = as_column(daily_mean) - risk_free_rate / TRADING_DAYS_PER_YEAR
    return try_divide(excess_return, daily_stddev) * math.sqrt(TRADING_DAYS_PER_YEAR)


def alpha(fund_return: ColumnOrName, index_return: ColumnOrName) -> Column:
    """Aggregate: annualised least-squares intercept of raw returns; null for a flat index."""
    return regr_intercept(fund_return, index_return) * TRADING_DAYS_PER_YEAR


def beta(fund_return: ColumnOrName, index_return: ColumnOrName) -> Column:
    """Aggregate: least-squares slope of fund returns on index returns; null for a flat index."""
    return regr_slope(fund_return, index_return)


def tracking_error(fund_return: ColumnOrName, index_return: ColumnOrName) -> Column:
    """Aggregate: annualised sample standard deviation of fund returns minus index returns."""
    return annualised_volatility(
        stddev_samp(as_column(fund_return) - as_column(index_return))
    )


def total_purchased() -> Column:
    """Aggregate: total purchase amount of cleaned transactions; 0 if none are purchases."""
    return F.sum(when(is_redemption(), 0.0).otherwise(col("amount")))


def total_redeemed() -> Column:
    """Aggregate: total redemption amount of cleaned transactions; 0 if none are redemptions."""
    return F.sum(when(is_redemption(), col("amount")).otherwise(0.0))
