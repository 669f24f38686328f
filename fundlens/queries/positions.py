"""Queries on investor positions as of the valuation date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundlens.analytics import gains, money_weighted, portfolio_risk, positions
from fundlens.cleaning.funds import get_current_portfolios
from fundlens.cleaning.prices import calendar_returns, get_latest_prices
from fundlens.conventions import VALUATION_DATE
from fundlens.data import FundData
from fundlens.sources.schemas import NAV_HISTORY, PORTFOLIO_HOLDINGS


def transactions_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to the price as of its date and compute the implied units."""
    data = FundData(spark, data_dir)
    transactions = data.transactions("amfi_code", "transaction_date", "amount")
    return positions.join_prices_as_of(transactions, data.prices())


def investor_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each investor's position and its market value per fund."""
    return _compute_positions(FundData(spark, data_dir))


def investor_sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each investor's look-through sector exposure."""
    data = FundData(spark, data_dir)
    portfolios = get_current_portfolios(data.read(PORTFOLIO_HOLDINGS), VALUATION_DATE)
    return positions.compute_sector_exposure(_compute_positions(data), portfolios)


def investor_portfolio_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each investor's one-day 95% value at risk (VaR) and CVaR as monetary amounts."""
    data = FundData(spark, data_dir)
    returns = calendar_returns(data.prices().filter(col("date") <= VALUATION_DATE))
    return portfolio_risk.compute_portfolio_value_at_risk(
        _compute_positions(data), returns
    )


def investor_xirr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualised money-weighted return (XIRR) per investor and fund."""
    return money_weighted.investor_xirr(
        *_read_transactions_and_prices(FundData(spark, data_dir))
    )


def realised_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute short- and long-term realised gains per investor, fund and year using FIFO."""
    return gains.compute_realised_gains(
        FundData(spark, data_dir).transactions(*positions.POSITION_COLUMNS)
    )


def _compute_positions(data: FundData) -> DataFrame:
    return positions.compute_investor_positions(*_read_transactions_and_prices(data))


def _read_transactions_and_prices(data: FundData) -> tuple[DataFrame, DataFrame]:
    closing_prices = get_latest_prices(data.read(NAV_HISTORY), VALUATION_DATE)
    return data.transactions(*positions.POSITION_COLUMNS), closing_prices
