"""Queries on portfolio holdings and fund similarity."""

from pyspark.sql import DataFrame, SparkSession

from fundlens.analytics import correlation, holdings, overlap
from fundlens.cleaning.funds import get_current_portfolios
from fundlens.data import FundData
from fundlens.sources.schemas import PORTFOLIO_HOLDINGS


def portfolio_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Herfindahl-Hirschman index (HHI) of each fund's holdings per snapshot."""
    data = FundData(spark, data_dir)
    return holdings.portfolio_hhi(data.holdings(), data.master())


def sector_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's sector concentration (HHI) and largest sector per snapshot."""
    return holdings.compute_sector_hhi(FundData(spark, data_dir).holdings())


def sector_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregate sector allocation across all funds per snapshot date."""
    return holdings.sector_allocation(FundData(spark, data_dir).holdings())


def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's portfolio turnover between consecutive snapshots."""
    return holdings.compute_portfolio_turnover(FundData(spark, data_dir).holdings())


def portfolio_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's top three sub-category peers by holdings overlap."""
    data = FundData(spark, data_dir)
    portfolios = get_current_portfolios(data.read(PORTFOLIO_HOLDINGS))
    return overlap.find_most_overlapping_peers(portfolios, data.master())


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of daily returns within each fund house."""
    data = FundData(spark, data_dir)
    return correlation.correlation_matrix(data.prices(), data.master())


def closest_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's top three sub-category peers by return correlation."""
    data = FundData(spark, data_dir)
    return correlation.find_most_correlated_peers(data.prices(), data.master())


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster funds into connected components linked by highly correlated returns."""
    data = FundData(spark, data_dir)
    return correlation.cluster_correlated_funds(data.prices(), data.master())
