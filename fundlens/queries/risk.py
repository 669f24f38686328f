"""Queries on fund risk: tail losses, rolling Sharpe ratios and risk clusters."""

from pyspark.sql import DataFrame, SparkSession

from fundlens.analytics import comparisons, estimates, holdings, investors, risk
from fundlens.data import FundData
from fundlens.models import clusters
from fundlens.sources.folders import OutputFolder


def var_cvar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each fund's one-day 95% value at risk (VaR) and CVaR to CSV and return the report."""
    data = FundData(spark, data_dir)
    report = risk.fund_tail_risk(data.calendar_returns(), data.master())
    return OutputFolder.scratch(spark).write_csv("var_cvar_report", report)


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each fund's losses breached its prior-year VaR."""
    return risk.var_backtest(FundData(spark, data_dir).calendar_returns())


def approx_category_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate VaR by sub-category and year."""
    data = FundData(spark, data_dir)
    return estimates.estimate_category_value_at_risk(
        data.calendar_returns(), data.master()
    )


def rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 90-day Sharpe ratio per fund and day."""
    return risk.rolling_sharpe(FundData(spark, data_dir).calendar_returns())


def market_phase_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rolling Sharpe ratios by sub-category and phase (bull run, correction, other)."""
    data = FundData(spark, data_dir)
    sharpe_ratios = risk.rolling_sharpe(data.calendar_returns())
    return risk.market_phase_performance(sharpe_ratios, data.master())


def risk_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cohorts by ticket size, and strategies by concentration, return and Sharpe ratio."""
    data = FundData(spark, data_dir)
    master = data.master()
    sector_hhi = holdings.compute_sector_hhi(data.holdings())
    cohorts = investors.investor_cohorts(
        data.transactions(*investors.SIP_COLUMNS, "amount")
    )
    return comparisons.rank_comparisons(
        {
            "cohort_ticket": comparisons.compare_cohort_ticket_sizes(cohorts),
            "sector_concentration": comparisons.compare_sector_concentration(
                sector_hhi, master
            ),
            "raw_return": comparisons.compare_absolute_returns(data.prices(), master),
            "correction_sharpe": comparisons.compare_phase_sharpe(
                data.calendar_returns(), master
            ),
        }
    )


def fund_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster funds into five peer groups by return, volatility and drawdown."""
    return clusters.cluster_funds(
        clusters.risk_profiles(FundData(spark, data_dir).prices())
    )
