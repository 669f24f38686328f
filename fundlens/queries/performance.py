"""Queries on fund performance, benchmarks and the scorecard."""

from pyspark.sql import DataFrame, SparkSession

from fundlens.analytics import backtest, performance, scorecard
from fundlens.data import FundData
from fundlens.plans import scoring
from fundlens.runtime import new_scratch_path
from fundlens.sources.folders import OutputFolder
from fundlens.sources.schemas import NAV_HISTORY


def benchmark_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing values and returns of the market and gilt indices, one row per day."""
    return scoring.export_benchmarks(
        spark, data_dir, new_scratch_path(spark, "reports")
    )


def aligned_fund_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each fund's daily returns with those of the two benchmarks."""
    return scoring.build_aligned_returns(FundData(spark, data_dir))


def fund_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth, risk-adjusted return, alpha, beta, drawdown and tracking error per fund."""
    metrics = scoring.measure_funds(FundData(spark, data_dir))
    scoring.export_alpha_beta(metrics, OutputFolder.scratch(spark))
    return metrics


def fund_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fund from 0 to 100."""
    return scoring.run_scorecard(spark, data_dir, new_scratch_path(spark, "reports"))


def scorecard_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fund's point-in-time quarter-end scores with its next-quarter returns."""
    data = FundData(spark, data_dir)
    return backtest.backtest_scorecard(
        data.read(NAV_HISTORY), data.indices(), data.master()
    )


def top_funds_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five highest-scoring funds with the market index, all rebased to 100."""
    data = FundData(spark, data_dir)
    return scorecard.compare_top_funds_to_index(
        _compute_scores(data), data.prices(), data.indices()
    )


def peer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the scorecard and return each fund's three highest-scoring category peers."""
    exports = OutputFolder.scratch(spark)
    exports.write_csv(
        scoring.SCORECARD.name, _compute_scores(FundData(spark, data_dir))
    )
    return scoring.recommend_peers(spark, data_dir, exports.path)


def own_benchmark_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's alpha, beta and tracking error against its stated benchmark."""
    data = FundData(spark, data_dir)
    aligned_returns = scoring.build_aligned_returns(data)
    return performance.compute_stated_benchmark_metrics(
        aligned_returns, data.indices(), data.master()
    )


def running_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return, running peak and drawdown for each price record."""
    return performance.running_drawdown(FundData(spark, data_dir).prices())


def drawdown_trough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's maximum drawdown and its trough date."""
    return performance.compute_max_drawdown(FundData(spark, data_dir).prices())


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all drawdowns of 5% or more, with their recovery times."""
    return performance.drawdown_episodes(FundData(spark, data_dir).prices())


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's trailing 1-month, 3-month, 6-month, 1-year and 3-year returns."""
    return performance.compute_trailing_returns(FundData(spark, data_dir).prices())


def cagr_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's CAGR, assuming 252 trading days per year."""
    return performance.compute_trading_day_cagr(FundData(spark, data_dir).prices())


def yearly_peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's yearly return and its peer rank for that year and the previous one."""
    data = FundData(spark, data_dir)
    return performance.yearly_peer_ranks(data.prices(), data.master())


def _compute_scores(data: FundData) -> DataFrame:
    return scorecard.score_funds(scoring.measure_funds(data))
