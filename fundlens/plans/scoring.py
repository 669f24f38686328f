"""Compute fund metrics and scores, and recommend peers from the exported scorecard."""

from pyspark.sql import DataFrame, SparkSession

from fundlens.analytics import benchmarks, performance, scorecard
from fundlens.conventions import GILT_INDEX, MARKET_INDEX, RISK_FREE_RATE
from fundlens.data import FundData
from fundlens.errors import ConstraintError
from fundlens.runtime import materialize
from fundlens.sources.folders import InputFolder, OutputFolder
from fundlens.sources.schemas import BENCHMARK_INDICES, FUND_MASTER, NAV_HISTORY, Layout

SCORECARD = Layout(
    "fund_scorecard",
    {
        "amfi_code": "bigint",
        "scheme_name": "string",
        "composite_score": "double",
        "cagr": "double",
        "sharpe_ratio": "double",
        "sortino_ratio": "double",
    },
    key=("amfi_code",),
    required=("amfi_code", "composite_score"),
)
ALPHA_BETA_COLUMNS = ("amfi_code", "scheme_name", "alpha", "beta", "tracking_error")

_MAX_CONFLICTS_SHOWN = 10


def export_benchmarks(spark: SparkSession, raw_dir: str, report_dir: str) -> DataFrame:
    """Write ``index_closes``, with a column per index, and return the two benchmarks' returns.

    Raises ``ConstraintError`` if an index has conflicting closes for the same date.
    """
    indices = InputFolder(spark, raw_dir).read(BENCHMARK_INDICES)
    if conflicts := benchmarks.find_conflicting_closes(indices).take(
        _MAX_CONFLICTS_SHOWN
    ):
        raise ConstraintError(f"An index has different closes for one day: {conflicts}")
    OutputFolder(spark, report_dir).write_csv(
        "index_closes", benchmarks.pivot_index_closes(indices)
    )
    return benchmarks.compute_benchmark_returns(indices)


def build_aligned_returns(
    data: FundData, market_index: str = MARKET_INDEX, regression_index: str = GILT_INDEX
) -> DataFrame:
    """Align each fund's daily returns with those of the two benchmark indices."""
    data.require(NAV_HISTORY, BENCHMARK_INDICES)
    index_returns = benchmarks.compute_benchmark_returns(
        data.indices(), market_index, regression_index
    )
    return benchmarks.align_with_benchmarks(data.prices(), index_returns)


def measure_funds(
    data: FundData,
    risk_free_rate: float = RISK_FREE_RATE,
    market_index: str = MARKET_INDEX,
    regression_index: str = GILT_INDEX,
) -> DataFrame:
    """Compute each fund's performance metrics and materialize them for downstream reuse."""
    data.require(NAV_HISTORY, BENCHMARK_INDICES, FUND_MASTER)
    aligned_returns = build_aligned_returns(data, market_index, regression_index)
    return materialize(
        performance.compute_fund_metrics(aligned_returns, data.master(), risk_free_rate)
    )


def export_alpha_beta(metrics: DataFrame, outputs: OutputFolder) -> None:
    """Write each fund's alpha, beta and tracking error to ``alpha_beta.csv``."""
    outputs.write_csv("alpha_beta", metrics.select(*ALPHA_BETA_COLUMNS))


def run_scorecard(
    spark: SparkSession,
    raw_dir: str,
    report_dir: str,
    warehouse_dir: str | None = None,
    risk_free_rate: float = RISK_FREE_RATE,
    market_index: str = MARKET_INDEX,
    regression_index: str = GILT_INDEX,
) -> DataFrame:
    """Score all funds and return the scorecard.

    Writes ``alpha_beta.csv``, ``fund_scorecard.csv`` and ``top_funds_vs_benchmark``.
    Prices are read from the warehouse if ``warehouse_dir`` is set.
    """
    data = FundData(spark, raw_dir, warehouse_dir)
    outputs = OutputFolder(spark, report_dir)
    metrics = measure_funds(data, risk_free_rate, market_index, regression_index)
    export_alpha_beta(metrics, outputs)
    scores = outputs.write_csv(SCORECARD.name, scorecard.score_funds(metrics))
    outputs.write_parquet(
        "top_funds_vs_benchmark",
        scorecard.compare_top_funds_to_index(
            scores, data.prices(), data.indices(), index=market_index
        ),
    )
    return scores


def recommend_peers(
    spark: SparkSession,
    raw_dir: str,
    report_dir: str,
    target: int | None = None,
    count: int = 3,
    peer_column: str = "category",
) -> DataFrame:
    """Return the top peers of one fund or all funds, ranked by the scorecard in ``report_dir``.

    The result is empty if ``target`` has not been scored.
    """
    scores = InputFolder(spark, report_dir).read(SCORECARD)
    master = InputFolder(spark, raw_dir).read(FUND_MASTER)
    return scorecard.recommend_peers(scores, master, count, target, peer_column)
